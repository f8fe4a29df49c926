"""Removed passages against looking up every window of every text."""

import random

import pytest
from test_words import doubled

from slicecast.llm.substring_dedup import remove_repeats


def expected(rows, window):
    first, out = {}, {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(split):
        w = split[i]
        for s in range(len(w) - window + 1):
            first.setdefault(tuple(w[s:s + window]), i)
    for i, w in split.items():
        gone = {p for s in range(len(w) - window + 1) if first[tuple(w[s:s + window])] < i for p in range(s, s + window)}
        out[i] = (len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode())
    return out


@pytest.mark.parametrize(("window", "seed"), [(50, 1), (12, 2), (8, 3)])
def test_matches_looking_up_every_window(spark, window, seed):
    r = random.Random(seed)
    new = lambda n: ["".join(r.choices("abé", k=r.randint(1, 7))) for _ in range(n)]
    shared = [new(n) for n in (window - 1, window, window + 1, 3 * window, 200)]
    texts = [None, "", "a " * 120, "a " * 130 + "b", " ".join(shared[4])]
    for _ in range(60):
        parts = [new(r.randrange(40))]
        for _ in range(r.randrange(4)):
            own = r.choice(shared)
            cut = r.randrange(len(own))
            parts += [r.choice([own, own[cut:], own[:cut]]), new(r.choice([0, 0, 5]))]
        texts.append(r.choice([" ", "\n", "  \t"]).join(sum(parts, [])))
    r.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*x, "kept", 5) for x in rows], "doc_id long, text string, source string, n_words int")
    got = remove_repeats(docs, window).collect()
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept_text) for x in got} == expected(rows, window)
    assert {x.source for x in got} == {"kept"}


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((x.doc_id or 0, x.n_removed) for x in remove_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_patterned_words_are_not_taken_for_equal(spark):
    rows = [(i, " ".join([f"w{k}" for k in range(30)] + [word] + [f"v{k}" for k in range(30)])) for i, word in enumerate(doubled("ab", 11))]
    rows.append((2, rows[1][1]))
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.n_removed for x in got} == {0: 0, 1: 0, 2: 61}
