"""Near-duplicate groups against comparing all pairs, and components against union-find."""

import random

import pytest
from test_words import doubled

from slicecast.llm import ngram_join
from slicecast.llm.components import components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest(nodes, pairs):
    up = {n: n for n in nodes}

    def find(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        up[b] = a
    return {n: find(n) for n in nodes}


def corpus(seed):
    """Made-up texts: copies, chains of small edits, and a passage that many unrelated texts share."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(1, 6)))
    common = [word() for _ in range(40)]
    texts = [None, "", " \n", "One two", "one  TWO", "one two three four five", "x"]
    for _ in range(12):
        text = [word() for _ in range(r.choice([6, 20, 60, 150, 400]))]
        for _ in range(r.choice([1, 2, 9])):
            text = text[:]
            for _ in range(r.choice([0, 1, 1, 2, 4])):
                text[r.randrange(len(text))] = word()
            texts.append(" ".join(text))
    for _ in range(30):
        texts.append(" ".join(common + [word() for _ in range(r.choice([0, 3, 8, 12, 30]))]))
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("seed", "block"), [(1, 1_000_000), (2, 300), (3, 300)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rows = corpus(seed)
    sets = {i: shingles(t) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest(sets, pairs)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_search_finds_what_the_leaders_miss(monkeypatch):
    """The list search alone, over sets that no leader has joined."""
    import numpy as np
    r = np.random.default_rng(5)
    base = [np.unique(r.integers(0, 1 << 40, 90)) for _ in range(5)]
    sets = [np.sort(r.choice(b, 82, replace=False)) for b in base for _ in range(8)]
    lists = ngram_join._Lists(sets)
    for i, own in enumerate(sets):
        near = {(j, len(np.intersect1d(own, s))) for j, s in enumerate(sets) if j != i and len(np.intersect1d(own, s)) >= 62}
        assert set(lists.search(own, np.arange(len(sets)) == i)) == near


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted(ngram_join.similar_groups(docs).collect(), key=str) == sorted([(None, 1, None), (4, 1, 4), (None, 0, None)], key=str)
    assert ngram_join.similar_groups(docs.limit(0)).collect() == []


def test_components(spark):
    r = random.Random(9)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100 + r.randrange(80), 100 + r.randrange(80)) for _ in range(60)] + [(200, 200), (210, 205)]
    nodes = {n for p in pairs for n in p}
    got = {x.node: x.component_id for x in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == smallest(nodes, pairs)


def test_patterned_words_are_not_taken_for_equal(spark):
    texts = doubled("ab", 11)
    docs = spark.createDataFrame(list(enumerate([*texts, *texts])), "doc_id long, text string")
    assert {x.doc_id: x.component_id for x in ngram_join.similar_groups(docs).collect()} == {0: 0, 1: 1, 2: 0, 3: 1}
