"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter

from slicecast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:])


def by_pairs(texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    counts = {w: n for w, n in Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) > 6).items() if n > 1}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root))
    return sorted(rows)


def edited(r, word, letters):
    i, kind = r.randrange(len(word) + 1), r.randrange(3)
    return word[:i] + (r.choice(letters) if kind else "") + word[i + (kind < 2):]


def test_matches_all_pairs(spark):
    r = random.Random(4)
    letters = "aabceéÉÿñz"
    bases = ["".join(r.choices(letters, k=k)) for k in (7, 7, 8, 10, 31, 32, 32, 33, 34, 60, 61) for _ in range(4)]
    words = []
    for base in bases:
        words += [base] * 230
        for _ in range(12):
            once = edited(r, base, letters)
            words += [once] * r.choice([1, 2, 20, 23]) + [edited(r, once, letters)] * 2
    words += ["a" * n for n in range(5, 70) for _ in range(2)] + ["bananas", "BANANAS", "banana", "x" * 200_000, "x" * 200_000, "x" * 199_999, "x" * 199_999]
    r.shuffle(words)
    texts = [r.choice([" ", "1", "\n", "ā"]).join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "bananas bananas"]
    table = spark.createDataFrame([(t, "made up", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = sorted(tuple(x) for x in spelling.spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect())
    want = by_pairs(texts)
    assert [x for x in got if x not in want][:3] == [x for x in want if x not in got][:3]
    assert got == want
    assert any(w != form != root for w, _, _, form, _, root in want if form)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
