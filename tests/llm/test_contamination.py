"""Passages of test items in documents, against a search word by word."""

import random
import re

import pytest

from slicecast.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_words(docs, items, window):
    rows = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            n = min(window, len(own))
            for i in range(len(own) - n + 1 if n and item is not None else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == own[i:i + n]:
                        hit |= {*range(j, j + n)}
                        found.add(str(item))
        rows.append((doc, len(words), sorted(hit), sorted(found)))
    return sorted(rows, key=str)


@pytest.mark.parametrize(("window", "shard_bytes"), [(10, 1 << 20), (4, 300), (1, 1 << 20)])
def test_matches_search_by_words(spark, window, shard_bytes):
    r = random.Random(window)
    some = lambda n: [r.choice(["on", "the", "Élan", "a", "x9", "größer", "OF", "threadbare", "straße"]) for _ in range(n)]
    items = [(i, " ".join(some(r.randint(1, 30)))) for i in range(30)] + [(7, "The end."), (90, None), (91, "?!"), (None, "on the"), (92, "a")]
    docs = [(i, r.choice([" ", ", ", "\n-- "]).join(some(r.randint(0, 60)))) for i in range(60)]
    docs += [(100 + i, f"{' '.join(some(5))} ({items[i][1].upper()}) {' '.join(some(5))}") for i in range(20)]
    docs += [docs[-1], docs[-1], (200, None), (201, ""), (None, items[3][1]), (202, " . " * 5000)]
    table = spark.createDataFrame([(*d, "made up") for d in docs], "doc_id long, text string, items string").repartition(3)
    got = contamination.find_items(table, spark.createDataFrame(items, "item_id int, text string"), window, shard_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == by_words(docs, items, window)


def test_long_texts_and_items(spark, monkeypatch):
    monkeypatch.setattr(contamination, "SEGMENT_WORDS", 20)
    r = random.Random(5)
    item = [f"w{r.randint(0, 10**6)}" for _ in range(200)]
    text = ["filler"] * 100_000 + item + ["filler"] * 9 + item[190:] + item[:9]
    got = contamination.find_items(spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string"),
                                   spark.createDataFrame([("long", " ".join(item))], "item_id string, text string")).first()
    assert got.hit_words == [*range(100_000, 100_200), *range(100_209, 100_219)]
    assert (got.n_words, got["items"]) == (len(text), ["long"])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "on the")], "doc_id long, text string")
    items = docs.toDF("item_id", "text")
    assert contamination.find_items(docs.limit(0), items).collect() == []
    assert [tuple(x) for x in contamination.find_items(docs, items.limit(0)).collect()] == [(1, 2, [], [])]
