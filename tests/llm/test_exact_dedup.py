"""Exact duplicates against grouping in plain Python, over odd rows and tiny ranges."""

import hashlib
import re

import pytest

from slicecast.llm.exact_dedup import exact_groups

TEXTS = ["a b", "a  b", "a\tb\n", "a b ", None, "", " ", "A b", "é", "é ", "a b", "x" * 70_000, "x" * 70_000 + "y"]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_groups_match_plain_grouping(spark, partitions):
    rows = [(i * 7919 % 1009, TEXTS[i % len(TEXTS)] if i % 3 else "hot copy") for i in range(600)]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, keep_id string").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(map(tuple, exact_groups(docs).collect())) == expected(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_row_stays_when_ids_repeat_or_lack(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_groups(docs).collect()
    assert sorted((r.text_sha256, r.group_size) for r in got if r.kept) == sorted(
        [(hashlib.sha256(b"a").hexdigest(), 3), (hashlib.sha256(b"b").hexdigest(), 2)])


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
