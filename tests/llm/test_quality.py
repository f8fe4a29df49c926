"""Quality scores against held-out labels that the model never sees."""

import os

from slicecast.llm.quality import label_model, score_quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("source", "quality")
    scored = score_quality(docs).select("doc_id", "good").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    n = {(r[0], r[1]): r[2] for r in scored.groupBy("quality", "good").count().collect()}
    assert n[1, True] >= 0.99 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] >= 0.9 * (n[0, False] + n.get((0, True), 0))


def test_label_model_trusts_the_rarely_wrong():
    good = label_model({"ggg": 900, "jgg": 40, "gjj": 40, "g-g": 20})
    assert good["ggg"] > 0.9 and good["g-g"] > 0.9 and good["jgg"] < 0.5 and good["gjj"] < 0.1


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "Plain words make a sentence."), (2, "a"), (3, "ab " * 60_000)] + [(9, "The same row again.")] * 5
    got = score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and all(r.quality == 0 and not r.good for r in got if not r.text)
    assert score_quality(spark.createDataFrame([], "doc_id long, text string")).collect() == []
