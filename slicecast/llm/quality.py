"""Score the quality of texts without labels: overlapping heuristics, their agreement, a linear scorer.

1. Simple labellers each call a text good or junk, or abstain.
2. Expectation-maximisation over the counts of their vote patterns estimates how
   accurate each one is, and so how likely each pattern belongs to a good text.
   The patterns are few, however many texts there are; all texts are counted.
3. These posterior labels train a linear scorer on hashed features of a text's
   shape. It also judges what the labellers leave open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.llm.tables import read, written
from slicecast.llm.words import Words, mix, run_hashes, split_words

TRAINING_ROWS = 8000
FEATURES = 1024
REPEAT_STEPS = 10
FALSE_ALARMS = 0.005
GOOD_FROM = 0.3  # a text is rejected only if it is more likely junk by far

# Each labeller: a measure of the text, the value up to which it votes good, and that from which it votes junk.
LABELLERS = {
    "symbols": (0.02, 0.25),
    "capitals": (0.15, 0.45),
    "separators": (0.01, 0.25),
    "exclamations": (0.02, 0.25),
    "repeated_runs": (0.08, 0.35),
    "sentence_words": (40.0, 120.0),
    "digits": (0.10, 0.50),
}

_KIND = {"upper": range(65, 91), "letter": [*range(65, 91), *range(97, 123), *range(128, 256)], "digit": range(48, 58),
         "symbol": b"#$%&*+/<=>@\\^_`{}~", "bar": b"|", "exclamation": b"!", "stop": b".!?\n"}
_IS = {name: np.isin(np.arange(256), list(values)) for name, values in _KIND.items()}
_SHAPE = np.arange(256, dtype=np.uint64)  # letters of one case look alike, as do digits; other bytes stand for themselves
for _of, _as in ((range(97, 123), 97), (range(128, 256), 97), (range(65, 91), 65), (range(48, 58), 48)):
    _SHAPE[list(_of)] = _as
_TRIGRAM_BUCKET = (mix(np.arange(128**3, dtype=np.uint64)) % np.uint64(FEATURES - REPEAT_STEPS)).astype(np.int64)


def _repeated(words: Words) -> np.ndarray:
    """Share of each text's three-word runs that stood in it before."""
    share = np.zeros(len(words))
    for i in range(len(words)):
        runs = run_hashes(words.of(i), 3)
        if len(runs):
            share[i] = 1 - len(np.unique(runs)) / len(runs)
    return share


def _measures(words: Words) -> np.ndarray:
    """A row of the labellers' measures for each text."""
    sums = {name: np.diff(np.r_[0, np.cumsum(mask[words.data])][words.offsets]) for name, mask in _IS.items()}
    n_words = np.maximum(1, np.diff(words.first))
    letters = np.maximum(1, sums["letter"])
    return np.stack([sums["symbol"] / n_words, sums["upper"] / letters, sums["bar"] / n_words, sums["exclamation"] / n_words,
                     _repeated(words), n_words / np.maximum(1, sums["stop"]), sums["digit"] / (letters + sums["digit"])], axis=1)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vote pattern of each text: a letter a labeller, g for good, j for junk, - for none."""
    good, junk = np.array(list(LABELLERS.values())).T
    for batch in batches:
        patterns = []
        for words in split_words(batch.column("text")):
            measures = _measures(words)
            votes = np.where(measures >= junk, "j", np.where(measures <= good, "g", "-"))
            patterns += [("".join(v) if n else "j" * len(good)) for v, n in zip(votes, np.diff(words.first), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(patterns, pa.string())], names=["key", "votes"])


def _features(words: Words) -> np.ndarray:
    """Hashed shape trigrams of each text by frequency, and a step for its repeated runs."""
    shape = _SHAPE[words.data].astype(np.int64)
    rows = np.repeat(np.arange(len(words)), np.diff(words.offsets))
    code = _TRIGRAM_BUCKET[(shape[:-2] * 128 + shape[1:-1]) * 128 + shape[2:]] if len(shape) > 2 else np.zeros(0, np.int64)
    whole = rows[2:] == rows[:-2] if len(shape) > 2 else np.zeros(0, bool)
    counts = np.bincount((rows[2:] * FEATURES + code)[whole], minlength=len(words) * FEATURES).reshape(len(words), FEATURES).astype(np.float32)
    counts = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    step = np.minimum(REPEAT_STEPS - 1, (_repeated(words) * REPEAT_STEPS).astype(int))
    counts[np.arange(len(words)), FEATURES - REPEAT_STEPS + step] = 1
    return counts


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [f.tobytes() for words in split_words(batch.column("text")) for f in _features(words)]
        yield pa.RecordBatch.from_arrays([batch.column("votes"), pa.array(features, pa.binary())], names=["votes", "features"])


def label_model(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a text of each vote pattern is good, by expectation-maximisation.

    Junk comes in kinds, and most labellers know only one, so there is a class
    of good texts and one for the junk that each labeller begins with. The model
    learns how often every labeller calls junk in each class. For good texts
    that rate is held to ``FALSE_ALARMS``, or a kind of junk that only one
    labeller knows would pass for good. Abstaining says nothing.
    """
    votes = np.array([list(p) for p in patterns])
    junk, good = (votes == "j").astype(float), (votes == "g").astype(float)
    counts = np.array(list(patterns.values()), dtype=np.float64)
    share = np.c_[np.where(junk.any(axis=1), 0.05, 0.95), junk + 0.01]
    most = np.array([FALSE_ALARMS] + [0.99] * junk.shape[1])[:, None]
    for _ in range(rounds):
        share = share / share.sum(axis=1, keepdims=True)
        weight = (share * counts[:, None]).T
        rate = np.clip((weight @ junk + 0.01) / (weight @ (junk + good) + 1), 1e-4, most)
        score = np.log((weight.sum(axis=1) + 0.1) / counts.sum()) + junk @ np.log(rate).T + good @ np.log(1 - rate).T
        share = np.exp(score - score.max(axis=1, keepdims=True))
    return dict(zip(patterns, (share[:, 0] / share.sum(axis=1)).tolist(), strict=True))


def train_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic scorer, the last one its offset, with both classes weighing the same."""
    x = np.c_[features, np.ones(len(features), dtype=np.float32)]
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    w, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        step = x.T @ (weight * (1 / (1 + np.exp(-x @ w)) - good)) + 1e-4 * w
        speed = 0.9 * speed - 2.0 * step
        w = w + speed
    return w


def score_quality(docs: DataFrame) -> DataFrame:
    """Add quality, the probability that a text is good, and good (at least ``GOOD_FROM``) to every row of ``docs``.

    ``docs`` needs doc_id and text; other columns are passed on, those named
    like an added one replaced. The labellers' accuracies are estimated from all
    rows, the scorer from the ``TRAINING_ROWS`` rows of least hashed doc_id. A
    null text or one without words is junk: its quality is 0.
    """
    docs = docs.drop("quality", "good")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    votes = written(texts.mapInArrow(_votes, "key long, votes string"), "quality")
    patterns = {r.votes: r["count"] for r in votes.groupBy("votes").count().orderBy("votes").collect()}
    if not patterns:
        return docs.withColumn("quality", F.lit(0.0)).withColumn("good", F.lit(False))
    posterior = label_model(patterns)
    chosen = votes.select("key", "votes").distinct().orderBy("key").limit(TRAINING_ROWS)
    sample = texts.join(F.broadcast(chosen), "key").dropDuplicates(["key"]).mapInArrow(_feature_rows, "votes string, features binary")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((f, v) for b in batches for v, f in zip(b.column("votes").to_pylist(), b.column("features").to_pylist(), strict=True))
        features = np.frombuffer(b"".join(f for f, _ in rows), dtype=np.float32).reshape(len(rows), FEATURES)
        weights = train_scorer(features, np.array([posterior[v] for _, v in rows]))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], names=["weights"])

    # The sample is bounded, so one task trains on it and the driver gets the weights alone.
    weights = np.frombuffer(sample.repartition(1).mapInArrow(train, "weights binary").first().weights)
    names = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = [np.where(np.diff(words.first) > 0, 1 / (1 + np.exp(-(_features(words) @ weights[:-1] + weights[-1]))), 0.0)
                       for words in split_words(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(np.concatenate(quality) if quality else [], pa.float64())], names=[*names, "quality"])

    schema = docs.withColumn("quality", F.lit(0.0)).schema
    return docs.mapInArrow(scored, schema).withColumn("good", F.col("quality") >= GOOD_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents`` and whether it is good enough to train on."""
    return score_quality(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
