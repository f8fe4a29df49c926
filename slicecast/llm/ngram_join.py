"""Near-duplicate texts by Jaccard similarity of their word shingles.

Every pair of texts with a similarity of at least ``MIN_SHARED`` percent is
connected, without ever listing the pairs inside a group of copies:

1. Texts with equal shingle sets become one set.
2. Of each set, the 64 smallest hashes are a uniform sample. Two similar sets
   share at least ``SKETCH_OVERLAP`` of them but for a chance below 1e-12 a pair,
   so a set with fewer hashes that occur elsewhere is alone and is done.
3. Each hash points the sets that hold it to the smallest one. Sets that share
   enough hashes with such a leader are compared with it in full, which ties up
   large groups of copies with one comparison a member.
4. Sets that may still be similar to one of another group are searched for by
   T-occurrence over inverted lists of their whole shingle sets (DivideSkip):
   the short lists are merged with a heap, the long ones only probed by binary
   search for what the merge brought up.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.llm.components import components
from slicecast.llm.tables import read, written
from slicecast.llm.words import shingle_set, split_words

SHINGLE_WORDS = 5
MIN_SHARED = 75
SKETCH = 64
SKETCH_OVERLAP = 20  # P(Binomial(64, 0.75) < 20) < 1e-12
BLOCK_SHINGLES = 250_000
PROBED_LISTS = 16  # long lists probed at a time; sets that can't reach the needed overlap any more are dropped in between


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, sketches = [], [], []
        for words in split_words(batch.column("text"), fold_case=True):
            for i in range(len(words)):
                shingles = shingle_set(words.of(i), SHINGLE_WORDS)
                sizes.append(len(shingles))
                ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                sketches.append(shingles[:SKETCH].view(np.int64))
        ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches) if sketches else [], pa.int64())),
        ], names=["doc_id", "n_shingles", "set_id", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column("text"), fold_case=True):
            sets = [np.sort(shingle_set(words.of(i), SHINGLE_WORDS).view(np.int64)) for i in range(len(words))]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[words.row:words.row + len(words)],
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets), pa.int64()))], names=["doc_id", "shingles"])


def _needed(n):
    """Sampled hashes that a set of ``n`` shingles must share with a similar one; small sets are sampled whole."""
    return F.when(n <= SKETCH * MIN_SHARED // 100, F.ceil(n * MIN_SHARED / 100)).otherwise(SKETCH_OVERLAP)


class _Lists:
    """Inverted lists of a block of shingle sets, each list in order of the sets' numbers."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        keys = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(keys, kind="stable")
        self.sets, self.owner = sets, owner[order]
        self.keys, start = np.unique(keys[order], return_index=True)
        self.start = np.r_[start, len(keys)]
        self.entries = np.repeat(np.arange(len(self.keys)), np.diff(self.start)) * len(sets) + self.owner  # list and set as one sorted number

    def search(self, query: np.ndarray, skip: np.ndarray) -> Iterator[tuple[int, int]]:
        """Numbers of the sets that share enough with ``query``, with the shingles shared; none that ``skip`` marks."""
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        at = at[self.keys[at] == query]
        need = math.ceil(len(query) * MIN_SHARED / 100)
        if len(at) < need:
            return
        at = at[np.argsort(self.start[at + 1] - self.start[at], kind="stable")]
        longest = int(self.start[at[-1] + 1] - self.start[at[-1]])
        n_long = min(need - 1, int(need / (0.01 * math.log2(longest + 1) + 1)))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        lists = (self.owner[self.start[i]:self.start[i + 1]] for i in short.tolist())
        merged = heapq.merge(*(own.tolist() for x in lists if len(own := x[~skip[x]])))
        found = [(number, count) for number, hits in groupby(merged) if (count := sum(1 for _ in hits)) >= need - n_long]
        numbers, counts = np.array(found, dtype=np.int64).reshape(-1, 2).T
        for done in range(0, n_long, PROBED_LISTS):
            if not len(numbers):
                return
            entries = long[done:done + PROBED_LISTS] * len(self.sets) + numbers[:, None]
            place = np.minimum(np.searchsorted(self.entries, entries), len(self.entries) - 1)
            counts = counts + (self.entries[place] == entries).sum(axis=1)
            hopeful = counts >= need - max(0, n_long - done - PROBED_LISTS)
            numbers, counts = numbers[hopeful], counts[hopeful]
        yield from zip(numbers.tolist(), counts.tolist(), strict=True)


def _search_blocks(key: tuple, table: pa.Table) -> pa.Table:
    """Links between groups that one pair of blocks shows; links that join what is joined already are left out."""
    left, right = (k.as_py() for k in key)
    sets = [np.asarray(s.values) for s in table.column("shingles").combine_chunks()] if len(table) else []
    groups, own = np.unique(table.column("group_id").to_numpy(), return_inverse=True)
    block = table.column("block").to_numpy()
    joined = np.arange(len(groups))  # the group that each one belongs to by now
    index, queries = np.flatnonzero(block == left), np.flatnonzero(block == right)
    links = []
    if len(index) and len(queries):
        lists = _Lists([sets[i] for i in index])
        for q in queries.tolist():
            for number, shared in lists.search(sets[q], joined[own[index]] == joined[own[q]]):
                i = int(index[number])
                a, b = joined[own[i]], joined[own[q]]
                if a != b and 100 * shared >= MIN_SHARED * (len(sets[i]) + len(sets[q]) - shared):
                    joined[joined == b] = a
                    links.append((groups[own[i]], groups[own[q]]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def similar_groups(docs: DataFrame) -> DataFrame:
    """Connect the rows of ``docs`` (doc_id, text) whose shingle sets are similar, directly or through others.

    Returns a row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id it is connected with. Words differ by case only outside
    A-Z. A text shorter than a shingle counts as one; a null or wordless text
    has no shingles and is connected with nothing. A row without doc_id gets no
    component and connects nothing. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_id binary, sketch array<long>"), "ngram_join")
    first = written(rows.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "ngram_join")
    sets = rows.join(first, (rows.set_id == first.set_id) & (rows.doc_id == first.first_id)).select("doc_id", "n_shingles", "sketch")

    hashes = sets.select("doc_id", "n_shingles", F.explode("sketch").alias("hash"))
    held = hashes.groupBy("hash").agg(F.count("*").alias("holders"), F.min("doc_id").alias("leader")).where("holders > 1")
    shared = written(hashes.join(held, "hash"), "ngram_join")
    hopeful = shared.groupBy("doc_id", "n_shingles").count().where(F.col("count") >= _needed(F.col("n_shingles"))).select("doc_id")
    whole = written(texts.join(hopeful.distinct(), "doc_id").mapInArrow(_whole_sets, "doc_id long, shingles array<long>"), "ngram_join")

    led = (shared.where("doc_id <> leader").groupBy("leader", "doc_id", "n_shingles").count()
           .where(F.col("count") >= _needed(F.col("n_shingles"))).select("leader", "doc_id"))
    both = led.join(whole, "doc_id").join(whole.toDF("leader", "leads"), "leader")
    common = F.size(F.array_intersect("shingles", "leads"))
    near = both.where(100 * common >= MIN_SHARED * (F.size("shingles") + F.size("leads") - common))
    grouped = components(near.select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))

    placed = shared.join(grouped.toDF("doc_id", "group_id"), "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
    mixed = placed.groupBy("hash").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low <> high").select("hash")
    open_hashes = placed.join(mixed, "hash")
    # Two similar sets share one of their rarest hashes: all but so many as they may share less than needed.
    by_rarity = Window.partitionBy("doc_id").orderBy("holders", "hash")
    rare = (open_hashes.withColumn("place", F.row_number().over(by_rarity))
            .withColumn("count", F.count("*").over(Window.partitionBy("doc_id")))
            .where(F.col("place") <= F.col("count") - _needed(F.col("n_shingles")) + 1)
            .withColumn("band", F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / MIN_SHARED)).cast("int")))
    rare = written(rare.select("hash", "doc_id", "group_id", "n_shingles", "band"), "ngram_join")
    links = components(_searched(rare, whole))

    ids = rows.select("doc_id", "n_shingles", "set_id").join(first, "set_id", "left")
    found = (ids.join(grouped.toDF("first_id", "group_id"), "first_id", "left").withColumn("group_id", F.coalesce("group_id", "first_id", "doc_id"))
             .join(links.toDF("group_id", "joined_id"), "group_id", "left"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("joined_id", "group_id")).alias("component_id"))


def _searched(rare: DataFrame, whole: DataFrame) -> DataFrame:
    """Links between groups from a search of every pair of blocks that share a rare hash.

    A block holds sets of about one size, and a bounded number of shingles.
    """
    bands = rare.select("doc_id", "n_shingles", "band").distinct().groupBy("band").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    block = (F.col("band") * F.lit(1 << 32) + F.pmod(F.xxhash64("doc_id"), F.col("parts"))).alias("block")
    rare = rare.join(F.broadcast(bands), "band").select("hash", "doc_id", "group_id", "band", block)  # a band for each power of 4/3
    near = rare.select("hash", F.col("block").alias("other"), F.col("band").alias("other_band")).distinct()
    sent = (rare.join(near, "hash").where(F.abs(F.col("band") - F.col("other_band")) <= 1)
            .select("doc_id", "group_id", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")).distinct())
    return sent.join(whole, "doc_id").groupBy("left", "right").applyInArrow(_search_blocks, "a long, b long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each row of ``documents`` belongs to."""
    return similar_groups(read(spark, data_dir, "documents"))
