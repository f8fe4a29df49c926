"""Pack documents into training sequences of a fixed number of tokens.

The plan is made on counts of lengths only, so its size does not depend on the
number of documents; Spark then deals the documents out to the planned places.

1. Large lengths are rounded up within groups of about equal cardinality.
2. Configurations of group sizes, each size as often as it fits, fill sequences
   until no size left fits the room. Each configuration is used as often as the
   groups' counts allow, starting from the largest size left.
3. Actual documents take the places of the rounded ones.
4. The small documents go by best fit, longest first, into the room that the
   actual lengths leave, and into new sequences after that.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicecast.llm.tables import read, written
from slicecast.llm.tokens import special_splitter, tokenizer_file
from slicecast.llm.word_bpe import byte_letters

CAPACITY = 2048
SEPARATOR = 0
SMALL_SHARE = 8  # lengths up to 1/8 of a sequence count as small
GROUPS = 128
RANKED_ROWS = 1_000_000

# The pre-tokenizer's split pattern.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers, by the vocabulary of a byte-level BPE file.

    The file's ids are in order of its merges, so tiktoken can use them as ranks.
    Its split pattern fails on very long runs of white space, so the tokenizers
    library, which reads the same file, encodes texts that hold one.
    """

    LONG_RUN = 100_000

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = special_splitter(self.specials)
        self.long_run = re.compile(rf"\s{{{self.LONG_RUN}}}").search
        self.path, self.library = path, None
        self.ids = Encoding("byte_bpe", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        if len(text) >= self.LONG_RUN and self.long_run(text):
            if self.library is None:
                from tokenizers import Tokenizer
                self.library = Tokenizer.from_file(self.path)
                self.library.no_truncation()
                self.library.no_padding()
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        parts = self.cut(text) if any(s in text for s in self.specials) else [(text, None)]
        return b"".join(np.array(self.ids(part) if i is None else [i], dtype="<u4").tobytes() for part, i in parts)


@lru_cache
def _encoder(path: str) -> ByteEncoder:
    """One encoder a worker, so that its tables are loaded once."""
    return ByteEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of ``docs`` (doc_id, text), each text closed by a separator and cut to ``capacity``.

    Returns doc_id, piece, start, length and ids (unsigned 32-bit integers). Only
    texts longer than a sequence are cut; their first piece takes the rest that
    whole sequences leave. A null text is empty and so one separator long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    own = encode(text or "") + np.uint32(SEPARATOR).tobytes()
                    cuts = [0, *range(len(own) // 4 % capacity or capacity, len(own) // 4 + 1, capacity)] if len(own) // 4 > capacity else [0, len(own) // 4]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        ids.append(own[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def plan_large(counts: dict[int, int], capacity: int) -> tuple[dict[int, int], list[tuple[int, int, int, int]]]:
    """Group large lengths and lay configurations of their sizes out over numbered sequences.

    Returns the group of each length and runs (group, first rank, end rank,
    first sequence): documents of a group take its ranks in any order.
    """
    group_of, sizes, left = {}, [], []
    share = max(1.0, sum(counts.values()) / GROUPS)
    for length in sorted(counts, reverse=True):
        if not left or left[-1] >= share:
            sizes.append(length)
            left.append(0)
        group_of[length] = len(sizes) - 1
        left[-1] += counts[length]
    left = np.array(left, dtype=np.int64)
    used, runs, sequence = np.zeros(len(sizes), dtype=np.int64), [], 0
    while left.any():
        head = int(np.flatnonzero(left)[0])
        have = left.copy()
        have[head] -= 1
        config = [head, *_best_fill(sizes, have.tolist(), capacity - sizes[head])]
        groups, times = np.unique(config, return_counts=True)
        repeats = int((left[groups] // times).min())
        for g in config:
            runs.append((g, int(used[g]), int(used[g]) + repeats, sequence))
            used[g] += repeats
            left[g] -= repeats
        sequence += repeats
    return group_of, runs


def _best_fill(size: list[int], have: list[int], room: int) -> list[int]:
    """Groups, each at most as often as ``have`` says, whose sizes fill ``room`` best.

    Of equal fills the one that uses the larger sizes more often is taken.
    """
    made = [1]  # bit n: the groups so far, from the smallest size up, can make a sum of n
    for length, n in zip(reversed(size), reversed(have), strict=True):
        sums = made[-1]
        for _ in range(min(n, room // length)):
            sums |= (sums << length) & ((2 << room) - 1)
        made.append(sums)
    total, chosen = made.pop().bit_length() - 1, []
    for group, (length, n) in enumerate(zip(size, have, strict=True)):
        smaller = made.pop()
        times = next(k for k in range(min(n, total // length), -1, -1) if smaller >> (total - k * length) & 1)
        chosen += [group] * times
        total -= times * length
    return chosen


def plan_small(counts: dict[int, int], rooms: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """Best fit of small lengths into sequences known by their room and rank.

    Returns runs (length, first rank, end rank, room, first sequence rank,
    documents a sequence) and the number of new sequences, whose room is ``capacity``.
    """
    heap = [(room, room, 0, n) for room, n in rooms.items()]  # room now, room at first, ranks from, to
    heapq.heapify(heap)
    runs, new = [], rooms.get(capacity, 0)
    opened = new
    for length in sorted(counts, reverse=True):
        rank, end, tight = 0, counts[length], []
        while rank < end:
            while heap and heap[0][0] < length:
                tight.append(heapq.heappop(heap))
            if not heap:
                more = -(-(end - rank) // (capacity // length))
                heap.append((capacity, capacity, new, new + more))
                new += more
            room, first, low, high = heapq.heappop(heap)
            each = min(room // length, end - rank)
            took = min(high - low, (end - rank) // each)
            runs.append((length, rank, rank + took * each, first, low, each))
            rank += took * each
            heapq.heappush(heap, (room - length * each, first, low, low + took))
            if low + took < high:
                heapq.heappush(heap, (room, first, low + took, high))
        for run in tight:
            heapq.heappush(heap, run)
    return runs, new - opened


def _ranked(rows: DataFrame, key: str, counts: dict[int, int]) -> DataFrame:
    """Number the rows of each key from 0 as ``rank``, in parts of bounded size."""
    spark = rows.sparkSession
    parts = spark.createDataFrame([(k, -(-n // RANKED_ROWS)) for k, n in counts.items()], f"{key} long, parts long")
    dealt = written(rows.join(F.broadcast(parts), key).withColumn("part", F.floor(F.rand(7) * F.col("parts"))).drop("parts"), "packing")
    before = (dealt.groupBy(key, "part").count()
              .select(key, "part", (F.sum("count").over(Window.partitionBy(key).orderBy("part")) - F.col("count")).alias("before")))
    number = F.row_number().over(Window.partitionBy(key, "part").orderBy(F.lit(0))) - 1
    return dealt.withColumn("rank", number).join(F.broadcast(before), [key, "part"]).withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")


def _counts(rows: DataFrame, key: str) -> dict[int, int]:
    """Rows by a key that has at most as many values as a sequence has tokens."""
    return {r[0]: r[1] for r in rows.groupBy(key).count().collect()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``, which has a length of 1 to ``capacity``.

    Places in a sequence follow each other without gaps from 0. Other columns
    are passed on; those named like an added one are replaced.
    """
    spark = pieces.sparkSession
    pieces = written(pieces.drop("sequence_id", "offset"), "packing")
    counts = _counts(pieces, "length")
    small = capacity // SMALL_SHARE
    group_of, runs = plan_large({k: n for k, n in counts.items() if k > small}, capacity)
    groups = spark.createDataFrame(list(group_of.items()), "length long, group long")
    by_group: dict[int, int] = {}
    for length, group in group_of.items():
        by_group[group] = by_group.get(group, 0) + counts[length]
    places = spark.createDataFrame([(*r, i) for i, r in enumerate(runs)], "group long, low long, high long, base long, slot long")
    large = _ranked(pieces.join(F.broadcast(groups), "length"), "group", by_group)
    inside = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    large = written(large.join(F.broadcast(places), "group").where(inside)
                    .select(*pieces.columns, (F.col("base") + F.col("rank") - F.col("low")).alias("sequence_id"), "slot"), "packing")

    filled = large.groupBy("sequence_id").agg((capacity - F.sum("length")).alias("room"))
    rooms = _counts(filled, "room")
    small_counts = {k: n for k, n in counts.items() if k <= small}
    runs, new = plan_small(small_counts, {r: n for r, n in rooms.items() if r}, capacity)
    n_large = sum(rooms.values())
    bins = _ranked(filled.where("room > 0"), "room", {r: n for r, n in rooms.items() if r}).select("room", F.col("rank").alias("bin"), "sequence_id")
    bins = bins.union(spark.range(new).select(F.lit(capacity).cast("long"), "id", F.col("id") + n_large))
    places = spark.createDataFrame(runs, "length long, low long, high long, room long, base long, each long")
    tail = (_ranked(pieces.where(F.col("length") <= small), "length", small_counts).join(F.broadcast(places), "length").where(inside)
            .withColumn("bin", F.col("base") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
            .join(bins, ["room", "bin"]).select(*pieces.columns, "sequence_id", (F.lit(1 << 40) + F.col("rank")).alias("slot")))
    so_far = Window.partitionBy("sequence_id").orderBy("slot", F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return large.union(tail).withColumn("offset", F.coalesce(F.sum("length").over(so_far), F.lit(0))).drop("slot")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every row of ``documents`` in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
