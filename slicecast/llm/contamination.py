"""Find passages of test items in documents, by Wu-Manber search for many strings at once.

Every run of ``WINDOW`` words of an item is a string to look for. The search
looks at the last few bytes of the next place where one could end. A table says
how far the nearest string with these bytes lies, so most of a text is skipped.
Only bytes that do end the beginning of a string lead to a bucket of candidates,
which are then compared in full.

Test items are dealt into shards of bounded size. Each shard's tables are built
in the tasks, and all documents are streamed through them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.llm.tables import read, written

WINDOW = 10
BLOCK = 8  # bytes by which to tell how far to move on
SEGMENT_WORDS = 1000
SHARD_BYTES = 1 << 20

# Letters and digits stay, A-Z as a-z; other ASCII characters part words.
_FOLD = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def spaced(words: list[bytes]) -> bytes:
    """Words with a space on either side, so that a string found in another begins and ends with a word."""
    return b" " + b" ".join(words) + b" "


class WindowSearch:
    """Searches a text for every window of a shard of test items."""

    def __init__(self, segments: list[tuple[str, list[bytes]]], window: int = WINDOW) -> None:
        self.items: dict[bytes, set[str]] = {}
        for item, words in segments:
            for i in range(max(1, len(words) - window + 1)):
                self.items.setdefault(spaced(words[i:i + window]), set()).add(item)
        # Strings of a few short words would keep the others from moving on far, so they are searched for apart.
        bands: dict[int, list[bytes]] = {}
        for string in self.items:
            bands.setdefault(min(len(string).bit_length(), 6), []).append(string)
        self.bands = [self._tables(strings) for strings in bands.values()]

    @staticmethod
    def _tables(strings: list[bytes]) -> tuple[int, int, dict[bytes, int], dict[bytes, set[int]]]:
        """How far to move on at each block of bytes, and the lengths of the strings whose beginning ends with it."""
        least = min(map(len, strings))
        width = min(BLOCK, least)
        shift: dict[bytes, int] = {}
        bucket: dict[bytes, set[int]] = {}
        for string in strings:
            for end in range(width, least + 1):
                block = string[end - width:end]
                shift[block] = min(least - end, shift.get(block, least))
            bucket.setdefault(string[least - width:least], set()).add(len(string))
        return least, width, shift, bucket

    def find(self, text: bytes) -> Iterator[tuple[int, int, set[str]]]:
        """Number of the first word and of words of each occurrence, with the items that hold it."""
        for least, width, shift, bucket in self.bands:
            end, far, counted, words = least, least - width + 1, 0, 0
            while end <= len(text):
                block = text[end - width:end]
                move = shift.get(block, far)
                if not move:
                    start = end - least
                    for length in bucket[block]:
                        string = text[start:start + length]
                        if len(string) == length and (items := self.items.get(string)):
                            words += text.count(b" ", counted, start)
                            counted = start
                            yield words, string.count(b" ") - 1, items
                end += move or 1


def _segments(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Items in parts of bounded length that overlap so far that no window is lost."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text"), strict=True):
                words = folded_words(text.as_py())
                last = max(1, len(words) - window + 1)
                parts = [b" ".join(words[i:min(i + SEGMENT_WORDS, last) + window - 1]) for i in range(0, last, SEGMENT_WORDS)] if words else []
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(parts), pa.string()), pa.array(parts, pa.binary())], names=["item", "words"])
    return run


def _matches(segments: list[tuple[str, bytes]], window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = WindowSearch([(item, words.split()) for item, words in segments], window)
        for batch in batches:
            counts, hits, items = [], [], []
            for text in batch.column("text"):
                words = folded_words(text.as_py())
                hit, found = set(), set()
                for first, n, own in search.find(spaced(words)):
                    hit.update(range(first, first + n))
                    found |= own
                counts.append(len(words))
                hits.append(sorted(hit))
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                                              pa.array(items, pa.list_(pa.string()))], names=["doc_id", "digest", "n_words", "hit_words", "items"])
    return run


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Where every row of ``docs`` (doc_id, text) repeats a passage of ``items`` (item_id, text).

    Returns a row per input row: doc_id, n_words, hit_words (numbers, from 0, of
    the words inside a passage of ``window`` words that an item holds too) and
    items (the ids of these items as sorted strings). An item of fewer words is
    one passage; one without words, text or id is none. Words are runs of
    letters and digits; only A-Z are compared without regard to case. A null
    text has no words. Items that share an id count as one. Other columns are
    ignored.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    parts = written(items.select(F.col("item_id").cast("string").alias("item"), "text").where("item is not null")
                    .mapInArrow(_segments(window), "item string, words binary"), "contamination")
    shards = max(1, -(-(parts.agg(F.sum(F.length("words") + F.length("item"))).first()[0] or 0) // shard_bytes))
    shard = F.pmod(F.xxhash64("item", "words"), F.lit(shards))
    texts = docs.select("doc_id", "text", (F.sha2("text", 256) if shards > 1 else F.lit("")).alias("digest"))
    schema = f"doc_id {doc_type}, digest string, n_words long, hit_words array<int>, items array<string>"
    found = [texts.mapInArrow(_matches([tuple(r) for r in parts.where(shard == k).collect()], window), schema) for k in range(shards)]
    if shards == 1:
        return found[0].drop("digest")
    # Rows of the same id and text have the same hits, so they are joined up as one and then repeated.
    rows = reduce(DataFrame.union, found).groupBy("doc_id", "digest", "n_words").agg(
        (F.count("*") / shards).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "n_words", "hit_words", "items")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each row of ``documents`` repeat test items of ``benchmark``, and a digest of these items."""
    found = find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
