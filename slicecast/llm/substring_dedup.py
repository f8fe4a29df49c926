"""Remove passages that already stand in an earlier document.

A passage is repeated when ``WINDOW`` consecutive words also stand, in that
order, in a document with a smaller doc_id.

1. Every window names one of its short phrases, the one of least hash, so equal
   windows name equal phrases. Few phrases are named, and counting them shows
   which recur in other documents.
2. The recurring phrases of each shard of documents are compiled to an
   Aho-Corasick automaton over words, and the shard's documents are streamed
   through it. A window stays a candidate only where its phrase was located.
3. The candidates are grouped by content. Those that also begin in a smaller
   doc_id are confirmed, and the words that they cover are removed.

Cost follows the repeated text: most windows of most documents end at step 2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicecast.llm.tables import read, written
from slicecast.llm.words import run_hashes, split_words

WINDOW = 50
PHRASE = 8

_FAR = np.uint64(2**64 - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:len(values) - (width - have)], values[width - have:])


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of equal width as a binary column."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _named_phrases(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for words in split_words(batch.column("text")):
                phrases, owners = [], []
                for i in range(len(words)):
                    own = words.of(i)
                    if len(own) < window:
                        continue
                    distinct, at = np.unique(hashes := run_hashes(own, PHRASE), return_index=True)
                    named = at[np.searchsorted(distinct, np.unique(_least(hashes, window - PHRASE + 1)))]
                    phrases.append(np.lib.stride_tricks.sliding_window_view(own.astype(np.uint32), PHRASE)[named])
                    owners.append(np.full(len(named), ids[words.row + i]))
                if phrases:
                    yield pa.RecordBatch.from_arrays([_binary(np.concatenate(phrases)), pa.array(np.concatenate(owners))], names=["phrase", "doc_id"])
    return run


def _candidates(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows whose named phrase the shard's automaton locates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for words in split_words(batch.column("text")):
                automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
                shard = batch.column("phrases")[words.row:words.row + len(words)].flatten()
                for phrase in shard.unique().to_pylist():
                    automaton.add_word(tuple(np.frombuffer(phrase, dtype=np.uint32).tolist()))
                automaton.make_automaton()
                found, owners, starts = [], [], []
                for i in range(len(words)):
                    own = words.of(i)
                    letters = tuple(own.astype(np.uint32).tolist())
                    ends = np.fromiter((end for end, _ in automaton.iter(letters)), dtype=np.int64)
                    if len(own) < window or not len(ends):
                        continue
                    hashes = run_hashes(own, PHRASE)
                    located = np.full(len(hashes), _FAR)
                    located[ends - PHRASE + 1] = hashes[ends - PHRASE + 1]
                    width = window - PHRASE + 1
                    start = np.flatnonzero(_least(located, width) == _least(hashes, width))
                    found.append(run_hashes(own, window)[start].view(np.int64))
                    owners.append(np.full(len(start), ids[words.row + i]))
                    starts.append(start.astype(np.int32))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (found, owners, starts)], names=["passage", "doc_id", "start"])
    return run


def _without(window: int, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the words that the windows beginning at ``starts`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                words = (text.as_py() or "").encode().split()
                gone = 0
                counts.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int32)
                    at = starts.values.to_numpy()
                    np.add.at(change, np.minimum(at, len(words)), 1)
                    np.add.at(change, np.minimum(at + window, len(words)), -1)
                    stays = np.cumsum(change[:-1]) == 0
                    gone = len(words) - int(stays.sum())
                    words = list(compress(words, stays))
                removed.append(gone)
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=[*names, "n_words", "n_removed", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add n_words, n_removed and kept_text to every row of ``docs`` (doc_id, text, ...).

    Words are separated by ASCII white space and compared as they are. kept_text
    joins the words that stay by one space. Which passages repeat is judged on
    the texts as given, not on what other removals leave. A null text has no
    words. A row without doc_id stays whole and makes no other row lose words.
    Rows that share an id lose what any of them would lose. Columns of the added
    names are replaced; all others are passed on.
    """
    if window < PHRASE:
        raise ValueError(f"a window holds at least {PHRASE} words")
    docs = docs.drop("n_words", "n_removed", "kept_text", "starts")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.mapInArrow(_named_phrases(window), "phrase binary, doc_id long")
    recurring = named.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high")
    phrases = named.join(recurring.select("phrase"), "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    found = written(texts.join(phrases, "doc_id").mapInArrow(_candidates(window), "passage long, doc_id long, start int"), "substring_dedup")
    first = found.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id <> last_id")
    repeats = (found.join(first, "passage").where("doc_id > first_id")
               .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return docs.join(repeats, "doc_id", "left").mapInArrow(_without(window, docs.columns), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each row of ``documents`` repeats earlier documents, and a digest of the rest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
