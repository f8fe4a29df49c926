"""Token counts of whole texts by a lookup of word lengths on the map side.

Pieces of the tokenizer never hold a space after another character, so a text's
count is the sum over its words, each with the spaces before it. Lengths of the
words that are frequent in the corpus come from one broadcast table of bounded
size; each worker encodes the others once and keeps them in a bounded cache. No
words are shuffled but every task's most frequent ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.llm.tables import read
from slicecast.llm.tokens import WordCache, tokenizer_file

FREQUENT_WORDS = 20_000
TASK_WORDS = 2_000
COUNTED_WORDS = 200_000
TOKEN_LIMIT = 4096

_SPACED_WORDS = re.compile(" *[^ ]+| +$")


def _words(text: str) -> list[str]:
    """Words of a text with the spaces before each, but for the one space that every word has."""
    text = text.replace("▁", " ")  # the tokenizer writes a space so
    words = text.split(" ")
    return [w[1:] for w in _SPACED_WORDS.findall(" " + text)] if "" in words else words


class PieceCounter:
    """Number of tokens of whole texts; ``frequent`` gives lengths of words known beforehand."""

    def __init__(self, path: str, frequent: dict[str, int] | None = None) -> None:
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("words of this tokenizer can't be counted one by one")
        self.rare = WordCache(lambda w: len(self.model.encode(w)) if w else 1)
        self.frequent = frequent or {}

    def count(self, text: str) -> int:
        if not text:
            return 0
        known, rare = self.frequent.get, self.rare
        return sum([known(w) or rare[w] for w in _words(text)])


@lru_cache
def _counter(path: str) -> PieceCounter:
    """One counter a worker, so that its cache outlives a task."""
    return PieceCounter(path)


def _task_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of one task; rare ones are forgotten when too many are counted at a time."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(_words(text.as_py() or ""))
            if len(counts) > COUNTED_WORDS:
                counts = Counter(dict(counts.most_common(COUNTED_WORDS // 2)))
    top = counts.most_common(TASK_WORDS)
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["word", "n"])


def frequent_lengths(docs: DataFrame, tokenizer: str) -> dict[str, int]:
    """Token counts of at most ``FREQUENT_WORDS`` words that are frequent in all of ``docs``."""
    top = (docs.select("text").mapInArrow(_task_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect())
    counter = PieceCounter(tokenizer)
    return {r.word: counter.rare[r.word] for r in top if len(r.word) < 100}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every row of ``docs`` (doc_id, text): n_bytes in UTF-8, n_tokens, and whether those exceed ``limit``.

    A null text counts as empty, which has no tokens. Other columns are ignored.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        counter.frequent = frequent.value
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, to plan budgets and find texts that are too long."""
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
