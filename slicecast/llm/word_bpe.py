"""Encode and decode texts with a word-level BPE tokenizer.

Each word is merged with a segment tree over the ranks of its adjacent pairs:
the root holds the leftmost pair of lowest rank, and a merge updates at most
three leaves, so a word of n symbols takes O(n log n) steps. Workers remember
the words they have merged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecast.llm.tables import read
from slicecast.llm.tokens import WordCache, special_splitter, tokenizer_file

_NO_PAIR = 1 << 62
_CONTROL = re.compile("[\x1c-\x1f]")  # white space to str.split, but not to the tokenizer


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply the lowest-ranked merge, the leftmost first, until no adjacent pair has one.

    ``merges`` gives the rank and the new symbol of each pair.
    """
    n = len(symbols)
    symbols, after, before = symbols[:], list(range(1, n + 1)), list(range(-1, n - 1))
    size = 1 << max(0, (n - 1).bit_length())

    def leaf(i: int) -> int:
        """Rank and place in one number, so that the least is the leftmost of lowest rank."""
        found = merges.get((symbols[i], symbols[after[i]])) if after[i] < n else None
        return _NO_PAIR if found is None else found[0] * size + i

    tree = [_NO_PAIR] * (2 * size)
    tree[size:size + n] = map(leaf, range(n))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, value: int) -> None:
        node = size + i
        tree[node] = value
        while node > 1:
            least = min(tree[node], tree[node ^ 1])
            node >>= 1
            if tree[node] == least:
                break
            tree[node] = least

    while tree[1] != _NO_PAIR:
        i = tree[1] % size
        gone = after[i]
        symbols[i] = merges[symbols[i], symbols[gone]][1]
        symbols[gone] = -1
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        put(gone, _NO_PAIR)
        put(i, leaf(i))
        if before[i] >= 0:
            put(before[i], leaf(before[i]))
    return [s for s in symbols if s >= 0]


class WordCodec:
    """Ids (little-endian unsigned 32-bit integers) of texts, and the text that ids stand for."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.normalise = Tokenizer.from_file(path).normalizer.normalize_str
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inner = [vocab[c] for c in byte_letters()]
        self.last = [vocab[c + end] for c in byte_letters()]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in (vocab | self.specials).items()}
        self.cut = special_splitter(self.specials)
        self.pieces = WordCache(self._merged)
        self.words = WordCache(lambda w: b"".join(map(self.pieces.__getitem__, self.split(w))))

    def _merged(self, piece: str) -> bytes:
        data = piece.encode()
        return np.array(merge_word([*(self.inner[b] for b in data[:-1]), self.last[data[-1]]], self.merges), dtype="<u4").tobytes()

    def _ordinary(self, text: str) -> bytes:
        plain = text.isascii() and not _CONTROL.search(text)
        words = text.lower().split() if plain else filter(None, self.normalise(text).split(" "))
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.specials):
            return b"".join(self._ordinary(part) if i is None else np.uint32(i).tobytes() for part, i in self.cut(text))
        return self._ordinary(text)

    def decode(self, ids: bytes) -> str:
        """The tokens joined by one space, special ones included; this tokenizer keeps no white space."""
        return " ".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache
def _codec(path: str) -> WordCodec:
    """One codec a worker, so that its caches outlive a task."""
    return WordCodec(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Ids of every text of ``docs`` (doc_id, text) and the text decoded from them.

    Returns doc_id, n_tokens, ids and decoded. Special tokens standing in a text
    are encoded as such. A null text counts as empty. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [codec.encode(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([codec.decode(x) for x in ids], pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every row of ``documents`` after encoding and after decoding, to compare tokenizer builds."""
    coded = encode_and_decode(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
