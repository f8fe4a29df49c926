"""Word-by-word encoding and counting against the tokenizer libraries."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slicecast.llm import tokens
from slicecast.llm.token_counts import PieceCounter, count_tokens
from slicecast.llm.word_bpe import WordCodec, encode_and_decode, merge_word

PARTS = ["the", "The", " ", "  ", "\n", "\t", "é", "é", "12", "3", "'s", "'LL", "!!", "ß", "漢字", "<|endoftext|>", "<|startoftext|>", "<s>", "</s>",
         "▁", "\x00", "\xa0", "\x85", "\x1c", "👍🏽", "ΑΣ", "İ", "ing", "a" * 30, "　", "ﬁ"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    return [None, "", " ", "  ", " a", "a ", "x" * 3000, "!" * 3000] + ["".join(r.choices(PARTS, k=r.randrange(30))) for _ in range(3000)]


def test_word_bpe(texts):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    codec, library = WordCodec(path), Tokenizer.from_file(path)
    for text in texts:
        ids = codec.encode(text or "")
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, repr(text)
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_merges_take_the_leftmost_of_lowest_rank():
    r = random.Random(2)
    for _ in range(500):
        merges = {(r.randrange(6), r.randrange(6)): (rank, r.randrange(6)) for rank in range(12)}
        word = [r.randrange(6) for _ in range(r.randrange(1, 20))]
        want = word[:]
        while found := [(merges[p][0], i) for i, p in enumerate(zip(want, want[1:])) if p in merges]:
            i = min(found)[1]
            want[i:i + 2] = [merges[want[i], want[i + 1]][1]]
        assert merge_word(word, merges) == want


def test_token_counts(texts):
    path = tokens.tokenizer_file("piece_bpe_32k.model")
    counter, library = PieceCounter(path, {"the": 1}), SentencePieceProcessor(model_file=path)
    for text in texts:
        assert counter.count(text) == len(library.encode(text or "")), repr(text)


def test_tables(spark, texts):
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts[:300])], "doc_id long, text string, n_tokens string")
    path = tokens.tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r[1:] for r in count_tokens(docs, path, 20).collect()}
    assert got == {i or None: (len((t or "").encode()), n := len(library.encode(t or "")), n > 20) for i, t in enumerate(texts[:300])}
    assert count_tokens(docs.limit(0), path).collect() == []
    coded = encode_and_decode(docs, tokens.tokenizer_file("word_bpe_49k.json"))
    assert coded.count() == 300 and all(len(r.ids) == 4 * r.n_tokens for r in coded.collect())


def test_cache_is_bounded():
    made = []
    cache = tokens.WordCache(lambda w: made.append(w) or len(w), size=3)
    assert [cache[w] for w in ["a", "bb", "a", "ccc", "dddd", "a", "ee"]] == [1, 2, 1, 3, 4, 1, 2]
    assert len(cache) + len(cache.older) <= 6 and made.count("a") == 1
