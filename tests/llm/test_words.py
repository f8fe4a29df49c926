"""Vectorised word hashes against splitting each text on its own."""

import numpy as np
import pyarrow as pa

from slicecast.llm import words

TEXTS = ["the cat", None, "", "  ", "the", "cat the", "a\tb\nc\x0bd\x0ce\rf", "é é x", "the\x00 cat", "THE Cat", "w " * 200_000, "end"]


def hashed(texts, **kw):
    return [w.of(i) for w in words.split_words(pa.array(texts, pa.string()), **kw) for i in range(len(w))]


def test_equal_words_have_equal_hashes():
    got = hashed(TEXTS)
    names = {}
    for text, own in zip(TEXTS, got, strict=True):
        split = (text or "").encode().split()
        assert len(own) == len(split)
        for word, h in zip(split, own.tolist(), strict=True):
            assert names.setdefault(word, h) == h
    assert len(set(names.values())) == len(names)


def doubled(letters, times):
    """Two words of two letters each that fool any polynomial hash modulo a power of two."""
    a, b = letters
    for _ in range(times):
        a, b = a + b, b + a
    return a, b


def test_patterned_words_and_runs_differ():
    for times in range(1, 14):
        a, b = doubled("ab", times)
        assert hashed([a])[0] != hashed([b])[0]
        one, other = hashed([" ".join(a), " ".join(b)])
        assert words.run_hashes(one, len(a)) != words.run_hashes(other, len(b))
    assert len(np.unique(np.concatenate(hashed([c * n for c in "ab" for n in range(1, 3000)])))) == 2 * 2999


def test_slices_and_case():
    column = pa.array(TEXTS, pa.string())[9:]
    assert (next(words.split_words(column, fold_case=True)).of(0) == hashed(["the cat"])[0]).all()


def test_run_hashes_depend_on_order_and_content_only():
    a, b = hashed(["x a b c", "a b c a b c d"])
    assert words.run_hashes(a, 3)[1] == words.run_hashes(b, 3)[0] == words.run_hashes(b, 3)[3]
    assert len(np.unique(words.run_hashes(b, 3))) == 4
    assert len(words.shingle_set(b, 5)) == 3 and len(words.shingle_set(a[:2], 5)) == 1 and not len(words.shingle_set(a[:0], 5))
