"""Packed pieces rebuild every document's ids, and sequences are full but for little."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slicecast.llm.packing import ByteEncoder, pack, plan_small, token_pieces
from slicecast.llm.tokens import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


def test_ids_equal_the_library():
    r = random.Random(4)
    parts = ["the", "The", " ", "  ", "\n", "\t", "é", "12", "3", "'s", "'ll", "!!", "ß", "漢字", "<|endoftext|>", "<|", " ", "\x00", " ", "\x85", "\x1c", "👍🏽", "é"]
    texts = ["", " ", "a  ", "a  \nb"] + ["".join(r.choices(parts, k=r.randrange(30))) for _ in range(4000)]
    encoder, library = ByteEncoder(PATH), Tokenizer.from_file(PATH)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_very_long_runs():
    encoder, library = ByteEncoder(PATH), Tokenizer.from_file(PATH)
    for run in (" ", "\n", "\t ", "a", "-"):
        text = "Before it" + run * 1_000_000 + "<|endoftext|> after it"
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(run)


@pytest.mark.parametrize("mean", [60, 400, 1500])
def test_sequences(spark, mean):
    r = random.Random(mean)
    lengths = [min(2048, int(r.expovariate(1 / mean)) + 1) for _ in range(3000)] + [2048] * 5
    pieces = spark.createDataFrame([(i, n, 0) for i, n in enumerate(lengths)], "doc_id long, length long, offset int")
    got = sorted((x.sequence_id, x.offset, x.length, x.doc_id) for x in pack(pieces).collect())
    assert sorted(x[3] for x in got) == list(range(len(lengths)))
    at = {}
    for sequence, offset, length, _ in got:
        assert offset == at.get(sequence, 0)
        at[sequence] = offset + length
    assert max(at.values()) <= 2048
    assert len(at) <= 1.03 * sum(lengths) / 2048 + 2


@pytest.mark.parametrize("lengths", [[300] * 600, [257 + i * 7 % 153 for i in range(3000)]])
def test_sequences_of_middling_lengths(spark, lengths):
    got = pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")).collect()
    assert sorted(x.doc_id for x in got) == list(range(len(lengths)))
    filled = {}
    for x in got:
        filled[x.sequence_id] = filled.get(x.sequence_id, 0) + x.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= (100 if lengths[0] == 300 else 1.03 * sum(lengths) / 2048 + 2)


def test_whole_documents(spark):
    texts = [None, "", "one two", "word " * 5000, "x" * 300, "word " * 2047, "word " * 2046] + ["tie"] * 40
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = pack(token_pieces(docs, PATH)).select("doc_id", "piece", "start", "length", "ids", F.crc32("ids").alias("crc")).collect()
    library = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        own = sorted((x for x in got if x.doc_id == (i or None)), key=lambda x: x.piece)
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert b"".join(x.ids for x in own) == ids.tobytes()
        assert all(x.crc == zlib.crc32(x.ids) and len(x.ids) == 4 * x.length for x in own)
        assert [x.start for x in own] == np.cumsum([0, *(x.length for x in own)])[:-1].tolist()
        assert len(own) == max(1, -(-len(ids) // 2048)) and all(x.length == 2048 for x in own[1:])


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long")).collect() == []


def test_small_plan_places_every_rank_once():
    counts, rooms = {7: 1000, 250: 3, 100: 77, 1: 5000}, {99: 4, 250: 1, 2000: 2, 3: 9}
    runs, _ = plan_small(counts, rooms, 2048)
    for length, n in counts.items():
        own = sorted(r[1:3] for r in runs if r[0] == length)
        assert own[0][0] == 0 and own[-1][1] == n and all(a[1] == b[0] for a, b in zip(own, own[1:]))
