"""The whole pipeline over made-up documents with a known outcome, and its stages over odd rows."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from slicecast.llm.tokens import tokenizer_file


def test_stages_take_effect(spark, tmp_path):
    r = random.Random(3)
    words = lambda n: " ".join("".join(r.choices("aeinrst", k=r.randint(2, 7))) for _ in range(n)).capitalize() + "."
    prose = lambda: " ".join(words(12) for _ in range(10))
    passage = " ".join(words(12) for _ in range(6))
    texts = [prose() for _ in range(40)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1] + " More.", passage + " " + prose(), prose() + " " + passage, None, ""]
    texts += [" ".join(w + "$$$" for w in prose().split()) for _ in range(4)]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)] + [(None, prose(), "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({x.doc_id: x.text for x in docs.collect()})
    assert set(seen[0]) == {*range(45), None}
    assert set(seen[1]) == {*range(40), 42, 43, 44, None}
    assert set(seen[2]) == {*range(40), 43, 44, None}
    assert passage in seen[3][43] and passage.split()[5] + " " + passage.split()[6] not in seen[3][44]
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {x.doc_id for x in packed} == set(seen[3])
    library, sequences = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), {}
    for x in sorted(packed, key=lambda x: (x.sequence_id, x.offset)):
        sequence = sequences.setdefault(x.sequence_id, [])
        assert len(sequence) == x.offset
        sequence += np.frombuffer(x.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) <= 2048
    for x in packed:
        assert sequences[x.sequence_id][x.offset:x.offset + x.length] == [*library.encode(seen[3][x.doc_id] or "", add_special_tokens=False).ids, 0]


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []
