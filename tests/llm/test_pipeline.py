"""The corpus pipeline: each stage's decisions take effect on what the one before it kept."""

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline as pipeline


def test_missing_and_repeated_ids(spark):
    words = "several words of one and the same text"
    rows = [(1, words, "en", "a", 0), (1, "an unlike text that shares its id", "en", "a", 0), (None, words, "en", "a", 0), (None, "a text whose id is not known", None, None, None)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string, source string, n_chars long")
    single = sorted(r.text for r in pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert single == sorted({r[1] for r in rows})
    copies = Counter(r.text for r in pipeline.mix_sources(spark, docs, "").collect())
    assert set(copies) <= {r[1] for r in rows} and max(copies.values()) <= 8
    assert sum(len(t.split()) * n for t, n in copies.items()) <= 2 * sum(len(r[1].split()) for r in rows * 2)


def test_packed_pieces_hold_their_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {1: "a short text", 2: "many words " * 5000, 3: ""}
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    rows = sorted(pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: (r.doc_id, r.start))
    for doc, text in texts.items():
        ids = np.frombuffer(b"".join(r.ids for r in rows if r.doc_id == doc), "<u2").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert all(len(r.ids) == 2 * r.length and r.offset + r.length <= 4096 for r in rows)
