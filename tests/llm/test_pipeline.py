"""Every stage of the corpus pipeline on odd rows. All texts are made up for the test."""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, spans string, kept_id long"


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents(spark, labelled):
    shared = "this line is in every one of the documents"
    rows = [(k, f"{shared}\nnumber {chr(97 + k)} stands alone and has its own few words {chr(110 - k)}", "en" if labelled else None, "s", 1, "x", k)
            for k in range(12)]
    rows += [(20, rows[3][1], None, None, None, None, None), (21, None, None, None, None, None, None), (22, "123 !", "en", None, 0, None, 1),
             (23, "write to jo@mail.example.com about the other matter", None, "s", 0, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")], name
    found = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(found) == [*range(12), 23]
    assert not any(shared in text for text in found.values()) and "[EMAIL]" in found[23]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == 13


def test_sequences_hold_the_tokens_of_all_documents(spark):
    texts = {1: "a first short text", 2: "one two three " * 1500, 3: "", 4: "the last one"}
    # One document is repeated: both of its rows are packed.
    docs = spark.createDataFrame([*texts.items(), (4, texts[4])], "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        token = {int(rank): base64.b64decode(found) for found, rank in map(bytes.split, file)}
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        sequences[row.sequence_id].append((row.offset, ids))
        documents[row.doc_id].append((row.start, ids))
    for pieces in sequences.values():
        filled = 0
        for offset, ids in sorted(pieces):
            assert offset == filled
            filled += len(ids)
        assert filled <= 2048
    for doc_id, pieces in documents.items():
        ids = [x for _, own in sorted(pieces) for x in own]
        assert b"".join(token[x] for x in ids if x).decode() == texts[doc_id] * (2 if doc_id == 4 else 1)
        assert ids.count(0) == (2 if doc_id == 4 else 1)
    assert documents.keys() == texts.keys()


def test_an_empty_table_passes_through(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
