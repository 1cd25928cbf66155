"""Tokenizing, packing and archiving, against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from judgeframe.llm import packing, piece_tokens, web_archive

FOLDER = os.environ["TOKENIZER_DIR"]
CHARS = " aab▁ eéß\n\t\x00🙂的ingthe.,!?1239-__==  "
TEXTS = [None, "", " ", "  a", "=-" * 300, "a" * 500, *("".join(random.Random(k).choices(CHARS, k=k % 60)) for k in range(400))]


def test_pieces_equal_the_library(spark):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "ids int, text string")
    for row in piece_tokens.encode_pieces(docs.withColumnRenamed("ids", "doc_id"), model).collect():
        ids = library.encode(TEXTS[row.doc_id] or "") + [library.eos_id()]
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_long_words_equal_the_library():
    rng = random.Random(9)
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        proto = file.read()
    model, library = piece_tokens.PieceModel(proto), SentencePieceProcessor(model_proto=proto)
    texts = ["".join(rng.choices(letters, k=30_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "aAbB01+/", "ha", "中文字漢é")] + ["a" * 30_001]
    for text, ids in zip(texts, model.encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text) + [library.eos_id()]


def test_packed_pieces_give_back_every_document(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    pieces = packing.cut_pieces(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), length=64)
    packed = packing.pack_pieces(pieces, 64).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for k, text in enumerate(TEXTS):
        own = sorted((r for r in packed if r.doc_id == k), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == [sum(x.length for x in own[:j]) for j in range(len(own))]
    filled = Counter()
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 64 and len(filled) <= sum(filled.values()) / 64 + 2
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def test_plans_use_every_piece_once():
    for seed in range(20):
        counts = Counter(random.Random(seed).choices(range(1, 101), k=seed * 20))
        plan = packing.plan_sequences(counts, 100)
        used = Counter()
        for uses, copies in plan:
            assert sum(n * times for n, times in uses.items()) <= 100
            used.update({n: times * copies for n, times in uses.items()})
        assert used == counts


def test_archive_round_trip(spark, workdir):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z"), (5, "u", "z"), (None, "u", "q")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = os.path.join(workdir, "archive")
    web_archive.write_archive(pages, path, "2026-01-01T00:00:00Z")
    records = web_archive.read_archive(spark, path)
    found = sorted(((r.id, r.record_type, r.refers_to, bytes(r.payload).decode()) for r in records.collect()), key=lambda r: (r[0] or 0, r[1]))
    assert found == [(None, "response", None, "q"), (1, "revisit", 2, "<p>é</p>"), (2, "response", None, "<p>é</p>"), (3, "revisit", 4, ""),
                     (4, "response", None, ""), (5, "response", None, "z"), (5, "response", None, "z")]
    for row in records.collect():
        assert row.payload_digest == base64.b32encode(hashlib.sha1(bytes(row.payload)).digest()).decode()
    web_archive.export_warc(records, os.path.join(workdir, "files"), compression="none")
    data = b"".join(open(os.path.join(workdir, "files", f), "rb").read() for f in sorted(os.listdir(os.path.join(workdir, "files"))) if f[:4] == "part")
    n = 0
    while data:
        # Each record is as long as its header says, and ends with two line breaks.
        header, _, rest = data.partition(b"\r\n\r\n")
        size = int(header.rpartition(b"Content-Length: ")[2])
        assert header.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        data, n = rest[size + 4:], n + 1
    assert n == len(rows)
    web_archive.write_archive(pages.limit(0), os.path.join(workdir, "empty"), "2026-01-01T00:00:00Z")
    assert web_archive.read_archive(spark, os.path.join(workdir, "empty")).isEmpty()
