"""The queries over whole tables against plain-Python versions. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from judgeframe.llm import queries
from tests.llm.test_table_queries import sha256, stored

SPACE = "\t\n\x0b\x0c\r "
LINES = ["Shared LINE\t", " shared line", "", "once {}", "mail a.b@x.example, 10.0.0.{}", "+1 (555) 010-99{}1 and 4111 1111 1111 1111", "É é {} 🙂"]


def texts() -> list[tuple]:
    rng = random.Random(21)
    made = ["\n".join(rng.choice(LINES).format(rng.randint(0, 400)) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    return [(3 * k, text, rng.choice(["en", "fr", None])) for k, text in enumerate([None, "", "\n", "0" * 5000 + ".1.2.3", "a" * 9000, *made])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return stored(spark, str(tmp_path_factory.mktemp("documents")), "documents", texts(), "doc_id long, text string, lang string")


def fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_frequencies_of_scored_documents(spark, folder):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or "")), None] for i, text, _ in texts()}
    counts = Counter(t for i, found in tokens.items() if fold(i) != 1 for t in found)
    total = sum(counts.values())
    result = queries.document_log_probabilities(spark, folder).collect()
    assert len(result) == len(tokens)
    for row in result:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (fold(row.doc_id) == 1, len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_lines_of_documents(spark, folder):
    lines = {i: (text or "").split("\n") for i, text, _ in texts()}
    keys = {i: [ascii_lower(x.strip(SPACE)) for x in found] for i, found in lines.items()}
    documents = Counter(key for found in keys.values() for key in set(found) if key)
    for row in queries.documents_without_repeated_lines(spark, folder).collect():
        kept = [x for x, key in zip(lines[row.doc_id], keys[row.doc_id]) if documents[key] < 10]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines[row.doc_id]), len(lines[row.doc_id]) - len(kept), sha256("\n".join(kept)))


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_in_documents(spark, folder):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind: str, match: str) -> bool:
        if kind == "ip":
            return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in match.split("."))
        digits = re.sub("[^0-9]", "", match)
        return kind == "email" or (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)

    plain = {i: [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text or "") if holds(kind, m[0])] for i, text, _ in texts()}
    for row in queries.personal_data_in_documents(spark, folder).collect():
        expected = plain[row.doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[0] == kind for s in expected) for kind in patterns)
        assert row.base_sha256 == sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in expected))


def test_pieces_and_packed_documents(spark, folder):
    tokenizers = os.environ["TOKENIZER_DIR"]
    library = SentencePieceProcessor(model_file=os.path.join(tokenizers, "piece_bpe_32k.model"))
    plain = {i: text or "" for i, text, _ in texts()}
    for row in queries.piece_round_trip(spark, folder).collect():
        ids = library.encode(plain[row.doc_id]) + [library.eos_id()]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids)))) and row.decoded_sha256 == sha256(library.decode(ids))
    encode = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json")).encode
    ids = {i: [*encode(text, add_special_tokens=False).ids, 0] for i, text in plain.items()}
    pieces = queries.packed_documents(spark, folder, length=2048).collect()
    for row in pieces:
        own = np.array(ids[row.doc_id][row.start:row.start + row.length], "<u4")
        assert len(own) == row.length and zlib.crc32(own.tobytes()) == row.ids_crc32
    assert Counter({i: len(x) for i, x in ids.items()}) == sum((Counter({r.doc_id: r.length}) for r in pieces), Counter())
    for sequence in {r.sequence_id for r in pieces}:
        own = sorted((r.offset, r.length) for r in pieces if r.sequence_id == sequence)
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048


def test_languages_of_documents(spark, folder):
    letters = {i: any(c.isalpha() for c in text or "") for i, text, _ in texts()}
    result = queries.document_languages(spark, folder).collect()
    assert {r.doc_id: (r.held_out, r.lang_pred == "und") for r in result} == {i: (fold(i) == 0, not found) for i, found in letters.items()}
    assert all(0 <= r.score <= 1 and r.lang_pred in ("en", "fr", "und") for r in result)


def test_archived_pages(spark, workdir):
    pages = [(k, f"http://x.example/{k}", html) for k, html in enumerate([None, "", "<p>é</p>", "a", "<p>é</p>", "b", "a", "a"])]
    latest = {html or "": k for k, _, html in pages}
    result = queries.archived_pages(spark, stored(spark, workdir, "pages", pages, "page_id long, url string, html string")).collect()
    expected = []
    for k, _, html in pages:
        payload, first = (html or "").encode(), latest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((k, len(payload), digest, "response" if k == first else "revisit", None if k == first else first))
    assert sorted(tuple(r)[:5] for r in result) == expected
