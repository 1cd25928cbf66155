"""Manifest, secret scan and clusters over small tables against plain-Python versions.

All texts, credentials among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from judgeframe.llm import dataset_manifest, queries, secret_scan, vector_clusters

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = [None, "", 'Token = "abcdef0123456789", twice', "😀 AKIAABCDEFGHIJKLMN 0123456789abcdef0", "PLAIN words", 'token="short" : "abcdefghijklmnop"',
         "sEcReT:=x", "api_key='0123456789ab'\napikey=0123456789abc"]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def stored(spark, folder: str, name: str, rows: list[tuple], schema: str) -> str:
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def documents() -> list[tuple]:
    rng = random.Random(8)
    ids = rng.sample(range(-2000, 60_000), 700)  # spread over several directory blocks
    sources = [None, "", "a", "é", "Z", *["hot"] * 12]
    rows = [(i, rng.choice(TEXTS), rng.choice([None, "en"]), rng.choice(sources), rng.choice([None, 3])) for i in ids]
    return rows + [(70_000, "only one here", "en", "single", 1)]


def fold_runs(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over digests in order, and the digests before and after each leaf's path."""
    paths, leaves = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        for start in range(0, len(digests), 16):
            run = digests[start:start + 16]
            for k in range(len(run)):
                for leaf in leaves[start + k]:
                    paths[leaf].append((run[:k], run[k + 1:]))
        leaves = [sum(leaves[start:start + 16], []) for start in range(0, len(digests), 16)]
        digests = [sha256(*digests[start:start + 16]) for start in range(0, len(digests), 16)]
    return digests[0], paths


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def test_manifest_of_documents(spark, workdir):
    rows = documents()
    found = {r.doc_id: tuple(r) for r in queries.verified_documents(spark, stored(spark, workdir, "documents", rows, DOCUMENTS)).collect()}
    groups = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {g: sorted((r for r in rows if r[3] == g), key=lambda r: r[0]) for g in groups}
    trees = {g: fold_runs([leaf_of(r) for r in members[g]]) for g in groups}
    root, upper = fold_runs([trees[g][0] for g in groups])
    assert len(found) == len(rows)
    for group, above in zip(groups, upper):
        for row, path in zip(members[group], trees[group][1]):
            text = row[1]
            if text and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            ends = leaf_of((row[0], text, *row[2:]))
            for before, after in path + above:
                ends = sha256(*before, ends, *after)
            proof = sha256(*(d for before, after in path + above for d in before + after))
            assert found[row[0]] == (row[0], leaf_of(row), trees[group][0], root, proof, ends, ends == root)


def test_manifest_keeps_repeated_and_missing_ids(spark):
    rows = [(None, "b", "x")] * 3 + [(5, "a", "x")] * 20 + [(5, "0", "x"), (-9, "c", "x"), (1 << 62, "d", "x")]
    table = spark.createDataFrame(rows, "id long, digest string, tree string")
    manifest = dataset_manifest.build_manifest(table, "tree", "id", "digest")
    root, _ = fold_runs([r[1] for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))])
    found = manifest.rows.withColumn("ends", dataset_manifest.folded("digest", "path")).collect()
    assert manifest.root == root and len(found) == len(rows) and {r.ends for r in found} == {root}
    empty = dataset_manifest.build_manifest(table.limit(0), "tree", "id", "digest")
    assert empty.root is None and empty.rows.count() == 0


def plain_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Start, rank of the kind, end and kind of what the base rules find."""
    named = re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end(), "assign") for m in named.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_secrets_in_documents(spark, workdir):
    rows = documents()
    found = queries.secrets_in_documents(spark, stored(spark, workdir, "documents", rows, DOCUMENTS)).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(found) == len(rows)
    for row in found:
        expected = plain_secrets(texts[row.doc_id])
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in expected)
        counts = tuple(sum(s[3] == kind for s in expected) for kind in ("assign", "access", "hex"))
        assert (row.n_assign, row.n_access, row.n_hex) == counts
        assert (row.base_sha256, row.spans) == (sha256(written), written)


def test_secrets_in_odd_texts(spark):
    texts = ["token = abcdefghijklmnop " * 3000, "TOKEN" * 50_000, "a" * 200_000, "x ghp_" + "a1" * 20, "xoxb-1234567890-a", "AIza" + "B" * 35,
             "sk_live_" + "9" * 20, "-----BEGIN EC PRIVATE KEY-----", *TEXTS]
    kinds = dict(zip(texts[3:8], ["github", "slack", "google", "stripe", "private_key"]))
    rows = [(i, text, "clash", 1) for text in texts for i in (None, 3, 3, 900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, block string, candidates int")
    found = secret_scan.find_secrets(table).collect()
    assert len(found) == len(rows) and found[0].block == "clash"
    for row in found:
        base = [s for s in row.spans if s.kind in ("assign", "access", "hex")]
        assert [(s.start, s.end, s.kind) for s in base] == [(a, b, kind) for a, _, b, kind in plain_secrets(row.text or "")]
        assert [s.kind for s in row.spans if s not in base] == ([kinds[row.text]] if row.text in kinds else [])
    assert secret_scan.find_secrets(table.limit(0)).count() == 0


@pytest.mark.parametrize("pattern, matching, other", [
    (r"to(ken|tal)s?=\d+", "tokens=1", "tok en"), (r"(?i)a[bc]d{3}x?yz", "ACdddyz", "acddyz"), (r"(abc)+\w*def", "abcabc_def", "abc"), (r"[a-z]+", "word", None)])
def test_trigram_conditions_hold_for_matches(pattern, matching, other):
    condition = secret_scan.trigram_condition(pattern)

    def fulfils(text: str) -> bool:
        return all(any(all(t in text.lower() for t in s) for s in sets) for sets in condition)

    assert re.search(pattern, matching) and fulfils(matching)
    assert (not condition) if other is None else not fulfils(other)


def plain_clusters(vectors: dict[int, list[int]]) -> list[tuple]:
    ids = sorted(vectors)
    values = np.array([vectors[i] for i in ids], object)
    centroids = np.array([vectors[i] for i in sorted(ids, key=lambda i: sha256(f"3:{i}"))[:8]], object)

    def nearest() -> tuple[np.ndarray, np.ndarray]:
        distances = ((values[:, None] - centroids[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(10):
        cluster, _ = nearest()
        centroids = np.array([values[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c]
                              for c in range(len(centroids))], object)
    cluster, distance = nearest()
    return [(i, int(c), d, distance[cluster == c].sum(), distance.sum(), sha256(",".join(map(str, centroids[c])))) for i, c, d in zip(ids, cluster, distance)]


@pytest.mark.parametrize("count, scale", [(400, 0.3), (60, 2e4), (5, 1.0)])
def test_clusters_of_vectors(spark, workdir, count, scale):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(count, 64)) * scale).astype(np.float32)
    vectors[count // 2:] = np.round(vectors[count // 2:] / scale) * scale  # repeated components and ties
    vectors[1] = vectors[0]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    unusable = [(9001, None, 0), (9002, [1.0] * 63, 0), (9003, [float("inf")] * 64, 0), (9004, [None] * 64, 0)]
    found = queries.clustered_vectors(spark, stored(spark, workdir, "embeddings", rows + unusable, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, found.collect())) == plain_clusters({i: [math.floor(1024 * x) for x in v] for i, v, _ in rows})


def test_no_vectors_give_no_clusters(spark):
    found = vector_clusters.cluster_vectors(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>"))
    assert found.vectors.count() == found.centroids.count() == 0
