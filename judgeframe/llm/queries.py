"""The operators applied to the tables of a folder.

Each function takes the session and a folder with ``documents``, ``embeddings``
and ``pages`` and returns one row per document, piece, page or vector. Texts and
token ids are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from judgeframe.llm import (
    dataset_manifest,
    language_id,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    piece_tokens,
    secret_scan,
    vector_clusters,
    vector_duplicates,
    vector_search,
    web_archive,
)
from judgeframe.llm.work import pin
from judgeframe.session import new_work_dir
from judgeframe.store import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(column: str, folds: int = 5) -> Column:
    """The fold of a row, from a checksum of its id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document into pieces and decode it again."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = piece_tokens.encode_pieces(documents, _tokenizer("piece_bpe_32k.model", tokenizers))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from four of five folds."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(documents.where(_fold("doc_id") != 0))
    predicted = language_id.predict_language(documents.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", (_fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, root: str, captured_at: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive every page and describe the records read back."""
    path = new_work_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, root, "pages"), path, captured_at)
    records = web_archive.read_archive(spark, path)
    return records.select(
        F.col("id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None, length: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens."""
    documents = read_table(spark, root, "documents")
    pieces = packing.cut_pieces(documents, _tokenizer("byte_bpe_50k.tiktoken", tokenizers), length)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pin(described, "pieces"), length)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop the lines found in at least ten documents from every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share four fifths of their five-word shingles, in order."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link all vectors with a cosine of at least 0.95."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return vector_search.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document; the counts and the digest are of the fixed patterns."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.learn_spans(documents))
    base = F.filter("spans", lambda s: s["pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a language model learned from four of five folds."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = language_model.learn_model(documents.where(_fold("doc_id") != 1))
    scored = language_model.score_texts(documents, model)
    return scored.select(
        "doc_id", (_fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its cluster, its distance from the centroid, and how tight the clusters are."""
    found = vector_clusters.cluster_vectors(read_table(spark, root, "embeddings"))
    centroids = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(found.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    # The broadcast side has one row per centroid.
    return found.vectors.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents, and how a proof fares where a text lost its capitals.

    The texts of one in five documents are changed after the manifest was built; a
    changed text no longer leads to the root.
    """
    documents = read_table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(_fold("doc_id") == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    rows = documents.select(
        "doc_id", "source", dataset_manifest.row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        dataset_manifest.row_digest("doc_id", "source", "lang", "n_chars", changed).alias("later"))
    manifest = dataset_manifest.build_manifest(rows, "source", "doc_id", "leaf")
    proof = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    checked = manifest.rows.select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), F.sha2(proof, 256).alias("proof_sha256"),
        dataset_manifest.folded("later", "path").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document; the counts and the digest are of the base rules."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(documents).select(
        "doc_id", *map(count, kinds), F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
