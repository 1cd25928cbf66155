"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of the tables; all but the last return the
columns of ``documents``. Documents may lack a text, an id or any other value,
may repeat and may have more columns; an empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judgeframe.llm import language_id, line_dedup, near_duplicates, packing, personal_data
from judgeframe.llm.work import free_name, pin
from judgeframe.store import read_table


def _with_text_length(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` brought up to date."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(like.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters and give unlabelled ones their predicted language."""
    predicted, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    found = language_id.predict_language(docs, language_id.learn_profiles(docs), prediction=predicted, score=score)
    if docs.where("lang is not null").isEmpty():
        # Nothing to learn from: only texts without letters are rejected.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return found.where(F.col(predicted) != language_id.UNKNOWN).withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; a document may be left empty."""
    return _with_text_length(line_dedup.drop_repeated_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows without an id stay; rows repeated with one id are one document.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    model = personal_data.learn_spans(docs)
    spans = free_name(docs, "spans")
    return _with_text_length(personal_data.find_personal_data(docs, model, spans=spans, redacted="text"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens, one row per piece.

    ``ids`` holds the tokens of a piece; the pieces of one ``sequence_id``, in the
    order of ``offset``, are a training sequence.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pin(packing.cut_pieces(docs, tokenizer).withColumn("row", F.monotonically_increasing_id()), "pieces")
    return packing.pack_pieces(pieces, row_id="row").drop("row")


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
