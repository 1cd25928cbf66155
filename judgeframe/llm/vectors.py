"""Vectors as rows: leaving out unusable ones and folding equal ones together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """One row per distinct vector: ``id`` (its smallest), ``copies`` and ``vector`` (doubles).

    Vectors that are null, zero, or hold null or non-finite components are left
    out, and so are rows without an id. Vectors may differ in length.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))


def count_by_length(distinct: DataFrame) -> dict[int, int]:
    """The number of vectors of each length."""
    counts = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy("length")
    return {r["length"]: r["n"] for r in counts.collect()}


def by_length(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length among the vectors, the places of those that have it and their matrix."""
    lengths = vectors.map(len).to_numpy(np.int64)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        yield length, places, matrix(vectors.iloc[places])


def matrix(vectors: pd.Series) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    return np.stack(vectors.to_list()) if len(vectors) else np.empty((0, 0))


def sample_vectors(distinct: DataFrame, length: int, rows: int) -> np.ndarray:
    """At most ``rows`` of the vectors of one length, picked by a hash of their id."""
    found = distinct.where(F.size("vector") == length).orderBy(F.xxhash64("id"), "id").limit(rows).select("vector").toPandas()
    return matrix(found["vector"])
