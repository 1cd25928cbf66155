"""Clusters of vectors around centroids, in exact integer arithmetic.

Components become integers, and the Walsh-Hadamard transform of a vector, its
sums and differences over ever finer patterns, is taken once. The transform keeps
distances (times the length), so a vector meets the centroids coefficient by
coefficient, coarse patterns first: what has been summed up is the least that the
distance can be, and a centroid already further away than another one's whole
distance is left out. The centroids that remain see all coefficients, so the nearest
one is exact, and so are ties.

Every round reads the stored coefficients once and adds up one row per centroid and
component in each task; only those sums reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from judgeframe.llm.work import list_column, pin

_LARGEST = 1 << 50  # components are held within this, so coefficients fit in 64 bits
_SMALL = 1 << 27  # below this, squared differences of coefficients add up within 64 bits
_COMPARED = 1 << 16  # vectors times centroids held at once
_LONG = (1 << 63) - 1


class Clusters(NamedTuple):
    """``vectors``: id, ``cluster`` and squared ``distance`` of every vector that takes part.
    ``centroids``: one row per centroid, with ``size``, ``inertia`` and ``centroid``.
    ``inertia``: the sum of all distances."""

    vectors: DataFrame
    centroids: DataFrame
    inertia: int


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, coefficients from coarse to fine (by their changes of sign)."""
    return _butterflies(rows)[:, _coarse_first(rows.shape[1])]


def from_walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The rows whose transform is given."""
    natural = np.empty_like(rows)
    natural[:, _coarse_first(rows.shape[1])] = rows
    return _butterflies(natural) // rows.shape[1]


def _butterflies(rows: np.ndarray) -> np.ndarray:
    count, length = rows.shape
    half = 1
    while half < length:
        pairs = rows.reshape(count, length // (2 * half), 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([low + high, low - high], axis=2).reshape(count, length)
        half *= 2
    return rows


def _coarse_first(length: int) -> np.ndarray:
    patterns = _butterflies(np.eye(length, dtype=np.int64))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(axis=1), kind="stable")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance.

    Both are given by their transforms. Works on 64-bit and on Python integers.
    """
    length = vectors.shape[1]
    # Doubling steps: the coarse coefficients decide who still meets the many fine ones.
    ends = [min(length, 4 << step) for step in range(max(1, (length - 1).bit_length() - 1))]
    so_far = np.square(vectors[:, None, :ends[0]] - centroids[None, :, :ends[0]]).sum(axis=2)
    likely = centroids[np.argmin(so_far, axis=1)]
    bound = np.square(vectors - likely).sum(axis=1)[:, None]
    for start, end in zip(ends, ends[1:]):
        row, centroid = np.nonzero(so_far <= bound)
        so_far[row, centroid] += np.square(vectors[row, start:end] - centroids[centroid, start:end]).sum(axis=1)
    # One left out along the way is above the bound, so it never is the smallest.
    nearest = np.argmin(so_far, axis=1)
    return nearest, so_far[np.arange(len(vectors)), nearest] // length


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, coefficients, nearest centroids and distances, some rows at a time."""
    exact = centroids.astype(object)
    small_centroids = np.abs(exact).max() < _SMALL
    fast = exact.astype(np.int64)
    rows = max(1, _COMPARED // len(centroids))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            found = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            if small_centroids and np.abs(found).max() < _SMALL:
                nearest, distance = nearest_centroids(found, fast)
            else:
                nearest, distance = nearest_centroids(found.astype(object), exact)
            yield part.column(0), found, nearest, distance


def _sums(vectors: DataFrame, centroids: np.ndarray) -> tuple[dict[int, int], np.ndarray]:
    """How many vectors each centroid has, and the sums of their coefficients."""
    count, length = centroids.shape
    whole = pa.decimal128(38, 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, length + 1), object)
        for _, found, nearest, _ in _assigned(batches, centroids):
            for cluster in np.unique(nearest).tolist():
                members = found[nearest == cluster]
                # High and low halves apart, so that no sum leaves 64 bits.
                high = members >> 32
                totals[cluster, 1:] += high.sum(axis=0).astype(object) * (1 << 32) + (members - (high << 32)).sum(axis=0).astype(object)
                totals[cluster, 0] += len(members)
        clusters, places = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(clusters, pa.int32()), pa.array(places, pa.int32()),
             pa.array([Decimal(int(t)) for t in totals[clusters, places]], whole)], names=["cluster", "place", "total"])

    added = vectors.mapInArrow(add, "cluster int, place int, total decimal(38,0)")
    totals = np.zeros((count, length + 1), object)
    for row in added.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        totals[row["cluster"], row["place"]] = int(row["total"])
    return {c: int(n) for c, n in enumerate(totals[:, 0])}, totals[:, 1:]


def cluster_vectors(df: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, salt: str = "3:",
                    id_column: str = "vec_id", vector_column: str = "embedding") -> Clusters:
    """Divide vectors among ``clusters`` centroids in ``rounds`` rounds.

    Vectors that do not have exactly ``length`` components (a power of two), or hold
    null or non-finite ones, are left out. Components are taken as
    floor(``scale`` * x). The first centroids are the vectors whose ids come first by
    the SHA-256 of ``salt`` and the id; rows without an id come last there. A round
    gives every vector to the nearest centroid (the first of equally near ones) and
    then moves each centroid to the floor of its vectors' mean; one without vectors
    stays. Repeated rows count each time. With fewer vectors than ``clusters``, each
    is a centroid; an empty table gives empty results. Scaled components beyond 2**50
    count as 2**50, and distances and their sums beyond the largest long as that.
    """
    if length & (length - 1):
        raise ValueError("the number of components must be a power of two")
    spark, id_type = df.sparkSession, df.schema[id_column].dataType
    rows = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.size("vector") == length) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                found = np.floor(batch.column(1).flatten().to_numpy(zero_copy_only=False) * scale)
            whole = np.clip(found, -_LARGEST, _LARGEST).astype(np.int64).reshape(batch.num_rows, length)
            coefficients = walsh_hadamard(whole).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), list_column(coefficients, [length] * batch.num_rows, pa.int64())], names=["id", "coefficients"])

    schema = T.StructType([T.StructField("id", id_type), T.StructField("coefficients", T.ArrayType(T.LongType()))])
    vectors = pin(rows.where(usable).mapInArrow(transformed, schema), "vector-coefficients")

    by_hash = F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256).asc_nulls_last()
    first = vectors.orderBy(by_hash, "coefficients").limit(clusters).collect()
    out = T.StructType([T.StructField(id_column, id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    table = "cluster int, size long, inertia long, centroid array<long>"
    if not first:
        return Clusters(spark.createDataFrame([], out), spark.createDataFrame([], table), 0)
    centroids = from_walsh_hadamard(np.array([r["coefficients"] for r in first], object))
    for _ in range(rounds):
        sizes, totals = _sums(vectors, walsh_hadamard(centroids))
        sums = from_walsh_hadamard(totals)
        moved = np.array([sums[c] // n if n else centroids[c] for c, n in sizes.items()], object)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    coefficients = walsh_hadamard(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distance in _assigned(batches, coefficients):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(nearest, pa.int32()), pa.array(np.minimum(distance, _LONG).astype(np.int64))], names=out.names)

    assigned = pin(vectors.mapInArrow(assign, out), "vector-clusters")
    found = assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia"))
    sizes = {r["cluster"]: (r["n"], int(r["inertia"])) for r in found.collect()}
    described = []
    for c, centroid in enumerate(centroids):
        size, inertia = sizes.get(c, (0, 0))
        described.append((c, size, min(inertia, _LONG), [int(x) for x in centroid]))
    return Clusters(assigned, spark.createDataFrame(described, table), min(sum(i for _, i in sizes.values()), _LONG))
