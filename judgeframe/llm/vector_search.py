"""Nearest vectors by largest inner product, along shifted space-filling curves.

Each of several curves projects the vectors onto a few random directions, shifts
them and orders them along a Hilbert curve. The curve is cut into ranges of
equally many vectors; Spark partitions the vectors by range, and a query is
compared with its own range and the neighbouring ones. What the curves find is
merged and ranked by the exact inner product.

The ranges are fitted on a bounded sample; every vector is indexed. Vectors of
different lengths have no inner product, so each length has its own curves. The wider
the ranges and the more curves, the more of the true neighbours are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from judgeframe.llm.vectors import by_length, count_by_length, distinct_vectors, matrix, sample_vectors
from judgeframe.llm.work import pin

_ASKED_AT_ONCE = 1024  # queries whose scores are held at once


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of ``cells``, whole numbers of ``bits`` bits.

    Works down from the highest bit: each axis whose bit is set turns the finer
    bits of the first axis over, any other swaps them with its own. What is left
    is the place in Gray code.
    """
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for k in range(len(axes)):
            is_set = axes[k] >> level & 1 == 1
            swapped = (axes[0] ^ axes[k]) & finer
            axes[k] = np.where(is_set, axes[k], axes[k] ^ swapped)
            axes[0] = axes[0] ^ np.where(is_set, finer, swapped) if k else np.where(is_set, axes[0] ^ finer, axes[0])
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    keys = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turned) >> level & 1
    return keys


class Curve:
    """A projection, a shift and the ranges of one ordering, fitted on a sample."""

    def __init__(self, sample: np.ndarray, directions: int, bits: int, ranges: int, random: np.random.Generator):
        self.bits = bits
        self.directions = np.linalg.qr(random.normal(size=(sample.shape[1], sample.shape[1])))[0][:, :directions]
        projected = sample @ self.directions
        self.low = projected.min(axis=0)
        self.width = np.maximum(projected.max(axis=0) - self.low, 1e-12) * 1.5
        self.shift = random.random(self.directions.shape[1]) / 3
        # Without repeated bounds, no range between two others is empty.
        self.bounds = np.unique(np.quantile(self.keys(sample), np.arange(1, ranges) / ranges, method="lower"))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        place = (vectors @ self.directions - self.low) / self.width + self.shift
        return hilbert_keys(np.clip(place * (1 << self.bits), 0, (1 << self.bits) - 1).astype(np.int64), self.bits)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, self.keys(vectors), "right")


def nearest_vectors(df: DataFrame, is_query: Column, k: int = 20, curves: int = 24, directions: int = 8, bits: int = 7, ranges: int = 48,
                    part_rows: int = 4096, sample_rows: int = 20_000, seed: int = 11, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for every row that ``is_query`` holds for.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    the inner product in double precision; equal scores are ordered by id, and
    fewer than ``k`` rows come back only if there are no more. Null and zero
    vectors, those with null or non-finite components and rows without an id take
    no part, and only vectors of one length are neighbours. Equal vectors are searched as one and
    all of their rows can be found. ``part_rows`` bounds what a task compares.
    With few vectors there are fewer than ``ranges``, so that each holds enough.
    """
    classes = pin(distinct_vectors(df, id_column, vector_column), "distinct-vectors")
    rows = df.select(F.col(id_column).alias("row"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = pin(rows.where("row is not null").join(classes, "vector").select("row", "asks", "id"), "vector-rows")
    asking = rows.where("asks").select("id").distinct().withColumn("asks", F.lit(True))
    random = np.random.default_rng(seed)
    fitted: dict[int, list[tuple[int, Curve]]] = {}
    parts = 1
    for length, n_vectors in count_by_length(classes).items():
        sample = sample_vectors(classes, length, sample_rows)
        filled = max(1, min(ranges, n_vectors // (k + 1)))
        first_number = len(fitted) * curves
        fitted[length] = [(first_number + c, Curve(sample, min(directions, length), bits, filled, random)) for c in range(curves)]
        parts = max(parts, -(-n_vectors // (filled * part_rows)))
    # A query goes to three ranges; those of one range are divided among tasks as the vectors are.
    asked_parts = max(1, -(-3 * asking.count() // (ranges * 4 * part_rows)))
    known = df.sparkSession.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in batches:
            for length, places, vectors in by_length(found["vector"]):
                own = found.iloc[places]
                for number, curve in known.value[length]:
                    yield own.assign(curve=number, own=curve.ranges(vectors))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asked, offered = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(asked) or not len(offered):
            return pd.DataFrame({"query": [], "found": [], "score": []})
        ids, vectors = offered["id"].to_numpy(), matrix(offered["vector"]).T
        most = min(k + 1, len(offered))
        found = []
        for start in range(0, len(asked), _ASKED_AT_ONCE):
            queries = asked.iloc[start:start + _ASKED_AT_ONCE]
            scores = matrix(queries["vector"]) @ vectors
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
            last = np.take_along_axis(scores, best, axis=1).min(axis=1)
            # Where more vectors share the last score than there is room for, those with the smallest ids stay.
            for query in np.flatnonzero((scores >= last[:, None]).sum(axis=1) > most).tolist():
                near = np.flatnonzero(scores[query] >= last[query])
                best[query] = near[np.lexsort((ids[near], -scores[query, near]))[:most]]
            found.append(pd.DataFrame({"query": np.repeat(queries["id"].to_numpy(), most), "found": ids[best].reshape(-1),
                                       "score": np.take_along_axis(scores, best, axis=1).reshape(-1)}))
        return pd.concat(found)

    def first(rows: DataFrame, group: str, n: int, *order: Column | str) -> DataFrame:
        """The first ``n`` rows of each group, numbered; only these are shuffled."""
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= n)

    placed = classes.join(asking, "id", "left").select("id", "vector", F.coalesce("asks", F.lit(False)).alias("asks")).mapInPandas(
        place, "id long, vector array<double>, asks boolean, curve int, own int")
    near = F.sequence(F.greatest(F.col("own") - 1, F.lit(0)), F.least(F.col("own") + 1, F.lit(ranges - 1)))
    all_parts = F.sequence(F.lit(0), F.lit(parts - 1))
    all_asked = F.sequence(F.lit(0), F.lit(asked_parts - 1))

    def one_of(n: int) -> Column:
        return F.array(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))

    # Every vector is offered once on each curve and, if it asks, also sent to all parts of the ranges near it.
    copies = F.when(F.col("asks"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    sent = placed.select("curve", "own", "id", "vector", F.explode(copies).alias("asks"))
    sent = sent.withColumn("range", F.explode(F.when(F.col("asks"), near).otherwise(F.array("own"))))
    sent = sent.withColumn("part", F.explode(F.when(F.col("asks"), all_parts).otherwise(one_of(parts))))
    sent = sent.withColumn("asked_part", F.explode(F.when(F.col("asks"), one_of(asked_parts)).otherwise(all_asked)))
    found = sent.groupBy("curve", "range", "part", "asked_part").applyInPandas(compare, "query long, found long, score double")
    best = first(found.groupBy("query", "found").agg(F.max("score").alias("score")), "query", k + 1, F.desc("score"), "found").drop("rank")

    offered_rows = first(rows.select(F.col("id").alias("found"), F.col("row").alias("near_row")), "found", k + 1, "near_row").drop("rank")
    asking_rows = rows.where("asks").select(F.col("id").alias("query"), F.col("row").alias("query_id"))
    pairs = best.join(offered_rows, "found").join(asking_rows, "query").where("near_row != query_id")
    ranked = first(pairs.select("query_id", "near_row", "score"), "query_id", k, F.desc("score"), "near_row")
    return ranked.select("query_id", "rank", F.col("near_row").alias(id_column), "score")
