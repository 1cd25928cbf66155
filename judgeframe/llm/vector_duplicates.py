"""Near-duplicate vectors with a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction. The
directions and thresholds are fitted on a bounded sample, at thresholds with few
vectors around them; vectors within ``margin`` of a threshold go to both sides,
so close pairs are rarely parted, and several trees make up for the rest.

Vectors are compared only within leaves. Large leaves are cut into tiles and
each pair of tiles is a task of its own, so no task holds a whole leaf. A pair
that meets in several leaves counts in the first of them only. Equal vectors are
folded into one row first. Each length of vectors has its own trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judgeframe.llm.components import connected_components
from judgeframe.llm.vectors import by_length, count_by_length, distinct_vectors, matrix, sample_vectors
from judgeframe.llm.work import pin


class Node(NamedTuple):
    """A split, or a leaf if it has no direction."""

    leaf: int
    direction: np.ndarray | None = None
    threshold: float = 0.0
    below: Node | None = None
    above: Node | None = None


def grow_tree(sample: np.ndarray, leaf_rows: int, margin: float, random: np.random.Generator, numbers: Iterator[int],
              directions: int = 8) -> Node:
    """Split a sample of unit vectors until ``leaf_rows`` are left or no split parts them."""
    if len(sample) <= leaf_rows:
        return Node(next(numbers))
    tried = random.normal(size=(directions, sample.shape[1]))
    tried /= np.linalg.norm(tried, axis=1, keepdims=True)
    best = None
    for direction in tried:
        places = np.sort(sample @ direction)
        for threshold in np.quantile(places, np.linspace(0.3, 0.7, 9)):
            to_both = np.searchsorted(places, threshold + margin) - np.searchsorted(places, threshold - margin)
            if best is None or to_both < best[0]:
                best = to_both, direction, threshold
    _, direction, threshold = best
    places = sample @ direction
    below, above = sample[places <= threshold + margin], sample[places >= threshold - margin]
    if max(len(below), len(above)) > 0.9 * len(sample):
        return Node(next(numbers))
    return Node(-1, direction, float(threshold), grow_tree(below, leaf_rows, margin, random, numbers, directions),
                grow_tree(above, leaf_rows, margin, random, numbers, directions))


def find_leaves(node: Node, vectors: np.ndarray, rows: np.ndarray, margin: float, found: list[list[int]]) -> None:
    """Append to ``found`` the leaves that each of the given rows reaches."""
    if node.direction is None:
        for row in rows.tolist():
            found[row].append(node.leaf)
    elif len(rows):
        places = vectors[rows] @ node.direction
        find_leaves(node.below, vectors, rows[places <= node.threshold + margin], margin, found)
        find_leaves(node.above, vectors, rows[places >= node.threshold - margin], margin, found)


def _tile_links(least: float):
    """Links within one tile, or between two, as counts and hooks per vector."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = key
        rows = rows.sort_values("id", ignore_index=True)
        unit = matrix(rows["vector"])
        cosine = unit @ unit.T
        np.fill_diagonal(cosine, -1)
        close = cosine >= least
        if low != high:
            # The pairs within each tile belong to that tile's own task.
            tile = rows["tile"].to_numpy()
            close &= tile[:, None] != tile
        linked = np.flatnonzero(close.any(axis=1))
        rows, close = rows.iloc[linked], close[np.ix_(linked, linked)]
        earlier = [[x for x in leaves if x < leaf] for leaves in rows["leaves"]]
        columns = {x: k for k, x in enumerate(sorted({x for own in earlier for x in own}))}
        member = np.zeros((len(rows), len(columns)), np.float32)
        for row, own in enumerate(earlier):
            member[row, [columns[x] for x in own]] = 1
        close &= (member @ member.T) == 0
        n_links = close @ rows["copies"].to_numpy(np.int64) if len(rows) else np.empty(0, np.int64)
        # Hooking every vector onto its first neighbour, and all neighbours of a
        # vector onto that one, keeps the tile's components with few links.
        label = np.arange(len(rows))
        while len(rows):
            near = np.where(close, label, len(rows)).min(axis=1)
            lower = np.minimum(label, near)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "n_links": n_links, "root": ids[label]})[n_links > 0]

    return compare


def near_duplicate_vectors(df: DataFrame, least_cosine: float = 0.95, trees: int = 4, margin: float = 0.03, leaf_rows: int = 400,
                           tile_rows: int = 2000, sample_rows: int = 50_000, seed: int = 7, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """Links and components of all vectors with a cosine of at least ``least_cosine``.

    Returns, per row, the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and
    ``kept`` (id = component_id). Equal vectors are linked. Null and zero
    vectors and those with null or non-finite components link with nothing, as
    do rows without an id; others link with vectors of their length. The trees are fitted
    on at most ``sample_rows`` vectors of a length; all vectors are placed and compared.
    """
    classes = pin(distinct_vectors(df, id_column, vector_column), "distinct-vectors")
    scale = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = classes.select("id", "copies", F.transform("vector", lambda x: x / scale).alias("vector"))
    random, numbers = np.random.default_rng(seed), iter(range(1 << 30))
    forests = {}
    for length, n_vectors in count_by_length(unit).items():
        sample = sample_vectors(unit, length, sample_rows)
        share = min(1.0, sample_rows / n_vectors)
        forests[length] = [grow_tree(sample, max(20, int(leaf_rows * share)), margin, random, numbers) for _ in range(trees)]
    known = df.sparkSession.sparkContext.broadcast(forests)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found: list[list[int]] = [[] for _ in range(len(rows))]
            for length, places, vectors in by_length(rows["vector"]):
                reached: list[list[int]] = [[] for _ in places]
                for tree in known.value[length]:
                    find_leaves(tree, vectors, np.arange(len(places)), margin, reached)
                for place_in_rows, leaves in zip(places.tolist(), reached):
                    found[place_in_rows] = leaves
            yield rows.assign(leaves=found)

    placed = pin(unit.mapInPandas(place, "id long, copies long, vector array<double>, leaves array<int>"), "placed-vectors")
    members = placed.withColumn("leaf", F.explode("leaves"))
    tiles = members.groupBy("leaf").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")).where("tiles > 0")
    members = members.join(tiles, "leaf").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    found = members.groupBy("leaf", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")).applyInPandas(
        _tile_links(least_cosine), "id long, n_links long, root long")
    found = pin(found, "vector-links")

    counts = found.groupBy("id").agg(F.sum("n_links").alias("found"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    described = classes.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    rows = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    # Rows without an id were not part of any class.
    joined = rows.join(described, (rows["vector"] == described["vector"]) & rows["id"].isNotNull(), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
