"""A Merkle manifest of a table: one digest vouches for every row, short proofs check single ones.

Rows are leaves. The leaves of a group, in the order of their ids, are folded in runs
of 16 until one digest is left, and so are the digests of all groups.

A leaf's place is found by rank, without sorting rows. The ids of a group form a
bitmap of which only words with a bit set are stored, each with the number of rows
before it. That directory has levels of at most 512 words, so no group is held by one
task. A place is the count at its word plus the lower bits set there. Rows then meet
in arrays keyed by the run they belong to, and each level of the tree is one more
grouping of a sixteenth of the rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from judgeframe.llm.work import pin
from judgeframe.operators.ranking import rank_within

_NO_ID = -(1 << 58)  # the word of rows without an id, before all others
_DIRECTORY_BITS = 9


class Manifest(NamedTuple):
    """``root``, the digest of the table (None if it is empty), and ``rows``: the given columns
    with ``subroot``, the digest of the row's group, and ``path``, the digests beside it up to the root."""

    root: str | None
    rows: DataFrame


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row's values, each written as its length in bytes, ``:`` and itself, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf's digest and the digests beside its path."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda so_far, run: F.sha2(F.concat(run["before"], so_far, run["after"]), 256))


def build_manifest(rows: DataFrame, group_column: str, id_column: str, digest_column: str, fanout: int = 16) -> Manifest:
    """The tree over ``rows``, which should be narrow: all their columns travel to their places.

    Groups follow each other as text, null first; rows without an id come first in
    their group. Rows that share an id are leaves of their own, in the order of their
    digests. The ids are whole numbers.
    """
    number = F.col(id_column).cast("long")
    leaves = pin(rows.select(
        F.coalesce(F.concat(F.lit("."), F.col(group_column).cast("string")), F.lit("")).alias("tree"),  # sorts as the groups do
        F.coalesce(F.shiftright(number, 6), F.lit(_NO_ID)).alias("word"), F.coalesce(number.bitwiseAND(63), F.lit(0)).cast("int").alias("bit"),
        F.col(digest_column).alias("digest"), F.struct(*rows.columns).alias("row")), "manifest-leaves")
    levels = _fold_runs(_placed(leaves), fanout)
    subroots = levels[-1].select("tree", "digest")
    # The groups' digests are the leaves of one more tree.
    ranked = rank_within(subroots, [], ["tree"]).select(
        F.lit("").alias("tree"), (F.col("position") - 1).alias("place"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("row"))
    top = _fold_runs(ranked.withColumn("size", F.lit(subroots.count())), fanout)
    root = top[-1].first()
    start = top[-1].select("tree", "run", F.array().cast("array<struct<before:string,after:string>>").alias("path"), F.lit(None).cast("string").alias("subroot"))
    of_groups = _paths(top, start, fanout).select("row.tree", F.lit(0).cast("long").alias("run"), "path", "row.subroot")
    found = _paths(levels, of_groups, fanout)
    return Manifest(root["digest"] if root else None, found.select("row.*", "subroot", "path"))


def _placed(leaves: DataFrame) -> DataFrame:
    """The leaves with their ``place`` in the tree, from 0, and the tree's ``size``."""
    ids = leaves.groupBy("tree", "word", "bit").agg(F.count("*").alias("n"))
    again = F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("n")))
    words = pin(ids.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("n").alias("n"), F.collect_list(again).alias("repeated")), "manifest-bitmap")
    low, high = words.agg(F.min("word"), F.max("word")).first()
    directory = _directory(words, low or 0, high or 0)
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    repeated_below = F.aggregate("repeated", F.lit(0).cast("long"), lambda total, id_: total + F.when(id_["bit"] < F.col("bit"), id_["n"]).otherwise(0))
    found = leaves.join(directory, ["tree", "word"]).withColumn("place", F.col("start") + below + repeated_below)
    if not words.where(F.size("repeated") > 0).isEmpty():
        shares_id = F.exists("repeated", lambda id_: id_["bit"] == F.col("bit"))
        among = rank_within(found.where(shares_id), ["tree", "place"], ["digest"], name="nth")
        found = found.where(~shares_id).unionByName(among.withColumn("place", F.col("place") + F.col("nth") - 1).drop("nth"))
    return found.select("tree", "place", "size", "digest", "row")


def _directory(words: DataFrame, low: int, high: int) -> DataFrame:
    """The words with ``start``, the number of rows in earlier words of the tree, and the tree's ``size``."""
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy("tree", "block").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if high - low < 1 << _DIRECTORY_BITS:
        whole = F.sum("n").over(Window.partitionBy("tree", "block"))
        return words.withColumn("block", F.lit(0)).withColumns({"start": earlier, "size": whole}).drop("block", "n")
    words = words.withColumn("block", F.shiftright("word", _DIRECTORY_BITS))
    blocks = words.groupBy("tree", F.col("block").alias("word")).agg(F.sum("n").alias("n"))
    above = _directory(blocks, low >> _DIRECTORY_BITS, high >> _DIRECTORY_BITS).select(
        "tree", F.col("word").alias("block"), F.col("start").alias("block_start"), "size")
    return words.withColumn("within", earlier).join(above, ["tree", "block"]).withColumn(
        "start", F.col("block_start") + F.col("within")).drop("block", "n", "within", "block_start")


def _fold_runs(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The levels of all trees from the leaves up, each a table of runs with the ``nodes`` in them and their
    ``digest``. A tree that is down to one node keeps it unchanged through further levels."""
    levels = []
    while True:
        node = F.struct((F.col("place") % fanout).cast("int").alias("slot"), "digest", "row")
        runs = nodes.groupBy("tree", F.floor(F.col("place") / fanout).alias("run")).agg(F.max("size").alias("size"), F.collect_list(node).alias("nodes"))
        runs = runs.withColumn("nodes", F.array_sort("nodes", lambda a, b: a["slot"] - b["slot"]))
        digest = F.when(F.col("size") == 1, F.col("nodes")[0]["digest"]).otherwise(F.sha2(F.array_join("nodes.digest", ""), 256))
        levels.append(pin(runs.withColumn("digest", digest), "manifest-level"))
        if (levels[-1].agg(F.max("size")).first()[0] or 1) <= fanout:
            return levels
        nodes = levels[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / fanout).alias("size"), "digest", F.lit(None).cast("string").alias("row"))


def _paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves of all trees with the ``path`` up from each, given the paths up from the last nodes."""
    for runs in reversed(levels):
        digests = F.col("nodes.digest")

        def beside(node: Column) -> Column:
            before = F.array_join(F.slice(digests, F.lit(1), node["slot"]), "")
            after = F.array_join(F.slice(digests, node["slot"] + 2, F.lit(fanout)), "")
            return F.struct(before.alias("before"), after.alias("after"))

        node = F.explode(F.transform("nodes", lambda n: F.struct(n["slot"].alias("slot"), n["row"].alias("row"), beside(n).alias("beside")))).alias("node")
        met = runs.join(above, ["tree", "run"]).select("tree", "run", "size", "path", "subroot", node)
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array("node.beside"), F.col("path")))
        above = met.select("tree", (F.col("run") * fanout + F.col("node.slot")).alias("run"), path.alias("path"), "subroot", F.col("node.row").alias("row"))
        if runs is not levels[0]:
            above = above.drop("row")
    return above
