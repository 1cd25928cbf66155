"""Distributed ranks: positions within groups and consecutive ids.

A window ``row_number()`` without ``partitionBy`` runs in a single task, and a
window partitioned by a hot key (the warm-up challenge holds about a quarter
of all solutions) runs that key in one task too. These helpers rank without
either:

1. range-partition the rows on ``(group keys, order keys)`` and sort inside
   each partition, so a hot group is spread over several contiguous
   partitions;
2. number rows inside each partition with ``monotonically_increasing_id``
   (partition index in the upper bits, row index in the lower bits);
3. aggregate one small row per (partition, group): its size and first local
   index, and turn those into offsets with a window over that small table
   (a group spans at most as many rows there as partitions it touches);
4. join the offsets back on (partition, group).

The numbered rows are pinned with a reliable checkpoint before they are used
twice, so a retried task or a lost executor cannot renumber them.

The order must be total (end the order keys with a unique column) for ranks
to be reproducible; rows equal in every order key are interchangeable, so
either of them may take either rank. The numbering does not depend on how the
input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from judgeframe.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                name: str = "position", num_partitions: int | None = None,
                row_id: str | None = None, order_columns: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 1-based rank of each row among rows with the same
    ``keys`` (all rows when ``keys`` is empty), ordered by ``order``.

    ``order`` entries may be sort Columns (``F.desc(...)``, ``.asc_nulls_first()``).
    With ``row_id`` (a unique column), only the narrow projection of the id,
    the keys and ``order_columns`` (the columns ``order`` reads) is ranked and
    pinned, and ranks join back to the full rows by id, so wide columns are
    neither range-shuffled nor checkpointed.
    """
    if row_id is not None:
        needed = list(dict.fromkeys([row_id, *keys, *order_columns]))
        narrow = rank_within(df.select(*needed), keys, order, name=name, num_partitions=num_partitions)
        ranks = narrow.select(F.col(row_id).alias("__rid"), F.col(name).alias("__rank"))
        joined = df.join(ranks, df[row_id] == ranks["__rid"], "inner")
        return joined.drop("__rid").withColumnRenamed("__rank", name)
    spark = df.sparkSession
    key_cols = [F.col(k) for k in keys]
    order_cols = _as_cols(order)
    sort_cols = [c.asc_nulls_first() for c in key_cols] + order_cols

    # Without an explicit count, AQE coalesces adjacent range partitions to
    # its advisory size; merged partitions stay contiguous and in order, which
    # is all the numbering needs.
    ranged_input = (
        df.repartitionByRange(num_partitions, *sort_cols) if num_partitions else df.repartitionByRange(*sort_cols)
    )
    numbered = (
        ranged_input
        .sortWithinPartitions(*sort_cols)
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    # The numbered rows feed both the offsets and the final join. A reliable
    # checkpoint (in the shared spark.checkpoint.dir) pins them, so both read
    # the same numbering even if range bounds would be sampled twice or an
    # executor is lost.
    checkpoint_root(spark)
    numbered = numbered.checkpoint(eager=True)
    ranged = (
        numbered.withColumn("__part", F.shiftright(F.col("__mid"), _ROW_BITS))
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    stats = ranged.groupBy("__part", *keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first")
    )
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    stats = stats.select("__part", *keys, "__offset", "__first")
    if not keys:
        # One row per partition: a proven small side.
        stats = F.broadcast(stats)
    s = stats.select(
        F.col("__part").alias("__spart"), *[F.col(k).alias(f"__s_{k}") for k in keys],
        "__offset", "__first",
    )
    # Null-safe equality keeps rows whose group key is null.
    cond = F.col("__part") == F.col("__spart")
    for k in keys:
        cond = cond & ranged[k].eqNullSafe(F.col(f"__s_{k}"))
    joined = ranged.join(s, cond, "inner").drop("__spart", *[f"__s_{k}" for k in keys])
    return joined.withColumn(
        name, (F.col("__offset") + F.col("__local") - F.col("__first") + 1).cast("bigint")
    ).drop("__mid", "__part", "__local", "__offset", "__first")


def max_id(table: DataFrame, column: str = "id") -> Column:
    """The table's largest ``column`` as a scalar subquery, or 0 when the table is empty."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def assign_ids(df: DataFrame, order: Sequence[Column | str], start_after: Column | int = 0,
               name: str = "id", keys: Sequence[str] | None = None) -> DataFrame:
    """Give rows consecutive ids ``start_after + 1, + 2, ...`` in ``order``.

    With ``keys``, columns that identify a row and that ``order`` reads, only these
    are ranked and the ids join back to the rows, so long texts are neither
    range-partitioned nor checkpointed.

    ``start_after`` is an int or a scalar Column, usually ``max_id(table)`` so
    new rows follow the table's largest id (from 1 if it is empty). The base is
    a scalar subquery evaluated once; no value goes through the Spark driver.
    """
    if keys is not None:
        return df.join(assign_ids(df.select(*keys), order, start_after, name), [*keys])
    base = F.lit(start_after) if isinstance(start_after, int) else start_after
    ranked = rank_within(df, [], order, name="__rank")
    return ranked.withColumn(name, (F.col("__rank") + base).cast("bigint")).drop("__rank")
