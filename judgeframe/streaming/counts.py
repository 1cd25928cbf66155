"""Keep per-challenge test counts from a stream of test changes.

A change (insert, delete or move of a test) is identified by its change id and
counts once, however late or often it arrives. The ids seen are the stream's only
state: a bitmap for every range of 4096 ids, or the places in it while they are few.
Ids given out in a row take about a bit each. No watermark is needed.

New changes become signed deltas. ``foreachBatch`` writes each micro-batch's sum per
challenge to a new folder ``<sink>/batch_id=<n>/attempt=<id>``; a batch replayed after
a failure writes another attempt with the same rows, and readers take each row of a
batch once, so nothing is ever overwritten or deleted. The current counts are the
stored number of tests plus all deltas.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from judgeframe.operators.changes import actual_test_counts, change_deltas, sum_deltas


_IDS = 4096  # in a range
_FEW = _IDS // 16  # places of two bytes take less room than the bitmap below this


def mark_seen(seen: bytes, places: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Add places to the ones seen in a range; also tells which of them are new, each the first time it occurs."""
    marked = np.zeros(_IDS, bool)
    if len(seen) < _IDS // 8:
        marked[np.frombuffer(seen, "<u2")] = True
    else:
        marked[:] = np.unpackbits(np.frombuffer(seen, np.uint8))
    first = np.zeros(len(places), bool)
    first[np.unique(places, return_index=True)[1]] = True
    new = first & ~marked[places]
    marked[places] = True
    found = np.flatnonzero(marked)
    return found.astype("<u2").tobytes() if len(found) < _FEW else np.packbits(marked).tobytes(), new


def _keep_new(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = state.get[0] if state.exists else b""
    for rows in arrived:
        seen, new = mark_seen(seen, rows["place"].to_numpy())
        yield rows.loc[new, ["old", "new", "had_old", "has_new"]]
    state.update((seen,))


def new_deltas(changes: DataFrame) -> DataFrame:
    """The deltas of the changes of a stream that have not arrived before."""
    old, new = F.col("old_challenge_id"), F.col("new_challenge_id")
    # Changes without any challenge have no delta. Ids are sent without nulls, as pandas has no nulls in whole numbers.
    rows = changes.where(old.isNotNull() | new.isNotNull()).select(
        F.shiftright("change_id", 12).alias("range"), F.col("change_id").bitwiseAND(_IDS - 1).cast("int").alias("place"),
        F.coalesce(old, new).alias("old"), F.coalesce(new, old).alias("new"), old.isNotNull().alias("had_old"), new.isNotNull().alias("has_new"))
    fresh = rows.groupBy("range").applyInPandasWithState(
        _keep_new, "old long, new long, had_old boolean, has_new boolean", "seen binary", "update", GroupStateTimeout.NoTimeout)
    return change_deltas(fresh.select(
        F.when(F.col("had_old"), F.col("old")).alias("old_challenge_id"), F.when(F.col("has_new"), F.col("new")).alias("new_challenge_id")),
        keep_zero=True)


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch to a new folder below ``sink``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each attempt of a batch writes a folder of its own; a batch replayed
        # after a failure adds another attempt with the same rows.
        batch.write.mode("errorifexists").parquet(f"{sink}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def start_count_stream(spark: SparkSession, changes_dir: str, sink: str, checkpoint: str,
                       file_glob: str | None = None, available_now: bool = True, schema=None,
                       max_files_per_trigger: int | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Start keeping test counts from the change files arriving in ``changes_dir``; each batch's deltas go to ``sink``.

    ``state_partitions`` fixes the number of state partitions of a new query
    (Spark takes it from ``spark.sql.shuffle.partitions`` when the query first
    starts and keeps it in the checkpoint); a restarted query keeps its own.
    """
    reader = spark.readStream.format("parquet")
    if schema is None:
        schema = spark.read.parquet(changes_dir if file_glob is None else f"{changes_dir}/{file_glob}").schema
    reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    write = batch_writer(sink)
    writer = new_deltas(reader.load(changes_dir)).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint).foreachBatch(lambda batch, batch_id: write(sum_deltas(batch), batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state(spark, writer, state_partitions)


def start_with_state(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None) -> StreamingQuery:
    """Start a stateful query with a number of state partitions of its own."""
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def summed_deltas(spark: SparkSession, sink: str) -> DataFrame:
    """The sum of all deltas emitted per challenge."""
    try:
        emitted = spark.read.parquet(sink)
    except AnalysisException:  # no batch has written yet
        return spark.createDataFrame([], "challenge_id bigint, delta bigint")
    # Attempts of one batch hold the same rows, as far as each got, so each row counts once.
    return sum_deltas(emitted.groupBy("batch_id", "challenge_id").agg(F.max("delta").alias("delta")))


def current_counts(challenges: DataFrame, challenge_tests: DataFrame, sums: DataFrame) -> DataFrame:
    """``(challenge_id, test_count)`` for every challenge and every id seen in a
    change: the stored number of tests plus the summed deltas."""
    ids = challenges.select(F.col("id").alias("challenge_id")).unionByName(sums.select("challenge_id")).distinct()
    actual = actual_test_counts(challenge_tests)
    return ids.join(actual, "challenge_id", "left").join(sums, "challenge_id", "left").select(
        "challenge_id",
        (F.coalesce(F.col("actual"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).cast("bigint").alias("test_count"),
    )
