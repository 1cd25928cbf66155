"""The streaming jobs run to completion over the files present now.

``trigger(availableNow=True)`` processes every file in the folder and stops;
run again on the same folders, the queries resume from their checkpoints.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from judgeframe.session import new_work_dir
from judgeframe.schemas import TABLES
from judgeframe.store import Store, stored_as_folder, table_path, write_snapshot
from judgeframe.streaming import counts as SC
from judgeframe.streaming import grading as SG
from judgeframe.streaming import verdicts as SV


def _source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder to stream table ``name`` from, and the files to take: all part
    files of a table stored as a folder, or the table's one file."""
    if stored_as_folder(spark, root, name):
        return table_path(root, name), None
    return root, f"{name}.parquet"


def stream_grade_outputs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Grade the store's runs file as a stream; returns the sink's rows."""
    work = work or new_work_dir(spark, "stream_grade")
    sink, checkpoint = os.path.join(work, "graded_runs"), os.path.join(work, "checkpoint")
    folder, files = _source(spark, root, "runs")
    q = SG.start_grade_stream(spark, folder, Store(spark, root).challenge_tests, sink, checkpoint,
                              file_glob=files, schema=TABLES["runs"], static_dir=os.path.join(work, "graded_tests.parquet"))
    q.awaitTermination()
    return spark.read.parquet(sink)


def stream_test_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Count tests per challenge from the store's change feed as a stream."""
    work = work or new_work_dir(spark, "stream_counts")
    sink, checkpoint = os.path.join(work, "deltas"), os.path.join(work, "checkpoint")
    # One state partition per core of the cluster.
    folder, files = _source(spark, root, "test_changes")
    q = SC.start_count_stream(spark, folder, sink, checkpoint, file_glob=files, schema=TABLES["test_changes"],
                              state_partitions=spark.sparkContext.defaultParallelism)
    q.awaitTermination()
    s = Store(spark, root)
    return SC.current_counts(s.challenges, s.challenge_tests, SC.summed_deltas(spark, sink))


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of table ``name`` as a stream."""
    folder, files = _source(spark, root, name)
    reader = spark.readStream.format("parquet").schema(TABLES[name])
    return (reader.option("pathGlobFilter", files) if files else reader).load(folder)


def stream_submission_verdicts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep verdicts from the store's runs and builds as streams; writes and returns the verdicts table.

    Run again with the same ``work`` folder, it takes in what has arrived since.
    """
    work = work or new_work_dir(spark, "stream_verdicts")
    s = Store(spark, root)
    sink, attempt = os.path.join(work, "changed_verdicts"), uuid.uuid4().hex
    q = SV.start_verdict_stream(
        _stream(spark, root, "runs"), _stream(spark, root, "builds"), s.solutions, s.challenge_tests, os.path.join(work, "static", attempt), sink,
        os.path.join(work, "checkpoint"), state_partitions=spark.sparkContext.defaultParallelism)
    q.awaitTermination()
    return write_snapshot(SV.current_verdicts(spark, s.solutions, s.challenge_tests, sink), os.path.join(work, "verdicts", attempt))
