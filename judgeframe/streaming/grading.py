"""Grade runs as they arrive.

Each arriving run is joined to the static, numbered tests (a stream-static
join: no state is kept) and written once to an append-only Parquet sink. The
file sink's log together with the checkpoint makes the output exactly-once
across restarts. Rows are never revised, so a late run simply gets its own
row when it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from judgeframe.functions.text import trim_ws
from judgeframe.operators.grading import number_tests
from judgeframe.store import write_snapshot


def graded_tests(challenge_tests: DataFrame) -> DataFrame:
    """Static side: test id, position, name and trimmed expected output."""
    numbered = number_tests(challenge_tests)
    expected = challenge_tests.select(F.col("id").alias("test_id"), trim_ws("expected_output").alias("__exp"))
    return numbered.join(expected, "test_id").select("test_id", "test_index", "name", "__exp")


def grade_runs(runs: DataFrame, challenge_tests: DataFrame) -> DataFrame:
    """One row per run of an existing test: position, name, whether the run
    erred, and whether its output matches. Works on a stream or a batch."""
    return _grade_against(runs, graded_tests(challenge_tests))


def _grade_against(runs: DataFrame, static: DataFrame) -> DataFrame:
    return runs.join(static, "test_id").select(
        "solution_id", "test_id", "recorded_at", "test_index", "name",
        (F.col("exit_code") != 0).alias("error"),
        (trim_ws("output") == F.col("__exp")).alias("pass"),
    )


def start_grade_stream(spark: SparkSession, runs_dir: str, challenge_tests: DataFrame, sink: str,
                       checkpoint: str, file_glob: str | None = None, available_now: bool = True,
                       schema=None, max_files_per_trigger: int | None = None,
                       static_dir: str | None = None) -> StreamingQuery:
    """Start grading the run files arriving in ``runs_dir`` into the Parquet
    folder ``sink``. ``file_glob`` limits the files read (e.g. ``runs*.parquet``).

    With ``static_dir`` (a new folder), the numbered tests are written there
    once as Parquet: each micro-batch then scans that table instead of
    re-running the numbering and the join with the expected outputs, and the
    planner sizes the join from the table's files (a small table is
    broadcast).
    """
    reader = spark.readStream.format("parquet")
    if schema is None:
        schema = spark.read.parquet(runs_dir if file_glob is None else f"{runs_dir}/{file_glob}").schema
    reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    static = graded_tests(challenge_tests)
    if static_dir is not None:
        static = write_snapshot(static, static_dir)
    graded = _grade_against(reader.load(runs_dir), static)
    writer = graded.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)
