"""Keep every solution's verdict current while its runs and build failures arrive.

Runs and failed builds are two streams. Each run is compared with its test's expected
output when it arrives; the state then holds, for each test of a solution, the run that
counts, and what is known of the solution's builds. Rows may repeat, come in any order and
however late: a run replaces the one held only if it would be chosen over it among all
runs, so the verdict depends on which rows have arrived, never on when.

Solutions with neighbouring ids share one state, as setting up a state costs far more than
reading the few runs of a solution. Ids are given out in a row, so each state has its fill.

A micro-batch writes the new verdicts of the solutions it touched to a folder of its own
(see :mod:`judgeframe.streaming.counts`); the latest one of each solution is current.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from judgeframe.functions.labels import COMPILE_ERROR_PREFIX
from judgeframe.functions.text import trim_ws
from judgeframe.operators.changes import actual_test_counts
from judgeframe.operators.grading import number_tests, supported_language
from judgeframe.store import write_snapshot
from judgeframe.streaming.counts import batch_writer, start_with_state

_ID_BITS = 6  # 64 solutions share a state
# The run held for each solution and test, in columns. The worst build failure is held as a run of test -1 that exits with its kind.
_STATE = "solutions array<long>, tests array<int>, recorded array<long>, exits array<long>, outputs array<string>, passes array<int>"
_EVENT = ["solution_id", "test_index", "recorded", "exit_code", "output", "passed", "n_tests", "supported"]
_VERDICT = "solution_id long, n_passed long, status string"
_BUILD, _SYSTEM_ERROR, _COMPILE_ERROR = -1, 1, 2
_NO_TIME, _NO_EXIT, _NOT_JUDGED = -1 << 63, -1 << 32, -1  # stand for nulls, which come before all values


def verdict_of(runs: dict[int, tuple[int, int, str, int]], n_tests: int, supported: bool) -> tuple[int, str]:
    """Passed tests and status, from the run that counts for each test position:
    time, exit code, output and whether the output is right."""
    build = runs[_BUILD][1] if _BUILD in runs else None
    if not supported or build == _COMPILE_ERROR:
        return 0, "runtime_error"
    if build:
        return 0, "pending"
    first_error = min((test for test, run in runs.items() if run[1] not in (0, _NO_EXIT)), default=n_tests)
    results = [run[3] for test, run in runs.items() if test < first_error]
    passed = results.count(1)
    if first_error < n_tests:
        return passed, "runtime_error"
    if 0 in results:
        return passed, "wrong_answer"
    return passed, "accepted" if n_tests and passed == n_tests else "pending"


def _keep_current(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held: dict[int, dict[int, tuple]] = {}
    for solution, test, *run in zip(*state.get) if state.exists else ():
        held.setdefault(solution, {})[test] = tuple(run)
    touched = {}
    for rows in arrived:
        for solution, test, *run, n_tests, supported in zip(*(rows[name].tolist() for name in _EVENT)):
            runs, run = held.setdefault(solution, {}), tuple(run)
            # Python orders strings by code point, which is the order of their UTF-8 bytes.
            runs[test] = max(runs.get(test, run), run)
            touched[solution] = n_tests, supported
    columns = zip(*((solution, test, *run) for solution, runs in held.items() for test, run in runs.items()))
    state.update(tuple(map(list, columns)))
    yield pd.DataFrame([(solution, *verdict_of(held[solution], *known)) for solution, known in touched.items()],
                       columns=["solution_id", "n_passed", "status"])


def gradable(solutions: DataFrame, challenge_tests: DataFrame) -> DataFrame:
    """What a verdict needs to know of each solution: its challenge, the number of tests there, and its language's support."""
    counts = actual_test_counts(challenge_tests).withColumnRenamed("actual", "n_tests")
    found = solutions.select(F.col("id").alias("solution_id"), "challenge_id", supported_language("language").alias("supported"))
    return found.join(counts, "challenge_id", "left").withColumn("n_tests", F.coalesce("n_tests", F.lit(0)))


def solution_events(runs: DataFrame, builds: DataFrame, tests: DataFrame, known: DataFrame) -> DataFrame:
    """Runs and failed builds of known solutions in one form. Runs of tests of another challenge are left out."""
    def event(*values: Column | int | str) -> list[Column]:
        kinds = ("int", "long", "long", "string", "int")
        return [F.lit(value).cast(kind).alias(name) for name, kind, value in zip(_EVENT[1:6], kinds, values)]

    # Values are sent without nulls, as pandas has no nulls in whole numbers.
    passed = (trim_ws("output") == F.col("expected")).cast("int")
    of_runs = runs.join(tests, "test_id").join(known, ["solution_id", "challenge_id"]).select("solution_id", "n_tests", "supported", *event(
        F.col("test_index"), F.coalesce(F.unix_micros("recorded_at"), F.lit(_NO_TIME)), F.coalesce("exit_code", F.lit(_NO_EXIT)),
        F.coalesce("output", F.lit("")), F.coalesce(passed, F.lit(_NOT_JUDGED))))
    failure = F.when(F.col("error").startswith(COMPILE_ERROR_PREFIX), _COMPILE_ERROR).otherwise(_SYSTEM_ERROR)
    of_builds = builds.join(known, "solution_id").select("solution_id", "n_tests", "supported", *event(_BUILD, 0, failure, "", 0))
    return of_runs.union(of_builds)


def start_verdict_stream(runs: DataFrame, builds: DataFrame, solutions: DataFrame, challenge_tests: DataFrame, static_dir: str,
                         sink: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start keeping verdicts from the streams ``runs`` and ``builds``; changed verdicts go to ``sink``.

    What is needed of solutions and tests is first written to ``static_dir``, a new
    folder for every start. ``state_partitions`` is as in ``start_count_stream``.
    """
    expected = challenge_tests.select(F.col("id").alias("test_id"), trim_ws("expected_output").alias("expected"))
    tests = number_tests(challenge_tests).select("test_id", "challenge_id", "test_index").join(expected, "test_id")
    tests = write_snapshot(tests, f"{static_dir}/tests")
    known = write_snapshot(gradable(solutions, challenge_tests), f"{static_dir}/solutions")
    events = solution_events(runs, builds, tests, known).withColumn("neighbours", F.shiftright("solution_id", _ID_BITS))
    verdicts = events.groupBy("neighbours").applyInPandasWithState(
        _keep_current, _VERDICT, _STATE, "update", GroupStateTimeout.NoTimeout)
    writer = verdicts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_writer(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_state(runs.sparkSession, writer, state_partitions)


def current_verdicts(spark: SparkSession, solutions: DataFrame, challenge_tests: DataFrame, sink: str) -> DataFrame:
    """``(solution_id, n_tests, n_passed, status)`` for every solution, those without any run or build included."""
    try:
        emitted = spark.read.parquet(sink)
    except AnalysisException:  # no batch has written yet
        emitted = spark.createDataFrame([], f"{_VERDICT}, batch_id int")
    latest = emitted.groupBy("solution_id").agg(F.max_by(F.struct("n_passed", "status"), "batch_id").alias("verdict"))
    nothing_yet = F.when(F.col("supported"), F.lit("pending")).otherwise(F.lit("runtime_error"))
    return gradable(solutions, challenge_tests).join(latest, "solution_id", "left").select(
        "solution_id", "n_tests", F.coalesce("verdict.n_passed", F.lit(0)).cast("long").alias("n_passed"),
        F.coalesce("verdict.status", nothing_yet).alias("status"))
