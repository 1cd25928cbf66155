"""Verdicts kept by a stream against verdicts from all rows at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from judgeframe.operators.grading import submission_verdicts
from judgeframe.plans.streams import stream_submission_verdicts
from judgeframe.schemas import TABLES
from judgeframe.store import Store, table_path
from judgeframe.streaming.verdicts import current_verdicts, start_verdict_stream


def test_verdicts_follow_arrivals_in_any_order(spark, sf01, workdir):
    s = Store(spark, sf01)
    root, work = os.path.join(workdir, "store"), os.path.join(workdir, "work")
    s.solutions.write.parquet(table_path(root, "solutions"))
    s.challenge_tests.write.parquet(table_path(root, "challenge_tests"))
    runs = [s.runs.where(F.abs(F.xxhash64("solution_id", "test_id", "output")) % 3 == k) for k in range(3)]
    builds = [s.builds.where(F.abs(F.xxhash64("solution_id")) % 3 == k) for k in range(3)]
    for step in (2, 0, 1):
        if step != 1:
            runs[step].write.mode("append").parquet(table_path(root, "runs"))
            builds[step].write.mode("append").parquet(table_path(root, "builds"))
        else:
            # The last third, with rows that were delivered before.
            runs[1].union(runs[2]).write.mode("append").parquet(table_path(root, "runs"))
            builds[1].union(builds[0]).write.mode("append").parquet(table_path(root, "builds"))
        kept = stream_submission_verdicts(spark, root, work)
        now = Store(spark, root)
        whole = submission_verdicts(s.solutions, s.challenge_tests, now.runs, now.builds)
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, whole.collect()))
    # A restart without new rows changes nothing.
    assert sorted(map(tuple, stream_submission_verdicts(spark, root, work).collect())) == sorted(map(tuple, kept.collect()))


def test_neighbouring_solutions_share_a_state(spark, workdir):
    # Made-up rows: 1,000 solutions with a run each, of which some lack an exit code or an output.
    solutions = spark.range(1000).selectExpr("id", "1L AS user_id", "1L AS challenge_id", "'' AS code", "'go' AS language")
    tests = spark.createDataFrame([(1, 1, "", "4", 0)], "id long, challenge_id long, input_data string, expected_output string, created_at long")
    spark.range(1000).selectExpr(
        "id AS solution_id", "1L AS test_id", "IF(id % 7 = 0, NULL, string(id % 5)) AS output", "IF(id % 3 = 0, NULL, int(id % 2)) AS exit_code",
        "timestamp_seconds(id) AS recorded_at").write.parquet(f"{workdir}/runs")
    spark.createDataFrame([(5, "Error compiling: x", None), (6, "no disk", None)], "solution_id long, error string, recorded_at timestamp").write.parquet(f"{workdir}/builds")
    runs, builds = (spark.readStream.schema(TABLES[name]).parquet(f"{workdir}/{name}") for name in ("runs", "builds"))
    query = start_verdict_stream(runs, builds, solutions, tests, f"{workdir}/static", f"{workdir}/sink", f"{workdir}/checkpoint", state_partitions=2)
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) == 16
    kept = current_verdicts(spark, solutions, tests, f"{workdir}/sink")
    whole = submission_verdicts(solutions, tests, spark.read.parquet(f"{workdir}/runs"), spark.read.parquet(f"{workdir}/builds"))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, whole.collect()))
