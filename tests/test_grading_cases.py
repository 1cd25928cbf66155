"""Grading on hand-built tables: stop at the first error, verdicts, retries."""

from __future__ import annotations

import datetime as dt

from judgeframe.operators import grading as G

T0 = dt.datetime(2025, 1, 1)


def _tables(spark, cases):
    """cases: name -> (language, outcomes, builds). Outcomes per test in order:
    'pass', 'fail', 'exit' (exit code 1, right output) or None (no run)."""
    solutions, tests, runs, builds = [], [], [], []
    next_test = 100
    for n, (name, (language, outcomes, build)) in enumerate(sorted(cases.items()), start=1):
        cid = n
        solutions.append((n, 1, cid, "code", language, "pending", None, 1000 + n))
        for outcome in outcomes:
            next_test += 1
            tests.append((next_test, cid, "in", "ok\n", 1))
            if outcome is not None:
                out = "ok" if outcome in ("pass", "exit") else "bad"
                runs.append((n, next_test, out, 1 if outcome == "exit" else 0, T0))
        if build:
            builds.append((n, build, T0))
    sdf = spark.createDataFrame(solutions, "id bigint, user_id bigint, challenge_id bigint, code string, "
                                           "language string, status string, runtime_info string, created_at bigint")
    tdf = spark.createDataFrame(tests, "id bigint, challenge_id bigint, input_data string, expected_output string, "
                                       "created_at bigint")
    rdf = spark.createDataFrame(runs, "solution_id bigint, test_id bigint, output string, exit_code int, "
                                      "recorded_at timestamp")
    bdf = spark.createDataFrame(builds, "solution_id bigint, error string, recorded_at timestamp")
    ids = {name: n for n, name in enumerate(sorted(cases), start=1)}
    return sdf, tdf, rdf, bdf, ids


CASES = {
    # name: (language, outcomes in test order, build error)
    "all_pass": ("go", ["pass", "pass"], None),
    "one_fail": ("c", ["pass", "fail", "pass"], None),
    "error_middle": ("cpp", ["pass", "exit", "pass"], None),
    "error_first": ("rust", ["exit", "pass"], None),
    "missing_run": ("go", ["pass", None], None),
    "no_tests": ("go", [], None),
    "compile_error": ("go", ["pass"], "Error compiling go program:\nsyntax error"),
    "system_error": ("go", ["pass"], "Error creating go program file:\ndisk full"),
    "bad_language": ("Go", ["pass"], None),
    "spaced_language": (" rust", ["pass"], None),
}

# name: (result rows, n_passed, status)
EXPECTED = {
    "all_pass": (2, 2, "accepted"),
    "one_fail": (3, 2, "wrong_answer"),
    "error_middle": (1, 1, "runtime_error"),
    "error_first": (0, 0, "runtime_error"),
    "missing_run": (2, 1, "pending"),
    "no_tests": (0, 0, "pending"),
    "compile_error": (0, 0, "runtime_error"),
    "system_error": (0, 0, "pending"),
    "bad_language": (0, 0, "runtime_error"),
    "spaced_language": (0, 0, "runtime_error"),
}


def test_results_and_verdicts(spark):
    s, t, r, b, ids = _tables(spark, CASES)
    results = G.grade_outputs(s, t, r, b).collect()
    verdicts = {v.solution_id: v for v in G.submission_verdicts(s, t, r, b).collect()}
    for name, (n_rows, n_passed, status) in EXPECTED.items():
        sid = ids[name]
        mine = sorted((x for x in results if x.solution_id == sid), key=lambda x: x.test_index)
        assert len(mine) == n_rows, name
        assert [x.name for x in mine] == [f"Test #{i}" for i in range(n_rows)], name
        v = verdicts[sid]
        assert (v.n_passed, v.status) == (n_passed, status), name
        assert v.n_tests == len(CASES[name][1]), name
    missing = [x for x in results if x.solution_id == ids["missing_run"]]
    assert sorted(x.test_index for x in missing if x["pass"] is None) == [1]


def test_retries_redeliveries_and_foreign_runs(spark):
    s = spark.createDataFrame(
        [(1, 1, 1, "c", "go", "pending", None, 1)],
        "id bigint, user_id bigint, challenge_id bigint, code string, language string, status string, "
        "runtime_info string, created_at bigint",
    )
    t = spark.createDataFrame(
        [(10, 1, "", "42", 1), (11, 1, "", "x", 1), (20, 2, "", "y", 1)],
        "id bigint, challenge_id bigint, input_data string, expected_output string, created_at bigint",
    )
    later = T0 + dt.timedelta(hours=5)
    r = spark.createDataFrame(
        [
            (1, 10, "41", 0, T0), (1, 10, "42\n", 0, later), (1, 10, "42\n", 0, later),  # retry then redelivery
            (1, 11, "x", 0, T0), (1, 11, "x", 3, T0),  # a tie on time: the larger exit code wins
            (1, 20, "y", 0, T0),  # a run of another challenge's test is ignored
            (99, 10, "42", 0, T0),  # an unknown solution is ignored
        ],
        "solution_id bigint, test_id bigint, output string, exit_code int, recorded_at timestamp",
    )
    b = spark.createDataFrame([], "solution_id bigint, error string, recorded_at timestamp")
    res = sorted((x.test_id, x["pass"]) for x in G.grade_outputs(s, t, r, b).collect())
    assert res == [(10, True)]
    v = G.submission_verdicts(s, t, r, b).first()
    assert (v.n_tests, v.n_passed, v.status) == (2, 1, "runtime_error")
    cleaned = {(x.solution_id, x.test_id): x for x in G.clean_runs(r).collect()}
    assert (cleaned[(1, 10)].n_rows, cleaned[(1, 10)].n_distinct, cleaned[(1, 10)].output) == (3, 2, "42\n")
    assert cleaned[(1, 11)].exit_code == 3


def test_output_tie_goes_to_larger_output(spark):
    r = spark.createDataFrame(
        [(1, 1, "b", 0, T0), (1, 1, "a", 0, T0), (1, 1, "é", 0, T0)],
        "solution_id bigint, test_id bigint, output string, exit_code int, recorded_at timestamp",
    )
    # Byte-wise, 'é' (C3 A9) sorts after 'b'.
    assert G.chosen_runs(r).first().output == "é"


def test_merge_completions(spark):
    stored = spark.createDataFrame(
        [(1, 1, 100, 5), (1, 2, 100, None), (2, 1, 50, 7), (3, 3, 10, 9)],
        "user_id bigint, challenge_id bigint, completed_at bigint, best_solution_id bigint",
    )
    derived = spark.createDataFrame(
        [(1, 1, 90, 11), (1, 2, 200, 12), (2, 1, 50, 13), (4, 4, 1, 14)],
        "user_id bigint, challenge_id bigint, completed_at bigint, best_solution_id bigint",
    )
    merged = {(x.user_id, x.challenge_id): (x.completed_at, x.best_solution_id)
              for x in G.merge_completions(stored, derived).collect()}
    assert merged == {(1, 1): (90, 11), (1, 2): (100, 12), (2, 1): (50, 7), (3, 3): (10, 9), (4, 4): (1, 14)}
    again = {(x.user_id, x.challenge_id): (x.completed_at, x.best_solution_id)
             for x in G.merge_completions(G.merge_completions(stored, derived), derived).collect()}
    assert again == merged


def test_derive_completions_ties(spark):
    s = spark.createDataFrame(
        [(5, 1, 1, "accepted", 10), (3, 1, 1, "accepted", 10), (2, 1, 1, "wrong_answer", 1), (9, 1, 2, "accepted", 4)],
        "id bigint, user_id bigint, challenge_id bigint, status string, created_at bigint",
    )
    got = {(x.user_id, x.challenge_id): (x.completed_at, x.best_solution_id) for x in G.derive_completions(s).collect()}
    assert got == {(1, 1): (10, 3), (1, 2): (4, 9)}


def test_hot_challenge_is_split_and_graded_right(spark):
    """A third of all solutions on one challenge: with sort-merge joins forced
    and small skew thresholds, AQE splits the hot partition, and every
    verdict still follows the rules."""
    import contextlib
    import io

    from pyspark.sql import functions as F

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        n = 12000
        sol = spark.range(n).select(
            (F.col("id") + 1).alias("id"), (F.col("id") % 50).alias("user_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).alias("challenge_id"),
            F.lit("c").alias("code"), F.lit("go").alias("language"), F.lit("pending").alias("status"),
            F.lit(None).cast("string").alias("runtime_info"), F.col("id").alias("created_at"),
        )
        tests = spark.range(1, 100).select(
            (F.col("id") + 10**6).alias("id"), F.col("id").alias("challenge_id"), F.lit("").alias("input_data"),
            F.lit("ok").alias("expected_output"), F.lit(0).alias("created_at"),
        )
        # every solution's run passes, except those of solutions divisible by 7, which print "no"
        runs = sol.join(tests, "challenge_id").select(
            sol["id"].alias("solution_id"), tests["id"].alias("test_id"),
            F.when(sol["id"] % 7 == 0, F.lit("no")).otherwise(F.lit("ok")).alias("output"),
            F.lit(0).alias("exit_code"), F.lit(T0).alias("recorded_at"),
        )
        builds = spark.createDataFrame([], "solution_id bigint, error string, recorded_at timestamp")
        df = G.submission_verdicts(sol, tests, runs, builds)
        rows = df.collect()
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            df.explain()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == n
    assert all(r.status == ("wrong_answer" if r.solution_id % 7 == 0 else "accepted") for r in rows)
    assert "isFinalPlan=true" in plan.getvalue() and "skew=true" in plan.getvalue()


def test_failed_build_hides_run_errors(spark):
    # Rows made up for the test: the file could not be created, yet a crashed run was recorded.
    stamp = dt.datetime(2025, 1, 1)
    solutions = spark.createDataFrame([(1, 5, "go")], "id long, challenge_id long, language string")
    tests = spark.createDataFrame([(7, 5, "x")], "id long, challenge_id long, expected_output string")
    runs = spark.createDataFrame(
        [(1, 7, "", 2, stamp)], "solution_id long, test_id long, output string, exit_code int, recorded_at timestamp")
    builds = spark.createDataFrame(
        [(1, "Error creating go program file:\ndisk full")], "solution_id long, error string")
    _, frame = G.verdict_frame(solutions, tests, runs, builds)
    assert frame.select("status", G.runtime_info(frame).alias("info")).first() == ("pending", None)
