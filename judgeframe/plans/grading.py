"""Grading queries and the grade-and-record job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judgeframe.operators import grading as G
from judgeframe.session import new_work_dir
from judgeframe.store import Store, write_snapshot


def grade_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Per-test results of every graded solution, from recorded runs and builds."""
    s = Store(spark, root)
    return G.grade_outputs(s.solutions, s.challenge_tests, s.runs, s.builds)


def submission_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each stored solution's verdict with test and pass counts."""
    s = Store(spark, root)
    return G.submission_verdicts(s.solutions, s.challenge_tests, s.runs, s.builds)


def stop_at_first_error(spark: SparkSession, root: str) -> DataFrame:
    """Each solution's tests before its first run error, ignoring builds and language."""
    s = Store(spark, root)
    return G.stop_at_first_error(s.solutions, s.challenge_tests, s.runs)


def number_tests(spark: SparkSession, root: str) -> DataFrame:
    """Every test with its zero-based position in its challenge and its name."""
    return G.number_tests(Store(spark, root).challenge_tests)


def clean_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One run per (solution, test); keys with conflicting rows go to a conflicts table."""
    cleaned = G.clean_runs(Store(spark, root).runs)
    out = out or new_work_dir(spark, "clean_runs")
    kept = write_snapshot(cleaned, os.path.join(out, "runs_clean.parquet"))
    write_snapshot(kept.where(F.col("n_distinct") > 1), os.path.join(out, "run_conflicts.parquet"))
    return kept


def outputs_match(spark: SparkSession, root: str) -> DataFrame:
    """Every run of an existing test with whether its trimmed output matches."""
    s = Store(spark, root)
    return G.outputs_match_runs(s.runs, s.challenge_tests)


def output_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """The first five differing byte offsets of every failed test."""
    s = Store(spark, root)
    return G.output_mismatches(s.solutions, s.challenge_tests, s.runs, s.builds)


def classify_build_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every build failure as a user compile error (with its message) or a system error."""
    return G.classify_build_errors(Store(spark, root).builds)


def label_results(spark: SparkSession, root: str) -> DataFrame:
    """Every graded test result labelled Pass or Fail."""
    return G.label_results(grade_outputs(spark, root))


def expand_submission_tests(spark: SparkSession, root: str) -> DataFrame:
    """The outside runner's work list: each solution with each test of its challenge."""
    s = Store(spark, root)
    return G.expand_submission_tests(s.solutions, s.challenge_tests)


def derive_completions(spark: SparkSession, root: str) -> DataFrame:
    """Completions derived from solutions whose stored status is accepted."""
    return G.derive_completions(Store(spark, root).solutions)


def _graded_verdicts(spark: SparkSession, root: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Results and the verdict frame, written once to ``work`` and read back so
    the grading plan runs once for all the tables derived from it."""
    s = Store(spark, root)
    solutions, tests, runs, builds = s.solutions, s.challenge_tests, s.runs, s.builds
    pairs = write_snapshot(
        G.graded_pairs(solutions, tests, runs).select(
            "solution_id", "test_id", "test_index", "exit_code", "pass", "error", "first_error", "before_error"
        ),
        os.path.join(work, "graded_pairs.parquet"),
    )
    results, frame = G.verdict_frame(solutions, tests, runs, builds, pairs=pairs)
    results = write_snapshot(results, os.path.join(work, "grade_results.parquet"))
    frame = write_snapshot(frame, os.path.join(work, "_verdict_frame.parquet"))
    return results, frame


def merge_completions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored completions upserted with those derived from graded-accepted solutions."""
    out = out or new_work_dir(spark, "merge_completions")
    s = Store(spark, root)
    _, frame = G.verdict_frame(s.solutions, s.challenge_tests, s.runs, s.builds)
    accepted = frame.where(F.col("status") == "accepted").select(F.col("solution_id").alias("id"))
    derived = G.derive_completions(s.solutions.join(accepted, "id", "left_semi"), accepted=F.lit(True))
    merged = G.merge_completions(s.user_completed_challenges, derived)
    return write_snapshot(merged, os.path.join(out, "user_completed_challenges.parquet"))


def challenge_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Per challenge: stored solutions, graded-accepted ones and distinct solvers."""
    s = Store(spark, root)
    verdicts = G.submission_verdicts(s.solutions, s.challenge_tests, s.runs, s.builds)
    return G.challenge_acceptance(s.challenges, s.solutions, verdicts)


def update_solution_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored statuses overwritten by graded verdicts (runtime information cleared)."""
    from judgeframe.operators.changes import update_solution_status as apply_status

    out = out or new_work_dir(spark, "update_solution_status")
    s = Store(spark, root)
    verdicts = G.submission_verdicts(s.solutions, s.challenge_tests, s.runs, s.builds)
    changes = verdicts.select(F.col("solution_id").alias("id"), "status", F.lit(None).cast("string").alias("runtime_info"))
    # Checked for repeated ids and then applied: written once, so grading runs once.
    changes = write_snapshot(changes, os.path.join(out, "status_changes.parquet"))
    updated, _unmatched = apply_status(s.solutions, changes)
    snap = write_snapshot(updated, os.path.join(out, "solutions.parquet"))
    return snap.select("id", "status", "runtime_info")


def grade_and_record(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grade every solution and record the outcome.

    Writes under ``out``: ``grade_results`` (per-test results),
    ``submission_verdicts``, the new ``solutions`` snapshot (status and
    runtime information from the verdicts) and the merged
    ``user_completed_challenges``. Returns the new solutions snapshot. The
    output depends only on the input tables, so a rerun writes the same tables.
    """
    out = out or new_work_dir(spark, "grade_and_record")
    s = Store(spark, root)
    _results, frame = _graded_verdicts(spark, root, out)
    verdicts = write_snapshot(
        frame.select("solution_id", "n_tests", "n_passed", "status"),
        os.path.join(out, "submission_verdicts.parquet"),
    )
    info = frame.select("solution_id", F.col("status").alias("__status"), G.runtime_info(frame).alias("__info"))
    stored = s.solutions
    solutions = stored.join(info, stored["id"] == info["solution_id"], "left").select(
        "id", "user_id", "challenge_id", "code", "language",
        F.coalesce(F.col("__status"), F.col("status")).alias("status"),
        F.when(F.col("solution_id").isNotNull(), F.col("__info")).otherwise(F.col("runtime_info")).alias("runtime_info"),
        "created_at",
    )
    new_solutions = write_snapshot(solutions, os.path.join(out, "solutions.parquet"))
    accepted = verdicts.where(F.col("status") == "accepted").select(F.col("solution_id").alias("id"))
    derived = G.derive_completions(new_solutions.join(accepted, "id", "left_semi"), accepted=F.lit(True))
    merged = G.merge_completions(s.user_completed_challenges, derived)
    write_snapshot(merged, os.path.join(out, "user_completed_challenges.parquet"))
    return new_solutions
