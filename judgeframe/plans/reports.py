"""Reports on graded solutions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from judgeframe.operators import reports as R
from judgeframe.operators.catalog import lookup
from judgeframe.operators.grading import submission_verdicts
from judgeframe.store import Store


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """All users ranked by the number of challenges they solved."""
    s = Store(spark, root)
    return R.leaderboard(s.users, s.challenges, s.solutions, submission_verdicts(s.solutions, s.challenge_tests, s.runs, s.builds))


def user_progress(spark: SparkSession, root: str, user_ids: DataFrame | Iterable | None = None) -> DataFrame:
    """Each user's attempts at every challenge they tried, for all or the given users."""
    s = Store(spark, root)
    solutions = s.solutions if user_ids is None else lookup(s.solutions, "user_id", user_ids)
    return R.user_progress(s.users, s.challenges, solutions, submission_verdicts(solutions, s.challenge_tests, s.runs, s.builds))


def audit_tests(spark: SparkSession, root: str) -> DataFrame:
    """How many solutions pass, fail and crash on each stored test."""
    s = Store(spark, root)
    return R.audit_tests(s.challenge_tests, s.solutions, s.runs, s.builds)


def activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups, submissions and active users day by day."""
    s = Store(spark, root)
    return R.activity_report(s.users, s.solutions, submission_verdicts(s.solutions, s.challenge_tests, s.runs, s.builds))
