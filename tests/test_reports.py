"""Reports on graded solutions equal their reference SQL."""

from __future__ import annotations

import os

import pytest

from judgeframe.operators import reports as OR
from judgeframe.plans import reports as PR
from tests.conftest import data_dir
from tests.oracle import compare, connect

CASES = {
    "leaderboard": (PR.leaderboard, OR.LEADERBOARD_SQL),
    "user_progress": (PR.user_progress, OR.USER_PROGRESS_SQL),
    "activity_report": (PR.activity_report, OR.ACTIVITY_REPORT_SQL),
    "audit_tests": (PR.audit_tests, OR.AUDIT_TESTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_reference_sql(spark, folder, name):
    root = os.path.join(data_dir(), folder)
    query, sql = CASES[name]
    ok, why = compare(query(spark, root), connect(root), sql)
    assert ok, f"{name} at {folder}: {why}"


def test_progress_of_given_users_is_their_part_of_all(spark, sf001):
    rows = PR.user_progress(spark, sf001).collect()
    chosen = sorted({r.user_id for r in rows})[:3]
    found = PR.user_progress(spark, sf001, chosen).collect()
    assert sorted(found, key=str) == sorted((r for r in rows if r.user_id in chosen), key=str)


def test_users_stay_active_for_30_days(spark):
    day = 86400
    users = spark.createDataFrame([(1, 5), (2, day * 40 + 1), (3, -1)], "id long, created_at long")
    made = [(1, 1, 0), (2, 1, day - 1), (3, 9, day * 3), (4, 1, day * 10), (5, 2, day * 29), (6, 2, day * 30), (7, 1, day * 40)]
    solutions = spark.createDataFrame(made, "id long, user_id long, created_at long")
    verdicts = spark.createDataFrame([(1, "accepted"), (2, "pending"), (3, "accepted"), (7, "wrong_answer")], "solution_id long, status string")
    found = OR.activity_report(users, solutions, verdicts).orderBy("day_start").collect()
    assert [(r.day_start // day, *r[1:]) for r in found] == [
        (-1, 1, 0, 0, 0, 0), (0, 1, 2, 1, 1, 1), (3, 0, 1, 1, 1, 2), (10, 0, 1, 0, 1, 2), (29, 0, 1, 0, 1, 3), (30, 0, 1, 0, 1, 3),
        (40, 1, 1, 0, 1, 2)]
