"""Carrying out deletion requests on the whole store."""

from __future__ import annotations

import os

import pytest

from judgeframe.operators.deletions import PROCESS_DELETION_REQUESTS_SQL, apply_effects, deletion_effects
from judgeframe.plans.changes import process_deletion_requests
from judgeframe.schemas import STORED_TABLES
from judgeframe.store import Store
from tests.conftest import data_dir
from tests.oracle import compare, connect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effects_equal_reference_sql_and_a_rerun_changes_nothing(spark, folder, workdir):
    root, out = os.path.join(data_dir(), folder), os.path.join(workdir, "out")
    ok, why = compare(process_deletion_requests(spark, root, out=out), connect(root), PROCESS_DELETION_REQUESTS_SQL)
    assert ok, why
    after = [Store(spark, out).table(name) for name in STORED_TABLES]
    assert deletion_effects(Store(spark, root).deletion_requests, *after).isEmpty()


def test_remaining_rows(spark):
    # A small store made up for the test.
    tables = {
        "users": spark.createDataFrame([(1,), (2,)], "id long"),
        "challenges": spark.createDataFrame([(10, 0), (11, 5)], "id long, test_count long"),
        "challenge_tests": spark.createDataFrame([(20, 10), (21, 10), (22, 11), (23, 99)], "id long, challenge_id long"),
        "solutions": spark.createDataFrame(
            [(30, 1, 10), (31, 2, 10), (32, 2, 11), (33, 2, 10)], "id long, user_id long, challenge_id long"),
        "user_completed_challenges": spark.createDataFrame(
            [(1, 10, 30), (2, 10, 31), (2, 11, 32), (2, 12, 77), (2, 13, 33)],
            "user_id long, challenge_id long, best_solution_id long"),
    }
    # User 1, challenge 11, solutions 31 and 77 (not stored), test 20 twice, and 99, a challenge only a test names.
    requests = spark.createDataFrame(
        [(1, None, None, None), (None, 11, None, None), (None, None, 31, None), (None, None, 77, None),
         (None, None, None, 20), (None, None, None, 20), (None, 99, None, None)],
        "user_id long, challenge_id long, solution_id long, test_id long")
    effects = deletion_effects(requests, *tables.values())
    left = {name: sorted(tuple(r) for r in apply_effects(df, name, effects).collect()) for name, df in tables.items()}
    assert left["users"] == [(2,)]
    assert left["challenges"] == [(10, -1)]
    assert left["challenge_tests"] == [(21, 10)]
    assert left["solutions"] == [(33, 2, 10)]
    assert sorted(left["user_completed_challenges"], key=str) == [(2, 10, None), (2, 12, None), (2, 13, 33)]
