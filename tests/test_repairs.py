"""Repairing a store: effects, written tables and reruns."""

from __future__ import annotations

import os

import pytest

from judgeframe.operators.changes import reconcile_test_counts
from judgeframe.operators.integrity import find_orphans
from judgeframe.operators.repairs import REPAIR_STORE_SQL
from judgeframe.plans.changes import repair_store
from judgeframe.schemas import STORED_TABLES
from judgeframe.store import Store, table_path
from tests.conftest import data_dir
from tests.oracle import compare, connect
from tests.test_merge_and_publish import CHALLENGES, COMPLETIONS, SOLUTIONS, TESTS, rows, store

USERS = "id long, username string, password string, created_at long, updated_at long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_equals_reference_sql_and_leaves_nothing_to_repair(spark, folder, workdir):
    root, out = os.path.join(data_dir(), folder), os.path.join(workdir, "out")
    ok, why = compare(repair_store(spark, root, out=out), connect(root), REPAIR_STORE_SQL)
    assert ok, why
    Store(spark, root).users.write.parquet(table_path(out, "users"))
    after = Store(spark, out)
    assert find_orphans({name: after.table(name) for name in STORED_TABLES}).isEmpty()
    assert reconcile_test_counts(after.challenges, after.challenge_tests).isEmpty()
    assert repair_store(spark, out).isEmpty()


def test_repaired_tables(spark, workdir):
    # A small store made up for the test: user 9 and challenge 99 are missing.
    root = store(
        spark, os.path.join(workdir, "store"),
        users=([(1, "a", "", 0, 0), (2, "a", "", 0, 0)], USERS),
        challenges=([(i, "t", "d", 1, n, 0, 7) for i, n in ((5, 1), (6, 3), (7, -2))], CHALLENGES),
        challenge_tests=([(20, 5, "", "", 0), (21, 6, "", "", 0), (22, 99, "", "", 0)], TESTS),
        solutions=([(k, u, c, "", "c", "pending", None, 0) for k, u, c in ((30, 1, 5), (31, 9, 5), (32, 1, 99))], SOLUTIONS),
        user_completed_challenges=([(1, 5, 0, 30), (2, 5, 0, 31), (2, 6, 0, None), (1, 6, 0, 404), (9, 5, 0, 30), (1, 99, 0, 32)], COMPLETIONS))
    out = os.path.join(workdir, "out")
    assert rows(repair_store(spark, root, out=out)) == sorted([
        ("challenge_tests", "22", "deleted", None), ("solutions", "31", "deleted", None), ("solutions", "32", "deleted", None),
        ("user_completed_challenges", "9,5", "deleted", None), ("user_completed_challenges", "1,99", "deleted", None),
        ("user_completed_challenges", "2,5", "changed", None), ("user_completed_challenges", "1,6", "changed", None),
        ("challenges", "6", "changed", 1), ("challenges", "7", "changed", 0)], key=repr)
    after = Store(spark, out)
    assert rows(after.challenges.select("id", "test_count", "updated_at")) == [(5, 1, 7), (6, 1, 7), (7, 0, 7)]
    assert rows(after.challenge_tests.select("id")) == [(20,), (21,)] and rows(after.solutions.select("id")) == [(30,)]
    assert rows(after.user_completed_challenges) == [(1, 5, 0, 30), (1, 6, 0, None), (2, 5, 0, None), (2, 6, 0, None)]
