"""Merging copies of problems and publishing new tests: results, written tables and reruns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from judgeframe.operators import merging, publishing
from judgeframe.plans.changes import merge_duplicate_challenges, publish_new_tests
from judgeframe.store import Store, table_path
from tests.conftest import data_dir
from tests.oracle import compare, connect

CHALLENGES = "id long, title string, description string, difficulty long, test_count long, created_at long, updated_at long"
TESTS = "id long, challenge_id long, input_data string, expected_output string, created_at long"
SOLUTIONS = "id long, user_id long, challenge_id long, code string, language string, status string, runtime_info string, created_at long"
COMPLETIONS = "user_id long, challenge_id long, completed_at long, best_solution_id long"


def store(spark, root: str, **tables: tuple[list[tuple], str]) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))
    return root


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_equals_reference_sql_and_loses_nothing(spark, folder, workdir):
    root, out = os.path.join(data_dir(), folder), os.path.join(workdir, "out")
    ok, why = compare(merge_duplicate_challenges(spark, root, out=out), connect(root), merging.MERGE_DUPLICATE_CHALLENGES_SQL)
    assert ok, why
    before, after = Store(spark, root), Store(spark, out)
    for name in ("challenge_tests", "solutions"):
        assert rows(before.table(name).drop("challenge_id")) == rows(after.table(name).drop("challenge_id"))
    assert merge_duplicate_challenges(spark, out).isEmpty()


def test_merged_tables(spark, workdir):
    # A small store made up for the test: 1, 5 and 9 are one problem.
    root = store(
        spark, os.path.join(workdir, "store"),
        challenges=([(i, "t", "d" if i != 7 else "D", 1, i, 0, 0) for i in (5, 1, 9, 7)], CHALLENGES),
        challenge_tests=([(20, 1, "", "", 0), (21, 5, "", "", 0), (22, 9, "", "", 0), (23, 7, "", "", 0), (24, 99, "", "", 0)], TESTS),
        solutions=([(30, 1, 9, "", "c", "accepted", None, 0), (31, 1, 7, "", "c", "accepted", None, 0)], SOLUTIONS),
        user_completed_challenges=([(1, 1, 50, 8), (1, 5, 40, None), (1, 9, 40, 30), (2, 9, 3, 4), (1, 7, 2, 31), (3, 99, 1, 1)], COMPLETIONS))
    out = os.path.join(workdir, "out")
    assert rows(merge_duplicate_challenges(spark, root, out=out)) == [(1, [5, 9], 2, 1, 3, 2)]
    after = Store(spark, out)
    assert rows(after.challenges.select("id", "test_count")) == [(1, 3), (7, 7)]
    assert rows(after.challenge_tests.select("id", "challenge_id")) == [(20, 1), (21, 1), (22, 1), (23, 7), (24, 99)]
    assert rows(after.solutions.select("id", "challenge_id")) == [(30, 1), (31, 7)]
    assert rows(after.user_completed_challenges) == [(1, 1, 40, None), (1, 7, 2, 31), (2, 1, 3, 4), (3, 99, 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publishing_equals_reference_sql_and_happens_once(spark, folder, workdir):
    root, out, again = os.path.join(data_dir(), folder), os.path.join(workdir, "out"), os.path.join(workdir, "again")
    ok, why = compare(publish_new_tests(spark, root, now=5, out=out), connect(root), publishing.PUBLISH_NEW_TESTS_SQL)
    assert ok, why
    assert publish_new_tests(spark, root, now=6, out=again, previous=out).isEmpty()
    for name in ("challenges", "challenge_tests", "solutions", "published_drafts"):
        assert rows(Store(spark, again).table(name)) == rows(Store(spark, out).table(name))


def test_published_tables(spark, workdir):
    # A small store made up for the test.
    at = "timestamp'2025-01-01'"
    root = store(
        spark, os.path.join(workdir, "store"),
        challenges=([(1, "t", "d", 1, 1, 0, 0), (2, "u", "d", 1, 0, 0, 0)], CHALLENGES),
        challenge_tests=([(10, 1, "", "ok", 0)], TESTS),
        solutions=([(30, 1, 1, "", "c", "accepted", "x", 0), (31, 1, 1, "", "c", "accepted", "x", 0), (32, 1, 1, "", "ada", "accepted", "x", 0),
                    (33, 1, 1, "", "go", "pending", None, 0), (34, 1, 2, "", "go", "accepted", None, 0)], SOLUTIONS),
        new_tests=([(8, 1, "b", "B", 0), (7, 1, "a", "A", 0), (7, 1, "a", "A", 0), (9, 5, "", "", 0), (3, 1, None, "", 0), (4, 1, "", None, 0)],
                   "draft_id long, challenge_id long, input_data string, expected_output string, offered_at long"))
    runs = spark.createDataFrame([(30, 10, "ok", 0), (31, 10, "", 1)], "solution_id long, test_id long, output string, exit_code int")
    runs.withColumn("recorded_at", F.expr(at)).write.parquet(table_path(root, "runs"))
    spark.createDataFrame([], "solution_id long, error string, recorded_at timestamp").write.parquet(table_path(root, "builds"))
    out = os.path.join(workdir, "out")
    to_run = publish_new_tests(spark, root, now=5, out=out)
    assert rows(to_run) == [(30, 11, 7, 1, True), (30, 12, 8, 2, True), (33, 11, 7, 1, False), (33, 12, 8, 2, False)]
    after = Store(spark, out)
    assert rows(after.challenge_tests.where("id > 10")) == [(11, 1, "a", "A", 5), (12, 1, "b", "B", 5)]
    assert rows(after.challenges.select("id", "test_count")) == [(1, 3), (2, 0)]
    assert rows(after.solutions.select("id", "status", "runtime_info")) == [
        (30, "pending", None), (31, "accepted", "x"), (32, "accepted", "x"), (33, "pending", None), (34, "accepted", None)]
    assert rows(after.table("rejected_drafts")) == [(3, "missing input"), (4, "missing expected output"), (9, "unknown challenge")]
