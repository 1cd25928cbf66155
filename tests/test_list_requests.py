"""Answers to requests for single lists."""

from __future__ import annotations

import os

import pytest

from judgeframe.operators.requests import ANSWER_LIST_REQUESTS_SQL, answer_list
from judgeframe.plans.catalog import answer_list_requests
from judgeframe.store import Store
from tests.conftest import data_dir
from tests.oracle import compare, connect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_answers_equal_reference_sql(spark, folder, workdir):
    root, out = os.path.join(data_dir(), folder), os.path.join(workdir, "out")
    ok, why = compare(answer_list_requests(spark, root, out=out), connect(root), ANSWER_LIST_REQUESTS_SQL)
    assert ok, why
    assert {"input_data", "expected_output"} <= set(Store(spark, out).table("answers_tests_for_challenge").columns)


def test_every_request_gets_the_full_list(spark):
    tests = spark.createDataFrame([(7, 1, "a"), (5, 1, "b"), (6, 2, "c")], "id long, challenge_id long, input_data string")
    tests = tests.selectExpr("*", "'' AS expected_output", "0L AS created_at")
    asked = [(1, "tests_for_challenge", None, 1), (1, "tests_for_challenge", None, 1), (2, "tests_for_challenge", 9, 1),
             (3, "tests_for_challenge", 9, None), (4, "tests_for_challenge", None, 8), (5, "user_solutions", 9, 1)]
    found = answer_list(spark.createDataFrame(asked, "request_id long, list string, user_id long, challenge_id long"), "tests_for_challenge", tests)
    assert sorted((r.request_id, r.position, r.id, r.input_data) for r in found.collect()) == [
        (1, 1, 5, "b"), (1, 2, 7, "a"), (2, 1, 5, "b"), (2, 2, 7, "a")]
