"""Answering requests for single lists: a challenge's tests or solutions, a user's solutions to it,
or a user's completed challenges.

Only the lists that are asked for are put in order, each once, however many requests
name it; the ordered rows then meet the requests. A list that is long and asked for
often is one skewed key of that join, which adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judgeframe.operators import catalog


class ListKind(NamedTuple):
    """The table a list comes from, the keys that name one list, what puts the lists in order, and
    the column that names a record."""

    table: str
    keys: tuple[str, ...]
    ordered: Callable[[DataFrame], DataFrame]
    record: str


LISTS = {
    "tests_for_challenge": ListKind("challenge_tests", ("challenge_id",), catalog.tests_for_challenge, "id"),
    "test_data_by_length": ListKind("challenge_tests", ("challenge_id",), catalog.test_data_by_length, "id"),
    "solutions_for_challenge": ListKind("solutions", ("challenge_id",), catalog.solutions_for_challenge, "id"),
    "user_solutions": ListKind("solutions", ("user_id", "challenge_id"), catalog.user_solutions, "id"),
    "completed_for_user": ListKind("user_completed_challenges", ("user_id",), catalog.completed_for_user, "challenge_id"),
}


def answer_list(list_requests: DataFrame, name: str, table: DataFrame) -> DataFrame:
    """The answers to all requests for one kind of list: ``request_id`` and all columns of the list.

    Copies of a request are answered once. Keys that the list does not need are
    ignored; a missing key, or one without rows, gives no rows.
    """
    kind = LISTS[name]
    keys = [*kind.keys]
    asked = list_requests.where(F.col("list") == name).dropDuplicates(["request_id"]).select("request_id", *keys).na.drop()
    return asked.join(kind.ordered(table.join(asked.select(*keys).distinct(), keys, "left_semi")), keys)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating the records of every answer.
ANSWER_LIST_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM list_requests),
a AS (
  SELECT request_id, list, t.id AS record_id, [t.id] AS place
  FROM r JOIN challenge_tests t USING (challenge_id) WHERE list = 'tests_for_challenge'
  UNION ALL SELECT request_id, list, t.id, [length(t.input_data), t.id]
  FROM r JOIN challenge_tests t USING (challenge_id) WHERE list = 'test_data_by_length'
  UNION ALL SELECT request_id, list, s.id, [-s.created_at, s.id]
  FROM r JOIN solutions s USING (challenge_id) WHERE list = 'solutions_for_challenge'
  UNION ALL SELECT request_id, list, s.id, [-s.created_at, s.id]
  FROM r JOIN solutions s USING (user_id, challenge_id) WHERE list = 'user_solutions'
  UNION ALL SELECT request_id, list, c.challenge_id, [-c.completed_at, c.challenge_id]
  FROM r JOIN user_completed_challenges c USING (user_id) WHERE list = 'completed_for_user')
SELECT request_id, list, row_number() OVER (PARTITION BY request_id ORDER BY place) AS position, record_id FROM a
"""
