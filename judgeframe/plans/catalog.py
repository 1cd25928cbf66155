"""Catalog and history queries over a store folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judgeframe.operators import catalog as C
from judgeframe.operators import requests as REQ
from judgeframe.session import new_work_dir
from judgeframe.store import Store, table_path, write_snapshot


def catalog_page(spark: SparkSession, root: str, page: str | int | None = "1") -> DataFrame:
    """One page of the catalog (page 1 unless given)."""
    return C.catalog_page(Store(spark, root).challenges, page)


def catalog_all_pages(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog as pages of 30: page, position and extracted title per challenge."""
    return C.catalog_all_pages(Store(spark, root).challenges)


def challenges_paginated(spark: SparkSession, root: str, limit: int = C.PAGE_SIZE, offset: int = 0) -> DataFrame:
    """Challenges at ranks offset+1 .. offset+limit, most tests first, stored columns unchanged."""
    return C.challenges_paginated(Store(spark, root).challenges, limit, offset)


def extract_title(spark: SparkSession, root: str) -> DataFrame:
    """Each challenge's displayed title and description."""
    return C.extract_titles(Store(spark, root).challenges)


def label_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Each challenge's difficulty label."""
    return C.label_difficulties(Store(spark, root).challenges)


def count_challenges(spark: SparkSession, root: str) -> DataFrame:
    """The number of challenges."""
    return C.count_challenges(Store(spark, root).challenges)


def list_challenges(spark: SparkSession, root: str) -> DataFrame:
    """All challenges with their position, newest first."""
    return C.list_challenges(Store(spark, root).challenges)


def list_users(spark: SparkSession, root: str) -> DataFrame:
    """All users with their position by username (byte-wise)."""
    return C.list_users(Store(spark, root).users)


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    """The public profile of every user (no password)."""
    return C.user_profile(Store(spark, root).users)


def _only(table: DataFrame, **keys: int | None) -> DataFrame:
    """The rows with the given keys; a key of None takes all. The filter reaches the scan."""
    for column, key in keys.items():
        if key is not None:
            table = table.where(F.col(column) == key)
    return table


def tests_for_challenge(spark: SparkSession, root: str, challenge_id: int | None = None) -> DataFrame:
    """Every challenge's tests with their position by id; one challenge's with ``challenge_id``."""
    return C.tests_for_challenge(_only(Store(spark, root).challenge_tests, challenge_id=challenge_id))


def test_data_by_length(spark: SparkSession, root: str, challenge_id: int | None = None) -> DataFrame:
    """Every challenge's test data, shortest input first; one challenge's with ``challenge_id``."""
    return C.test_data_by_length(_only(Store(spark, root).challenge_tests, challenge_id=challenge_id))


def solutions_for_challenge(spark: SparkSession, root: str, challenge_id: int | None = None) -> DataFrame:
    """Every challenge's solutions, newest first; one challenge's with ``challenge_id``."""
    return C.solutions_for_challenge(_only(Store(spark, root).solutions, challenge_id=challenge_id))


def user_solutions(spark: SparkSession, root: str, user_id: int | None = None, challenge_id: int | None = None) -> DataFrame:
    """Every user's solutions per challenge, newest first; with keys, only those."""
    return C.user_solutions(_only(Store(spark, root).solutions, user_id=user_id, challenge_id=challenge_id))


def completed_for_user(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Every user's completions, latest first; one user's with ``user_id``."""
    return C.completed_for_user(_only(Store(spark, root).user_completed_challenges, user_id=user_id))


def challenge_by_id(spark: SparkSession, root: str, ids: DataFrame | Iterable) -> DataFrame:
    """Challenges with the given ids."""
    return C.challenge_by_id(Store(spark, root).challenges, ids)


def challenge_detail(spark: SparkSession, root: str, ids: DataFrame | Iterable) -> DataFrame:
    """Problem page records of the given challenge ids."""
    return C.challenge_detail(Store(spark, root).challenges, ids)


def user_by_id(spark: SparkSession, root: str, ids: DataFrame | Iterable) -> DataFrame:
    """Users with the given ids."""
    return C.user_by_id(Store(spark, root).users, ids)


def user_by_name(spark: SparkSession, root: str, names: DataFrame | Iterable) -> DataFrame:
    """Users with exactly the given usernames."""
    return C.user_by_name(Store(spark, root).users, names)


def answer_list_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer the requests for single lists.

    Writes one table for each kind of list, ``answers_<list>``, with the request and all
    columns of the list; returns the id and position of every record delivered.
    """
    out = out or new_work_dir(spark, "answer_list_requests")
    s = Store(spark, root)
    delivered = []
    for name, kind in REQ.LISTS.items():
        answers = write_snapshot(REQ.answer_list(s.list_requests, name, s.table(kind.table)), table_path(out, f"answers_{name}"))
        delivered.append(answers.select("request_id", F.lit(name).alias("list"), "position", F.col(kind.record).alias("record_id")))
    return reduce(DataFrame.unionByName, delivered)
