"""Catalog and history queries: lookups, listings, pages and positions.

Listings are returned whole with a ``position`` column instead of as a sorted
collection: positions are computed by the distributed ranking in
``judgeframe.operators.ranking``, so neither a listing of all rows nor a hot
group (the warm-up challenge, the practice account) runs in a single task.
Filtering a listing on one key gives that key's list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from judgeframe.functions.labels import label_difficulty
from judgeframe.functions.text import extract_title, whitespace_sql
from judgeframe.operators.ranking import rank_within

PAGE_SIZE = 30

CHALLENGE_COLUMNS = ("id", "title", "description", "difficulty", "test_count", "created_at", "updated_at")


def catalog_order() -> list[Column]:
    """Most tests first, then id."""
    return [F.desc("test_count"), F.asc("id")]


def _keys_frame(df: DataFrame, values: DataFrame | Iterable, column: str) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).alias(column))
    if isinstance(values, (str, int)):
        values = [values]
    # Keys may come as text, from a command line; they take the column's type.
    keys = df.sparkSession.createDataFrame([(str(v),) for v in values if v is not None], f"`{column}` string")
    return keys.select(F.col(column).try_cast(df.schema[column].dataType).alias(column))


def lookup(df: DataFrame, column: str, values: DataFrame | Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` (a one-column DataFrame or
    an iterable); values matching nothing give no row. A semi-join, so a large
    key set scales like any join and a small one is broadcast by AQE."""
    keys = _keys_frame(df, values, column).where(F.col(column).isNotNull())
    return df.join(keys.distinct(), column, "left_semi")


def challenge_by_id(challenges: DataFrame, ids: DataFrame | Iterable) -> DataFrame:
    """Challenges whose id is in ``ids``, stored columns unchanged."""
    return lookup(challenges, "id", ids).select(*CHALLENGE_COLUMNS)


def user_by_id(users: DataFrame, ids: DataFrame | Iterable) -> DataFrame:
    """Users whose id is in ``ids``, stored columns unchanged."""
    return lookup(users, "id", ids).select("id", "username", "password", "created_at", "updated_at")


def user_by_name(users: DataFrame, names: DataFrame | Iterable) -> DataFrame:
    """Exact, byte-for-byte username match (case, spaces and Unicode form matter)."""
    return lookup(users, "username", names).select("id", "username", "password", "created_at", "updated_at")


def user_profile(users: DataFrame) -> DataFrame:
    """The public profile of a signed-in user: no password or time columns."""
    return users.select("id", "username", F.lit(True).alias("logged_in"), F.lit("").alias("avatar"))


def count_challenges(challenges: DataFrame) -> DataFrame:
    """One row with the number of challenges in a column named ``count``."""
    return challenges.agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def with_titles(challenges: DataFrame) -> DataFrame:
    """Replace title and description by the ones extracted from a leading heading."""
    title, desc = extract_title("title", "description")
    return challenges.withColumn("title", title).withColumn("description", desc)


def extract_titles(challenges: DataFrame) -> DataFrame:
    """``(id, title, description)`` with the title taken from a leading heading."""
    return with_titles(challenges).select("id", "title", "description")


def label_difficulties(challenges: DataFrame) -> DataFrame:
    """``(id, label)``: each challenge's difficulty label."""
    return challenges.select("id", label_difficulty("difficulty").alias("label"))


def challenge_detail(challenges: DataFrame, ids: DataFrame | Iterable) -> DataFrame:
    """The problem page record: extracted title, difficulty label, Markdown description."""
    found = with_titles(lookup(challenges, "id", ids))
    return found.select("id", "title", "description", "difficulty",
                        label_difficulty("difficulty").alias("difficulty_label"))


def list_users(users: DataFrame) -> DataFrame:
    """All users with ``position`` by username (byte-wise), then id."""
    return rank_within(users, [], ["username", "id"], row_id="id", order_columns=["username"]).select(
        "position", "id", "username", "password", "created_at", "updated_at"
    )


def list_challenges(challenges: DataFrame) -> DataFrame:
    """All challenges with ``position``, newest first (ties by id)."""
    ranked = rank_within(challenges, [], [F.desc("created_at"), F.asc("id")], row_id="id", order_columns=["created_at"])
    return ranked.select("position", *CHALLENGE_COLUMNS)


_SORTED_ROWS = 10_000  # rows that one task may sort to cut a page out of them


def _window_rows(challenges: DataFrame, offset: int, limit: int) -> DataFrame:
    """Rows at ranks offset+1 .. offset+limit of the catalog order, with
    ``position`` 1.. within the window.

    Challenges are counted per ``test_count``, which tells the counts that the window
    falls into. Where these hold many challenges, they are counted per range of ids, ever
    finer, at both ends of the window. Only the rows that remain are ranked.
    """
    if not limit:
        return challenges.limit(0).withColumn("position", F.lit(0))
    rows = challenges.select("id", "test_count")
    counts = rows.groupBy("test_count").agg(F.count("*").alias("n"))
    # One row per value of a small counter.
    before = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("test_count")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = min(offset + limit, 2**63 - 1)
    touched = counts.withColumn("before", before).where((F.col("before") < last) & (F.col("before") + F.col("n") > min(offset, last)))
    ends = touched.agg(F.max(F.struct("test_count", "before", "n")).alias("first"), F.min(F.struct("test_count", "before", "n")).alias("last"),
                       F.sum("n").alias("n")).first()
    if ends["first"] is None:
        return challenges.limit(0).withColumn("position", F.lit(0))
    first, final = ends["first"], ends["last"]
    chosen = F.col("test_count").between(final["test_count"], first["test_count"])
    skipped = first["before"]
    if ends["n"] > _SORTED_ROWS:
        start, passed = _id_of_rank(rows, first["test_count"], offset - first["before"])
        stop, _ = _id_of_rank(rows, final["test_count"], min(last - final["before"], final["n"]) - 1, upper=True)
        skipped += passed
        chosen = chosen & ((F.col("test_count") != first["test_count"]) | (F.col("id") >= start))
        chosen = chosen & ((F.col("test_count") != final["test_count"]) | (F.col("id") <= stop))
    found = challenges.where(chosen)
    if limit <= _SORTED_ROWS:
        page = found.orderBy(*catalog_order()).offset(offset - skipped).limit(limit)
        return page.withColumn("position", F.row_number().over(Window.orderBy(*catalog_order())))
    ranked = rank_within(found, [], catalog_order(), row_id="id", order_columns=["test_count"])
    position = F.col("position") - (offset - skipped)
    return ranked.withColumn("position", position).where(F.col("position").between(1, limit))


def _id_of_rank(challenges: DataFrame, test_count: int, rank: int, upper: bool = False) -> tuple[int, int]:
    """The id range, as its lower or ``upper`` end, that holds the challenge at ``rank`` (from 0) among those with
    one test count, narrowed until few are left in it, and how many come before the range."""
    rows = challenges.where(F.col("test_count") == test_count)
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    passed = 0
    while True:
        width = (high - low) // 1000 + 1
        block = F.floor((F.col("id") - low) / width)
        for row in sorted(rows.where(F.col("id").between(low, high)).groupBy(block.alias("block")).count().collect()):
            if passed + row["count"] > rank:
                break
            passed += row["count"]
        low = low + row["block"] * width
        high = min(high, low + width - 1)
        if width == 1 or row["count"] <= _SORTED_ROWS // 4:
            return (high if upper else low), passed


def challenges_paginated(challenges: DataFrame, limit: int, offset: int) -> DataFrame:
    """A window of the catalog by most tests first, then id; stored columns unchanged."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must be >= 0")
    rows = _window_rows(challenges, offset, limit)
    return rows.select(F.col("position").cast("int").alias("position"), *CHALLENGE_COLUMNS)


def normalize_page(page: str | int | None) -> int:
    """A page parameter as the catalog reads it: a signed 64-bit decimal
    integer, with anything unparsable or below 1 meaning page 1."""
    text = str(page) if page is not None else ""
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return 1
    value = int(text, 10)
    if value < 1 or value > 2**63 - 1:
        return 1
    return value


def _wrap64(value: int) -> int:
    """``value`` as 64-bit two's-complement arithmetic leaves it (the page after
    the largest page number wraps around)."""
    return (value + 2**63) % 2**64 - 2**63


def catalog_page(challenges: DataFrame, page: str | int | None) -> DataFrame:
    """One catalog page of 30: most tests first, extracted titles, and navigation fields."""
    p = normalize_page(page)
    offset = (p - 1) * PAGE_SIZE
    rows = with_titles(_window_rows(challenges, offset, PAGE_SIZE))
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    return rows.select(
        F.col("position").cast("int").alias("position"),
        "id", "title", "description", "difficulty", "test_count",
        F.lit(p > 1).alias("has_prev"),
        (n_rows == PAGE_SIZE).alias("has_next"),
        F.lit(p - 1).cast("bigint").alias("prev_page"),
        F.lit(_wrap64(p + 1)).cast("bigint").alias("next_page"),
        F.lit(p).cast("bigint").alias("current_page"),
    )


def catalog_all_pages(challenges: DataFrame) -> DataFrame:
    """The whole catalog laid out as pages of 30: each challenge with its page,
    position on the page, extracted title, and whether its page is full."""
    ranked = rank_within(challenges, [], catalog_order(), name="__rank", row_id="id", order_columns=["test_count"])
    total = challenges.agg(F.count(F.lit(1))).scalar()
    page = F.floor((F.col("__rank") - 1) / PAGE_SIZE).cast("bigint") + 1
    out = with_titles(ranked).select(
        "id",
        page.alias("page"),
        (((F.col("__rank") - 1) % PAGE_SIZE) + 1).cast("int").alias("position"),
        "title", "description", "difficulty", "test_count",
        (page * PAGE_SIZE <= total).alias("has_next"),
    )
    return out


def tests_for_challenge(challenge_tests: DataFrame) -> DataFrame:
    """Every challenge's tests with ``position`` by id within the challenge."""
    return rank_within(challenge_tests, ["challenge_id"], ["id"], row_id="id").select(
        "challenge_id", "position", "id", "input_data", "expected_output", "created_at"
    )


def test_data_by_length(challenge_tests: DataFrame) -> DataFrame:
    """Every challenge's test data, shortest input first (in characters), then id."""
    t = challenge_tests.withColumn("__len", F.char_length("input_data"))
    return rank_within(t, ["challenge_id"], ["__len", "id"], row_id="id", order_columns=["__len"]).select(
        "challenge_id", "position", "id",
        F.col("input_data").alias("input"), F.col("expected_output").alias("output"),
    )


def solutions_for_challenge(solutions: DataFrame) -> DataFrame:
    """Every challenge's solutions, newest first, then id."""
    return rank_within(solutions, ["challenge_id"], [F.desc("created_at"), F.asc("id")],
                       row_id="id", order_columns=["created_at"]).select(
        "challenge_id", "position", "id", "user_id", "code", "language", "status", "runtime_info", "created_at"
    )


def user_solutions(solutions: DataFrame) -> DataFrame:
    """Each user's solutions to each challenge, newest first, then id."""
    return rank_within(solutions, ["user_id", "challenge_id"], [F.desc("created_at"), F.asc("id")],
                       row_id="id", order_columns=["created_at"]).select(
        "user_id", "challenge_id", "position", "id", "code", "language", "status", "runtime_info", "created_at"
    )


def completed_for_user(completions: DataFrame) -> DataFrame:
    """Each user's completed challenges, latest first, then challenge id."""
    return rank_within(completions, ["user_id"], [F.desc("completed_at"), F.asc("challenge_id")]).select(
        "user_id", "position", "challenge_id", "completed_at", "best_solution_id"
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the catalog queries return; tests compare the operators with it.
_TITLES_SQL = f"""
  SELECT *,
    CASE WHEN starts_with(d, '# ') THEN
      CASE WHEN strpos(d, chr(10)) > 0 THEN substring(d, 3, strpos(d, chr(10)) - 3) ELSE substring(d, 3) END
    ELSE title END AS x_title,
    CASE WHEN starts_with(d, '# ') THEN
      CASE WHEN strpos(d, chr(10)) > 0 THEN substring(d, strpos(d, chr(10)) + 1) ELSE '' END
    ELSE d END AS x_description
  FROM (SELECT *, trim(description, {whitespace_sql()}) AS d FROM challenges)
"""

EXTRACT_TITLE_SQL = f"SELECT id, x_title AS title, x_description AS description FROM ({_TITLES_SQL})"

LABEL_DIFFICULTY_SQL = """
SELECT id, CASE difficulty WHEN 1 THEN 'Easy' WHEN 2 THEN 'Medium' WHEN 3 THEN 'Hard' ELSE 'Not tagged' END AS label
FROM challenges
"""

COUNT_CHALLENGES_SQL = "SELECT count(*) AS count FROM challenges"

USER_PROFILE_SQL = "SELECT id, username, true AS logged_in, '' AS avatar FROM users"

LIST_USERS_SQL = """
SELECT row_number() OVER (ORDER BY username, id) AS position, id, username, password, created_at, updated_at
FROM users
"""

LIST_CHALLENGES_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS position,
       id, title, description, difficulty, test_count, created_at, updated_at
FROM challenges
"""

CHALLENGES_PAGINATED_FIRST_PAGE_SQL = """
SELECT CAST(position AS INTEGER) AS position, id, title, description, difficulty, test_count, created_at, updated_at
FROM (SELECT row_number() OVER (ORDER BY test_count DESC, id) AS position, * FROM challenges)
WHERE position BETWEEN 1 AND 30
"""

CATALOG_FIRST_PAGE_SQL = f"""
WITH r AS (SELECT row_number() OVER (ORDER BY test_count DESC, id) AS rk, * FROM ({_TITLES_SQL})),
p AS (SELECT * FROM r WHERE rk BETWEEN 1 AND 30)
SELECT CAST(rk AS INTEGER) AS position, id, x_title AS title, x_description AS description, difficulty, test_count,
       false AS has_prev, (SELECT count(*) FROM p) = 30 AS has_next,
       CAST(0 AS BIGINT) AS prev_page, CAST(2 AS BIGINT) AS next_page, CAST(1 AS BIGINT) AS current_page
FROM p
"""

CATALOG_ALL_PAGES_SQL = f"""
WITH r AS (SELECT row_number() OVER (ORDER BY test_count DESC, id) AS rk, * FROM ({_TITLES_SQL}))
SELECT id, CAST((rk - 1) // 30 + 1 AS BIGINT) AS page, CAST((rk - 1) % 30 + 1 AS INTEGER) AS position,
       x_title AS title, x_description AS description, difficulty, test_count,
       ((rk - 1) // 30 + 1) * 30 <= (SELECT count(*) FROM challenges) AS has_next
FROM r
"""

TESTS_FOR_CHALLENGE_SQL = """
SELECT challenge_id, row_number() OVER (PARTITION BY challenge_id ORDER BY id) AS position,
       id, input_data, expected_output, created_at
FROM challenge_tests
"""

TEST_DATA_BY_LENGTH_SQL = """
SELECT challenge_id, row_number() OVER (PARTITION BY challenge_id ORDER BY length(input_data), id) AS position,
       id, input_data AS input, expected_output AS output
FROM challenge_tests
"""

SOLUTIONS_FOR_CHALLENGE_SQL = """
SELECT challenge_id, row_number() OVER (PARTITION BY challenge_id ORDER BY created_at DESC, id) AS position,
       id, user_id, code, language, status, runtime_info, created_at
FROM solutions
"""

USER_SOLUTIONS_SQL = """
SELECT user_id, challenge_id,
       row_number() OVER (PARTITION BY user_id, challenge_id ORDER BY created_at DESC, id) AS position,
       id, code, language, status, runtime_info, created_at
FROM solutions
"""

COMPLETED_FOR_USER_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY completed_at DESC, challenge_id) AS position,
       challenge_id, completed_at, best_solution_id
FROM user_completed_challenges
"""
