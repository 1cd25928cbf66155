"""Inserting batches into the store.

Every insert validates the batch first, gives accepted rows consecutive ids
after the table's largest id in a fixed order (``ranking.assign_ids``: a
distributed numbering that does not depend on partitioning), and reports
rejected rows with a reason instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judgeframe.functions.labels import stamp_epoch
from judgeframe.operators.ranking import assign_ids, max_id
from judgeframe.schemas import SUPPORTED_LANGUAGES


def now_seconds(now: int | Column | None = None) -> Column:
    """The insert time: a given epoch-seconds value, or the current time."""
    if now is None:
        return stamp_epoch(F.current_timestamp())
    return F.lit(now).cast("bigint") if isinstance(now, int) else now


def _empty_or_null(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def submission_reject_reason(language: Column | str = "language", code: Column | str = "code") -> Column:
    """First match wins: missing language, missing code, unsupported language; else null.

    Language must be exactly go, c, cpp or rust; a white-space-only value is
    not empty.
    """
    lang = F.col(language) if isinstance(language, str) else language
    src = F.col(code) if isinstance(code, str) else code
    return (
        F.when(_empty_or_null(lang), F.lit("missing language"))
        .when(_empty_or_null(src), F.lit("missing code"))
        .when(~lang.isin(*SUPPORTED_LANGUAGES), F.concat(F.lit("unsupported language: "), lang))
    )


def validate_submissions(new_submissions: DataFrame) -> DataFrame:
    """Each received submission with its ``reject_reason`` (null when acceptable)."""
    return new_submissions.select(
        "user_id", "challenge_id", "submitted_at", "language",
        submission_reject_reason().alias("reject_reason"),
    )


def submission_order() -> list[Column]:
    """The fixed order of received submissions (nulls first, strings byte-wise)."""
    return [F.col(c).asc_nulls_first() for c in ("submitted_at", "user_id", "challenge_id", "language", "code")]


def assign_submission_ids(new_submissions: DataFrame, solutions: DataFrame) -> DataFrame:
    """Every received submission with an id after the largest solution id, in
    submission order. Identical rows are interchangeable."""
    out = assign_ids(new_submissions, submission_order(), max_id(solutions))
    return out.select("id", "user_id", "challenge_id", "language", "code", "submitted_at")


def _existing(df: DataFrame, parents: DataFrame, column: str, flag: str) -> DataFrame:
    keys = parents.select(F.col("id").alias("__pk")).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, df[column] == keys["__pk"], "left").drop("__pk").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def insert_solutions(solutions: DataFrame, new_submissions: DataFrame, users: DataFrame,
                     challenges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store received submissions as pending solutions.

    Rejected: null language or code, unknown user, unknown challenge. Returns
    (new solution rows, rejected rows with ``reason``).
    """
    s = _existing(_existing(new_submissions, users, "user_id", "__user_ok"), challenges, "challenge_id", "__chal_ok")
    reason = (
        F.when(F.col("language").isNull(), F.lit("missing language"))
        .when(F.col("code").isNull(), F.lit("missing code"))
        .when(~F.col("__user_ok"), F.lit("unknown user"))
        .when(~F.col("__chal_ok"), F.lit("unknown challenge"))
    )
    s = s.withColumn("reason", reason).drop("__user_ok", "__chal_ok")
    accepted = s.where(F.col("reason").isNull()).drop("reason")
    rejected = s.where(F.col("reason").isNotNull())
    rows = assign_ids(accepted, submission_order(), max_id(solutions)).select(
        "id", "user_id", "challenge_id", "code", "language",
        F.lit("pending").alias("status"), F.lit(None).cast("string").alias("runtime_info"),
        F.col("submitted_at").cast("bigint").alias("created_at"),
    )
    return rows, rejected


def ingest_new_submissions(solutions: DataFrame, new_submissions: DataFrame, users: DataFrame,
                           challenges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and store received submissions.

    Missing language or code, unknown user or unknown challenge are
    quarantined. An unsupported language is stored as a compile error
    (status runtime_error with its message); the rest are pending. Returns
    (new solution rows, quarantined rows with ``reason``).
    """
    s = _existing(_existing(new_submissions, users, "user_id", "__user_ok"), challenges, "challenge_id", "__chal_ok")
    base = submission_reject_reason()
    reason = (
        F.when(base.isNotNull() & ~base.startswith("unsupported language: "), base)
        .when(~F.col("__user_ok"), F.lit("unknown user"))
        .when(~F.col("__chal_ok"), F.lit("unknown challenge"))
    )
    s = s.withColumn("reason", reason).drop("__user_ok", "__chal_ok")
    stored = s.where(F.col("reason").isNull()).drop("reason")
    rejected = s.where(F.col("reason").isNotNull())
    supported = F.col("language").isin(*SUPPORTED_LANGUAGES)
    rows = assign_ids(stored, submission_order(), max_id(solutions)).select(
        "id", "user_id", "challenge_id", "code", "language",
        F.when(supported, F.lit("pending")).otherwise(F.lit("runtime_error")).alias("status"),
        F.when(supported, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("unsupported language: "), F.col("language"))).alias("runtime_info"),
        F.col("submitted_at").cast("bigint").alias("created_at"),
    )
    return rows, rejected


def signup_requests(account_requests: DataFrame) -> DataFrame:
    """Sign-up requests, one per request id (double clicks count once)."""
    return account_requests.where(F.col("kind") == "signup").dropDuplicates(["request_id"])


def signup_decisions(users: DataFrame, account_requests: DataFrame) -> DataFrame:
    """Every distinct sign-up request with its rejection ``reason`` (null when
    accepted).

    Requests are taken in order of ``requested_at``, then ``request_id``. A
    request is rejected when username or password is null, when the name is
    taken (byte for byte), or when an earlier accepted request in this batch
    has the same name. The first request per name is found with a combinable
    ``min`` aggregate, so a name requested many times costs one small row per
    task.
    """
    req = signup_requests(account_requests)
    missing = F.col("username").isNull() | F.col("password").isNull()
    taken_names = users.select(F.col("username").alias("__taken")).distinct().withColumn("__is_taken", F.lit(True))
    r = req.join(taken_names, req["username"] == taken_names["__taken"], "left").drop("__taken")
    r = r.withColumn("__is_taken", F.coalesce(F.col("__is_taken"), F.lit(False)))
    candidates = r.where(~missing & ~F.col("__is_taken"))
    first = candidates.groupBy("username").agg(F.min(F.struct("requested_at", "request_id")).alias("__first")).select(
        F.col("__first.request_id").alias("request_id"), F.lit(True).alias("__first_ok")
    )
    r = r.join(first, "request_id", "left").withColumn("__first_ok", F.coalesce(F.col("__first_ok"), F.lit(False)))
    reason = (
        F.when(F.col("username").isNull(), F.lit("missing username"))
        .when(F.col("password").isNull(), F.lit("missing password"))
        .when(F.col("__is_taken"), F.lit("username taken"))
        .when(~F.col("__first_ok"), F.lit("username requested earlier in batch"))
    )
    return r.select("request_id", "kind", "user_id", "username", "password", "requested_at", reason.alias("reason"))


def register_signups(users: DataFrame, decisions: DataFrame) -> DataFrame:
    """New user rows for the accepted sign-ups: ids after the largest user id
    in request order, both times the request time, ``request_id`` kept."""
    accepted = decisions.where(F.col("reason").isNull())
    return assign_ids(accepted, [F.col("requested_at"), F.col("request_id")], max_id(users)).select(
        "id", "username", "password",
        F.col("requested_at").cast("bigint").alias("created_at"),
        F.col("requested_at").cast("bigint").alias("updated_at"),
        "request_id",
    )


def insert_users(users: DataFrame, account_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register sign-up requests as users with consecutive ids.

    Returns (new user rows with ``request_id``, rejected requests with
    ``reason``); see ``signup_decisions`` for the rules.
    """
    decisions = signup_decisions(users, account_requests)
    rejected = decisions.where(F.col("reason").isNotNull()).select("request_id", "kind", "user_id", "username", "reason")
    return register_signups(users, decisions), rejected


def insert_tests(challenge_tests: DataFrame, challenges: DataFrame, batch: DataFrame,
                 now: int | Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert new tests, rejecting those whose challenge is missing.

    ``batch`` holds ``(src_id, challenge_id, input_data, expected_output)``;
    accepted rows get ids after the largest test id in ``src_id`` order.
    Returns (new test rows with ``src_id``, rejected rows, per-challenge
    counter increments ``(challenge_id, delta)``).
    """
    known = challenges.select(F.col("id").alias("challenge_id")).distinct()
    accepted = batch.join(known, "challenge_id", "left_semi")
    rejected = batch.join(known, "challenge_id", "left_anti").withColumn("reason", F.lit("unknown challenge"))
    rows = assign_ids(accepted, ["src_id"], max_id(challenge_tests), keys=["src_id"]).select(
        "src_id", "id", "challenge_id", "input_data", "expected_output", now_seconds(now).alias("created_at")
    )
    increments = accepted.groupBy("challenge_id").agg(F.count(F.lit(1)).cast("bigint").alias("delta"))
    return rows, rejected, increments


def raise_test_counts(challenges: DataFrame, increments: DataFrame) -> DataFrame:
    """Add per-challenge increments to the stored counters (the insert trigger)."""
    inc = increments.select(F.col("challenge_id").alias("id"), F.col("delta").alias("__d"))
    return challenges.join(inc, "id", "left").withColumn(
        "test_count", (F.col("test_count") + F.coalesce(F.col("__d"), F.lit(0))).cast("bigint")
    ).drop("__d")


# Reference SQL (DuckDB dialect) stating what the insert queries return; tests
# compare the operators with it.
VALIDATE_SUBMISSIONS_SQL = """
SELECT user_id, challenge_id, submitted_at, language,
       CASE WHEN language IS NULL OR language = '' THEN 'missing language'
            WHEN code IS NULL OR code = '' THEN 'missing code'
            WHEN language NOT IN ('go', 'c', 'cpp', 'rust') THEN 'unsupported language: ' || language
       END AS reject_reason
FROM new_submissions
"""

ASSIGN_IDS_SQL = """
SELECT (SELECT COALESCE(max(id), 0) FROM solutions)
       + row_number() OVER (ORDER BY submitted_at NULLS FIRST, user_id NULLS FIRST, challenge_id NULLS FIRST,
                                     language NULLS FIRST, code NULLS FIRST) AS id,
       user_id, challenge_id, language, code, submitted_at
FROM new_submissions
"""

INSERT_SOLUTIONS_SQL = """
SELECT (SELECT COALESCE(max(id), 0) FROM solutions)
       + row_number() OVER (ORDER BY submitted_at, user_id, challenge_id, language, code) AS id,
       user_id, challenge_id, code, language, 'pending' AS status, CAST(NULL AS VARCHAR) AS runtime_info,
       submitted_at AS created_at
FROM new_submissions
WHERE language IS NOT NULL AND code IS NOT NULL
  AND user_id IN (SELECT id FROM users) AND challenge_id IN (SELECT id FROM challenges)
"""

INGEST_NEW_SUBMISSIONS_SQL = """
SELECT (SELECT COALESCE(max(id), 0) FROM solutions)
       + row_number() OVER (ORDER BY submitted_at, user_id, challenge_id, language, code) AS id,
       user_id, challenge_id, code, language,
       CASE WHEN language IN ('go', 'c', 'cpp', 'rust') THEN 'pending' ELSE 'runtime_error' END AS status,
       CASE WHEN language IN ('go', 'c', 'cpp', 'rust') THEN NULL ELSE 'unsupported language: ' || language END
         AS runtime_info,
       submitted_at AS created_at
FROM new_submissions
WHERE language IS NOT NULL AND language <> '' AND code IS NOT NULL AND code <> ''
  AND user_id IN (SELECT id FROM users) AND challenge_id IN (SELECT id FROM challenges)
"""

INSERT_USERS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM account_requests WHERE kind = 'signup'),
ok AS (SELECT * FROM r WHERE username IS NOT NULL AND password IS NOT NULL
        AND username NOT IN (SELECT username FROM users)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY requested_at, request_id) AS k
                          FROM ok) WHERE k = 1)
SELECT (SELECT COALESCE(max(id), 0) FROM users) + row_number() OVER (ORDER BY requested_at, request_id) AS id,
       username, password, requested_at AS created_at, requested_at AS updated_at, request_id
FROM firsts
"""


def submission_echo(new_submissions: DataFrame) -> DataFrame:
    """The submit endpoint's JSON echo of each accepted submission form: rows
    whose language and code are both present and non-empty; repeats stay."""
    from judgeframe.functions.labels import submission_json

    ok = ~_empty_or_null(F.col("language")) & ~_empty_or_null(F.col("code"))
    return new_submissions.where(ok).select(
        "user_id", "challenge_id", "submitted_at", submission_json("language", "code").alias("json")
    )


def _process_account_requests_sql() -> str:
    from judgeframe.operators.changes import UPDATE_PASSWORDS_SQL

    return f"""
SELECT * FROM ({UPDATE_PASSWORDS_SQL})
UNION ALL
SELECT id, username, password, created_at, updated_at FROM ({INSERT_USERS_SQL})
"""


PROCESS_ACCOUNT_REQUESTS_SQL = _process_account_requests_sql()
