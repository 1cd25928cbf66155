"""Changes to the store: test counters, cascading deletes and updates.

The store keeps ``challenges.test_count`` as a counter that insert, delete
and move triggers adjust. Here a batch of changes becomes signed deltas that
are summed per challenge (a map-side combinable aggregation) and joined to
the challenges, so the cost is one pass over the changes whatever their mix.

Deletes follow the declared foreign keys: removing a challenge removes its
tests, solutions and completions; removing a user removes their solutions and
completions; removing a solution nulls the completions' best-solution link.
Key sets are DataFrames, applied with anti and semi joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHALLENGE_COLUMNS = ("id", "title", "description", "difficulty", "test_count", "created_at", "updated_at")


def distinct_changes(test_changes: DataFrame) -> DataFrame:
    """One row per change_id: redelivered copies of a change count once."""
    return test_changes.dropDuplicates(["change_id"])


def change_deltas(changes: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``(challenge_id, delta)`` rows of each change.

    An insert (old null) adds 1 to the new challenge; a delete (new null)
    subtracts 1 from the old one; a move subtracts 1 from the old and adds 1
    to the new. An update whose ids are equal gives no delta, or a 0 delta
    for both ids when ``keep_zero`` (so the challenge still shows up).
    """
    old, new = F.col("old_challenge_id"), F.col("new_challenge_id")
    moved = old.isNotNull() & new.isNotNull() & (old != new)
    same = old.isNotNull() & new.isNotNull() & (old == new)
    minus = F.when(old.isNotNull() & (new.isNull() | moved), F.struct(old.alias("challenge_id"), F.lit(-1).alias("delta")))
    plus = F.when(new.isNotNull() & (old.isNull() | moved), F.struct(new.alias("challenge_id"), F.lit(1).alias("delta")))
    parts = [minus, plus]
    if keep_zero:
        parts.append(F.when(same, F.struct(old.alias("challenge_id"), F.lit(0).alias("delta"))))
    return changes.select(F.explode(F.array_compact(F.array(*parts))).alias("d")).select(
        F.col("d.challenge_id").cast("bigint").alias("challenge_id"), F.col("d.delta").cast("bigint").alias("delta")
    )


def sum_deltas(deltas: DataFrame) -> DataFrame:
    """Net delta per challenge id (combines map-side)."""
    return deltas.groupBy("challenge_id").agg(F.sum("delta").cast("bigint").alias("delta"))


def _apply_to_counts(challenges: DataFrame, per_challenge: DataFrame) -> DataFrame:
    d = per_challenge.select(F.col("challenge_id").alias("id"), F.col("delta").alias("__delta"))
    return challenges.join(d, "id", "left").withColumn(
        "test_count", (F.col("test_count") + F.coalesce(F.col("__delta"), F.lit(0))).cast("bigint")
    ).drop("__delta")


def apply_test_changes(challenges: DataFrame, test_changes: DataFrame,
                       applied: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of test changes to the stored counters.

    Returns the new challenges (only ``test_count`` changes; deltas to unknown
    ids are dropped; no floor at zero) and the change ids applied now.
    ``applied`` holds change ids applied by earlier runs, which are skipped.
    """
    changes = distinct_changes(test_changes)
    if applied is not None:
        changes = changes.join(applied.select("change_id"), "change_id", "left_anti")
    new = _apply_to_counts(challenges, sum_deltas(change_deltas(changes)))
    return new.select(*CHALLENGE_COLUMNS), changes.select("change_id")


def test_count_on_insert(challenges: DataFrame, test_changes: DataFrame) -> DataFrame:
    """Stored counters plus one per inserted test."""
    ins = distinct_changes(test_changes).where(
        F.col("old_challenge_id").isNull() & F.col("new_challenge_id").isNotNull()
    )
    per = ins.groupBy(F.col("new_challenge_id").alias("challenge_id")).agg(F.count(F.lit(1)).alias("delta"))
    return _apply_to_counts(challenges, per).select("id", "test_count")


def test_count_on_delete(challenges: DataFrame, challenge_tests: DataFrame, test_changes: DataFrame) -> DataFrame:
    """Stored counters minus one per test really deleted, charged to the
    deleted row's challenge; no floor at zero."""
    deleted = (
        test_changes.where(F.col("new_challenge_id").isNull() & F.col("old_challenge_id").isNotNull())
        .select(F.col("test_id").alias("id"))
        .distinct()
    )
    charged = challenge_tests.select("id", "challenge_id").join(deleted, "id", "left_semi")
    per = charged.groupBy("challenge_id").agg((-F.count(F.lit(1))).alias("delta"))
    return _apply_to_counts(challenges, per).select("id", "test_count")


def test_count_on_move(challenges: DataFrame, test_changes: DataFrame) -> DataFrame:
    """Stored counters after moves: -1 for the old challenge, +1 for the new."""
    moves = distinct_changes(test_changes).where(
        F.col("old_challenge_id").isNotNull() & F.col("new_challenge_id").isNotNull()
        & (F.col("old_challenge_id") != F.col("new_challenge_id"))
    )
    return _apply_to_counts(challenges, sum_deltas(change_deltas(moves))).select("id", "test_count")


def actual_test_counts(challenge_tests: DataFrame) -> DataFrame:
    """``(challenge_id, actual)``: the real number of tests per challenge id."""
    return challenge_tests.groupBy("challenge_id").agg(F.count(F.lit(1)).cast("bigint").alias("actual"))


def reconcile_test_counts(challenges: DataFrame, challenge_tests: DataFrame) -> DataFrame:
    """Challenges whose stored counter differs from their real number of tests."""
    actual = actual_test_counts(challenge_tests).withColumnRenamed("challenge_id", "id")
    j = challenges.select("id", F.col("test_count").alias("stored")).join(actual, "id", "left")
    j = j.withColumn("actual", F.coalesce(F.col("actual"), F.lit(0)).cast("bigint"))
    return j.where(F.col("stored") != F.col("actual")).select(
        "id", "stored", "actual", (F.col("stored") - F.col("actual")).alias("diff")
    )


# --- deletes -----------------------------------------------------------------

def _ids(table: DataFrame, keys: DataFrame | Iterable, name: str) -> DataFrame:
    """Distinct ids from a one-column DataFrame, a list or a single id."""
    if not isinstance(keys, DataFrame):
        keys = [keys] if isinstance(keys, (str, int)) else keys
        keys = table.sparkSession.createDataFrame([(int(k),) for k in keys], "id bigint")
    return keys.select(F.col(keys.columns[0]).cast("bigint").alias(name)).where(F.col(name).isNotNull()).distinct()


def null_best_solutions(completions: DataFrame, removed_solution_ids: DataFrame) -> tuple[DataFrame, Column]:
    """Completions with ``best_solution_id`` nulled where it names a removed
    solution, and a column flagging the rows nulled."""
    gone = _ids(completions, removed_solution_ids, "__gone").withColumn("__hit", F.lit(True))
    j = completions.join(gone, completions["best_solution_id"] == gone["__gone"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = j.withColumn("best_solution_id", F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col("best_solution_id")))
    return out.withColumn("best_solution_nulled", hit).drop("__gone", "__hit"), F.col("best_solution_nulled")


def delete_solutions_set_null(solutions: DataFrame, completions: DataFrame,
                              solution_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove solutions; completions stay but lose a best-solution link to them.

    Returns (remaining solutions, new completions).
    """
    ids = _ids(solutions, solution_ids, "id")
    remaining = solutions.join(ids, "id", "left_anti")
    comp, _ = null_best_solutions(completions, ids)
    return remaining, comp.drop("best_solution_nulled")


def delete_challenges_cascade(challenges: DataFrame, challenge_tests: DataFrame, solutions: DataFrame,
                              completions: DataFrame, challenge_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove challenges with their tests, solutions and completions (whether or
    not the challenge existed), nulling best-solution links to removed solutions.

    Returns the new tables by name; ``user_completed_challenges`` carries a
    ``best_solution_nulled`` flag column for reporting.
    """
    d = _ids(challenges, challenge_ids, "challenge_id")
    removed_solutions = solutions.join(d, "challenge_id", "left_semi").select("id")
    comp = completions.join(d, "challenge_id", "left_anti")
    comp, _ = null_best_solutions(comp, removed_solutions)
    return {
        "challenges": challenges.join(d.withColumnRenamed("challenge_id", "id"), "id", "left_anti"),
        "challenge_tests": challenge_tests.join(d, "challenge_id", "left_anti"),
        "solutions": solutions.join(d, "challenge_id", "left_anti"),
        "user_completed_challenges": comp,
    }


def delete_users_cascade(users: DataFrame, solutions: DataFrame, completions: DataFrame,
                         user_ids: DataFrame) -> dict[str, DataFrame]:
    """Remove users with their solutions and completions, nulling best-solution
    links to the removed solutions."""
    d = _ids(users, user_ids, "user_id")
    removed_solutions = solutions.join(d, "user_id", "left_semi").select("id")
    comp = completions.join(d, "user_id", "left_anti")
    comp, _ = null_best_solutions(comp, removed_solutions)
    return {
        "users": users.join(d.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "solutions": solutions.join(d, "user_id", "left_anti"),
        "user_completed_challenges": comp,
    }


# --- updates -----------------------------------------------------------------

def duplicated_keys(changes: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once in a change batch."""
    return changes.groupBy(key).count().where(F.col("count") > 1).select(key)


def update_solution_status(solutions: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite status and runtime_info of matched solutions.

    ``changes`` holds ``(id, status, runtime_info)``; a null runtime_info
    replaces any stored value (a match flag decides, not ``coalesce``). A
    batch holding an id twice is rejected with ``ValueError`` before anything
    is written. Returns (new solutions, unmatched change ids).
    """
    dup = duplicated_keys(changes, "id")
    if dup.limit(1).count() > 0:
        raise ValueError("status change batch holds the same solution id more than once")
    c = changes.select(
        F.col("id").alias("__cid"), F.col("status").alias("__status"), F.col("runtime_info").alias("__info")
    )
    j = solutions.join(c, solutions["id"] == c["__cid"], "left")
    matched = F.col("__cid").isNotNull()
    new = j.select(
        "id", "user_id", "challenge_id", "code", "language",
        F.when(matched, F.col("__status")).otherwise(F.col("status")).alias("status"),
        F.when(matched, F.col("__info")).otherwise(F.col("runtime_info")).alias("runtime_info"),
        "created_at",
    )
    unmatched = changes.select("id").join(solutions.select("id"), "id", "left_anti")
    return new, unmatched


def password_changes(account_requests: DataFrame) -> DataFrame:
    """Distinct password-change requests with a user id and a password."""
    return (
        account_requests.where(
            (F.col("kind") == "password") & F.col("user_id").isNotNull() & F.col("password").isNotNull()
        )
        .dropDuplicates(["request_id"])
        .select("request_id", "user_id", "password", "requested_at")
    )


def update_passwords(users: DataFrame, account_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply password changes, refreshing ``updated_at`` to the request time.

    A user with two or more changes in the batch is rejected entirely;
    changes to unknown users are unmatched; requests without a user id or a
    password are rejected. Returns (new users, rejections with
    ``request_id, user_id, reason``).
    """
    changes = password_changes(account_requests)
    per_user = changes.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.struct("request_id", "password", "requested_at")).alias("__c"),
    )
    single = per_user.where(F.col("__n") == 1).select(
        F.col("user_id").alias("__uid"), F.col("__c.password").alias("__pw"), F.col("__c.requested_at").alias("__at")
    )
    j = users.join(single, users["id"] == single["__uid"], "left")
    hit = F.col("__uid").isNotNull()
    new_users = j.select(
        "id", "username",
        F.when(hit, F.col("__pw")).otherwise(F.col("password")).alias("password"),
        "created_at",
        F.when(hit, F.col("__at")).otherwise(F.col("updated_at")).cast("bigint").alias("updated_at"),
    )
    known = users.select(F.col("id").alias("user_id"))
    dup_ids = per_user.where(F.col("__n") > 1).select("user_id")
    incomplete = (
        account_requests.where(
            (F.col("kind") == "password") & (F.col("user_id").isNull() | F.col("password").isNull())
        )
        .dropDuplicates(["request_id"])
        .select(
            "request_id", "user_id",
            F.when(F.col("user_id").isNull(), F.lit("missing user id")).otherwise(F.lit("missing password")).alias("reason"),
        )
    )
    rejected = (
        incomplete.unionByName(
            changes.join(known, "user_id", "left_anti").select("request_id", "user_id", F.lit("unknown user").alias("reason"))
        )
        .unionByName(
            changes.join(known, "user_id", "left_semi").join(dup_ids, "user_id", "left_semi")
            .select("request_id", "user_id", F.lit("several changes for one user").alias("reason"))
        )
    )
    return new_users, rejected


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the counter queries return; tests compare the operators with it.
_DISTINCT_CHANGES_SQL = """
  SELECT change_id, any_value(test_id) AS test_id, any_value(old_challenge_id) AS old_challenge_id,
         any_value(new_challenge_id) AS new_challenge_id
  FROM test_changes GROUP BY change_id
"""

_DELTAS_SQL = f"""
  SELECT old_challenge_id AS challenge_id, -1 AS delta FROM ({_DISTINCT_CHANGES_SQL})
  WHERE old_challenge_id IS NOT NULL AND (new_challenge_id IS NULL OR new_challenge_id <> old_challenge_id)
  UNION ALL
  SELECT new_challenge_id, 1 FROM ({_DISTINCT_CHANGES_SQL})
  WHERE new_challenge_id IS NOT NULL AND (old_challenge_id IS NULL OR new_challenge_id <> old_challenge_id)
"""

APPLY_TEST_CHANGES_SQL = f"""
SELECT c.id, c.title, c.description, c.difficulty,
       CAST(c.test_count + COALESCE(d.delta, 0) AS BIGINT) AS test_count, c.created_at, c.updated_at
FROM challenges c LEFT JOIN (SELECT challenge_id, sum(delta) AS delta FROM ({_DELTAS_SQL}) GROUP BY challenge_id) d
  ON d.challenge_id = c.id
"""

TEST_COUNT_ON_INSERT_SQL = f"""
SELECT c.id, CAST(c.test_count + COALESCE(n, 0) AS BIGINT) AS test_count
FROM challenges c LEFT JOIN (
  SELECT new_challenge_id, count(*) AS n FROM ({_DISTINCT_CHANGES_SQL})
  WHERE old_challenge_id IS NULL AND new_challenge_id IS NOT NULL GROUP BY new_challenge_id) i
  ON i.new_challenge_id = c.id
"""

TEST_COUNT_ON_DELETE_SQL = """
SELECT c.id, CAST(c.test_count - COALESCE(n, 0) AS BIGINT) AS test_count
FROM challenges c LEFT JOIN (
  SELECT t.challenge_id, count(*) AS n FROM challenge_tests t
  WHERE t.id IN (SELECT test_id FROM test_changes WHERE new_challenge_id IS NULL AND old_challenge_id IS NOT NULL)
  GROUP BY t.challenge_id) d ON d.challenge_id = c.id
"""

TEST_COUNT_ON_MOVE_SQL = f"""
WITH m AS (SELECT * FROM ({_DISTINCT_CHANGES_SQL})
           WHERE old_challenge_id IS NOT NULL AND new_challenge_id IS NOT NULL
             AND old_challenge_id <> new_challenge_id)
SELECT c.id, CAST(c.test_count - (SELECT count(*) FROM m WHERE old_challenge_id = c.id)
                  + (SELECT count(*) FROM m WHERE new_challenge_id = c.id) AS BIGINT) AS test_count
FROM challenges c
"""

RECONCILE_TEST_COUNTS_SQL = """
SELECT c.id, c.test_count AS stored, CAST(COALESCE(a.n, 0) AS BIGINT) AS actual,
       c.test_count - COALESCE(a.n, 0) AS diff
FROM challenges c LEFT JOIN (SELECT challenge_id, count(*) AS n FROM challenge_tests GROUP BY challenge_id) a
  ON a.challenge_id = c.id
WHERE c.test_count <> COALESCE(a.n, 0)
"""

STREAM_TEST_COUNTS_SQL = f"""
WITH ids AS (
  SELECT id AS challenge_id FROM challenges
  UNION SELECT old_challenge_id FROM test_changes WHERE old_challenge_id IS NOT NULL
  UNION SELECT new_challenge_id FROM test_changes WHERE new_challenge_id IS NOT NULL),
a AS (SELECT challenge_id, count(*) AS n FROM challenge_tests GROUP BY challenge_id),
d AS (SELECT challenge_id, sum(delta) AS delta FROM ({_DELTAS_SQL}) GROUP BY challenge_id)
SELECT ids.challenge_id, CAST(COALESCE(a.n, 0) + COALESCE(d.delta, 0) AS BIGINT) AS test_count
FROM ids LEFT JOIN a USING (challenge_id) LEFT JOIN d USING (challenge_id)
"""

UPDATE_PASSWORDS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (request_id) request_id, user_id, password, requested_at FROM account_requests
  WHERE kind = 'password' AND user_id IS NOT NULL AND password IS NOT NULL),
one AS (SELECT user_id, any_value(password) AS pw, any_value(requested_at) AS at
        FROM c GROUP BY user_id HAVING count(*) = 1)
SELECT u.id, u.username, COALESCE(one.pw, u.password) AS password, u.created_at,
       COALESCE(one.at, u.updated_at) AS updated_at
FROM users u LEFT JOIN one ON one.user_id = u.id
"""


def change_times(test_changes: DataFrame) -> DataFrame:
    """Each change with its time as whole epoch seconds (the stored format)."""
    from judgeframe.functions.labels import stamp_epoch

    return test_changes.select("change_id", stamp_epoch("changed_at").alias("changed_at_s"))


STAMP_EPOCH_SQL = """
SELECT change_id, CAST(floor(epoch_us(changed_at) / 1000000) AS BIGINT) AS changed_at_s FROM test_changes
"""
