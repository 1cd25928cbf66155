"""Carrying out a log of deletion requests on the whole store.

The effects are found first, from ids alone: one row per stored row that is
deleted or changed. The new tables follow from them with joins on the keys, so
long texts are read once and only by the table that holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECT_COLUMNS = ("table_name", "id", "user_id", "challenge_id", "action", "test_count")


def mark_rows(rows: DataFrame, column: str, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with a flag ``name``: whether ``column`` is one of the distinct ``ids``."""
    hits = ids.select(F.col(ids.columns[0]).alias(f"__{name}"))
    marked = rows.join(hits, F.col(column) == F.col(f"__{name}"), "left")
    return marked.withColumn(name, F.col(f"__{name}").isNotNull()).drop(f"__{name}")


def effect_rows(rows: DataFrame, table: str, action: str) -> DataFrame:
    given = {"table_name": F.lit(table), "action": F.lit(action)}
    return rows.select(*[
        (given[c] if c in given else F.col(c) if c in rows.columns else F.lit(None).cast("bigint")).alias(c)
        for c in EFFECT_COLUMNS])


def deletion_effects(requests: DataFrame, users: DataFrame, challenges: DataFrame, challenge_tests: DataFrame,
                     solutions: DataFrame, completions: DataFrame) -> DataFrame:
    """Every stored row that the requests delete or change.

    Users and challenges take their solutions and completions along, challenges
    also their tests, even if the user or challenge itself is no longer stored.
    Of the remaining rows, completions lose a best solution that is deleted or
    asked for, and challenges count their deleted tests off ``test_count``.
    Rows are named by ``id``, completions by ``user_id`` and ``challenge_id``.
    """
    asked = {c: requests.select(c).where(F.col(c).isNotNull()).distinct()
             for c in ("user_id", "challenge_id", "solution_id", "test_id")}
    gone_users = users.select("id").join(asked["user_id"].toDF("id"), "id", "left_semi")
    gone_challenges = challenges.select("id").join(asked["challenge_id"].toDF("id"), "id", "left_semi")

    tests = mark_rows(challenge_tests.select("id", "challenge_id"), "id", asked["test_id"], "named")
    tests = mark_rows(tests, "challenge_id", asked["challenge_id"], "with_challenge").where("named or with_challenge")
    fewer = tests.where("not with_challenge").groupBy("challenge_id").agg(F.count(F.lit(1)).alias("n"))
    counted = challenges.select("id", "test_count").join(fewer.withColumnRenamed("challenge_id", "id"), "id")
    counted = counted.select("id", (F.col("test_count") - F.col("n")).cast("bigint").alias("test_count"))

    gone_solutions = mark_rows(solutions.select("id", "user_id", "challenge_id"), "id", asked["solution_id"], "named")
    gone_solutions = mark_rows(gone_solutions, "user_id", asked["user_id"], "with_user")
    gone_solutions = mark_rows(gone_solutions, "challenge_id", asked["challenge_id"], "with_challenge")
    gone_solutions = gone_solutions.where("named or with_user or with_challenge").select("id")

    done = completions.select("user_id", "challenge_id", "best_solution_id")
    done = mark_rows(mark_rows(done, "user_id", asked["user_id"], "with_user"), "challenge_id", asked["challenge_id"], "with_challenge")
    unlinked = done.where("not with_user and not with_challenge").join(
        gone_solutions.union(asked["solution_id"]).toDF("best_solution_id"), "best_solution_id", "left_semi")

    parts = [
        effect_rows(gone_users, "users", "deleted"),
        effect_rows(gone_challenges, "challenges", "deleted"),
        effect_rows(counted, "challenges", "changed"),
        effect_rows(tests.select("id"), "challenge_tests", "deleted"),
        effect_rows(gone_solutions, "solutions", "deleted"),
        effect_rows(done.where("with_user or with_challenge").drop("best_solution_id"), "user_completed_challenges", "deleted"),
        effect_rows(unlinked, "user_completed_challenges", "changed"),
    ]
    effects = parts[0]
    for part in parts[1:]:
        effects = effects.union(part)
    return effects


def apply_effects(table: DataFrame, name: str, effects: DataFrame) -> DataFrame:
    """The table ``name`` after effects as :func:`deletion_effects` returns them."""
    key = ["user_id", "challenge_id"] if name == "user_completed_challenges" else ["id"]
    own = effects.where(F.col("table_name") == name)
    left = table.join(own.where("action = 'deleted'").select(*key), key, "left_anti")
    changed = own.where("action = 'changed'").select(*key, F.col("test_count").alias("__count"), F.lit(True).alias("__changed"))
    if name == "challenges":
        left = left.join(changed, key, "left").withColumn("test_count", F.coalesce("__count", "test_count"))
    elif name == "user_completed_challenges":
        left = left.join(changed, key, "left").withColumn("best_solution_id", F.when(F.col("__changed").isNull(), F.col("best_solution_id")))
    return left.select(table.columns)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating which stored rows the requests delete or change.
PROCESS_DELETION_REQUESTS_SQL = """
WITH du AS (SELECT user_id AS id FROM deletion_requests WHERE user_id IS NOT NULL),
dc AS (SELECT challenge_id AS id FROM deletion_requests WHERE challenge_id IS NOT NULL),
ds AS (SELECT solution_id AS id FROM deletion_requests WHERE solution_id IS NOT NULL),
dt AS (SELECT test_id AS id FROM deletion_requests WHERE test_id IS NOT NULL),
t AS (SELECT * FROM challenge_tests WHERE id IN (FROM dt) OR challenge_id IN (FROM dc)),
s AS (SELECT * FROM solutions WHERE id IN (FROM ds) OR user_id IN (FROM du) OR challenge_id IN (FROM dc)),
c AS (SELECT *, user_id IN (FROM du) OR challenge_id IN (FROM dc) AS gone FROM user_completed_challenges)
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, 'deleted' AS action, NULL AS test_count
FROM users WHERE id IN (FROM du)
UNION ALL SELECT 'challenges', CAST(id AS VARCHAR), 'deleted', NULL FROM challenges WHERE id IN (FROM dc)
UNION ALL SELECT 'challenges', CAST(id AS VARCHAR), 'changed',
  test_count - (SELECT count(*) FROM t WHERE t.challenge_id = challenges.id)
FROM challenges WHERE id NOT IN (FROM dc) AND id IN (SELECT challenge_id FROM t)
UNION ALL SELECT 'challenge_tests', CAST(id AS VARCHAR), 'deleted', NULL FROM t
UNION ALL SELECT 'solutions', CAST(id AS VARCHAR), 'deleted', NULL FROM s
UNION ALL SELECT 'user_completed_challenges', user_id || ',' || challenge_id, CASE WHEN gone THEN 'deleted' ELSE 'changed' END, NULL
FROM c WHERE gone OR best_solution_id IN (SELECT id FROM s UNION ALL FROM ds)
"""
