"""Bringing a store whose foreign keys were never enforced back to what they declare.

As with deletions, the effects are found first from ids alone, and the new
tables follow from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judgeframe.operators.changes import actual_test_counts
from judgeframe.operators.deletions import effect_rows, mark_rows

REPAIRED_TABLES = ("challenge_tests", "solutions", "user_completed_challenges", "challenges")


def repair_effects(users: DataFrame, challenges: DataFrame, challenge_tests: DataFrame, solutions: DataFrame,
                   completions: DataFrame) -> DataFrame:
    """Every stored row that has to go or to change, in the form of ``deletion_effects``.

    Tests without their challenge go, and so do solutions and completions without
    their user or challenge. Of the remaining rows, completions lose a best solution
    that is not among the remaining ones, and challenges get their real number of tests.
    """
    known_users, known_challenges = users.select("id").distinct(), challenges.select("id").distinct()

    def with_parents(rows: DataFrame) -> DataFrame:
        rows = mark_rows(mark_rows(rows, "user_id", known_users, "has_user"), "challenge_id", known_challenges, "has_challenge")
        return rows.withColumn("stays", F.col("has_user") & F.col("has_challenge"))

    tests = challenge_tests.select("id", "challenge_id")
    lost_tests = tests.join(known_challenges.toDF("challenge_id"), "challenge_id", "left_anti")
    counted = challenges.select("id", "test_count").join(actual_test_counts(tests).withColumnRenamed("challenge_id", "id"), "id", "left")
    counted = counted.withColumn("actual", F.coalesce("actual", F.lit(0))).where(~F.col("test_count").eqNullSafe(F.col("actual")))

    made = with_parents(solutions.select("id", "user_id", "challenge_id"))
    done = with_parents(completions.select("user_id", "challenge_id", "best_solution_id"))
    linked = done.where("stays and best_solution_id is not null")
    unlinked = linked.join(made.where("stays").select(F.col("id").alias("best_solution_id")), "best_solution_id", "left_anti")
    return reduce(DataFrame.union, [
        effect_rows(lost_tests.select("id"), "challenge_tests", "deleted"),
        effect_rows(made.where("not stays").select("id"), "solutions", "deleted"),
        effect_rows(done.where("not stays"), "user_completed_challenges", "deleted"),
        effect_rows(unlinked, "user_completed_challenges", "changed"),
        effect_rows(counted.select("id", F.col("actual").alias("test_count")), "challenges", "changed"),
    ])


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating which stored rows a repair deletes or changes.
REPAIR_STORE_SQL = """
WITH s AS (SELECT *, user_id IN (SELECT id FROM users) AND challenge_id IN (SELECT id FROM challenges) AS stays FROM solutions),
c AS (SELECT *, user_id IN (SELECT id FROM users) AND challenge_id IN (SELECT id FROM challenges) AS stays FROM user_completed_challenges),
n AS (SELECT id, test_count, (SELECT count(*) FROM challenge_tests t WHERE t.challenge_id = challenges.id) AS actual FROM challenges)
SELECT 'challenge_tests' AS table_name, CAST(id AS VARCHAR) AS row_key, 'deleted' AS action, NULL AS test_count
FROM challenge_tests WHERE challenge_id NOT IN (SELECT id FROM challenges)
UNION ALL SELECT 'solutions', CAST(id AS VARCHAR), 'deleted', NULL FROM s WHERE NOT stays
UNION ALL SELECT 'user_completed_challenges', user_id || ',' || challenge_id, 'deleted', NULL FROM c WHERE NOT stays
UNION ALL SELECT 'user_completed_challenges', user_id || ',' || challenge_id, 'changed', NULL
FROM c WHERE stays AND best_solution_id NOT IN (SELECT id FROM s WHERE stays)
UNION ALL SELECT 'challenges', CAST(id AS VARCHAR), 'changed', actual FROM n WHERE actual <> test_count
"""
