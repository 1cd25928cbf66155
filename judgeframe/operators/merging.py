"""Folding problems that were imported more than once into one challenge each.

The copy with the smallest id stays and takes over the tests, solutions and
completions of the others. What moves is found from ids; the tables that hold long
texts are read once, to write their new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judgeframe.operators.integrity import find_duplicate_challenges


def challenge_copies(challenges: DataFrame) -> DataFrame:
    """``(id, kept_id)`` for every challenge of a problem stored more than once, the one that stays included."""
    return find_duplicate_challenges(challenges).select(F.explode("ids").alias("id"), F.col("first_id").alias("kept_id"))


def move_to_kept(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Rows with a ``challenge_id``, which becomes that of the challenge that stays."""
    moved = copies.where("id != kept_id").select(F.col("id").alias("challenge_id"), "kept_id")
    found = rows.join(moved, "challenge_id", "left").withColumn("challenge_id", F.coalesce("kept_id", "challenge_id"))
    return found.select(rows.columns)


def merge_completions_of_copies(completions: DataFrame, copies: DataFrame) -> DataFrame:
    """The completions after the merge. Of several that a user has of one problem, the earliest stays, ties
    going to the smallest former challenge."""
    known = completions.join(copies.withColumnRenamed("id", "challenge_id"), "challenge_id", "left")
    best = F.min_by(F.struct("completed_at", "best_solution_id"), F.struct("completed_at", "challenge_id")).alias("best")
    merged = known.where("kept_id is not null").groupBy("user_id", F.col("kept_id").alias("challenge_id")).agg(best)
    return known.where("kept_id is null").select(completions.columns).unionByName(
        merged.select("user_id", "challenge_id", "best.completed_at", "best.best_solution_id"))


def merged_problems(copies: DataFrame, challenges: DataFrame, challenge_tests: DataFrame, solutions: DataFrame,
                    merged_completions: DataFrame) -> DataFrame:
    """One row per problem that had copies: ``id``, ``removed_ids``, ``tests_moved``, ``solutions_moved``, the new
    ``test_count``, and ``completions`` after the merge."""
    removed = copies.where("id != kept_id")

    def moved(rows: DataFrame, name: str) -> DataFrame:
        found = rows.select("challenge_id").join(removed.withColumnRenamed("id", "challenge_id"), "challenge_id")
        return found.groupBy(F.col("kept_id").alias("id")).agg(F.count("*").alias(name))

    problems = removed.groupBy(F.col("kept_id").alias("id")).agg(F.sort_array(F.collect_list("id")).alias("removed_ids"))
    done = merged_completions.groupBy(F.col("challenge_id").alias("id")).agg(F.count("*").alias("completions"))
    found = problems.join(challenges.select("id", "test_count"), "id")
    for part in (moved(challenge_tests, "tests_moved"), moved(solutions, "solutions_moved"), done):
        found = found.join(part, "id", "left")
    found = found.na.fill(0, ["tests_moved", "solutions_moved", "completions"])
    return found.select("id", "removed_ids", "tests_moved", "solutions_moved", (F.col("test_count") + F.col("tests_moved")).alias("test_count"), "completions")


def merge_challenges(challenges: DataFrame, copies: DataFrame, problems: DataFrame) -> DataFrame:
    """The challenges that stay, with the test counts of ``problems``."""
    left = challenges.join(copies.where("id != kept_id").select("id"), "id", "left_anti")
    counts = problems.select("id", F.col("test_count").alias("new_count"))
    return left.join(counts, "id", "left").withColumn("test_count", F.coalesce("new_count", "test_count")).select(challenges.columns)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the merge reports.
MERGE_DUPLICATE_CHALLENGES_SQL = """
WITH k AS (
  SELECT id, min(id) OVER p AS kept, count(*) OVER p AS n FROM challenges WINDOW p AS (PARTITION BY title, description, difficulty)),
m AS (SELECT id, kept FROM k WHERE n > 1),
r AS (
  SELECT kept AS id, list(id ORDER BY id) FILTER (id <> kept) AS removed_ids,
    (SELECT count(*) FROM challenge_tests t JOIN m d ON t.challenge_id = d.id WHERE d.kept = m.kept AND d.id <> d.kept) AS tests_moved,
    (SELECT count(*) FROM solutions s JOIN m d ON s.challenge_id = d.id WHERE d.kept = m.kept AND d.id <> d.kept) AS solutions_moved,
    (SELECT count(DISTINCT user_id) FROM user_completed_challenges u JOIN m d ON u.challenge_id = d.id WHERE d.kept = m.kept) AS completions
  FROM m GROUP BY kept)
SELECT id, removed_ids, tests_moved, solutions_moved, c.test_count + r.tests_moved AS test_count, completions FROM r JOIN challenges c USING (id)
"""
