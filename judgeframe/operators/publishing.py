"""Publishing newly written tests.

New tests are appended to their challenges. A solution accepted so far must pass them
too, so it is reopened, and the runner gets the list of runs to make. Only solutions of
challenges with new tests are graded again, and only their runs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judgeframe.operators.changes import actual_test_counts
from judgeframe.operators.grading import SUBMISSION_VERDICTS_SQL, verdict_frame
from judgeframe.operators.ranking import assign_ids, max_id, rank_within


def check_drafts(new_tests: DataFrame, challenges: DataFrame, published: DataFrame | None = None) -> DataFrame:
    """Each draft once, with the ``reason`` to reject it, or null. Drafts in ``published`` are left out."""
    drafts = new_tests.dropDuplicates(["draft_id"])
    if published is not None:
        drafts = drafts.join(published.select("draft_id"), "draft_id", "left_anti")
    known = challenges.select(F.col("id").alias("challenge_id"), F.lit(True).alias("known"))
    reason = (
        F.when(F.col("input_data").isNull(), "missing input")
        .when(F.col("expected_output").isNull(), "missing expected output")
        .when(F.col("known").isNull(), "unknown challenge")
    )
    return drafts.join(known, "challenge_id", "left").withColumn("reason", reason).drop("known")


def publish(accepted: DataFrame, challenge_tests: DataFrame) -> DataFrame:
    """Accepted drafts with their new ``id``, in the order of the drafts, and ``test_index``, their position in the challenge."""
    rows = assign_ids(accepted, ["draft_id"], max_id(challenge_tests), keys=["draft_id"])
    ranked = rank_within(rows, ["challenge_id"], ["id"], row_id="id")
    stored = actual_test_counts(challenge_tests.join(accepted.select("challenge_id").distinct(), "challenge_id", "left_semi"))
    index = F.coalesce("actual", F.lit(0)) + F.col("position") - 1
    return ranked.join(stored, "challenge_id", "left").withColumn("test_index", index.cast("int")).drop("position", "actual")


def runs_to_make(published: DataFrame, solutions: DataFrame, challenge_tests: DataFrame, runs: DataFrame, builds: DataFrame) -> DataFrame:
    """``(solution_id, test_id, draft_id, test_index, reopened)``: each new test with each solution of its challenge
    that can still be run: its language is supported, it was built, and no run that counts erred. ``reopened``
    tells the solutions that were accepted."""
    touched = published.select("challenge_id").distinct()
    own = solutions.select("id", "challenge_id", "language").join(touched, "challenge_id", "left_semi")
    ids = own.select(F.col("id").alias("solution_id"))
    _, frame = verdict_frame(own, challenge_tests.join(touched, "challenge_id", "left_semi"),
                             runs.join(ids, "solution_id", "left_semi"), builds.join(ids, "solution_id", "left_semi"))
    able = frame.where("supported and not has_build and first_err is null").select("solution_id", (F.col("status") == "accepted").alias("reopened"))
    able = able.join(own.select(F.col("id").alias("solution_id"), "challenge_id"), "solution_id")
    return able.join(published.select(F.col("id").alias("test_id"), "challenge_id", "draft_id", "test_index"), "challenge_id").select(
        "solution_id", "test_id", "draft_id", "test_index", "reopened")


def reopen(solutions: DataFrame, to_run: DataFrame) -> DataFrame:
    """Solutions whose verdict no longer holds become pending."""
    again = to_run.where("reopened").select(F.col("solution_id").alias("id")).distinct().withColumn("again", F.lit(True))
    return solutions.join(again, "id", "left").withColumns({
        "status": F.when(F.col("again"), "pending").otherwise(F.col("status")),
        "runtime_info": F.when(F.col("again").isNull(), F.col("runtime_info"))}).select(solutions.columns)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating which runs the new tests call for.
PUBLISH_NEW_TESTS_SQL = f"""
WITH verdicts AS ({SUBMISSION_VERDICTS_SQL}),
last_runs AS (
  SELECT solution_id, test_id, arg_max(exit_code, (recorded_at, exit_code, output)) AS code FROM runs GROUP BY ALL),
drafts AS (
  SELECT *, (SELECT COALESCE(max(id), 0) FROM challenge_tests) + row_number() OVER (ORDER BY draft_id) AS id
  FROM (SELECT DISTINCT ON (draft_id) * FROM new_tests)
  WHERE input_data IS NOT NULL AND expected_output IS NOT NULL AND challenge_id IN (SELECT id FROM challenges))
SELECT s.id AS solution_id, d.id AS test_id, d.draft_id,
  CAST((SELECT count(*) FROM challenge_tests t WHERE t.challenge_id = d.challenge_id)
    + (SELECT count(*) FROM drafts e WHERE e.challenge_id = d.challenge_id AND e.id < d.id) AS INTEGER) AS test_index,
  v.status = 'accepted' AS reopened
FROM drafts d JOIN solutions s ON s.challenge_id = d.challenge_id JOIN verdicts v ON v.solution_id = s.id
WHERE s.language IN ('go', 'c', 'cpp', 'rust') AND s.id NOT IN (SELECT solution_id FROM builds)
  AND NOT EXISTS (SELECT 1 FROM last_runs r JOIN challenge_tests t ON t.id = r.test_id
                  WHERE r.solution_id = s.id AND t.challenge_id = s.challenge_id AND r.code <> 0)
"""
