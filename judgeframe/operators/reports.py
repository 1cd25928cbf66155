"""Reports on graded solutions: the leaderboard, users' progress, how tests fare and daily activity.

All of them judge solutions by the recorded runs and builds; stored statuses
and completions are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from judgeframe.functions.labels import label_difficulty
from judgeframe.operators.catalog import EXTRACT_TITLE_SQL, LABEL_DIFFICULTY_SQL, with_titles
from judgeframe.operators.grading import GRADE_OUTPUTS_SQL, SUBMISSION_VERDICTS_SQL, gradable_solutions, graded_pairs

_DAY = 86400


def leaderboard(users: DataFrame, challenges: DataFrame, solutions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """All users ranked by the number of existing challenges they solved; equal
    numbers share a rank, and the next rank is skipped accordingly.

    Ranks are worked out over the distinct numbers of solved challenges, of which
    there are far fewer than users, and joined back.
    """
    accepted = verdicts.where(F.col("status") == "accepted").select(F.col("solution_id").alias("id"))
    solved = solutions.select("id", "user_id", "challenge_id").join(accepted, "id", "left_semi")
    solved = solved.select("user_id", "challenge_id").distinct()
    solved = solved.join(challenges.select(F.col("id").alias("challenge_id")), "challenge_id", "left_semi")
    per_user = solved.groupBy("user_id").agg(F.count(F.lit(1)).alias("solved"))
    scores = users.select(F.col("id").alias("user_id"), "username").join(per_user, "user_id", "left")
    scores = scores.withColumn("solved", F.coalesce("solved", F.lit(0)).cast("bigint"))
    ahead = Window.orderBy(F.desc("solved")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = scores.groupBy("solved").agg(F.count(F.lit(1)).alias("__users")).select(
        "solved", (F.coalesce(F.sum("__users").over(ahead), F.lit(0)) + 1).cast("bigint").alias("rank"))
    return scores.join(ranks, "solved").select("user_id", "username", "solved", "rank")


def user_progress(users: DataFrame, challenges: DataFrame, solutions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each user's attempts at every challenge they tried, and when, by which
    solution and at which try they first solved it (null if they did not)."""
    accepted = verdicts.where(F.col("status") == "accepted").select(F.col("solution_id").alias("id"))
    keys = ["user_id", "challenge_id"]
    tried = solutions.select("id", *keys, "created_at")
    first = tried.join(accepted, "id", "left_semi").groupBy(*keys).agg(F.min(F.struct("created_at", "id")).alias("__first"))
    progress = tried.join(first, keys, "left").groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max("__first").alias("__first"),
        F.count_if(F.struct("created_at", "id") <= F.col("__first")).cast("bigint").alias("__tries"),
    )
    titles = with_titles(challenges).select(
        F.col("id").alias("challenge_id"), "title", label_difficulty("difficulty").alias("difficulty_label"))
    known = progress.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(titles, "challenge_id")
    return known.select(
        *keys, "title", "difficulty_label", "attempts",
        F.col("__first.created_at").alias("solved_at"), F.col("__first.id").alias("solution_id"),
        F.when(F.col("__first").isNotNull(), F.col("__tries")).alias("tries"),
    )


def audit_tests(challenge_tests: DataFrame, solutions: DataFrame, runs: DataFrame, builds: DataFrame) -> DataFrame:
    """How many solutions pass, fail and crash on each test, how many fail this
    test alone, and whether all solutions that ran it failed or crashed."""
    graded = graded_pairs(solutions, challenge_tests, runs).join(gradable_solutions(solutions, builds), "solution_id", "left_semi")
    failed = F.col("before_error") & F.coalesce(~F.col("pass"), F.lit(False))
    graded = graded.withColumn("__failed", failed).withColumn(
        "__failures", F.count_if("__failed").over(Window.partitionBy("solution_id")))
    per_test = graded.groupBy("test_id").agg(
        F.count_if(F.col("before_error") & F.col("pass")).alias("passed"),
        F.count_if("__failed").alias("failed"),
        F.count_if(F.col("test_index") == F.col("first_error")).alias("crashed"),
        F.count_if(F.col("__failed") & (F.col("__failures") == 1)).alias("only_failure"),
    )
    tests = challenge_tests.select(F.col("id").alias("test_id"), "challenge_id").join(per_test, "test_id", "left")
    counts = ("passed", "failed", "crashed", "only_failure")
    return tests.select(
        "test_id", "challenge_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    ).withColumn("never_passed", (F.col("passed") == 0) & (F.col("failed") + F.col("crashed") > 0))


def activity_report(users: DataFrame, solutions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Sign-ups, submissions, accepted solutions and active users of every UTC day that has any,
    with the number of users active on that day or the 29 days before.

    A day with a submission makes its user active for 30 days, or until their next such
    day. The users that come and go are summed per day, and a running total over the
    days gives those active, so no submission is copied to the days it counts for.
    """
    day = F.col("created_at") - F.pmod("created_at", F.lit(_DAY))
    accepted = verdicts.where(F.col("status") == "accepted").select(F.col("solution_id").alias("id"), F.lit(1).alias("accepted"))
    made = solutions.select("id", "user_id", day.alias("day_start")).join(accepted, "id", "left")
    per_user = made.groupBy("day_start", "user_id").agg(F.count(F.lit(1)).alias("submissions"), F.count("accepted").alias("accepted"))
    following = F.lead("day_start").over(Window.partitionBy("user_id").orderBy("day_start"))
    per_user = per_user.withColumn("until", F.least(F.col("day_start") + 30 * _DAY, following))
    # One pass over the users' days: each adds its numbers to its own day and takes its user off again later.
    nothing = F.lit(0).cast("bigint")
    own = F.struct("day_start", nothing.alias("new_users"), "submissions", "accepted", F.lit(1).alias("active_users"), F.lit(1).alias("change"))
    later = F.struct(F.col("until").alias("day_start"), nothing.alias("new_users"), nothing.alias("submissions"), nothing.alias("accepted"),
                     F.lit(0).alias("active_users"), F.lit(-1).alias("change"))
    signed_up = users.groupBy(day.alias("day_start")).agg(F.count(F.lit(1)).alias("new_users"))
    parts = per_user.select(F.inline(F.array(own, later))).unionByName(signed_up, allowMissingColumns=True)
    sums = ("new_users", "submissions", "accepted", "active_users")
    days = parts.groupBy("day_start").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*sums, "change")])
    so_far = Window.orderBy("day_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("active_users_30d", F.sum("change").over(so_far))
    return days.where("new_users > 0 or submissions > 0").select("day_start", *sums, "active_users_30d")


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the reports return; tests compare the operators with it.
LEADERBOARD_SQL = f"""
WITH v AS ({SUBMISSION_VERDICTS_SQL}),
n AS (
  SELECT u.id AS user_id, u.username,
         (SELECT count(DISTINCT s.challenge_id) FROM solutions s JOIN v ON v.solution_id = s.id
          WHERE s.user_id = u.id AND v.status = 'accepted' AND s.challenge_id IN (SELECT id FROM challenges)) AS solved
  FROM users u)
SELECT user_id, username, solved, rank() OVER (ORDER BY solved DESC) AS rank FROM n
"""

USER_PROGRESS_SQL = f"""
WITH v AS ({SUBMISSION_VERDICTS_SQL}),
a AS (
  SELECT s.user_id, s.challenge_id, s.id, s.created_at, v.status = 'accepted' AS ok,
         row_number() OVER (PARTITION BY s.user_id, s.challenge_id ORDER BY s.created_at, s.id) AS place
  FROM solutions s JOIN v ON v.solution_id = s.id)
SELECT a.user_id, a.challenge_id, any_value(t.title) AS title, any_value(l.label) AS difficulty_label,
       count(*) AS attempts, arg_min(a.created_at, a.place) FILTER (WHERE ok) AS solved_at,
       arg_min(a.id, a.place) FILTER (WHERE ok) AS solution_id, min(a.place) FILTER (WHERE ok) AS tries
FROM a JOIN ({EXTRACT_TITLE_SQL}) t ON t.id = a.challenge_id JOIN ({LABEL_DIFFICULTY_SQL}) l ON l.id = a.challenge_id
WHERE a.user_id IN (SELECT id FROM users)
GROUP BY a.user_id, a.challenge_id
"""

AUDIT_TESTS_SQL = f"""
WITH r AS ({GRADE_OUTPUTS_SQL}),
lone AS (SELECT solution_id FROM r WHERE NOT pass GROUP BY solution_id HAVING count(*) = 1),
numbered AS (
  SELECT id, challenge_id, row_number() OVER (PARTITION BY challenge_id ORDER BY id) - 1 AS place FROM challenge_tests),
erring AS (
  SELECT solution_id, test_id FROM (
    SELECT *, row_number() OVER (PARTITION BY solution_id, test_id
                                 ORDER BY recorded_at DESC, exit_code DESC, output DESC) AS latest FROM runs)
  WHERE latest = 1 AND exit_code <> 0),
crash AS (
  SELECT e.solution_id, arg_min(n.id, n.place) AS test_id
  FROM erring e JOIN solutions s ON s.id = e.solution_id JOIN numbered n ON n.id = e.test_id AND n.challenge_id = s.challenge_id
  WHERE s.language IN ('go', 'c', 'cpp', 'rust') AND s.id NOT IN (SELECT solution_id FROM builds)
  GROUP BY e.solution_id),
p AS (
  SELECT test_id, count(*) FILTER (WHERE pass) AS passed, count(*) FILTER (WHERE NOT pass) AS failed,
         count(*) FILTER (WHERE NOT pass AND solution_id IN (SELECT solution_id FROM lone)) AS only_failure
  FROM r GROUP BY test_id),
c AS (SELECT test_id, count(*) AS crashed FROM crash GROUP BY test_id)
SELECT t.id AS test_id, t.challenge_id, COALESCE(passed, 0) AS passed, COALESCE(failed, 0) AS failed,
       COALESCE(crashed, 0) AS crashed, COALESCE(only_failure, 0) AS only_failure,
       COALESCE(passed, 0) = 0 AND COALESCE(failed, 0) + COALESCE(crashed, 0) > 0 AS never_passed
FROM challenge_tests t LEFT JOIN p ON p.test_id = t.id LEFT JOIN c ON c.test_id = t.id
"""

ACTIVITY_REPORT_SQL = f"""
WITH v AS ({SUBMISSION_VERDICTS_SQL}),
s AS (SELECT s.user_id, CAST(floor(s.created_at / 86400) AS BIGINT) AS day, v.status = 'accepted' AS ok
      FROM solutions s JOIN v ON v.solution_id = s.id),
u AS (SELECT CAST(floor(created_at / 86400) AS BIGINT) AS day, count(*) AS n FROM users GROUP BY 1),
days AS (SELECT day FROM s UNION SELECT day FROM u)
SELECT d.day * 86400 AS day_start, COALESCE(any_value(u.n), 0) AS new_users,
       count(s.day) FILTER (WHERE s.day = d.day) AS submissions, count(s.day) FILTER (WHERE s.day = d.day AND ok) AS accepted,
       count(DISTINCT s.user_id) FILTER (WHERE s.day = d.day) AS active_users, count(DISTINCT s.user_id) AS active_users_30d
FROM days d LEFT JOIN u ON u.day = d.day LEFT JOIN s ON s.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
"""
