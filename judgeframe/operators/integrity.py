"""Integrity checks of the store and its feeds.

The store enforced ``NOT NULL``, ``CHECK`` and key uniqueness but never its
foreign keys. These checks report violations as tables and fail nothing:

* row rules: one aggregation pass per table counts every broken rule at once;
* foreign keys: one anti-join per key (null never breaks a key);
* duplicate keys: one combinable count per key;
* duplicate imports: challenges equal in title, description and difficulty,
  found by a narrow hash pass before the full texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judgeframe.schemas import DIFFICULTY_MAX, DIFFICULTY_MIN, NULLABLE_COLUMNS, STATUSES, TABLES


def _rule_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """``(table_name, rule, n_rows)`` for the rules broken at least once."""
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    stacked = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("n_rows")) for i, (name, _) in enumerate(rules)
        ])).alias("x")
    )
    return stacked.select(F.lit(table).alias("table_name"), "x.rule", "x.n_rows").where(F.col("n_rows") > 0)


def stored_table_rules(table: str) -> list[tuple[str, Column]]:
    """``(rule name, broken condition)`` pairs of one stored table."""
    rules = [
        (f"not_null:{f.name}", F.col(f.name).isNull())
        for f in TABLES[table].fields
        if (table, f.name) not in NULLABLE_COLUMNS
    ]
    if table == "challenges":
        rules.append(("difficulty_range", ~F.col("difficulty").between(DIFFICULTY_MIN, DIFFICULTY_MAX)))
    if table == "solutions":
        rules.append(("status_list", ~F.col("status").isin(*STATUSES)))
    return rules


def batch_rules(table: str) -> list[tuple[str, Column]]:
    """Rules on incoming batches, checked as the rows they would insert."""
    if table == "new_submissions":
        return [(f"not_null:{c}", F.col(c).isNull()) for c in ("user_id", "challenge_id", "language", "code")]
    if table == "account_requests":
        signup = F.col("kind") == "signup"
        password = F.col("kind") == "password"
        return [
            ("not_null:username", signup & F.col("username").isNull()),
            ("not_null:password", (signup | password) & F.col("password").isNull()),
            ("not_null:user_id", password & F.col("user_id").isNull()),
        ]
    raise KeyError(table)


def check_row_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of rows breaking each rule, over the stored tables and batches given."""
    parts = []
    for name, df in tables.items():
        rules = batch_rules(name) if name in ("new_submissions", "account_requests") else stored_table_rules(name)
        parts.append(_rule_counts(df, name, rules))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Foreign keys: (fk name, child table, child column, parent table).
FOREIGN_KEYS = (
    ("challenge_tests.challenge_id", "challenge_tests", "challenge_id", "challenges"),
    ("solutions.user_id", "solutions", "user_id", "users"),
    ("solutions.challenge_id", "solutions", "challenge_id", "challenges"),
    ("user_completed_challenges.user_id", "user_completed_challenges", "user_id", "users"),
    ("user_completed_challenges.challenge_id", "user_completed_challenges", "challenge_id", "challenges"),
    ("user_completed_challenges.best_solution_id", "user_completed_challenges", "best_solution_id", "solutions"),
)


def _child_key(table: str) -> Column:
    if table == "user_completed_challenges":
        return F.concat_ws(",", F.col("user_id").cast("string"), F.col("challenge_id").cast("string"))
    return F.col("id").cast("string")


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """``(fk, child_key, missing_id)``: child rows whose non-null reference has no parent."""
    out = None
    for fk, child, column, parent in FOREIGN_KEYS:
        parents = tables[parent].select(F.col("id").alias(column)).distinct()
        orphans = tables[child].where(F.col(column).isNotNull()).join(parents, column, "left_anti").select(
            F.lit(fk).alias("fk"), _child_key(child).alias("child_key"), F.col(column).cast("bigint").alias("missing_id")
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


# Keys that must be unique: (key name, table, columns).
UNIQUE_KEYS = (
    ("users.id", "users", ("id",)),
    ("users.username", "users", ("username",)),
    ("challenges.id", "challenges", ("id",)),
    ("challenge_tests.id", "challenge_tests", ("id",)),
    ("solutions.id", "solutions", ("id",)),
    ("user_completed_challenges.user_id,challenge_id", "user_completed_challenges", ("user_id", "challenge_id")),
    ("runs.solution_id,test_id", "runs", ("solution_id", "test_id")),
    ("builds.solution_id", "builds", ("solution_id",)),
)


def find_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(key_name, key_value, n)`` for key values held by two or more rows."""
    out = None
    for name, table, cols in UNIQUE_KEYS:
        if table not in tables:
            continue
        dup = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("n")).where(F.col("n") > 1)
        dup = dup.select(
            F.lit(name).alias("key_name"),
            F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
            "n",
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def find_duplicate_challenges(challenges: DataFrame) -> DataFrame:
    """Groups of challenges equal byte for byte in title, description and
    difficulty: ``(first_id, ids, n, title, difficulty)``.

    A first pass groups narrow ``(hash, id)`` rows; only challenges whose hash
    occurs twice are compared in full, so the long descriptions are shuffled
    only for likely duplicates.
    """
    h = F.xxhash64("title", "description", "difficulty")
    hashed = challenges.withColumn("__h", h)
    repeated = hashed.groupBy("__h").count().where(F.col("count") > 1).select("__h")
    candidates = hashed.join(repeated, "__h", "left_semi")
    groups = candidates.groupBy("__h", "title", "description", "difficulty").agg(
        F.min("id").alias("first_id"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )
    return groups.where(F.col("n") > 1).select("first_id", "ids", "n", "title", "difficulty")


def integrity_report(constraints: DataFrame, orphans: DataFrame, duplicates: DataFrame,
                     drift: DataFrame) -> DataFrame:
    """One row per (check, target) with at least one violation."""
    c = constraints.select(
        F.lit("constraint").alias("check"), F.concat_ws("/", "table_name", "rule").alias("target"), F.col("n_rows").alias("n")
    )
    o = orphans.groupBy("fk").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("orphan").alias("check"), F.col("fk").alias("target"), "n"
    )
    d = duplicates.groupBy("key_name").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("duplicate_key").alias("check"), F.col("key_name").alias("target"), "n"
    )
    t = drift.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("test_count_drift").alias("check"), F.lit("challenges").alias("target"), "n"
    ).where(F.col("n") > 0)
    return c.unionByName(o).unionByName(d).unionByName(t).select("check", "target", F.col("n").cast("bigint").alias("n"))


# Reference SQL (DuckDB dialect) stating what the checks return; tests compare
# the operators with it.
FIND_ORPHANS_SQL = """
SELECT 'challenge_tests.challenge_id' AS fk, CAST(id AS VARCHAR) AS child_key, challenge_id AS missing_id
FROM challenge_tests WHERE challenge_id NOT IN (SELECT id FROM challenges)
UNION ALL
SELECT 'solutions.user_id', CAST(id AS VARCHAR), user_id FROM solutions WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'solutions.challenge_id', CAST(id AS VARCHAR), challenge_id FROM solutions
WHERE challenge_id NOT IN (SELECT id FROM challenges)
UNION ALL
SELECT 'user_completed_challenges.user_id', user_id || ',' || challenge_id, user_id FROM user_completed_challenges
WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'user_completed_challenges.challenge_id', user_id || ',' || challenge_id, challenge_id
FROM user_completed_challenges WHERE challenge_id NOT IN (SELECT id FROM challenges)
UNION ALL
SELECT 'user_completed_challenges.best_solution_id', user_id || ',' || challenge_id, best_solution_id
FROM user_completed_challenges
WHERE best_solution_id IS NOT NULL AND best_solution_id NOT IN (SELECT id FROM solutions)
"""

FIND_DUPLICATE_KEYS_SQL = """
SELECT 'users.id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS n FROM users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users.username', username, count(*) FROM users GROUP BY username HAVING count(*) > 1
UNION ALL SELECT 'challenges.id', CAST(id AS VARCHAR), count(*) FROM challenges GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'challenge_tests.id', CAST(id AS VARCHAR), count(*) FROM challenge_tests GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'solutions.id', CAST(id AS VARCHAR), count(*) FROM solutions GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'user_completed_challenges.user_id,challenge_id', user_id || ',' || challenge_id, count(*)
  FROM user_completed_challenges GROUP BY user_id, challenge_id HAVING count(*) > 1
UNION ALL SELECT 'runs.solution_id,test_id', solution_id || ',' || test_id, count(*)
  FROM runs GROUP BY solution_id, test_id HAVING count(*) > 1
UNION ALL SELECT 'builds.solution_id', CAST(solution_id AS VARCHAR), count(*) FROM builds GROUP BY solution_id HAVING count(*) > 1
"""

FIND_DUPLICATE_CHALLENGES_SQL = """
SELECT min(id) AS first_id, list_sort(list(id)) AS ids, count(*) AS n, title, difficulty
FROM challenges GROUP BY title, description, difficulty HAVING count(*) > 1
"""

CHECK_ROW_CONSTRAINTS_SQL = """
SELECT * FROM (
  SELECT 'challenges' AS table_name, 'difficulty_range' AS rule, count(*) AS n_rows FROM challenges
  WHERE difficulty NOT BETWEEN 0 AND 3
  UNION ALL SELECT 'solutions', 'status_list', count(*) FROM solutions
  WHERE status NOT IN ('pending', 'accepted', 'wrong_answer', 'runtime_error')
  UNION ALL SELECT 'solutions', 'not_null:' || c, n FROM (
    SELECT 'id' AS c, count(*) - count(id) AS n FROM solutions UNION ALL
    SELECT 'user_id', count(*) - count(user_id) FROM solutions UNION ALL
    SELECT 'challenge_id', count(*) - count(challenge_id) FROM solutions UNION ALL
    SELECT 'code', count(*) - count(code) FROM solutions UNION ALL
    SELECT 'language', count(*) - count(language) FROM solutions UNION ALL
    SELECT 'status', count(*) - count(status) FROM solutions UNION ALL
    SELECT 'created_at', count(*) - count(created_at) FROM solutions)
  UNION ALL SELECT 'user_completed_challenges', 'not_null:' || c, n FROM (
    SELECT 'user_id' AS c, count(*) - count(user_id) AS n FROM user_completed_challenges UNION ALL
    SELECT 'challenge_id', count(*) - count(challenge_id) FROM user_completed_challenges UNION ALL
    SELECT 'completed_at', count(*) - count(completed_at) FROM user_completed_challenges)
  UNION ALL SELECT 'users', 'not_null:' || c, n FROM (
    SELECT 'id' AS c, count(*) - count(id) AS n FROM users UNION ALL
    SELECT 'username', count(*) - count(username) FROM users UNION ALL
    SELECT 'password', count(*) - count(password) FROM users UNION ALL
    SELECT 'created_at', count(*) - count(created_at) FROM users UNION ALL
    SELECT 'updated_at', count(*) - count(updated_at) FROM users)
  UNION ALL SELECT 'challenges', 'not_null:' || c, n FROM (
    SELECT 'id' AS c, count(*) - count(id) AS n FROM challenges UNION ALL
    SELECT 'title', count(*) - count(title) FROM challenges UNION ALL
    SELECT 'description', count(*) - count(description) FROM challenges UNION ALL
    SELECT 'difficulty', count(*) - count(difficulty) FROM challenges UNION ALL
    SELECT 'test_count', count(*) - count(test_count) FROM challenges UNION ALL
    SELECT 'created_at', count(*) - count(created_at) FROM challenges UNION ALL
    SELECT 'updated_at', count(*) - count(updated_at) FROM challenges)
  UNION ALL SELECT 'challenge_tests', 'not_null:' || c, n FROM (
    SELECT 'id' AS c, count(*) - count(id) AS n FROM challenge_tests UNION ALL
    SELECT 'challenge_id', count(*) - count(challenge_id) FROM challenge_tests UNION ALL
    SELECT 'input_data', count(*) - count(input_data) FROM challenge_tests UNION ALL
    SELECT 'expected_output', count(*) - count(expected_output) FROM challenge_tests UNION ALL
    SELECT 'created_at', count(*) - count(created_at) FROM challenge_tests)
  UNION ALL SELECT 'new_submissions', 'not_null:' || c, n FROM (
    SELECT 'user_id' AS c, count(*) - count(user_id) AS n FROM new_submissions UNION ALL
    SELECT 'challenge_id', count(*) - count(challenge_id) FROM new_submissions UNION ALL
    SELECT 'language', count(*) - count(language) FROM new_submissions UNION ALL
    SELECT 'code', count(*) - count(code) FROM new_submissions)
  UNION ALL SELECT 'account_requests', 'not_null:username', count(*) FROM account_requests
  WHERE kind = 'signup' AND username IS NULL
  UNION ALL SELECT 'account_requests', 'not_null:password', count(*) FROM account_requests
  WHERE kind IN ('signup', 'password') AND password IS NULL
  UNION ALL SELECT 'account_requests', 'not_null:user_id', count(*) FROM account_requests
  WHERE kind = 'password' AND user_id IS NULL
) WHERE n_rows > 0
"""


def _integrity_report_sql() -> str:
    from judgeframe.operators.changes import RECONCILE_TEST_COUNTS_SQL

    return f"""
WITH c AS ({CHECK_ROW_CONSTRAINTS_SQL}), o AS ({FIND_ORPHANS_SQL}), d AS ({FIND_DUPLICATE_KEYS_SQL}),
r AS ({RECONCILE_TEST_COUNTS_SQL})
SELECT 'constraint' AS "check", table_name || '/' || rule AS target, n_rows AS n FROM c
UNION ALL SELECT 'orphan', fk, count(*) FROM o GROUP BY fk
UNION ALL SELECT 'duplicate_key', key_name, count(*) FROM d GROUP BY key_name
UNION ALL SELECT 'test_count_drift', 'challenges', count(*) FROM r HAVING count(*) > 0
"""


INTEGRITY_REPORT_SQL = _integrity_report_sql()
