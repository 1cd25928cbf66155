"""Table schemas and the fixed value sets of the judge's store.

All ``*_at`` columns of the stored tables are epoch seconds (``long``); the
feeds written by the grader carry Spark timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _schema(
    ("id", LongType(), False),
    ("username", StringType(), False),
    ("password", StringType(), False),
    ("created_at", LongType(), False),
    ("updated_at", LongType(), False),
)

CHALLENGES = _schema(
    ("id", LongType(), False),
    ("title", StringType(), False),
    ("description", StringType(), False),
    ("difficulty", LongType(), False),
    ("test_count", LongType(), False),
    ("created_at", LongType(), False),
    ("updated_at", LongType(), False),
)

CHALLENGE_TESTS = _schema(
    ("id", LongType(), False),
    ("challenge_id", LongType(), False),
    ("input_data", StringType(), False),
    ("expected_output", StringType(), False),
    ("created_at", LongType(), False),
)

SOLUTIONS = _schema(
    ("id", LongType(), False),
    ("user_id", LongType(), False),
    ("challenge_id", LongType(), False),
    ("code", StringType(), False),
    ("language", StringType(), False),
    ("status", StringType(), False),
    ("runtime_info", StringType(), True),
    ("created_at", LongType(), False),
)

USER_COMPLETED_CHALLENGES = _schema(
    ("user_id", LongType(), False),
    ("challenge_id", LongType(), False),
    ("completed_at", LongType(), False),
    ("best_solution_id", LongType(), True),
)

RUNS = _schema(
    ("solution_id", LongType(), False),
    ("test_id", LongType(), False),
    ("output", StringType(), False),
    ("exit_code", IntegerType(), False),
    ("recorded_at", TimestampType(), False),
)

BUILDS = _schema(
    ("solution_id", LongType(), False),
    ("error", StringType(), False),
    ("recorded_at", TimestampType(), False),
)

FILE_LISTING = _schema(
    ("path", StringType(), False),
    ("modification_time", TimestampType(), False),
    ("length", LongType(), False),
    ("content", BinaryType(), False),
)

TEST_CHANGES = _schema(
    ("change_id", LongType(), False),
    ("test_id", LongType(), False),
    ("old_challenge_id", LongType(), True),
    ("new_challenge_id", LongType(), True),
    ("changed_at", TimestampType(), False),
)

ACCOUNT_REQUESTS = _schema(
    ("request_id", LongType(), False),
    ("kind", StringType(), False),
    ("user_id", LongType(), True),
    ("username", StringType(), True),
    ("password", StringType(), True),
    ("requested_at", LongType(), False),
)

NEW_SUBMISSIONS = _schema(
    ("user_id", LongType(), False),
    ("challenge_id", LongType(), False),
    ("language", StringType(), True),
    ("code", StringType(), True),
    ("submitted_at", LongType(), False),
)

DELETION_REQUESTS = _schema(
    ("request_id", LongType(), False),
    ("user_id", LongType(), True),
    ("challenge_id", LongType(), True),
    ("solution_id", LongType(), True),
    ("test_id", LongType(), True),
    ("requested_at", LongType(), False),
)

NEW_TESTS = _schema(
    ("draft_id", LongType(), False),
    ("challenge_id", LongType(), False),
    ("input_data", StringType(), True),
    ("expected_output", StringType(), True),
    ("offered_at", LongType(), False),
)

LIST_REQUESTS = _schema(
    ("request_id", LongType(), False),
    ("list", StringType(), False),
    ("user_id", LongType(), True),
    ("challenge_id", LongType(), True),
    ("requested_at", LongType(), False),
)

GRADE_RESULTS = _schema(
    ("solution_id", LongType(), False),
    ("test_id", LongType(), False),
    ("test_index", IntegerType(), False),
    ("name", StringType(), False),
    ("pass", BooleanType(), True),
)

TABLES: dict[str, StructType] = {
    "users": USERS,
    "challenges": CHALLENGES,
    "challenge_tests": CHALLENGE_TESTS,
    "solutions": SOLUTIONS,
    "user_completed_challenges": USER_COMPLETED_CHALLENGES,
    "runs": RUNS,
    "builds": BUILDS,
    "problem_csv_files": FILE_LISTING,
    "problem_tree_files": FILE_LISTING,
    "test_changes": TEST_CHANGES,
    "account_requests": ACCOUNT_REQUESTS,
    "new_submissions": NEW_SUBMISSIONS,
    "deletion_requests": DELETION_REQUESTS,
    "new_tests": NEW_TESTS,
    "list_requests": LIST_REQUESTS,
}

# Primary keys of the stored tables, and the other keys that must be unique.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("id",),
    "challenges": ("id",),
    "challenge_tests": ("id",),
    "solutions": ("id",),
    "user_completed_challenges": ("user_id", "challenge_id"),
}

# Languages the grader can build, compared exactly (case and spaces matter).
SUPPORTED_LANGUAGES = ("go", "c", "cpp", "rust")

# The four stored solution statuses.
STATUSES = ("pending", "accepted", "wrong_answer", "runtime_error")

# Difficulty is 0 (untagged) to 3.
DIFFICULTY_MIN, DIFFICULTY_MAX = 0, 3

# Nullable columns of the stored tables; every other stored column is NOT NULL.
NULLABLE_COLUMNS = {("solutions", "runtime_info"), ("user_completed_challenges", "best_solution_id")}

STORED_TABLES = ("users", "challenges", "challenge_tests", "solutions", "user_completed_challenges")
