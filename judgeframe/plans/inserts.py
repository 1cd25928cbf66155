"""Jobs that insert batches: accounts, submissions and tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from judgeframe.operators import changes as CH
from judgeframe.operators import inserts as INS
from judgeframe.session import new_work_dir
from judgeframe.store import Store, table_path, write_snapshot


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or new_work_dir(spark, label)


def validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Every received submission with its rejection reason, if any."""
    return INS.validate_submissions(Store(spark, root).new_submissions)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every received submission with the id it would get after the stored solutions."""
    s = Store(spark, root)
    return INS.assign_submission_ids(s.new_submissions, s.solutions)


def insert_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Register sign-up requests: append accepted users, report rejected requests."""
    out = _out(spark, out, "insert_users")
    s = Store(spark, root)
    rows, rejected = INS.insert_users(s.users, s.account_requests)
    rows = write_snapshot(rows, table_path(out, "new_users"))
    write_snapshot(rejected, table_path(out, "signup_rejections"))
    write_snapshot(s.users.unionByName(rows.drop("request_id")), table_path(out, "users"))
    return rows


def insert_solutions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store received submissions as pending solutions; report rejected ones."""
    out = _out(spark, out, "insert_solutions")
    s = Store(spark, root)
    rows, rejected = INS.insert_solutions(s.solutions, s.new_submissions, s.users, s.challenges)
    rows = write_snapshot(rows, table_path(out, "new_solutions"))
    write_snapshot(rejected, table_path(out, "submission_rejections"))
    write_snapshot(s.solutions.unionByName(rows), table_path(out, "solutions"))
    return rows


def ingest_new_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and store received submissions, quarantining rejected ones."""
    out = _out(spark, out, "ingest_submissions")
    s = Store(spark, root)
    rows, rejected = INS.ingest_new_submissions(s.solutions, s.new_submissions, s.users, s.challenges)
    rows = write_snapshot(rows, table_path(out, "new_solutions"))
    write_snapshot(rejected, table_path(out, "submission_quarantine"))
    write_snapshot(s.solutions.unionByName(rows), table_path(out, "solutions"))
    return rows


def insert_tests(spark: SparkSession, root: str, batch: DataFrame, now: int | Column | None = None,
                 out: str | None = None) -> DataFrame:
    """Insert a batch of tests ``(src_id, challenge_id, input_data,
    expected_output)``: append accepted tests, raise the parents' counters,
    report rejected rows. Returns the accepted rows."""
    out = _out(spark, out, "insert_tests")
    s = Store(spark, root)
    rows, rejected, increments = INS.insert_tests(s.challenge_tests, s.challenges, batch, now)
    rows = write_snapshot(rows, table_path(out, "new_tests"))
    write_snapshot(rejected, table_path(out, "test_rejections"))
    write_snapshot(s.challenge_tests.unionByName(rows.drop("src_id")), table_path(out, "challenge_tests"))
    write_snapshot(INS.raise_test_counts(s.challenges, increments), table_path(out, "challenges"))
    return rows


def process_account_requests(spark: SparkSession, root: str, out: str | None = None,
                             previous: str | None = None) -> DataFrame:
    """Process the account request log into a new users table.

    Password changes apply to users that existed before the batch; sign-ups
    are then registered. Every rejected request goes to a quarantine table
    with its reason. The users table and the ids of all requests it holds are
    written to one folder, the users last. A later run given that folder as
    ``previous`` starts from its users and skips its requests, so each request is
    processed once and none is lost.
    """
    out = _out(spark, out, "account_requests")
    s = Store(spark, root)
    requests = s.account_requests
    processed = spark.read.parquet(table_path(previous, "processed_account_requests")) if previous else None
    if processed is not None:
        requests = requests.join(processed.select("request_id"), "request_id", "left_anti")
    users = Store(spark, previous or root).users
    updated, pw_rejected = CH.update_passwords(users, requests)
    decisions = write_snapshot(INS.signup_decisions(users, requests), table_path(out, "signup_decisions"))
    new_rows = write_snapshot(INS.register_signups(users, decisions), table_path(out, "new_users"))
    su_rejected = decisions.where("reason IS NOT NULL")
    quarantine = pw_rejected.select("request_id", "reason").unionByName(su_rejected.select("request_id", "reason"))
    write_snapshot(quarantine, table_path(out, "account_request_quarantine"))
    ids = requests.select("request_id").distinct()
    if processed is not None:
        ids = processed.select("request_id").unionByName(ids).distinct()
    write_snapshot(ids, table_path(out, "processed_account_requests"))
    users = updated.unionByName(new_rows.drop("request_id"))
    return write_snapshot(users, table_path(out, "users"))


def submission_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON echo of every acceptable received submission."""
    return INS.submission_echo(Store(spark, root).new_submissions)
