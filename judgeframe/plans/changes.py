"""Jobs that change the store: counters, deletes and updates.

Each writes new snapshots under ``out`` (a fresh folder under the session's
checkpoint root when not given) and returns the main one read back.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judgeframe.operators import changes as CH
from judgeframe.operators import merging as MERGE
from judgeframe.operators import publishing as PUB
from judgeframe.operators.deletions import apply_effects, deletion_effects
from judgeframe.operators.inserts import now_seconds, raise_test_counts
from judgeframe.operators.repairs import REPAIRED_TABLES, repair_effects
from judgeframe.schemas import STORED_TABLES
from judgeframe.session import new_work_dir
from judgeframe.store import Store, table_path, write_snapshot


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or new_work_dir(spark, label)


def apply_test_changes(spark: SparkSession, root: str, out: str | None = None, previous: str | None = None) -> DataFrame:
    """Apply the test change feed to the stored counters.

    The new challenges and the ids of all changes they hold are written to one
    folder, the challenges last. A later run given that folder as ``previous``
    starts from its challenges and skips its changes, so none is lost or
    applied twice.
    """
    out = _out(spark, out, "apply_test_changes")
    changes = Store(spark, root).test_changes
    applied = spark.read.parquet(table_path(previous, "applied_test_changes")) if previous else None
    new, now_applied = CH.apply_test_changes(Store(spark, previous or root).challenges, changes, applied)
    ids = now_applied if applied is None else applied.select("change_id").unionByName(now_applied)
    write_snapshot(ids, table_path(out, "applied_test_changes"))
    return write_snapshot(new, table_path(out, "challenges"))


def test_count_on_insert(spark: SparkSession, root: str) -> DataFrame:
    """Stored counters raised by the inserts of the change feed."""
    s = Store(spark, root)
    return CH.test_count_on_insert(s.challenges, s.test_changes)


def test_count_on_delete(spark: SparkSession, root: str) -> DataFrame:
    """Stored counters lowered by the deletes of the change feed."""
    s = Store(spark, root)
    return CH.test_count_on_delete(s.challenges, s.challenge_tests, s.test_changes)


def test_count_on_move(spark: SparkSession, root: str) -> DataFrame:
    """Stored counters after the moves of the change feed."""
    s = Store(spark, root)
    return CH.test_count_on_move(s.challenges, s.test_changes)


def reconcile_test_counts(spark: SparkSession, root: str) -> DataFrame:
    """Challenges whose stored counter differs from their real number of tests."""
    s = Store(spark, root)
    return CH.reconcile_test_counts(s.challenges, s.challenge_tests)


def _summary(spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, new in after.items():
        nulled = F.count_if(F.col("best_solution_nulled")) if "best_solution_nulled" in new.columns else F.lit(0)
        n_new = new.agg(F.count(F.lit(1)).alias("remaining"), nulled.cast("bigint").alias("nulled"))
        n_old = before[name].agg(F.count(F.lit(1)).alias("__before"))
        parts.append(
            n_new.select(
                F.lit(name).alias("table_name"),
                (n_old.scalar() - F.col("remaining")).cast("bigint").alias("removed"),
                F.col("remaining").cast("bigint").alias("remaining"),
                "nulled",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_tables(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each new table; a table carrying the ``best_solution_nulled`` flag is written
    once with the flag (for the summary) and once without it (the snapshot)."""
    written = {}
    for name, df in tables.items():
        if "best_solution_nulled" in df.columns:
            flagged = write_snapshot(df, os.path.join(out, "_flagged", f"{name}.parquet"))
            write_snapshot(flagged.drop("best_solution_nulled"), table_path(out, name))
            written[name] = flagged
        else:
            written[name] = write_snapshot(df, table_path(out, name))
    return written


def delete_challenges_cascade(spark: SparkSession, root: str, challenge_ids: DataFrame | Iterable,
                              out: str | None = None) -> DataFrame:
    """Delete challenges with their tests, solutions and completions; write the
    four new tables and return ``(table_name, removed, remaining, nulled)``."""
    out = _out(spark, out, "delete_challenges")
    s = Store(spark, root)
    before = {n: s.table(n) for n in ("challenges", "challenge_tests", "solutions", "user_completed_challenges")}
    after = CH.delete_challenges_cascade(
        before["challenges"], before["challenge_tests"], before["solutions"], before["user_completed_challenges"],
        challenge_ids,
    )
    return _summary(spark, before, _write_tables(after, out))


def delete_users_cascade(spark: SparkSession, root: str, user_ids: DataFrame | Iterable, out: str | None = None) -> DataFrame:
    """Delete users with their solutions and completions; write the three new
    tables and return ``(table_name, removed, remaining, nulled)``."""
    out = _out(spark, out, "delete_users")
    s = Store(spark, root)
    before = {n: s.table(n) for n in ("users", "solutions", "user_completed_challenges")}
    after = CH.delete_users_cascade(before["users"], before["solutions"], before["user_completed_challenges"], user_ids)
    return _summary(spark, before, _write_tables(after, out))


def delete_solutions_set_null(spark: SparkSession, root: str, solution_ids: DataFrame | Iterable,
                              out: str | None = None) -> DataFrame:
    """Delete solutions; write both tables and return the new completions."""
    out = _out(spark, out, "delete_solutions")
    s = Store(spark, root)
    remaining, completions = CH.delete_solutions_set_null(s.solutions, s.user_completed_challenges, solution_ids)
    write_snapshot(remaining, table_path(out, "solutions"))
    return write_snapshot(completions, table_path(out, "user_completed_challenges"))


def update_passwords(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply password-change requests; write the new users table and the
    rejected requests (unknown users, several changes for one user)."""
    out = _out(spark, out, "update_passwords")
    s = Store(spark, root)
    users, rejected = CH.update_passwords(s.users, s.account_requests)
    write_snapshot(rejected, table_path(out, "password_rejections"))
    return write_snapshot(users, table_path(out, "users"))


def stamp_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Each change's time as whole epoch seconds."""
    return CH.change_times(Store(spark, root).test_changes)


def process_deletion_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Carry out the deletion requests: write new snapshots of the five stored
    tables and return every row deleted or changed."""
    out = _out(spark, out, "process_deletion_requests")
    s = Store(spark, root)
    effects = write_snapshot(
        deletion_effects(s.deletion_requests, *[s.table(name) for name in STORED_TABLES]), table_path(out, "deletion_effects"))
    for name in STORED_TABLES:
        write_snapshot(apply_effects(s.table(name), name, effects), table_path(out, name))
    return _named_rows(effects)


def _named_rows(effects: DataFrame) -> DataFrame:
    row_key = F.coalesce(F.col("id").cast("string"), F.concat_ws(",", "user_id", "challenge_id"))
    return effects.select("table_name", row_key.alias("row_key"), "action", "test_count")


def repair_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove rows without parents, dangling links and wrong test counters: write new
    snapshots of the four tables that change and return every row deleted or changed."""
    out = _out(spark, out, "repair_store")
    s = Store(spark, root)
    effects = write_snapshot(repair_effects(*[s.table(name) for name in STORED_TABLES]), table_path(out, "repair_effects"))
    for name in REPAIRED_TABLES:
        write_snapshot(apply_effects(s.table(name), name, effects), table_path(out, name))
    return _named_rows(effects)


def merge_duplicate_challenges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold problems stored more than once into one challenge each: write new snapshots of the
    four tables that change and return what was merged."""
    out = _out(spark, out, "merge_challenges")
    s = Store(spark, root)
    copies = write_snapshot(MERGE.challenge_copies(s.challenges), table_path(out, "challenge_copies"))
    done = write_snapshot(MERGE.merge_completions_of_copies(s.user_completed_challenges, copies), table_path(out, "user_completed_challenges"))
    problems = write_snapshot(
        MERGE.merged_problems(copies, s.challenges, s.challenge_tests, s.solutions, done), table_path(out, "merged_problems"))
    for name in ("challenge_tests", "solutions"):
        write_snapshot(MERGE.move_to_kept(s.table(name), copies), table_path(out, name))
    write_snapshot(MERGE.merge_challenges(s.challenges, copies, problems), table_path(out, "challenges"))
    return problems


def publish_new_tests(spark: SparkSession, root: str, now: int | None = None, out: str | None = None, previous: str | None = None) -> DataFrame:
    """Store newly written tests, reopen the accepted solutions of their challenges, and
    return the runs that the new tests call for.

    Writes new snapshots of ``challenges``, ``challenge_tests`` and ``solutions``, the
    rejected drafts with their reason, and last the ids of all published drafts. A later run
    given that folder as ``previous`` starts from its tables and publishes only what is new.
    """
    out = _out(spark, out, "publish_new_tests")
    feeds, s = Store(spark, root), Store(spark, previous or root)
    before = spark.read.parquet(table_path(previous, "published_drafts")) if previous else None
    checked = write_snapshot(PUB.check_drafts(feeds.new_tests, s.challenges, before), table_path(out, "checked_drafts"))
    write_snapshot(checked.where("reason is not null").select("draft_id", "reason"), table_path(out, "rejected_drafts"))
    published = write_snapshot(PUB.publish(checked.where("reason is null"), s.challenge_tests), table_path(out, "published_tests"))
    to_run = write_snapshot(
        PUB.runs_to_make(published, s.solutions, s.challenge_tests, feeds.runs, feeds.builds), table_path(out, "runs_to_make"))
    new_rows = published.withColumn("created_at", now_seconds(now)).select(s.challenge_tests.columns)
    write_snapshot(s.challenge_tests.unionByName(new_rows), table_path(out, "challenge_tests"))
    added = published.groupBy("challenge_id").agg(F.count("*").alias("delta"))
    write_snapshot(raise_test_counts(s.challenges, added).select(s.challenges.columns), table_path(out, "challenges"))
    write_snapshot(PUB.reopen(s.solutions, to_run), table_path(out, "solutions"))
    ids = published.select("draft_id")
    write_snapshot(ids if before is None else before.union(ids), table_path(out, "published_drafts"))
    return to_run
