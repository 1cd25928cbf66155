"""Integrity checks over a store folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from judgeframe.operators import changes as CH
from judgeframe.operators import integrity as I
from judgeframe.schemas import STORED_TABLES
from judgeframe.session import new_work_dir
from judgeframe.store import Store, table_path, write_snapshot


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    s = Store(spark, root)
    return {n: s.table(n) for n in names}


def check_row_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each row rule, in stored tables and incoming batches."""
    return I.check_row_constraints(_tables(spark, root, (*STORED_TABLES, "new_submissions", "account_requests")))


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking any of the six foreign keys."""
    return I.find_orphans(_tables(spark, root, STORED_TABLES))


def find_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row where they must be unique."""
    return I.find_duplicate_keys(_tables(spark, root, (*STORED_TABLES, "runs", "builds")))


def find_duplicate_challenges(spark: SparkSession, root: str) -> DataFrame:
    """Challenges imported more than once."""
    return I.find_duplicate_challenges(Store(spark, root).challenges)


def integrity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every check, write each check's findings as a table under ``out``,
    and return the one-row-per-(check, target) summary. Fails nothing."""
    out = out or new_work_dir(spark, "integrity")
    s = Store(spark, root)
    tables = {n: s.table(n) for n in (*STORED_TABLES, "runs", "builds", "new_submissions", "account_requests")}
    constraints = write_snapshot(
        I.check_row_constraints({n: tables[n] for n in (*STORED_TABLES, "new_submissions", "account_requests")}),
        table_path(out, "constraint_violations"),
    )
    orphans = write_snapshot(I.find_orphans(tables), table_path(out, "orphans"))
    duplicates = write_snapshot(I.find_duplicate_keys(tables), table_path(out, "duplicate_keys"))
    drift = write_snapshot(CH.reconcile_test_counts(tables["challenges"], tables["challenge_tests"]),
                           table_path(out, "test_count_drift"))
    return write_snapshot(I.integrity_report(constraints, orphans, duplicates, drift),
                          os.path.join(out, "integrity_report.parquet"))
