"""Import jobs: problem CSV exports and problem folders."""

from __future__ import annotations

import secrets
import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from judgeframe.operators import ingest as ING
from judgeframe.session import new_work_dir
from judgeframe.sources import csv_files as CSV
from judgeframe.sources import tree_files as TREE
from judgeframe.sources.csv_ranges import read_csv_ranges
from judgeframe.sources.storage import list_files, path_table, read_files
from judgeframe.store import Store, table_path, write_snapshot


def _out(spark: SparkSession, out: str | None, label: str) -> str:
    return out or new_work_dir(spark, label)


def read_problem_csv(spark: SparkSession, root: str) -> DataFrame:
    """The raw 19 fields of every kept record of well-formed CSV files."""
    return CSV.read_problem_csv(Store(spark, root).problem_csv_files)


def parse_problem_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed problem records of the CSV files an import accepts."""
    return CSV.parse_problem_rows(CSV.importable_records(Store(spark, root).problem_csv_files))


def encode_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV record's difficulty text, code and validity."""
    return CSV.difficulty_fields(read_problem_csv(spark, root))


def lenient_int(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV record's number fields, as read leniently."""
    return CSV.lenient_int_fields(read_problem_csv(spark, root))


def lenient_bool(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV record's yes/no fields, as read leniently."""
    return CSV.lenient_bool_fields(read_problem_csv(spark, root))


def split_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV record's company and topic lists."""
    return CSV.split_tag_fields(read_problem_csv(spark, root))


def extract_similar(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV record's similar-question entries."""
    return CSV.similar_fields(read_problem_csv(spark, root))


def problem_summary(spark: SparkSession, root: str) -> DataFrame:
    """The five-line text summary of every importable CSV problem."""
    return CSV.problem_summaries(parse_problem_rows(spark, root))


def import_problem_csv(spark: SparkSession, root: str, now: int | Column | None = None,
                       out: str | None = None) -> DataFrame:
    """Import the CSV exports: append the new challenges, report failed files.
    Returns the added challenge rows."""
    out = _out(spark, out, "import_csv")
    s = Store(spark, root)
    stored = s.challenges
    batch, failed = ING.csv_import_batch(s.problem_csv_files)
    # Ids are given to the parsed rows, so files are parsed once.
    batch = write_snapshot(batch, table_path(out, "parsed_problems"))
    rows, _ = ING.insert_challenges(stored, batch, now)
    rows = write_snapshot(rows, table_path(out, "imported_challenges"))
    write_snapshot(failed, table_path(out, "failed_csv_files"))
    write_snapshot(stored.unionByName(rows.drop("path", "record_no")), table_path(out, "challenges"))
    return rows.drop("path", "record_no")


def insert_challenges(spark: SparkSession, root: str, now: int | Column | None = None,
                      out: str | None = None) -> DataFrame:
    """Append checked CSV problems to challenges; returns the new rows with
    their source path and record number."""
    out = _out(spark, out, "insert_challenges")
    s = Store(spark, root)
    stored = s.challenges
    batch, _failed = ING.csv_import_batch(s.problem_csv_files)
    batch = write_snapshot(batch, table_path(out, "parsed_problems"))
    rows, rejected = ING.insert_challenges(stored, batch, now)
    rows = write_snapshot(rows, table_path(out, "new_challenges"))
    write_snapshot(rejected, table_path(out, "challenge_rejections"))
    write_snapshot(stored.unionByName(rows.drop("path", "record_no")), table_path(out, "challenges"))
    return rows


def scan_problem_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the problem folder listing with its content."""
    return TREE.scan_problem_tree(Store(spark, root).problem_tree_files)


def classify_tree_files(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file classified as description, sample half or ignored."""
    c = TREE.classify_tree_files(Store(spark, root).problem_tree_files)
    return c.select("path", "problem_path", "folder", "file_name", "kind", "sample_no", "bad")


def pick_description(spark: SparkSession, root: str) -> DataFrame:
    """The chosen description of every problem folder holding a description file."""
    return TREE.pick_description(TREE.classify_tree_files(Store(spark, root).problem_tree_files))


def pair_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample input and output files paired by number, per problem folder."""
    return TREE.pair_samples(TREE.classify_tree_files(Store(spark, root).problem_tree_files))


def import_problem_tree(spark: SparkSession, root: str, now: int | Column | None = None,
                        out: str | None = None) -> DataFrame:
    """Import problem folders: append challenges and their tests (the new
    challenges' counters hold their number of samples), report failed roots
    and orphan sample folders. Returns the added challenges with their
    folder path.

    The new challenges are written first and their tests are built from the
    written rows, so the id assignment runs once.
    """
    out = _out(spark, out, "import_tree")
    s = Store(spark, root)
    stored, tests = s.challenges, s.challenge_tests
    now = int(time.time()) if now is None else now  # challenges and tests share it
    new_challenges, new_tests, failed = _import_folders(s.problem_tree_files, stored, tests, now, out)
    write_snapshot(failed, table_path(out, "failed_roots"))
    write_snapshot(stored.unionByName(new_challenges.drop("problem_path")), table_path(out, "challenges"))
    write_snapshot(tests.unionByName(new_tests), table_path(out, "challenge_tests"))
    return new_challenges


def _import_folders(files: DataFrame, challenges: DataFrame, challenge_tests: DataFrame, now: int | Column,
                    out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write what problem folders add to the store: their challenges and tests. Returns both
    and the failed roots."""
    classified = TREE.classify_tree_files(files)
    folders = write_snapshot(ING.problem_folders(classified), table_path(out, "problem_folders"))
    samples = write_snapshot(TREE.pair_samples(classified), table_path(out, "paired_samples"))
    plan = ING.tree_import_plan(files, folders, samples)
    new_challenges = write_snapshot(ING.new_tree_challenges(challenges, plan["problems"], now), table_path(out, "imported_challenges"))
    new_tests = write_snapshot(ING.attach_samples(new_challenges, plan["samples"], challenge_tests, now), table_path(out, "imported_tests"))
    write_snapshot(plan["orphans"], table_path(out, "orphan_samples"))
    return new_challenges, new_tests.select(challenge_tests.columns), ING.failed_roots(plan["roots"])


def import_from_path(spark: SparkSession, root: str, paths: DataFrame | Iterable[str] | str, now: int | Column | None = None,
                     out: str | None = None) -> DataFrame:
    """Import problems from files on storage.

    Each path is a CSV export or a folder of problem folders. Files are listed and
    read by the tasks, empty files and hidden folders included, and a large export is
    read by many of them. A file or root that is not importable adds nothing.

    Writes the new ``challenges`` and ``challenge_tests`` and ``failed_imports``
    (``path`` and ``reason``). Returns the added challenges with their ``source`` (csv
    or tree) and ``path``, the export or problem folder they come from.
    """
    out = _out(spark, out, "import_from_path")
    s = Store(spark, root)
    stored, tests = s.challenges, s.challenge_tests
    now = int(time.time()) if now is None else now
    given = path_table(spark, paths).distinct()
    listed = write_snapshot(list_files(given), table_path(out, "listed_files"))

    records, status = read_csv_ranges(listed.join(given, "path", "left_semi"))
    status = write_snapshot(status, table_path(out, "csv_files"))
    importable = records.where("record_no > 0").join(status.where("ok").select("path"), "path", "left_semi")
    fields = importable.select("path", "record_no", *[F.col("fields")[i].alias(f"f{i}") for i in range(CSV.N_FIELDS)])
    batch = CSV.parse_problem_rows(fields).select("path", "record_no", "title", "description", "difficulty")
    of_files, _ = ING.insert_challenges(stored, batch, now)
    of_files = write_snapshot(of_files.drop("record_no"), table_path(out, "imported_from_files"))

    # Problem folders follow the exports, so their ids start after them.
    with_files = stored.unionByName(of_files.drop("path"))
    # Several steps need the contents, so they are kept: opening many small files is slow.
    in_folders = write_snapshot(read_files(listed.join(given, "path", "left_anti")), table_path(out, "read_files"))
    of_folders, new_tests, failed = _import_folders(in_folders, with_files, tests, now, out)
    write_snapshot(status.where("not ok").select("path", "reason").union(failed), table_path(out, "failed_imports"))
    write_snapshot(with_files.unionByName(of_folders.drop("problem_path")), table_path(out, "challenges"))
    write_snapshot(tests.unionByName(new_tests), table_path(out, "challenge_tests"))
    added = of_files.withColumn("source", F.lit("csv")).unionByName(
        of_folders.withColumnRenamed("problem_path", "path").withColumn("source", F.lit("tree")))
    return added.select("source", "path", "id", "title", "description", "difficulty", "test_count")


def import_example_solutions(spark: SparkSession, root: str, username: str = "example", now: int | None = None, out: str | None = None) -> DataFrame:
    """Import problem folders together with the sample solutions lying in them, as submissions of
    the user ``username``, who is created with an unknown password if missing.

    Writes new snapshots of ``users``, ``challenges``, ``challenge_tests`` and ``solutions``
    and the failed roots; returns the added solutions.
    """
    out = _out(spark, out, "import_examples")
    s = Store(spark, root)
    users, stored, tests, solutions, files = s.users, s.challenges, s.challenge_tests, s.solutions, s.problem_tree_files
    now = int(time.time()) if now is None else now
    user = users.where(F.col("username") == username).agg(F.min("id")).first()[0]
    if user is None:
        user = users.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
        users = users.unionByName(spark.createDataFrame([(user, username, secrets.token_hex(32), now, now)], users.schema))
    write_snapshot(users, table_path(out, "users"))
    new_challenges, new_tests, failed = _import_folders(files, stored, tests, now, out)
    added = write_snapshot(ING.example_solutions(files, new_challenges, solutions, user, now), table_path(out, "example_solutions"))
    write_snapshot(failed, table_path(out, "failed_roots"))
    write_snapshot(stored.unionByName(new_challenges.drop("problem_path")), table_path(out, "challenges"))
    write_snapshot(tests.unionByName(new_tests), table_path(out, "challenge_tests"))
    write_snapshot(solutions.unionByName(added.select(solutions.columns)), table_path(out, "solutions"))
    return added.drop("created_at")


def attach_samples(spark: SparkSession, root: str, now: int | Column | None = None,
                   out: str | None = None) -> DataFrame:
    """Test rows for the samples of the folders an import would add, with the
    new challenge ids; orphan samples (folders without a description file)
    are written to ``<out>/orphan_samples.parquet``."""
    out = _out(spark, out, "attach_samples")
    now = int(time.time()) if now is None else now
    s = Store(spark, root)
    plan = ING.tree_import_plan(s.problem_tree_files)
    write_snapshot(plan["orphans"], table_path(out, "orphan_samples"))
    new_challenges = write_snapshot(ING.new_tree_challenges(s.challenges, plan["problems"], now),
                                    table_path(out, "imported_challenges"))
    return write_snapshot(ING.attach_samples(new_challenges, plan["samples"], s.challenge_tests, now),
                          table_path(out, "imported_tests"))


def import_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Whether each CSV file and folder root would import, and what it would add."""
    s = Store(spark, root)
    return ING.import_dry_run(s.problem_csv_files, s.problem_tree_files)
