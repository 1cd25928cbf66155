"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from judgeframe.__main__ import jobs, main


def test_jobs_cover_the_plans():
    names = set(jobs())
    assert {"grade_and_record", "catalog_page", "import_problem_csv", "stream_test_counts"} <= names
    assert all(not n.startswith("_") for n in names)


def test_list_and_run(spark, sf001, workdir, capsys):
    assert main(["--list"]) == 0
    assert "submission_verdicts" in capsys.readouterr().out
    saved = os.path.join(workdir, "page")
    assert main(["catalog_page", sf001, "--param", "page=1", "--save", saved]) == 0
    assert spark.read.parquet(saved).count() == min(30, spark.read.parquet(os.path.join(sf001, "challenges.parquet")).count())
    assert main(["count_challenges", sf001]) == 0
    assert capsys.readouterr().out.strip().isdigit()


def test_lookup_parameters(spark, sf001, capsys):
    ids = [r.id for r in spark.read.parquet(os.path.join(sf001, "challenges.parquet")).limit(2).collect()]
    assert main(["challenge_by_id", sf001, "--param", f"ids={ids[0]},{ids[1]},-5"]) == 0
    assert capsys.readouterr().out.strip() == "2"
    assert main(["challenge_by_id", sf001, "--param", f"ids={ids[0]}"]) == 0
    assert capsys.readouterr().out.strip() == "1"


def test_deletes_take_lists_and_names_stay_text(spark, sf001, workdir, capsys):
    ids = [r.id for r in spark.read.parquet(os.path.join(sf001, "challenges.parquet")).limit(2).collect()]
    out = os.path.join(workdir, "deleted")
    assert main(["delete_challenges_cascade", sf001, "--out", out, "--param", f"challenge_ids={ids[0]},{ids[1]}"]) == 0
    assert spark.read.parquet(os.path.join(out, "challenges.parquet")).where(f"id in ({ids[0]}, {ids[1]})").isEmpty()
    # A user name made of digits, made up for the test.
    root = os.path.join(workdir, "users")
    spark.createDataFrame([(1, "007", "x", 0, 0), (2, "7", "x", 0, 0)], spark.read.parquet(os.path.join(sf001, "users.parquet")).schema) \
        .write.parquet(os.path.join(root, "users.parquet"))
    capsys.readouterr()
    assert main(["user_by_name", root, "--param", "names=007"]) == 0
    assert capsys.readouterr().out.strip() == "1"
