"""Jobs that write tables: every output is written, and reruns are stable."""

from __future__ import annotations

import os

from judgeframe.plans import changes as PCH
from judgeframe.plans import grading as PG
from judgeframe.plans import inserts as PI
from judgeframe.store import Store
from tests.oracle import compare, connect, normalize


def _read(spark, folder, name):
    return normalize(spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect())


def test_grade_and_record_writes_every_table_and_reruns_the_same(spark, sf01, workdir):
    first, second = os.path.join(workdir, "a"), os.path.join(workdir, "b")
    PG.grade_and_record(spark, sf01, out=first)
    PG.grade_and_record(spark, sf01, out=second)
    names = ("grade_results", "submission_verdicts", "solutions", "user_completed_challenges")
    for name in names:
        assert _read(spark, first, name) == _read(spark, second, name), name
    con = connect(sf01)
    verdicts = spark.read.parquet(os.path.join(first, "submission_verdicts.parquet"))
    from judgeframe.operators.grading import GRADE_OUTPUTS_SQL, MERGE_COMPLETIONS_SQL, SUBMISSION_VERDICTS_SQL

    assert compare(verdicts, con, SUBMISSION_VERDICTS_SQL)[0]
    assert compare(spark.read.parquet(os.path.join(first, "grade_results.parquet")), con, GRADE_OUTPUTS_SQL)[0]
    merged = spark.read.parquet(os.path.join(first, "user_completed_challenges.parquet"))
    assert compare(merged, con, MERGE_COMPLETIONS_SQL)[0]


def test_account_requests_quarantine_and_rerun(spark, odd, workdir):
    first = os.path.join(workdir, "first")
    users = PI.process_account_requests(spark, odd, out=first)
    s = Store(spark, odd)
    requests = s.account_requests.dropDuplicates(["request_id"]).collect()
    quarantined = {r.request_id for r in spark.read.parquet(os.path.join(first, "account_request_quarantine.parquet")).collect()}
    added = {r.request_id for r in spark.read.parquet(os.path.join(first, "new_users.parquet")).collect()}
    changed = {r.id: r for r in users.collect()}
    stored = {r.id: r for r in s.users.collect()}
    applied_pw = {r.request_id for r in requests if r.kind == "password" and r.user_id in stored
                  and changed[r.user_id].password == r.password and changed[r.user_id].updated_at == r.requested_at}
    # every request is applied, added or quarantined, and never two of these
    assert added.isdisjoint(quarantined) and applied_pw.isdisjoint(quarantined)
    assert {r.request_id for r in requests} == added | quarantined | applied_pw
    assert len(changed) == len(stored) + len(added)
    # a rerun on top of the first run processes nothing and keeps its users
    second = os.path.join(workdir, "second")
    again = PI.process_account_requests(
        spark, odd, out=second, previous=first)
    assert normalize(again.collect()) == normalize(users.collect())


def test_test_changes_rerun_keeps_counts_and_adds_new_ones(spark, sf001, workdir):
    first, second = os.path.join(workdir, "first"), os.path.join(workdir, "second")
    once = PCH.apply_test_changes(spark, sf001, out=first)
    again = PCH.apply_test_changes(spark, sf001, out=second, previous=first)
    assert normalize(again.collect()) == normalize(once.collect())
    # A further change on top, made up for the test.
    root = os.path.join(workdir, "root")
    changes = Store(spark, sf001).test_changes
    target = once.agg({"id": "max"}).first()[0]
    more = spark.createDataFrame([(10**12, 10**12, None, target, None)], changes.schema)
    changes.unionByName(more).write.parquet(os.path.join(root, "test_changes.parquet"))
    third = PCH.apply_test_changes(spark, root, out=os.path.join(workdir, "third"), previous=second)
    before, after = ({r.id: r.test_count for r in df.collect()} for df in (once, third))
    assert after == before | {target: before[target] + 1}
