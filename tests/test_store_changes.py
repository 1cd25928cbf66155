"""Deletes, updates, inserts and integrity checks on hand-built stores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from judgeframe.operators import changes as CH
from judgeframe.operators import inserts as INS
from judgeframe.operators import integrity as I

USERS = "id bigint, username string, password string, created_at bigint, updated_at bigint"
CHALLENGES = ("id bigint, title string, description string, difficulty bigint, test_count bigint, "
              "created_at bigint, updated_at bigint")
TESTS = "id bigint, challenge_id bigint, input_data string, expected_output string, created_at bigint"
SOLUTIONS = ("id bigint, user_id bigint, challenge_id bigint, code string, language string, status string, "
             "runtime_info string, created_at bigint")
COMPLETIONS = "user_id bigint, challenge_id bigint, completed_at bigint, best_solution_id bigint"
REQUESTS = ("request_id bigint, kind string, user_id bigint, username string, password string, "
            "requested_at bigint")
SUBMISSIONS = "user_id bigint, challenge_id bigint, language string, code string, submitted_at bigint"
CHANGES = "change_id bigint, test_id bigint, old_challenge_id bigint, new_challenge_id bigint, changed_at timestamp"


@pytest.fixture()
def store(spark):
    return {
        "users": spark.createDataFrame([(1, "ann", "p", 1, 1), (2, "Ann", "q", 1, 1), (3, "bob", "r", 1, 1)], USERS),
        "challenges": spark.createDataFrame(
            [(1, "a", "d", 1, 2, 1, 1), (2, "b", "d", 2, 1, 1, 1), (3, "c", "d", 0, 0, 1, 1)], CHALLENGES),
        "challenge_tests": spark.createDataFrame(
            [(10, 1, "", "x", 1), (11, 1, "", "y", 1), (12, 2, "", "z", 1), (13, 9, "", "orphan", 1)], TESTS),
        "solutions": spark.createDataFrame(
            [(100, 1, 1, "c", "go", "accepted", None, 5), (101, 2, 2, "c", "c", "pending", None, 6),
             (102, 3, 1, "c", "rust", "wrong_answer", "x", 7), (103, 8, 3, "c", "go", "accepted", None, 8)],
            SOLUTIONS),
        "user_completed_challenges": spark.createDataFrame(
            [(1, 1, 5, 100), (2, 2, 6, 101), (3, 1, 7, None), (1, 3, 9, 103), (4, 2, 9, 555)], COMPLETIONS),
    }


def _orphans(tables):
    return I.find_orphans(tables).collect()


def test_delete_challenges_cascade(spark, store):
    d = spark.createDataFrame([(1,), (9,), (77,)], "id bigint")
    new = CH.delete_challenges_cascade(store["challenges"], store["challenge_tests"], store["solutions"],
                                       store["user_completed_challenges"], d)
    assert sorted(r.id for r in new["challenges"].collect()) == [2, 3]
    assert sorted(r.id for r in new["challenge_tests"].collect()) == [12]
    assert sorted(r.id for r in new["solutions"].collect()) == [101, 103]
    comp = {(r.user_id, r.challenge_id): r.best_solution_id for r in new["user_completed_challenges"].collect()}
    assert comp == {(2, 2): 101, (1, 3): 103, (4, 2): 555}
    remaining = {n: df.drop("best_solution_nulled") if "best_solution_nulled" in df.columns else df for n, df in new.items()}
    remaining["users"] = store["users"]
    assert all(r.missing_id not in (1, 9, 100, 102) for r in _orphans(remaining))
    # counters of other challenges are untouched
    assert {r.id: r.test_count for r in new["challenges"].collect()} == {2: 1, 3: 0}


def test_delete_users_and_solutions(spark, store):
    new = CH.delete_users_cascade(store["users"], store["solutions"], store["user_completed_challenges"],
                                  spark.createDataFrame([(2,), (8,)], "id bigint"))
    assert sorted(r.id for r in new["users"].collect()) == [1, 3]
    assert sorted(r.id for r in new["solutions"].collect()) == [100, 102]
    comp = {(r.user_id, r.challenge_id): (r.best_solution_id, r.best_solution_nulled)
            for r in new["user_completed_challenges"].collect()}
    assert comp == {(1, 1): (100, False), (3, 1): (None, False), (1, 3): (None, True), (4, 2): (555, False)}
    remaining, completions = CH.delete_solutions_set_null(
        store["solutions"], store["user_completed_challenges"], spark.createDataFrame([(100,), (555,)], "id bigint"))
    assert sorted(r.id for r in remaining.collect()) == [101, 102, 103]
    got = {(r.user_id, r.challenge_id): r.best_solution_id for r in completions.collect()}
    assert got == {(1, 1): None, (2, 2): 101, (3, 1): None, (1, 3): 103, (4, 2): None}


def test_test_counters_equal_a_recount(spark, store):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    changes = spark.createDataFrame(
        [(1, 20, None, 2, t), (1, 20, None, 2, t),  # insert delivered twice
         (2, 10, 1, None, t), (3, 11, 1, 3, t), (4, 12, 2, 2, t), (5, 30, None, 77, t), (6, 31, None, None, t)],
        CHANGES,
    )
    new, applied = CH.apply_test_changes(store["challenges"], changes)
    assert {r.id: r.test_count for r in new.collect()} == {1: 0, 2: 2, 3: 1}
    assert sorted(r.change_id for r in applied.collect()) == [1, 2, 3, 4, 5, 6]
    again, none = CH.apply_test_changes(new, changes, applied)
    assert {r.id: r.test_count for r in again.collect()} == {1: 0, 2: 2, 3: 1}
    assert none.count() == 0
    # starting from zero counters, applying every insert equals a recount
    zero = store["challenges"].withColumn("test_count", F.lit(0).cast("bigint"))
    inserts = store["challenge_tests"].select(
        F.col("id").alias("change_id"), F.col("id").alias("test_id"), F.lit(None).cast("bigint").alias("old_challenge_id"),
        F.col("challenge_id").alias("new_challenge_id"), F.lit(t).alias("changed_at"))
    counted = {r.id: r.test_count for r in CH.test_count_on_insert(zero, inserts).collect()}
    assert counted == {1: 2, 2: 1, 3: 0}
    assert CH.reconcile_test_counts(zero, store["challenge_tests"]).count() == 2
    deleted = {r.id: r.test_count for r in CH.test_count_on_delete(store["challenges"], store["challenge_tests"], changes).collect()}
    assert deleted == {1: 1, 2: 1, 3: 0}
    moved = {r.id: r.test_count for r in CH.test_count_on_move(store["challenges"], changes).collect()}
    assert moved == {1: 1, 2: 1, 3: 1}


def test_status_and_password_updates(spark, store):
    changes = spark.createDataFrame([(100, "wrong_answer", None), (102, "accepted", None), (999, "accepted", "x")],
                                    "id bigint, status string, runtime_info string")
    new, unmatched = CH.update_solution_status(store["solutions"], changes)
    got = {r.id: (r.status, r.runtime_info) for r in new.collect()}
    assert got[100] == ("wrong_answer", None) and got[102] == ("accepted", None) and got[101] == ("pending", None)
    assert [r.id for r in unmatched.collect()] == [999]
    twice = changes.unionByName(changes.limit(1))
    with pytest.raises(ValueError):
        CH.update_solution_status(store["solutions"], twice)
    requests = spark.createDataFrame(
        [(1, "password", 1, None, "new1", 50), (1, "password", 1, None, "new1", 50),  # a double click
         (2, "password", 2, None, "a", 60), (3, "password", 2, None, "b", 61), (4, "password", 99, None, "z", 70),
         (5, "signup", None, "x", "y", 80)],
        REQUESTS,
    )
    users, rejected = CH.update_passwords(store["users"], requests)
    got = {r.id: (r.password, r.updated_at) for r in users.collect()}
    assert got == {1: ("new1", 50), 2: ("q", 1), 3: ("r", 1)}
    assert sorted((r.request_id, r.reason) for r in rejected.collect()) == [
        (2, "several changes for one user"), (3, "several changes for one user"), (4, "unknown user")]


def test_insert_users(spark, store):
    requests = spark.createDataFrame(
        [(1, "signup", None, "cat", "pw", 10), (1, "signup", None, "cat", "pw", 10),  # double-clicked sign-up
         (2, "signup", None, "cat", "pw2", 11), (3, "signup", None, "ann", "x", 5), (4, "signup", None, "ANN", "x", 6),
         (5, "signup", None, None, "x", 7), (6, "signup", None, "dog", None, 8), (7, "signup", None, "dog", "ok", 9)],
        REQUESTS,
    )
    rows, rejected = INS.insert_users(store["users"], requests)
    assert sorted((r.id, r.username, r.request_id) for r in rows.collect()) == [(4, "ANN", 4), (5, "dog", 7), (6, "cat", 1)]
    assert sorted((r.request_id, r.reason) for r in rejected.collect()) == [
        (2, "username requested earlier in batch"), (3, "username taken"), (5, "missing username"),
        (6, "missing password")]


def test_submissions(spark, store):
    subs = spark.createDataFrame(
        [(1, 1, "go", "x", 10), (1, 1, "go", "x", 10), (2, 2, "Go", "y", 11), (3, 1, None, "z", 12),
         (3, 1, "c", "", 13), (8, 1, "c", "w", 14), (1, 42, "rust", "v", 15), (2, 3, " rust", "u", 9)],
        SUBMISSIONS,
    )
    reasons = [r.reject_reason for r in INS.validate_submissions(subs).collect()]
    assert reasons == [None, None, "unsupported language: Go", "missing language", "missing code", None, None,
                       "unsupported language:  rust"]
    rows, quarantined = INS.ingest_new_submissions(store["solutions"], subs, store["users"], store["challenges"])
    got = sorted((r.id, r.user_id, r.language, r.status, r.runtime_info) for r in rows.collect())
    assert got == [(104, 2, " rust", "runtime_error", "unsupported language:  rust"),
                   (105, 1, "go", "pending", None), (106, 1, "go", "pending", None),
                   (107, 2, "Go", "runtime_error", "unsupported language: Go")]
    assert sorted(r.reason for r in quarantined.collect()) == [
        "missing code", "missing language", "unknown challenge", "unknown user"]
    stored, rejected = INS.insert_solutions(store["solutions"], subs, store["users"], store["challenges"])
    assert sorted(r.id for r in stored.collect()) == [104, 105, 106, 107, 108]
    assert sorted(r.reason for r in rejected.collect()) == ["missing language", "unknown challenge", "unknown user"]


def test_integrity_checks_find_planted_violations(spark, store):
    bad = dict(store)
    bad["challenges"] = store["challenges"].unionByName(spark.createDataFrame([(2, "dup", "d", 7, 0, 1, 1)], CHALLENGES))
    bad["solutions"] = store["solutions"].unionByName(
        spark.createDataFrame([(104, 1, 1, None, "go", "done", None, 1)], SOLUTIONS))
    bad["users"] = store["users"].unionByName(spark.createDataFrame([(9, "bob", None, 1, 1)], USERS))
    rules = {(r.table_name, r.rule): r.n_rows for r in I.check_row_constraints(
        {n: bad[n] for n in ("users", "challenges", "solutions")}).collect()}
    assert rules == {("users", "not_null:password"): 1, ("challenges", "difficulty_range"): 1,
                     ("solutions", "not_null:code"): 1, ("solutions", "status_list"): 1}
    dups = {(r.key_name, r.key_value): r.n for r in I.find_duplicate_keys(bad).collect()}
    assert dups == {("users.username", "bob"): 2, ("challenges.id", "2"): 2}
    orphans = sorted((r.fk, r.child_key, r.missing_id) for r in _orphans(store))
    assert orphans == [
        ("challenge_tests.challenge_id", "13", 9),
        ("solutions.user_id", "103", 8),
        ("user_completed_challenges.best_solution_id", "4,2", 555),
        ("user_completed_challenges.user_id", "4,2", 4),
    ]
    report = I.integrity_report(
        I.check_row_constraints({n: bad[n] for n in ("users", "challenges", "solutions")}),
        I.find_orphans(store), I.find_duplicate_keys(bad),
        CH.reconcile_test_counts(store["challenges"], store["challenge_tests"]),
    )
    got = {(r.check, r.target): r.n for r in report.collect()}
    assert got[("orphan", "user_completed_challenges.user_id")] == 1
    assert got[("duplicate_key", "users.username")] == 1
    assert ("test_count_drift", "challenges") not in got


def test_duplicate_challenges(spark):
    rows = [(1, "A", "same", 1, 0, 1, 1), (5, "A", "same", 1, 0, 1, 1), (3, "A", "same", 1, 0, 1, 1),
            (4, "A", "Same", 1, 0, 1, 1), (6, "A", "same", 2, 0, 1, 1), (7, "B", "x", 0, 0, 1, 1)]
    got = [(r.first_id, r.ids, r.n, r.title, r.difficulty)
           for r in I.find_duplicate_challenges(spark.createDataFrame(rows, CHALLENGES)).collect()]
    assert got == [(1, [1, 3, 5], 3, "A", 1)]


def test_submission_echo_parses_as_json(spark, sf01):
    import json

    from judgeframe.store import Store

    subs = Store(spark, sf01).new_submissions
    echoed = INS.submission_echo(subs).collect()
    expected = [r for r in subs.collect() if r.language and r.code]
    assert len(echoed) == len(expected)
    got = sorted((r.user_id, r.challenge_id, r.submitted_at, json.dumps(json.loads(r.json), sort_keys=True)) for r in echoed)
    want = sorted((r.user_id, r.challenge_id, r.submitted_at,
                   json.dumps({"Language": r.language, "Code": r.code}, sort_keys=True)) for r in expected)
    assert got == want
