"""Streaming grading and counting over several file arrivals and a restart."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from judgeframe.operators.changes import change_deltas, distinct_changes, sum_deltas
from judgeframe.plans import streams as PS
from judgeframe.store import Store
from judgeframe.streaming import counts as SC
from judgeframe.streaming import grading as SG
from tests.oracle import normalize


def _arrive(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "_staging", name))
    staged = os.path.join(folder, "_staging", name)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def test_grade_stream_survives_restart(spark, sf01, workdir):
    s = Store(spark, sf01)
    runs, tests = s.runs, s.challenge_tests
    parts = runs.randomSplit([0.5, 0.3, 0.2], seed=11)
    incoming = os.path.join(workdir, "incoming")
    os.makedirs(incoming)
    sink, ck = os.path.join(workdir, "sink"), os.path.join(workdir, "ck")
    schema = runs.schema
    _arrive(parts[0], incoming, "runs_0")
    SG.start_grade_stream(spark, incoming, tests, sink, ck, file_glob="runs_*.parquet", schema=schema).awaitTermination()
    first = spark.read.parquet(sink).count()
    _arrive(parts[1], incoming, "runs_1")
    _arrive(parts[2], incoming, "runs_2")
    _arrive(parts[2], incoming, "runs_3")  # a redelivered file: its rows are graded again
    q = SG.start_grade_stream(spark, incoming, tests, sink, ck, file_glob="runs_*.parquet", schema=schema,
                              max_files_per_trigger=1)
    q.awaitTermination()
    # A restart with nothing new adds nothing.
    SG.start_grade_stream(spark, incoming, tests, sink, ck, file_glob="runs_*.parquet", schema=schema).awaitTermination()
    got = normalize(spark.read.parquet(sink).collect())
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[2])
    want = normalize(SG.grade_runs(everything, tests).collect())
    assert 0 < first < sum(got.values())
    assert got == want


def test_count_stream_counts_each_change_once(spark, sf01, workdir):
    s = Store(spark, sf01)
    changes = s.test_changes
    parts = changes.randomSplit([0.4, 0.6], seed=5)
    incoming = os.path.join(workdir, "changes")
    os.makedirs(incoming)
    sink, ck = os.path.join(workdir, "sums"), os.path.join(workdir, "ck")
    schema = changes.schema
    _arrive(parts[0], incoming, "changes_0")
    SC.start_count_stream(spark, incoming, sink, ck, file_glob="changes_*.parquet", schema=schema).awaitTermination()
    _arrive(parts[1], incoming, "changes_1")
    _arrive(parts[0], incoming, "changes_2")  # every early change delivered again, later
    q = SC.start_count_stream(spark, incoming, sink, ck, file_glob="changes_*.parquet", schema=schema, max_files_per_trigger=1)
    q.awaitTermination()
    # One row of state for each range of ids, not for each id.
    ranges = changes.select(F.floor(F.col("change_id") / 4096)).distinct().count()
    assert q.lastProgress.stateOperators[0].numRowsTotal <= ranges < changes.count() / 10
    streamed = SC.current_counts(s.challenges, s.challenge_tests, SC.summed_deltas(spark, sink))
    batch = SC.current_counts(s.challenges, s.challenge_tests, sum_deltas(change_deltas(distinct_changes(changes), keep_zero=True)))
    assert normalize(streamed.collect()) == normalize(batch.collect())


def test_replayed_batch_counts_once(spark, workdir):
    sink = os.path.join(workdir, "sums")
    write = SC.batch_writer(sink)
    first = spark.createDataFrame([(1, 2), (2, -1)], "challenge_id bigint, delta bigint")
    write(first, 0)
    write(first, 0)  # the same batch again, as after a failure before its commit
    write(spark.createDataFrame([(1, 5)], "challenge_id bigint, delta bigint"), 1)
    got = {r.challenge_id: r.delta for r in SC.summed_deltas(spark, sink).collect()}
    assert got == {1: 7, 2: -1}


def test_seen_places_match_a_set():
    rng, seen, known = np.random.default_rng(2), b"", set()
    for size in (0, 1, 200, 60, 3000, 9000):
        places = rng.integers(0, 4096, size)
        seen, new = SC.mark_seen(seen, places)
        want = [int(p) not in known and p not in places[:k] for k, p in enumerate(places)]
        assert new.tolist() == want
        known |= set(places.tolist())
        assert len(seen) == min(2 * len(known), 512)


def test_ids_beyond_double_precision_and_odd_changes_count(spark, workdir):
    big = 2**62 + 1
    rows = [(-1, None, big), (-4097, big, None), (big, big, big - 1), (big - 1, None, None), (0, 7, 7), (-1, None, big)]
    folder = os.path.join(workdir, "changes")
    spark.createDataFrame(rows, "change_id long, old_challenge_id long, new_challenge_id long").write.parquet(folder)
    sink = os.path.join(workdir, "sink")
    SC.start_count_stream(spark, folder, sink, os.path.join(workdir, "ck")).awaitTermination()
    assert {tuple(r) for r in SC.summed_deltas(spark, sink).collect()} == {(big, -1), (big - 1, 1), (7, 0)}


def test_streams_read_tables_stored_as_folders(spark, sf001, workdir):
    root = os.path.join(workdir, "folders")
    s = Store(spark, sf001)
    for name in ("challenges", "challenge_tests", "test_changes", "runs"):
        s.table(name).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    for query in (PS.stream_test_counts, PS.stream_grade_outputs):
        assert normalize(query(spark, root).collect()) == normalize(query(spark, sf001).collect())


def test_counts_read_every_attempt_of_a_batch(spark, workdir):
    sink = os.path.join(workdir, "sums")
    # Made up: a first attempt that stopped after one of two rows, and its replay.
    spark.createDataFrame([(1, 5)], "challenge_id long, delta long").write.parquet(f"{sink}/batch_id=0/attempt=a")
    spark.createDataFrame([(1, 5), (2, 7)], "challenge_id long, delta long").write.parquet(f"{sink}/batch_id=0/attempt=b")
    assert {(r.challenge_id, r.delta) for r in SC.summed_deltas(spark, sink).collect()} == {(1, 5), (2, 7)}
