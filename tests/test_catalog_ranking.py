"""Paging and the distributed ranking, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from judgeframe.operators import catalog as C
from judgeframe.operators.ranking import assign_ids, rank_within

CHALLENGE_SCHEMA = ("id bigint, title string, description string, difficulty bigint, test_count bigint, "
                    "created_at bigint, updated_at bigint")


def challenges(spark, n=60, seed=3):
    rng = random.Random(seed)
    rows = [(i, f"t{i}", f"# Heading {i}\nbody" if i % 2 else "plain", i % 4, rng.randint(0, 5), 100, 100)
            for i in range(1, n + 1)]
    return spark.createDataFrame(rows, CHALLENGE_SCHEMA), rows


def test_pages_cover_the_catalog(spark):
    df, rows = challenges(spark)
    order = [r[0] for r in sorted(rows, key=lambda r: (-r[4], r[0]))]
    p0 = C.catalog_page(df, "0").collect()
    assert [r.id for r in sorted(p0, key=lambda r: r.position)] == order[:30]
    assert all(r.current_page == 1 and r.prev_page == 0 and not r.has_prev for r in p0)
    p2 = C.catalog_page(df, "2").collect()
    assert [r.id for r in sorted(p2, key=lambda r: r.position)] == order[30:60]
    assert all(r.has_next and r.has_prev and r.prev_page == 1 and r.next_page == 3 for r in p2)
    assert C.catalog_page(df, "3").count() == 0
    for bad in ("abc", "-4", "", " 2", "99999999999999999999"):
        assert [r.id for r in sorted(C.catalog_page(df, bad).collect(), key=lambda r: r.position)] == order[:30]
    titled = {r.id: r.title for r in p0}
    assert all(titled[i] == (f"Heading {i}" if i % 2 else f"t{i}") for i in titled)


def test_all_pages_and_paginated(spark):
    df, rows = challenges(spark, n=65)
    order = [r[0] for r in sorted(rows, key=lambda r: (-r[4], r[0]))]
    got = {r.id: r for r in C.catalog_all_pages(df).collect()}
    for rank, cid in enumerate(order, start=1):
        r = got[cid]
        assert (r.page, r.position) == ((rank - 1) // 30 + 1, (rank - 1) % 30 + 1)
        assert r.has_next == (r.page < 3)
    window = C.challenges_paginated(df, limit=7, offset=28).collect()
    assert [r.id for r in sorted(window, key=lambda r: r.position)] == order[28:35]
    assert C.challenges_paginated(df, limit=0, offset=5).count() == 0


def test_pages_rank_only_ids_and_counts(spark):
    df, rows = challenges(spark, n=65)
    order = [r[0] for r in sorted(rows, key=lambda r: (-r[4], r[0]))]
    p2 = C.catalog_page(df, "2").collect()
    assert [r.id for r in sorted(p2, key=lambda r: r.position)] == order[30:60]


@pytest.mark.parametrize("limit, sorted_rows", [(30, 50), (7, 8), (400, 90)])
def test_windows_are_found_by_counting(spark, monkeypatch, limit, sorted_rows):
    monkeypatch.setattr(C, "_SORTED_ROWS", sorted_rows)
    rng = random.Random(limit)
    ids = rng.sample(range(-(2**40), 2**40), 300) + rng.sample(range(3000), 700)
    rows = [(i, rng.choice([0, 0, 0, 1, 2, -5]), "t", "d", 1, 0, 0) for i in ids]
    df = spark.createDataFrame(rows, "id long, test_count long, title string, description string, difficulty long, created_at long, updated_at long")
    order = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[0]))]
    for offset in (0, 130, 611, 995, 1000):
        found = C.challenges_paginated(df, limit, offset).collect()
        assert [r.id for r in sorted(found, key=lambda r: r.position)] == order[offset:offset + limit]
        assert sorted(r.position for r in found) == list(range(1, len(found) + 1))


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rank_within_matches_brute_force(spark, partitions):
    rng = random.Random(partitions)
    # A hot key holding most rows, many small keys, null keys, and ties broken by id.
    rows = [(i, 1 if rng.random() < 0.6 else rng.choice([None, 2, 3, 4, 5]), rng.randint(0, 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, v bigint").repartition(partitions)
    got = {r.id: r.position for r in rank_within(df, ["k"], [F.desc("v"), "id"], num_partitions=partitions).collect()}
    expected = {}
    by_key = {}
    for i, k, v in rows:
        by_key.setdefault(k, []).append((-v, i))
    for k, members in by_key.items():
        for pos, (_, i) in enumerate(sorted(members), start=1):
            expected[i] = pos
    assert got == expected


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, f"s{i % 5}", i) for i in range(300)] + [(1, "dup", 0)] * 5
    base = spark.createDataFrame(rows, "a bigint, b string, c bigint")
    results = []
    for parts in (1, 4, 13):
        df = base.repartition(parts)
        out = assign_ids(df, ["a", "b", "c"], 1000)
        results.append(sorted((r.a, r.b, r.c, r.id) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    ids = [r[3] for r in results[0]]
    assert sorted(ids) == list(range(1001, 1001 + len(rows)))


def test_far_pages_are_empty(spark):
    df, _ = challenges(spark, n=5)
    page = C.catalog_page(df, str(2**63 - 1))
    rows = page.collect()
    assert rows == [] and "current_page" in page.columns
    assert C.challenges_paginated(df, limit=30, offset=2**63 - 1).count() == 0


def test_lists_for_one_key_are_slices_of_the_full_lists(spark, sf001):
    from judgeframe.plans import catalog as PC

    for query, keys in ((PC.tests_for_challenge, {"challenge_id": 1}), (PC.test_data_by_length, {"challenge_id": 1}),
                        (PC.solutions_for_challenge, {"challenge_id": 1}), (PC.user_solutions, {"user_id": 1, "challenge_id": 1}),
                        (PC.completed_for_user, {"user_id": 1})):
        whole = query(spark, sf001)
        for column, key in keys.items():
            whole = whole.where(whole[column] == key)
        assert sorted(map(tuple, query(spark, sf001, **keys).collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
