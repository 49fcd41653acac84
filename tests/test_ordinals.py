"""Distributed positions, bucket cuts and interval overlaps against brute force."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardpress.operators import buckets, listing, ordinals


def test_rank_within_matches_sorting(spark):
    rnd = random.Random(7)
    rows = [(k, v) for k in "abc" for v in rnd.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {(r.k, r.v): r.pos for r in ordinals.rank_within(df, ["k"], "v", "pos", 17).collect()}
    expected = {}
    for k in "abc":
        for i, v in enumerate(sorted(v for kk, v in rows if kk == k)):
            expected[(k, v)] = i
    assert got == expected


def test_global_order_positions_and_prefix_sums(spark):
    rows = [(f"n{i:03d}", (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, size long").repartition(5)
    got = ordinals.global_order(df, [F.col("size").desc(), "name"], sums=["size"]).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    before, expected = 0, {}
    for pos, (name, size) in enumerate(ordered):
        expected[name] = (pos, before, 200)
        before += size
    assert {r.name: (r.position, r.size_before, r.total_rows) for r in got} == expected


def test_bucket_formula(spark):
    df = spark.createDataFrame([(f"n{i}",) for i in range(10)], "name string")
    got = sorted((r.position, r.bucket) for r in buckets.assign_buckets(df, ["name"], 4).collect())
    assert [b for _, b in got] == [((p + 1) * 4 - 1) // 10 for p in range(10)]


def test_balance_by_size_bound(spark):
    rnd = random.Random(3)
    sizes = [rnd.choice([None, 0, 1, 5, 100, 10_000]) for _ in range(60)]
    df = spark.createDataFrame([(f"n{i}", s) for i, s in enumerate(sizes)],
                               "name string, size_bytes long")
    got = buckets.balance_by_size(df, 4).collect()
    totals = [0] * 4
    for r in got:
        assert 0 <= r.bucket < 4
        totals[r.bucket] += r.size_bytes or 0
    real = [s or 0 for s in sizes]
    assert max(totals) <= sum(real) / 4 + max(real)
    assert len(got) == 60


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 120)), min_size=1, max_size=25))
def test_interval_overlaps_match_all_pairs(spark, spans):
    ranges = [("w", f"r{i:02d}", lo, lo + width) for i, (lo, width) in enumerate(spans)]
    ranges.append(("x", "wide", 0, 99_999_999_999))
    ranges.append(("x", "inner", 5, 7))
    df = spark.createDataFrame(ranges, "wiki string, name string, first_page long, last_page long")
    got = {tuple(r) for r in listing.interval_overlaps(
        df, "wiki", "name", "first_page", "last_page").collect()}
    expected = set()
    for i, a in enumerate(ranges):
        for b in ranges[i + 1:]:
            if a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3]:
                lo, hi = sorted([a[1], b[1]])
                expected.add((a[0], lo, hi, max(a[2], b[2]), min(a[3], b[3])))
    assert got == expected


def test_global_order_numbers_two_million_wide_rows_once(spark):
    n = 2_000_000
    df = spark.range(n).select((F.xxhash64("id")).alias("key"), "id",
                               F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    got = ordinals.global_order(df, ["key", "id"])
    low, high, distinct, rows = got.agg(
        F.min("position"), F.max("position"), F.countDistinct("position"), F.count("*")).first()
    assert (low, high, distinct, rows) == (0, n - 1, n, n)
