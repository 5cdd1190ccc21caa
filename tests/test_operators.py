"""Operators checked against plain-Python versions on small rows built here.

Narrow time bins force intervals across several bins, so the distributed
paths are exercised.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from slotlens.operators.intervals import (
    _filed,
    _met,
    capped_overlap,
    flag_in_window,
    intervals_with_points,
    overlap_pairs,
    point_in_interval,
    split_by_hour,
)
from slotlens.operators.lifecycle import count_later, follow_chains
from slotlens.operators.tiling import greedy_tile
from slotlens.plans.publishing import dense_index
from tests.builders import tile_loop

T0 = dt.datetime(2024, 3, 10, 11, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _intervals(seed: int, keys: int = 3, n: int = 60):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        s = rng.randrange(0, 600, 5)
        length = rng.choice([0, 5, 10, 30, 40, 90, 300])
        rows.append((rng.randrange(keys), i, at(s), at(s + length)))
    # Odd rows: an exact copy's twin with a new id, and an inverted interval.
    rows.append((0, n, rows[0][2], rows[0][3]))
    rows.append((1, n + 1, at(50), at(20)))
    return rows


def test_tiling_matches_loop_on_chain(spark):
    rows = [(7, 1, at(0), at(40)), (7, 2, at(30), at(60)), (7, 3, at(40), at(80))]
    df = spark.createDataFrame(rows, "k long, id long, s timestamp_ntz, e timestamp_ntz")
    kept = greedy_tile(df, ["k"], "s", "e", [F.col("id")], bin_minutes=15)
    assert sorted(r["id"] for r in kept.collect()) == [1, 3]


def test_tiling_matches_loop_random(spark):
    for seed in range(6):
        rows = [r for r in _intervals(seed) if r[3] >= r[2]]
        df = spark.createDataFrame(rows, "k long, id long, s timestamp_ntz, e timestamp_ntz")
        kept = greedy_tile(df, ["k"], "s", "e", [F.col("id")], bin_minutes=20)
        got = sorted(r["id"] for r in kept.collect())
        want = sorted(r[1] for r in tile_loop(rows, order=lambda r: (r[2], r[1]), start=lambda r: r[2],
                                                   end=lambda r: r[3]))
        assert got == want, seed


def test_tiling_sweeps_long_islands_exactly(spark):
    # One long chain of mutually overlapping intervals forms a single island.
    chain = [(5, 1000 + i, at(i * 7), at(i * 7 + 10)) for i in range(20_000)]
    rows = [r for r in _intervals(4) if r[3] >= r[2]] + chain
    df = spark.createDataFrame(rows, "k long, id long, s timestamp_ntz, e timestamp_ntz").repartition(4)
    want = sorted(r[1] for r in tile_loop(rows, order=lambda r: (r[2], r[1]), start=lambda r: r[2],
                                               end=lambda r: r[3]))
    kept = greedy_tile(df, ["k"], "s", "e", [F.col("id")], bin_minutes=60)
    assert sorted(r["id"] for r in kept.collect()) == want


def test_long_islands_of_odd_intervals_match_loop(spark, monkeypatch):
    monkeypatch.setattr("slotlens.operators.tiling.FOLD_ROWS", 3)
    for seed in range(3):
        rows = _intervals(seed, keys=2, n=150)  # with repeated, empty and inverted ones
        df = spark.createDataFrame(rows, "k long, id long, s timestamp_ntz, e timestamp_ntz")
        kept = greedy_tile(df, ["k"], "s", "e", [F.col("id")], bin_minutes=20)
        want = tile_loop(rows, order=lambda r: (r[2], r[1]), start=lambda r: r[2], end=lambda r: r[3])
        assert sorted(r["id"] for r in kept.collect()) == sorted(r[1] for r in want), seed


def test_tiling_is_idempotent_and_non_overlapping(spark):
    rows = [r for r in _intervals(11) if r[3] > r[2]]
    df = spark.createDataFrame(rows, "k long, id long, s timestamp_ntz, e timestamp_ntz")
    once = greedy_tile(df, ["k"], "s", "e", [F.col("id")], bin_minutes=30)
    twice = greedy_tile(once, ["k"], "s", "e", [F.col("id")], bin_minutes=30)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    by_key: dict[int, list] = {}
    for k, _, s, e in a:
        by_key.setdefault(k, []).append((s, e))
    for spans in by_key.values():
        spans.sort()
        assert all(prev[1] <= nxt[0] for prev, nxt in zip(spans, spans[1:]))


def test_point_in_interval_matches_loop(spark):
    ivs = [r for r in _intervals(3) if r[3] >= r[2]]
    rng = random.Random(5)
    pts = [(rng.randrange(3), 1000 + i, at(rng.randrange(0, 700))) for i in range(80)]
    idf = spark.createDataFrame(ivs, "k long, iid long, s timestamp_ntz, e timestamp_ntz")
    pdf = spark.createDataFrame(pts, "k long, pid long, t timestamp_ntz")
    got = sorted((r["pid"], r["iid"]) for r in point_in_interval(pdf, idf, ["k"], "t", "s", "e", 25).collect())
    want = sorted((p[1], i[1]) for p in pts for i in ivs if p[0] == i[0] and i[2] <= p[2] < i[3])
    assert got == want


def test_intervals_with_points_keeps_every_interval(spark):
    ivs = _intervals(6)
    rng = random.Random(2)
    pts = [(rng.randrange(3), 2000 + i, at(rng.randrange(0, 700))) for i in range(80)]
    idf = spark.createDataFrame(ivs, "k long, iid long, s timestamp_ntz, e timestamp_ntz")
    pdf = spark.createDataFrame(pts, "k long, pid long, t timestamp_ntz")
    rows = intervals_with_points(idf, pdf, ["k"], "t", "s", "e", 25).collect()
    got_pairs = sorted({(r["iid"], r["pid"]) for r in rows if r["pid"] is not None})
    want_pairs = sorted((i[1], p[1]) for p in pts for i in ivs if p[0] == i[0] and i[2] <= p[2] < i[3])
    assert got_pairs == want_pairs
    # Intervals without points, empty and inverted ones included, are still present.
    assert {r["iid"] for r in rows} == {i[1] for i in ivs}


def test_overlap_pairs_each_once(spark):
    a = _intervals(7, n=30)
    b = [(k, 500 + i, s, e) for k, i, s, e in _intervals(8, n=30)]
    adf = spark.createDataFrame(a, "k long, aid long, s timestamp_ntz, e timestamp_ntz")
    bdf = spark.createDataFrame(b, "k long, bid long, bs timestamp_ntz, be timestamp_ntz")
    got = sorted((r["aid"], r["bid"]) for r in overlap_pairs(adf, bdf, ["k"], "s", "e", "bs", "be", 20).collect())
    want = sorted((x[1], y[1]) for x in a for y in b if x[0] == y[0] and y[2] < x[3] and y[3] > x[2])
    assert got == want


def _mixed_lengths(seed: int, n: int):
    """From empty to open-ended, several of each length."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = at(rng.randrange(-5_000_000, 5_000_000) if rng.random() < 0.3 else rng.randrange(-300, 300))
        length = dt.timedelta(minutes=rng.choice([0, 1, 15, 16, 30, 61, 240, 5_000, 90_000, 3_000_000]), microseconds=rng.choice([0, 1]))
        rows.append((rng.randrange(2), i, start, dt.datetime(9999, 12, 31, 23, 59, 59, 999999) if i % 9 == 0 else start + length))
    return rows


def test_joins_over_very_mixed_lengths_match_loops(spark):
    a, rng = _mixed_lengths(1, 150), random.Random(3)
    b = [(k, 500 + i, s, e) for k, i, s, e in _mixed_lengths(2, 150)]
    b += [(k, 900 + i, e, s) for k, i, s, e in a[:10]]
    times = [t for r in a for t in (r[2], r[3] - dt.timedelta(microseconds=1), r[3])]
    points = [(rng.randrange(3), 2000 + i, t) for i, t in enumerate(times)] + [(1, 1, None), (None, 2, at(0)), (1, 2000, times[0])]
    adf = spark.createDataFrame(a, "k long, aid long, s timestamp_ntz, e timestamp_ntz")
    bdf = spark.createDataFrame(b, "k long, bid long, bs timestamp_ntz, be timestamp_ntz")
    pdf = spark.createDataFrame(points, "k long, pid long, t timestamp_ntz")

    pairs = overlap_pairs(adf, bdf, ["k"], "s", "e", "bs", "be", 15)
    want = sorted((x[1], y[1]) for x in a for y in b if x[0] == y[0] and y[2] < x[3] and y[3] > x[2])
    assert sorted((r["aid"], r["bid"]) for r in pairs.collect()) == want

    hits = {i: [x[1] for x in a if x[0] == p[0] and p[2] and x[2] <= p[2] < x[3]] for i, p in enumerate(points)}
    want = sorted((points[i][1], aid) for i, found in hits.items() for aid in found)
    assert sorted((r["pid"], r["aid"]) for r in point_in_interval(pdf, adf, ["k"], "t", "s", "e", 15).collect()) == want
    want += [(points[i][1], -1) for i, found in hits.items() if not found]
    left = point_in_interval(pdf, adf, ["k"], "t", "s", "e", 15, "left").fillna(-1, ["aid"])
    assert sorted((r["pid"], r["aid"]) for r in left.collect()) == sorted(want)
    flagged = flag_in_window(pdf, adf, ["k"], "t", "s", "e", 15).collect()
    assert sorted((r["pid"], r["in_win"]) for r in flagged) == sorted((points[i][1], int(bool(found))) for i, found in hits.items())


def test_an_open_ended_interval_costs_few_rows(spark):
    endless = (1, at(3), dt.datetime(9999, 12, 31))
    df = spark.createDataFrame([endless], "k long, s timestamp_ntz, e timestamp_ntz")
    assert _filed(df, "s", "e", 1).count() <= 2
    every_size = F.lit([-1, *range(40)])
    assert _met(df, "s", "e", every_size, 1, 1).count() <= 2 * 12
    short = spark.createDataFrame([(1, at(3), at(8))], df.schema)
    assert _met(short, "s", "e", every_size, 1, 1).count() <= 2 * 41


def test_capped_overlap_counts_repeats_and_caps(spark):
    schema = "k long, start_time timestamp_ntz, end_time timestamp_ntz"
    blocks = spark.createDataFrame([(1, at(-60), at(60)), (2, at(-60), at(60))], schema)
    blockers = spark.createDataFrame(
        [
            (1, at(-60), at(-20)), (1, at(-60), at(-20)), (1, at(-40), at(0)),
            (2, at(-120), at(30)), (2, at(30), at(120)),
        ],
        schema,
    )
    # Repeated blockers each count (capped) unless the caller removes them first.
    raw = {r["k"]: r["mins"] for r in capped_overlap(blocks, blockers, ["k"], 30).collect()}
    assert raw == {1: 120, 2: 120}
    once = {r["k"]: r["mins"] for r in capped_overlap(blocks, blockers.distinct(), ["k"], 30).collect()}
    assert once == {1: 80, 2: 120}


def test_split_by_hour_drops_time_past_midnight(spark):
    schema = "id long, s timestamp_ntz, e timestamp_ntz"
    rows = [(1, dt.datetime(2024, 3, 10, 10, 45), dt.datetime(2024, 3, 10, 12, 10)),
            (2, dt.datetime(2024, 3, 10, 23, 30), dt.datetime(2024, 3, 11, 0, 30))]
    parts = split_by_hour(spark.createDataFrame(rows, schema), "s", "e")
    got = sorted((r["id"], r["hr"], r["part"]) for r in parts.collect())
    assert got == [(1, 10, 15), (1, 11, 60), (1, 12, 10), (2, 23, 30)]


def test_count_later_splits_hot_keys_exactly(spark):
    rng = random.Random(9)
    events = [(rng.choice([1, 1, 1, 2]), i, at(60 * rng.randrange(100)), rng.choice([0, 1])) for i in range(300)]
    probes = [(rng.choice([1, 2, 3]), 10_000 + i, at(60 * rng.randrange(100))) for i in range(60)]
    ev = spark.createDataFrame(events, "k long, _eid long, t timestamp_ntz, good int")
    pr = spark.createDataFrame(probes, "k long, _pid long, t timestamp_ntz")
    got = {r["_pid"]: (r["_any"], r["_good"])
           for r in count_later(pr, ev, ["k"], {"_any": F.lit(1), "_good": F.col("good")}).collect()}
    for k, pid, t in probes:
        later = [e for e in events if e[0] == k and e[2] > t]
        want = (len(later), sum(e[3] for e in later))
        assert got.get(pid, (0, 0)) == want or (want == (0, 0) and got.get(pid) in (None, (0, 0)))


def test_follow_chains_matches_walk(spark):
    # 1->2->3 ends; 4->5->6->5 revisits; 7->3 fan-in; 8->9 and 9->8 is a pure cycle (no start).
    links = [(1, 2), (2, 3), (4, 5), (5, 6), (6, 5), (7, 3), (8, 9), (9, 8), (10, 11)]
    df = spark.createDataFrame(links, "appt_id long, successor_id long")
    got = sorted(tuple(r) for r in follow_chains(spark, df).select("appt_id", "hops", "last_id").collect())
    nxt = dict(links)
    targets = set(nxt.values())
    want = []
    for start in sorted(set(nxt) - targets):
        seen, cur, hops = [start], start, 0
        while cur in nxt and nxt[cur] not in seen:
            cur = nxt[cur]
            seen.append(cur)
            hops += 1
        want.append((start, hops, cur))
    assert got == want
    assert got == [(1, 2, 3), (4, 2, 6), (7, 1, 3), (10, 1, 11)]


def test_dense_index_has_no_gaps(spark):
    ids = spark.createDataFrame([(i * 7 % 23,) for i in range(40)], "provider_id long").distinct().repartition(5)
    rows = sorted((r["provider_id"], r["idx"]) for r in dense_index(ids, "provider_id").collect())
    assert [r[1] for r in rows] == list(range(len(rows)))
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_time_arithmetic_ignores_session_zone(spark):
    from slotlens.functions.timefns import boundary_diff, epoch_micros

    values = ["2024-03-10 02:30:00.123456", "2024-03-10 01:59:59.999999", "1969-12-31 23:59:59.5", "2024-11-03 01:30:00"]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(v),) for v in values], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with a daylight-saving gap on 2024-03-10 02:00-03:00.
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(
            epoch_micros("ts").alias("us"), boundary_diff("minute", F.col("ts"), F.col("ts") + F.expr("INTERVAL 90 MINUTES"))
            .alias("m")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = [(dt.datetime.fromisoformat(v) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for v in values]
    assert [r["us"] for r in rows] == want
    assert [r["m"] for r in rows] == [90, 90, 90, 90]


def test_follow_chains_over_many_hops_and_into_a_circle(spark):
    links = [(i, i + 1) for i in range(700)] + [(1000 + i, 1001 + i) for i in range(50)] + [(1050, 1030)]
    df = spark.createDataFrame(links, "appt_id long, successor_id long")
    got = sorted(tuple(r) for r in follow_chains(spark, df).select("appt_id", "hops", "last_id").collect())
    assert got == [(0, 700, 700), (1000, 50, 1050)]
