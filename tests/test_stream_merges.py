"""Incremental steps of the order-independent streams, checked against a
brute-force recomputation over all rows after every batch."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stockcount.streaming.jobs import ALERT_KEY, merge_sessions, window_mismatches

T0 = dt.datetime(2026, 5, 1, 8, 0)


def _brute_sessions(starts: list[tuple[str, dt.datetime]], gap: int) -> set[tuple]:
    out = set()
    for w in sorted({s[0] for s in starts}):
        times = sorted(t for x, t in starts if x == w)
        first = last = times[0]
        n = 1
        for t in times[1:]:
            if t < last + dt.timedelta(minutes=gap):
                last, n = t, n + 1
            else:
                out.add((w, first, last + dt.timedelta(minutes=gap), n))
                first = last = t
                n = 1
        out.add((w, first, last + dt.timedelta(minutes=gap), n))
    return out


def test_sessions_do_not_depend_on_arrival_order(spark):
    # Made-up starts: two workers; a gap of exactly 30 minutes splits, the
    # late row at 08:40 bridges two sessions, repeated times count twice,
    # and one session runs past midnight.
    minutes = [0, 10, 10, 70, 100, 130, 40, 160, 16 * 60 - 5, 16 * 60 + 20, 3 * 24 * 60]
    starts = [("W1", T0 + dt.timedelta(minutes=m)) for m in minutes]
    starts += [("W2", T0 + dt.timedelta(minutes=m)) for m in (5, 50, 20, 35)]
    order = starts[:]
    random.Random(3).shuffle(order)
    batches = [order[0:4], order[4:9], order[9:]]
    current: dict[tuple, tuple] = {}
    seen: list = []
    for batch in batches:
        seen += batch
        stored = None
        if current:
            stored = spark.createDataFrame(
                [(w, s, e - dt.timedelta(minutes=30), n) for (w, s), (e, n) in current.items()],
                "worker_id string, first timestamp_ntz, last timestamp_ntz, counts long")
        new = spark.createDataFrame(batch, "worker_id string, start_ts timestamp_ntz")
        merged, replaced = merge_sessions(stored, new, 30)
        for r in replaced.collect():
            del current[(r.worker_id, r.session_start)]
        for r in merged.collect():
            current[(r.worker_id, r.session_start)] = (r.session_end, r.counts)
        got = {(w, s, e, n) for (w, s), (e, n) in current.items()}
        assert got == _brute_sessions(seen, 30)


def test_window_counts_follow_late_events(spark):
    # Made-up mismatches of one shelf; the batch adds an event that falls in
    # the trailing 24 hours of two stored ones, and a copy of a stored one.
    def ev(hours, worker="W1", stage="SBC"):
        return ("1-A-01-101", "000000001", stage, worker, T0 + dt.timedelta(hours=hours))

    stored = [ev(0), ev(5), ev(23), ev(30), ev(60)]
    new = [ev(4, "W2"), ev(23), ev(47.5, "W3", "CC")]
    rows = stored + new
    schema = "location string, product_id string, stage string, worker_id string, start_ts timestamp_ntz"

    def copies(items):
        return spark.createDataFrame(items, schema).groupBy(*ALERT_KEY).agg(F.count(F.lit(1)).alias("copies"))

    got = window_mismatches(copies(rows), copies(new), 24).collect()
    got = {(r.worker_id, r.start_ts): (r.copies, r.mismatches_24h, r.new_in_window) for r in got}

    def brute(t):
        return sum(1 for x in rows if t - dt.timedelta(hours=24) < x[4] <= t)

    def fresh(t):
        return sum(1 for x in new if t - dt.timedelta(hours=24) < x[4] <= t)

    want = {}
    for x in set(rows):
        if fresh(x[4]) > 0:
            want[(x[3], x[4])] = (rows.count(x), brute(x[4]), fresh(x[4]))
    # Every event whose window gained a new event is recounted exactly.
    for key, value in want.items():
        assert got[key] == value, key
    assert got[("W1", T0 + dt.timedelta(hours=23))] == (2, 5, 2)
