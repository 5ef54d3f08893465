"""Coverage, decay, shifts, fatigue and neighbours of first counts against rows written by hand.  All counts are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from stockcount import jobs, schemas
from stockcount.operators import  coverage, prepare, shifts

A, B, C = "1-A-01-101", "1-A-01-102", "1-B-01-101"


def count(location=A, day=4, verdict="ok", product="P", worker="W", time="10:00", minutes=5, real=None, stage="SBC", category="x"):
    start = dt.datetime.fromisoformat(f"2026-05-{day:02} {time}") if day else None
    return {"stage": stage, "location": location, "product_id": product, "worker_id": worker, "category": category, "verdict": verdict,
            "start_ts": start, "end_ts": start and start + dt.timedelta(minutes=minutes), "system_qty": 10, "real_qty": real}


def table(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.COUNT_COLUMNS) for r in rows], schemas.COUNTS)


def test_coverage_counts_each_location_once(spark):
    rows = [count(A, 4), count(A, 4, product="Q"), count(A, 6), count(B, 12), count(B, 11, stage="CC"), count(C, None), count("?", 5)]
    got = {(r.zone, r.work_date.day): tuple(r)[3:] for r in coverage.count_coverage(table(spark, rows)).collect()}
    assert got == {
        ("A", 4): (2, 1, 1, 1, 0.5), ("A", 6): (2, 1, 1, 1, 0.5), ("A", 12): (2, 1, 2, 0, 1.0),
        ("B", 4): (1, 0, 0, 1, 0.0), ("B", 6): (1, 0, 0, 1, 0.0), ("B", 12): (1, 0, 0, 1, 0.0)}
    assert coverage.count_coverage(table(spark, rows[:0])).count() == 0


def test_error_risk_by_days_since_the_last_count(spark):
    bad = {"verdict": "mismatch"}
    rows = [count(A, 1, **bad), count(A, 2, **bad), count(A, 2), count(A, 4), count(A, 4, stage="CC"), count(A, 7, **bad),
            count(B, 1, stage="CC"), count(B, 3), count(B, 3, verdict=None), count(C, 1), count(C, 5, category=None, **bad)]
    got = {(r.category, r.days): tuple(r)[2:] for r in coverage.accuracy_decay(table(spark, rows)).collect()}
    # One day has 1 error in 2 counts, two days have none in 2: pooled, both are 1 in 4.
    assert got == {("x", 1): (2, 1, 0.5, 0.25), ("x", 2): (2, 0, 0.0, 0.25), ("x", 3): (1, 1, 1.0, 1.0), (None, 4): (1, 1, 1.0, 1.0)}


def test_shift_is_the_clearest_break(spark):
    days = {1: "ok ok", 2: "ok", 5: "mismatch mismatch", 6: "ok mismatch"}
    rows = [count(f"1-A-01-10{i}", day, verdict) for day, words in days.items() for i, verdict in enumerate(words.split())]
    rows += [count("?", 3, "mismatch", worker="V", product="Q"), count("?", 3, "ok", worker="V", product="Q")]  # a single date
    got = {r.dimension: r for r in shifts.error_rate_shifts(table(spark, rows)).collect()}
    assert {(d, r.member) for d, r in got.items()} == {("worker", "W"), ("zone", "1-A"), ("product", "P")}
    row = got["worker"]
    assert (row.counts, row.errors, row.shift_date, row.rate_before, row.rate_after) == (7, 3, dt.date(2026, 5, 5), 0.0, 0.75)
    assert row.strength == pytest.approx(9 / (7 * 3 * 4) ** 0.5)


def test_errors_by_verdict_or_quantity(spark):
    rows = table(spark, [count(real=10, verdict="mismatch"), count(real=9), count(real=None)])
    verdicts = lambda basis: [r.verdict for r in prepare.on_error_basis(rows, basis).collect()]
    assert verdicts("verdict") == ["mismatch", "ok", "ok"] and verdicts("quantity") == ["ok", "mismatch", None]
    with pytest.raises(ValueError):
        prepare.on_error_basis(rows, "weight")


def test_reports_take_either_basis(spark, odd_dir, tmp_path):
    differ = jobs.load_tasks(spark, odd_dir).where("qty_diff <> 0").count()
    reported = jobs.load_tasks(spark, odd_dir).where("is_error").count()
    total = lambda rows: rows.where("grain = 'all'").first().errors
    assert differ != reported
    assert total(jobs.location_error_report(spark, odd_dir, str(tmp_path / "a"))) == reported
    assert total(jobs.location_error_report(spark, odd_dir, str(tmp_path / "b"), basis="quantity")) == differ
