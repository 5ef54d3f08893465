"""Ingest over made-up logs: reruns of a day, tasks across midnight, clean logs and CSV files."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from stockcount import jobs, schemas
from stockcount.plans import ingest

OK, BAD = "정상", "불일치"
DAYS = [datetime.date(2026, 5, 4), datetime.date(2026, 5, 5)]


def first_count(worker, day, hour=9, found=5, verdict=OK, recorded=0, shelf="10-A-01-101", category="tools"):
    at = f"2026-05-{day:02d} {hour}:"
    return (worker, shelf, "bolt", 5, found, verdict, at + "00", at + "10", category, "012345678", recorded)


def recount(plan, number, start, status="2차확정", found=5, verdict=OK, worker="W1"):
    return (plan, "10-A-01-101", status, start, start[:-1] + "9", number, verdict, 5, found, found - 5, worker,
            "bolt", "tools", "012345678")


def logs(spark, sbc, cc):
    return spark.createDataFrame(sbc, schemas.SBC_RAW), spark.createDataFrame(cc, schemas.CC_RAW)


def test_rerun_of_a_day_replaces_its_counts_and_rule_breaks(spark, tmp_path):
    out = str(tmp_path)
    broken = first_count("W1", 4, recorded=3)
    other = first_count("W2", 5, recorded=3)
    across = [recount("P1", 1, "2026-05-04 23:50", worker="W1"), recount("P1", 2, "2026-05-05 0:10", worker="W2")]
    ingest.ingest_counts(*logs(spark, [broken, other], across), out)
    rows = ingest.read_quarantine(spark, out, ingest.ROW_QUARANTINE)
    assert sorted((r.worker_id, r.rule) for r in rows.collect()) == [("W1", "diff_inconsistent"), ("W2", "diff_inconsistent")]

    # The corrected log has no rule break on the first day; the task's rounds lie on two days.
    fixed = logs(spark, [first_count("W1", 4), other], across)
    assert ingest.ingest_counts(*fixed, out, days=DAYS[:1]).count() == 2
    rows = ingest.read_quarantine(spark, out, ingest.ROW_QUARANTINE)
    assert [r.worker_id for r in rows.collect()] == ["W2"]
    assert ingest.read_quarantine(spark, out, ingest.TASK_QUARANTINE).count() == 0
    assert ingest.read_counts(spark, f"{out}/counts").count() == 4

    # A day that loses all its counts becomes empty, in a rerun of the day and of everything.
    ingest.ingest_counts(*logs(spark, [first_count("W1", 4)], across[:1]), out, days=DAYS[1:])
    assert {r.start_ts.day for r in ingest.read_counts(spark, f"{out}/counts").collect()} == {4}
    ingest.ingest_counts(*logs(spark, [other], []), out)
    assert [r.worker_id for r in ingest.read_counts(spark, f"{out}/counts").collect()] == ["W2"]


def test_one_shuffle_drops_repeats_and_gathers_days(spark):
    count, task = first_count("W1", 4), recount("P1", 1, "2026-05-04 10:00")
    counts = ingest.counts_by_day(*logs(spark, [count, count, first_count("W2", 4)], [task, task]))
    assert sorted(r.worker_id for r in counts.collect()) == ["W1", "W1", "W2"]
    plan = counts._jdf.queryExecution().sparkPlan().toString() + counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange rangepartitioning" in plan and "Exchange hashpartitioning" not in plan


def test_large_logs_fill_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(ingest, "PARTITION_ROWS", 2, raising=False)
    counts = ingest.counts_by_day(*logs(spark, [first_count("W1", day) for day in range(4, 10)], []))
    assert counts.select(F.spark_partition_id()).distinct().count() == 3


def test_scorecard_reads_stored_recounts(spark, tmp_path):
    sbc, cc = logs(spark, [first_count("W1", 4)], [recount("P1", 1, "2026-05-04 10:00", "1차확정")])
    for name, table in (("sbc_counts", sbc), ("cc_counts", cc)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([("W1", "A")], schemas.WORKERS).write.parquet(f"{tmp_path}/workers.parquet")
    scores = jobs.operations_scorecard(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert [(r.site, r.sbc_n, r.cc_n, r.active_workers) for r in scores.collect()] == [("10", 1, 1, 1)]
    assert not any("cc_counts" in file for file in scores.inputFiles())


def test_clean_log_leaves_readable_empty_quarantine(spark, tmp_path):
    ingest.ingest_counts(*logs(spark, [first_count("W1", 4)], [recount("P1", 1, "2026-05-04 10:00", "1차확정")]), str(tmp_path))
    for table in (ingest.ROW_QUARANTINE, ingest.TASK_QUARANTINE):
        assert ingest.read_quarantine(spark, str(tmp_path), table).collect() == []


def test_jobs_read_csv_logs(spark, small_dir, tmp_path):
    korean = {v: k for k, v in schemas.CC_KOREAN_HEADERS.items()}
    for name in ("workers", "sbc_counts", "cc_counts"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet").toPandas()
        if name == "cc_counts":
            table = table.rename(columns=korean)
        for column in table.select_dtypes("float"):
            table[column] = table[column].astype("Int64")
        table.to_csv(tmp_path / f"{name}.csv", index=False, encoding="utf-8-sig", lineterminator="\r\n")
    blank = lambda df: df.select([F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else c for c, t in df.dtypes])
    got, want = (blank(jobs.load_counts(spark, str(d))) for d in (tmp_path, small_dir))
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()
