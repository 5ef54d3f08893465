"""Exported marts read back exactly, and logged times parse exactly."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from stockcount import jobs, schemas
from stockcount.functions.columns import parse_time
from stockcount.sources.marts import export_mart, read_mart


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_mart_round_trip_keeps_types_zeros_and_order(spark, tmp_path, fmt):
    rows = [("0182", "003572313", 1, 0.5, datetime.date(2026, 5, 4)), ("7", None, None, None, None)]
    df = spark.createDataFrame(rows, "site string, product_id string, n long, rate double, day date")
    path = str(tmp_path / "mart")
    assert export_mart(df, path, fmt, ("site",)) == 2
    back = read_mart(spark, path, fmt)
    assert back.dtypes == df.dtypes
    assert sorted(back.collect()) == sorted(df.collect())


def test_folders_of_a_mart_are_written_by_several_tasks(spark, tmp_path):
    df = spark.range(40).selectExpr("id", "id AS n").coalesce(1)
    assert export_mart(df, str(tmp_path / "mart"), partition_by=("id",), mode="append") == 40
    files = list((tmp_path / "mart").glob("id=*/*.parquet"))
    assert len(files) == 40 and len({file.name.split("-")[1] for file in files}) > 1


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_times_are_wall_clock_minutes(spark, zone):
    logged = ["2026-03-29 2:30", "2026-05-04 08:05", "2026-05-04 008:00", "2026-05-04 25:70", "2026-02-30 1:00", "", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark.createDataFrame([(x,) for x in logged], "t string").select(parse_time(F.col("t")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in got] == ["2026-03-29 02:30:00", "2026-05-04 08:05:00", None, None, None, None, None]


def test_worker_report_stores_only_its_sums(spark, tmp_path):
    for name, schema in (("workers", schemas.WORKERS), ("sbc_counts", schemas.SBC_RAW), ("cc_counts", schemas.CC_RAW)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.worker_kpi_report(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"input_worker_sums", "worker_kpi_report"}
