"""CSV logs: quoted line breaks, records with a wrong number of fields, and wrong headers.  All rows are made up."""

from __future__ import annotations

import pytest

from stockcount import jobs, schemas
from stockcount.plans import ingest
from stockcount.sources import SchemaMismatch

SBC = ",".join(schemas.SBC_RAW.names)
CC = "planID,로케이션,작업상태,1차 작업시간,최종작업시간,최종 차수,최종판정,최종전산,최종실물,최종수량,작업자,product_name,category,product_id"


def write(folder, name, header, records):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(("\ufeff" + "\r\n".join([header, *records]) + "\r\n").encode())


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "Lager 1"  # a space in the path
    write(root, "workers.csv", "worker_id,name", ["W1, 김철수 ", "W2,"])
    write(root / "sbc_counts.csv", "a.csv", SBC, [
        'W1,10-A-01-101,"bolt, ""M8""\r\nzinc",5,5,정상,2026-05-04 9:00,2026-05-04 9:05,tools,012345678,0',
        "W1,10-A-01-102,short,5,5,정상,2026-05-04 9:10",
        'W9,10-A-01-103," nut ",5,,불일치,2026-05-04 9:20,,"",12345678,',
    ])
    write(root / "sbc_counts.csv", "b.csv", SBC, [
        "W2,10-A-01-104,nail,5,x,정상,2026-05-04 25:70,2026-05-04 9:05,tools,012345678,0",
        "W2,10-A-01-105,long,5,5,정상,2026-05-04 9:00,2026-05-04 9:05,tools,012345678,0,more",
    ])
    write(root, "cc_counts.csv", CC, ["P1,10-A-01-101 ,1차확정,2026-05-04 10:00,2026-05-04 10:05,1,정상,5,5,0,W2,bolt,tools,012345678"])
    return root


def test_values_survive_and_malformed_records_are_set_aside(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = {r.location: r for r in jobs.csv_log_load(spark, str(folder), out).collect() if r.stage == "SBC"}
    assert sorted(rows) == ["10-A-01-101", "10-A-01-103", "10-A-01-104"]
    bolt, nut, nail = (rows[f"10-A-01-10{i}"] for i in (1, 3, 4))
    assert bolt.product_name == 'bolt, "M8"\nzinc'
    assert (bolt.worker_name, bolt.product_id, bolt.real_qty, bolt.verdict) == ("김철수", "012345678", 5, "ok")
    assert (nut.worker_name, nut.product_name, nut.category, nut.end_ts, nut.real_qty, nut.product_id) == (
        None, " nut ", None, None, None, "012345678")
    assert (nail.worker_name, nail.real_qty, nail.start_ts) == (None, None, None)

    bad = spark.read.parquet(f"{out}/{ingest.RECORD_QUARANTINE}").collect()
    assert sorted((r.log, r.fields[schemas.SBC_RAW.names.index("product_name")]) for r in bad) == [
        ("sbc_counts", "long"), ("sbc_counts", "short")]
    assert {r.record.split(",")[1] for r in bad} == {"10-A-01-102", "10-A-01-105"}


def test_recount_log_under_its_korean_headers(spark, folder):
    (row,) = jobs.final_counts(spark, str(folder)).collect()
    assert (row.plan_id, row.location, row.round_no, row.verdict, row.worker_id) == ("P1", "10-A-01-101", 1, "ok", "W2")


def test_wrong_headers_fail(spark, folder):
    write(folder / "sbc_counts.csv", "c.csv", SBC.replace("category", "kategorie"), ["W2,x,nail,5,5,,,,,1,0"])
    with pytest.raises(Exception, match="kategorie"):
        jobs.load_counts(spark, str(folder)).collect()
    write(folder, "workers.csv", "worker,name", ["W1,A"])
    with pytest.raises(SchemaMismatch, match="workers"):
        jobs.load_counts(spark, str(folder))
