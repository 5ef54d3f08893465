"""The recount queue, stock transfers and move times against expected rows written by hand.  All counts are made up."""

from __future__ import annotations

import datetime as dt

from stockcount import schemas
from stockcount.operators import  transfers


def at(text):
    return dt.datetime.fromisoformat(f"2026-05-{text}")


def counts(spark, rows):
    """Counts from (stage, location, product, worker, start, end, verdict)."""
    names = ["stage", "location", "product_id", "worker_id", "start_ts", "end_ts", "verdict"]
    full = [tuple(dict(zip(names, row)).get(c) for c in schemas.COUNT_COLUMNS) for row in rows]
    return spark.createDataFrame(full, schemas.COUNTS)


def test_surplus_units_go_to_short_shelves_in_order(spark):
    shelf = lambda n: f"1-A-01-10{n}"
    rows = [(shelf(1), "P", 5), (shelf(2), "P", -3), (shelf(3), "P", -4), (shelf(4), "P", 1), (shelf(5), "P", 9),
            (shelf(6), "P", 0), (shelf(1), "Q", -2), ("2-A-01-101", "P", -8), ("nowhere", "P", -8), (shelf(2), "Q", 2)]
    matched = transfers.match_units(spark.createDataFrame(rows, "location string, product_id string, correction int"))
    assert sorted(tuple(r)[1:] for r in transfers.transfers(matched).collect()) == [
        ("P", shelf(1), shelf(2), 3), ("P", shelf(1), shelf(3), 2), ("P", shelf(4), shelf(3), 1), ("P", shelf(5), shelf(3), 1),
        ("Q", shelf(2), shelf(1), 2)]
    assert sorted(map(tuple, transfers.unmatched_units(matched).collect())) == [("1", "P", shelf(5), 8), ("2", "P", "2-A-01-101", -8)]
