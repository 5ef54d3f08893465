"""Numbering and looking back over rows that are spread over tasks, against plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockcount.functions import scans


@pytest.mark.parametrize("cuts", [3, scans.CUTS])
def test_ranks_equal_sorted_positions(spark, monkeypatch, cuts):
    monkeypatch.setattr(scans, "CUTS", cuts)
    rng = random.Random(1)
    # A third of all rows tie on the score, and one group has a single row.
    rows = [("a" if i % 4 else "b", rng.choice([0, rng.randint(-9, 9), rng.randint(-9, 9)]), i) for i in range(900)] + [("c", 1, 1)]
    got = scans.ranked(spark.createDataFrame(rows, "g string, score int, id int"), ["g"], [-F.col("score"), F.col("id")], "rank")
    want = {}
    for group in "abc":
        ordered = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        want |= {(group, r[2]): i + 1 for i, r in enumerate(ordered)}
    assert got.columns == ["g", "score", "id", "rank"]
    assert {(r.g, r.id): r["rank"] for r in got.collect()} == want


def test_previous_row_crosses_buckets(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), at, at // 10) for at in rng.sample(range(200), 60)]
    got = scans.previous_row(spark.createDataFrame(rows, "k string, at int, bucket int"), ["k"], ["at"], "bucket", ["at"], "before")
    for row in got.collect():
        earlier = [at for k, at, _ in rows if k == row.k and at < row["at"]]
        assert (row.before and row.before["at"]) == max(earlier, default=None)
