"""Bounded-memory estimates against their exact, brute-force counterparts."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockcount import jobs
from stockcount.operators import estimates, rounds


@pytest.fixture(scope="module")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_location_reach_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = jobs.approx_worker_location_reach(spark, tables_dir).toPandas()
    exact = jobs.worker_productivity(spark, tables_dir).select(
        "stage", "worker_id", "n", "locations").toPandas()
    both = got.merge(exact, on=["stage", "worker_id"], how="outer", validate="1:1")
    assert len(both) == len(got) == len(exact)
    assert (both["n_x"] == both["n_y"]).all()
    rel = (both["approx_locations"] - both["locations"]).abs() / both["locations"]
    assert (rel <= 0.05).all(), both[rel > 0.05]


def test_location_reach_ignores_partitioning(spark, small_dir):
    counts = jobs.load_counts(spark, small_dir)
    a = estimates.approx_worker_location_reach(counts).toPandas()
    b = estimates.approx_worker_location_reach(counts.repartition(7, "location")).toPandas()
    key = ["stage", "worker_id"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True),
                                  b.sort_values(key).reset_index(drop=True))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_delay_quantiles_have_bounded_rank_error(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = jobs.approx_recount_delay_quantiles(spark, tables_dir).toPandas()
    steps = rounds.recount_steps(jobs.load_counts(spark, tables_dir, "CC"))
    waits = estimates.with_location_parts(steps).filter(F.col("wait_minutes").isNotNull()) \
        .select("zone", "wait_minutes").toPandas()
    assert len(got) == waits["zone"].nunique(dropna=False)
    for row in got.itertuples(index=False):
        zone_waits = waits[waits["zone"].isna()] if pd.isna(row.zone) else waits[waits["zone"] == row.zone]
        values = sorted(zone_waits["wait_minutes"].tolist())
        k = len(values)
        assert row.steps == k
        slack = math.ceil(0.01 * k)
        for p, est in ((0.5, row.approx_median), (0.9, row.approx_p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (row.zone, p, est)
            assert min(abs(r - p * k) for r in ranks) <= slack, (row.zone, p, est)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_frequent_products_guarantees(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = jobs.approx_frequent_products(spark, tables_dir).toPandas().set_index("product_id")
    sbc = jobs.load_counts(spark, tables_dir, "SBC").groupBy("product_id").count().toPandas()
    n = sbc["count"].sum()
    exact = sbc.set_index("product_id")["count"]
    must = set(exact[exact >= 0.01 * n].index)
    never = set(exact[exact < 0.009 * n].index)
    assert must <= set(got.index)
    assert not (never & set(got.index))
    for pid, row in got.iterrows():
        assert abs(row["approx_counts"] - exact[pid]) <= 0.001 * n
        assert math.isclose(row["share"], row["approx_counts"] / n)


def test_frequent_products_small_summaries(spark, small_dir):
    # Few counters and many partitions: the error bound must still hold.
    counts = jobs.load_counts(spark, small_dir, "SBC").repartition(16)
    got = estimates.approx_frequent_products(counts, min_share=0.05, counters=50).toPandas()
    sbc = counts.groupBy("product_id").count().toPandas().set_index("product_id")["count"]
    n = sbc.sum()
    assert set(sbc[sbc >= 0.05 * n].index) <= set(got["product_id"])
    for row in got.itertuples(index=False):
        assert sbc[row.product_id] - n / 51 <= row.approx_counts <= sbc[row.product_id]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_sampled_accuracy_intervals(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = jobs.sampled_accuracy_estimate(spark, tables_dir).toPandas()
    assert list(got.columns) == ["site", "sampled", "est_error_rate", "ci_low", "ci_high"]
    assert (got["est_error_rate"].isna() == (got["sampled"] == 0)).all()
    got = got[got["sampled"] > 0]
    assert ((got["ci_low"] >= 0) & (got["ci_low"] <= got["est_error_rate"])
            & (got["est_error_rate"] <= got["ci_high"]) & (got["ci_high"] <= 1)).all()
    big = got[got["sampled"] >= 200]
    assert ((big["ci_high"] - big["ci_low"]) <= 0.2).all()
    tasks = estimates.with_location_parts(jobs.load_tasks(spark, tables_dir))
    total = tasks.filter(F.col("is_error").isNotNull()).count()
    # About a tenth of the tasks are drawn.
    assert abs(got["sampled"].sum() - 0.1 * total) <= 4 * math.sqrt(0.09 * total) + 1


def test_sampled_accuracy_covers_true_rate(spark, mid_dir):
    tasks = estimates.with_location_parts(jobs.load_tasks(spark, mid_dir))
    exact = tasks.groupBy("site").agg(F.avg(F.col("is_error").cast("double")).alias("rate")).toPandas()
    hits = total = 0
    for seed in range(10):
        got = estimates.sampled_accuracy_estimate(tasks, 0.1, seed).toPandas().merge(exact, on="site")
        inside = (got["ci_low"] <= got["rate"]) & (got["rate"] <= got["ci_high"])
        hits += inside.sum()
        total += len(got)
    assert hits >= 0.85 * total


def test_sample_is_repeatable(spark, small_dir):
    a = jobs.sampled_accuracy_estimate(spark, small_dir, seed=3).toPandas()
    b = jobs.sampled_accuracy_estimate(spark, small_dir, seed=3).toPandas()
    pd.testing.assert_frame_equal(a.sort_values("site").reset_index(drop=True),
                                  b.sort_values("site").reset_index(drop=True))
