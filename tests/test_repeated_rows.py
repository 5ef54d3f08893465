"""Repeated log rows count once, also where only some columns are prepared."""

from __future__ import annotations

import os

from stockcount import jobs
from stockcount.operators.prepare import prepare_sbc
from stockcount.schemas import CC_RAW, SBC_RAW, WORKERS

COUNT = ("W1", "1000-4P1-05-601", "Soap", 5, 5, "정상", "2026-05-04 9:05", "2026-05-04 9:07", "Home", "123456789", 0)


def _with(**values):
    return tuple(values.get(name, value) for name, value in zip(SBC_RAW.names, COUNT))


def test_rows_that_differ_in_other_columns_stay_apart(spark):
    rows = [COUNT, COUNT, _with(product_name="Soap bar"), _with(product_name=None, category="Soap"),
            _with(product_name="Soap", category=None), _with(product_name=None, category="Soap")]
    counts = prepare_sbc(spark.createDataFrame(rows, SBC_RAW), ["location", "worker_id"])
    assert counts.columns == ["location", "worker_id"]
    assert counts.count() == 4


def test_unused_columns_are_not_shuffled(spark):
    plan = prepare_sbc(spark.createDataFrame([COUNT], SBC_RAW), ["location"])._jdf.queryExecution().executedPlan().toString()
    exchange = plan[plan.index("Exchange hashpartitioning"):].splitlines()[0]
    assert "_row1" in exchange and "product_name" not in exchange


def test_clustering_reads_stored_workers(spark, tmp_path):
    workers = [f"W{i}" for i in range(6)]
    tables = {"workers": ([(w, w) for w in workers], WORKERS),
              "sbc_counts": ([_with(worker_id=w, final_worktime=f"2026-05-04 9:{10 + i}") for i, w in enumerate(workers)], SBC_RAW),
              "cc_counts": ([], CC_RAW)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    out = jobs.worker_segments(spark, str(tmp_path), k=2, out_dir=f"{tmp_path}/out")
    assert out.count() == len(workers)
    assert os.path.exists(f"{tmp_path}/out/behaviour/_SUCCESS")
