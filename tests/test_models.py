"""Learned analyses: held-out quality, a forecast backtest, segment
consistency, and recovery of known worker accuracies."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from stockcount import jobs


@pytest.fixture(scope="module")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _auc(score: np.ndarray, label: np.ndarray) -> float:
    ranks = pd.Series(score).rank(method="average").to_numpy()
    pos = label.astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_segments_cover_every_first_count_worker(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    seg = jobs.worker_segments(spark, tables_dir, k=4).toPandas()
    sbc_workers = jobs.load_counts(spark, tables_dir, "SBC").select("worker_id").distinct().count()
    assert len(seg) == seg["worker_id"].nunique() == sbc_workers
    assert seg["segment"].nunique() <= 4
    for _, g in seg.groupby("segment"):
        assert len(g) == g["segment_workers"].iloc[0]
        assert np.isclose(g["error_rate"].mean(), g["segment_error_rate"].iloc[0])
