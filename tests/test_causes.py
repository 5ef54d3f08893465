"""The regression over first-count errors against its exact minimum.  All counts are made up."""

from __future__ import annotations

import numpy as np
import pytest

from stockcount.operators import causes

CELLS = "worker string, zone string, level string, category string, hour string, n long, errors long"


def exact_odds(rows):
    """The minimum by Newton steps with dense matrices, as odds ratios by (factor, member)."""
    names = list(causes.FACTORS)
    keys = sorted({(f, m) for row in rows for f, m in zip(names, row)})
    x = np.array([[1.0, *[float(row[names.index(f)] == m) for f, m in keys]] for row in rows])
    n, errors = np.array([row[5:] for row in rows], float).T
    penalty = np.diag([0.0, *[1.0] * len(keys)])
    b = np.zeros(len(keys) + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x.T * (n * p * (1 - p))) @ x + penalty, x.T @ (n * p - errors) + penalty @ b)
    out = {}
    for factor in names:
        at = [i + 1 for i, (f, _) in enumerate(keys) if f == factor]
        weight = n @ x[:, at]
        out |= {keys[i - 1]: np.exp(b[i] - weight @ b[at] / weight.sum()) for i in at}
    return out


def test_effects_equal_the_exact_minimum(spark):
    rng = np.random.default_rng(3)
    cells = {}
    for _ in range(3000):
        # Worker w0 errs often and works in zone Z0 only; the zone itself is like the others.
        worker = int(rng.integers(0, 12))
        key = (f"w{worker}", f"Z{0 if worker == 0 else rng.integers(0, 3)}", str(rng.integers(1, 4)), str(rng.choice(["a", "b"])), "9")
        n, errors = cells.get(key, (0, 0))
        cells[key] = (n + 1, errors + int(rng.random() < (0.6 if worker == 0 else 0.1)))
    rows = [(*key, *value) for key, value in cells.items()]
    table = spark.createDataFrame(rows, CELLS)
    got = {(r.factor, r.member): r for r in causes.error_cause_effects(table, causes.fit_effects(table)).collect()}
    want = exact_odds(rows)
    assert {k: r.odds_ratio for k, r in got.items()} == {k: pytest.approx(v, rel=1e-4) for k, v in want.items()}
    assert got["worker", "w0"].odds_ratio > 5 and 0.8 < got["zone", "Z0"].odds_ratio < 1.25
    assert got["hour", "9"].n == 3000
    zone = got["zone", "Z0"]
    assert zone.error_rate == zone.errors / zone.n > 0.2


def test_no_counts_and_no_errors(spark):
    table = spark.createDataFrame([("w", "Z", "1", "a", "9", 4, 0), ("v", "Z", "1", "a", "9", 2, 0)], CELLS)
    rows = causes.error_cause_effects(table, causes.fit_effects(table)).collect()
    assert len(rows) == 6 and {r.odds_ratio for r in rows} == {1.0}
    none = table.limit(0)
    assert causes.error_cause_effects(none, causes.fit_effects(none)).collect() == []
