"""Bounded-memory estimates: distinct reach, wait quantiles, frequent
products and a sampled error rate with a confidence interval.

Each trades exactness for a fixed, small state per group, so the cost does
not grow with the number of distinct values behind a group:

* distinct locations per worker: HyperLogLog++ registers (``approx_count_distinct``);
* wait quantiles per zone: Greenwald-Khanna summaries (``percentile_approx``);
* frequent products: Misra-Gries counters per partition, summed in one
  small shuffle;
* a site's error rate from a deterministic hash sample of tasks, with a
  Wilson score interval.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcount.operators.prepare import STAGE_SBC, with_location_parts, with_qty_variance
from stockcount.schemas import TASK_KEY

# Relative standard deviation of the HyperLogLog++ estimate: 2^14 registers
# per group (about 12 KB), so a 5% error is five standard errors away.
REACH_LOG2_BUCKETS = 14

# percentile_approx accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000

# Misra-Gries counters kept per partition; each reported count is low by at
# most rows / (counters + 1) in total over all partitions.
FREQUENT_COUNTERS = 2_000

# Two-sided 95% normal quantile.
Z_95 = 1.959963984540054


def approx_worker_location_reach(counts: DataFrame) -> DataFrame:
    """Per (stage, worker): exact count rows and estimated distinct locations."""
    return counts.groupBy("stage", "worker_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("location", F.lit(REACH_LOG2_BUCKETS))).cast("double")
        .alias("approx_locations"))


def approx_recount_delay_quantiles(steps: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per zone: number of waits and approximate median and 90th percentile.

    Each quantile is an observed wait whose rank is within ``steps / accuracy``
    of the target rank.
    """
    s = with_location_parts(steps.filter(F.col("wait_minutes").isNotNull()))
    q = F.percentile_approx("wait_minutes", [0.5, 0.9], accuracy)
    agg = s.groupBy("zone").agg(F.count(F.lit(1)).alias("steps"), q.alias("q"))
    return agg.select("zone", "steps",
                      F.col("q")[0].cast("bigint").alias("approx_median"),
                      F.col("q")[1].cast("bigint").alias("approx_p90"))


_SUMMARY = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _misra_gries(k: int):
    """Per partition: at most ``k`` (product, counter) pairs plus one row with
    the partition's row count (product null)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            weights = batch["product_id"].value_counts()
            counters = counters.add(weights, fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest counter from all and keep the
                # positive ones: the weighted Misra-Gries step.
                cut = np.partition(counters.to_numpy(), len(counters) - k - 1)[len(counters) - k - 1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"product_id": counters.index.astype(object),
                            "counter": counters.to_numpy(dtype="int64"),
                            "rows": np.zeros(len(counters), dtype="int64")})
        total = pd.DataFrame({"product_id": [None], "counter": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def approx_frequent_products(counts: DataFrame, min_share: float = 0.01,
                             counters: int = FREQUENT_COUNTERS) -> DataFrame:
    """Products holding at least ``min_share`` of first counts, in one scan.

    Every partition keeps ``counters`` Misra-Gries counters; the summaries
    (bounded by partitions x counters rows) are summed by product.  A summed
    counter undercounts by at most N / (counters + 1), so reporting at
    ``min_share - 1 / (counters + 1)`` of N keeps every product at the share
    and none more than that margin below it.
    """
    ids = counts.filter(F.col("stage") == STAGE_SBC).select("product_id")
    summary = ids.mapInPandas(_misra_gries(counters), _SUMMARY)
    merged = summary.groupBy("product_id").agg(
        F.sum("counter").alias("approx_counts"), F.sum("rows").alias("rows"))
    total = merged.filter(F.col("product_id").isNull()).select(
        F.lit(1).alias("_one"), F.col("rows").alias("total"))
    margin = 1.0 / (counters + 1)
    # ``total`` is a single row, so broadcasting it is always safe.
    out = merged.filter(F.col("product_id").isNotNull()).withColumn("_one", F.lit(1)) \
        .join(F.broadcast(total), "_one")
    out = out.filter(F.col("approx_counts") >= (min_share - margin) * F.col("total"))
    return out.select("product_id", F.col("approx_counts").cast("bigint"),
                      (F.col("approx_counts") / F.col("total")).alias("share"))


def in_sample(key: list[str], fraction: float, seed: int) -> F.Column:
    """True for a row whose key hashes below ``fraction``: a Bernoulli sample
    that is the same on every run and every partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key])
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def wilson_interval(errors: F.Column, n: F.Column, z: float = Z_95) -> tuple[F.Column, F.Column]:
    """Wilson score interval of a binomial proportion, clamped to [0, 1]."""
    p = errors.cast("double") / n
    z2 = z * z
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    return F.greatest(F.lit(0.0), centre - half), F.least(F.lit(1.0), centre + half)


def sampled_accuracy_estimate(tasks: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Per site: error rate of a ``fraction`` sample of recount tasks and its
    95% Wilson interval.  A site whose sampled tasks all lack a verdict has
    ``sampled`` 0 and null rates."""
    s = with_location_parts(with_qty_variance(tasks) if "is_error" not in tasks.columns else tasks)
    s = s.filter(in_sample(TASK_KEY, fraction, seed))
    agg = s.groupBy("site").agg(F.count("is_error").alias("sampled"),
                                F.count_if(F.col("is_error")).alias("errors"))
    judged = F.nullif("sampled", F.lit(0))
    lo, hi = wilson_interval(F.col("errors"), judged)
    rate = F.col("errors") / judged
    return agg.select("site", "sampled", rate.alias("est_error_rate"),
                      F.when(judged.isNotNull(), F.least(lo, rate)).alias("ci_low"),
                      F.when(judged.isNotNull(), F.greatest(hi, rate)).alias("ci_high"))
