"""When error rates changed: the clearest break in each worker's, zone's and product's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcount.functions.columns import exact_long, ratio
from stockcount.operators.prepare import with_location_parts, with_qty_variance, with_work_duration


def error_rate_shifts(sbc: DataFrame) -> DataFrame:
    """The date on which each member's error rate changed most, with the rates before and after.

    Every date splits a member's counts in two; the split reported is the one
    whose errors so far are furthest from an even spread.  ``strength`` makes
    members of different size comparable.  Members with a single date, no
    errors or nothing else have no split.
    """
    key = ["dimension", "member"]
    member = lambda dimension, value: F.struct(F.lit(dimension).alias("dimension"), value.alias("member"))
    c = with_location_parts(with_qty_variance(with_work_duration(sbc))).where(
        F.col("is_error").isNotNull() & F.col("work_date").isNotNull())
    zone = F.when(F.col("site").isNotNull(), F.concat_ws("-", "site", "zone"))
    c = c.select("work_date", "is_error", F.inline(F.array(
        member("worker", F.col("worker_id")), member("zone", zone), member("product", F.col("product_id")))))
    daily = c.where(F.col("member").isNotNull()).groupBy(*key, "work_date").agg(
        F.count(F.lit(1)).alias("day_counts"), F.count_if(F.col("is_error")).alias("day_errors"))
    # A member has one row per day here, however many counts it has.
    whole, order = Window.partitionBy(*key), Window.partitionBy(*key).orderBy("work_date")
    splits = daily.select(
        *key, "work_date", F.lead("work_date").over(order).alias("shift_date"),
        F.sum("day_counts").over(order).alias("n"), F.sum("day_errors").over(order).alias("e"),
        F.sum("day_counts").over(whole).alias("counts"), F.sum("day_errors").over(whole).alias("errors"))
    n, e, counts, errors = (exact_long(F.col(x)) for x in ("n", "e", "counts", "errors"))
    splits = splits.where("shift_date is not null and errors > 0 and errors < counts").withColumn(
        "deviation", F.abs(e * counts - n * errors))
    best = splits.groupBy(*key).agg(F.max(F.struct(
        "deviation", (-F.unix_date("work_date")).alias("earliest"), "shift_date", "n", "e", "counts", "errors")).alias("best"))
    right = F.col("counts") - F.col("errors")
    return best.select(*key, "best.*").select(
        *key, "counts", "errors", "shift_date", ratio(F.col("e"), F.col("n")).alias("rate_before"),
        ratio(F.col("errors") - F.col("e"), F.col("counts") - F.col("n")).alias("rate_after"),
        ratio(F.col("deviation"), F.sqrt(F.col("counts").cast("double") * F.col("errors") * right)).alias("strength"))
