"""Operating cost of errors: accuracy, recount funnel, time and productivity
lost to rework, recount waits, plan KPIs and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcount.functions.columns import positive_ratio, ratio
from stockcount.functions.measures import ERROR_MEASURES, error_measure_aggs
from stockcount.operators.prepare import (
    STAGE_CC, STAGE_SBC, with_location_parts, with_qty_variance, with_work_duration)


def task_dates(tasks: DataFrame) -> DataFrame:
    """Tasks with ``work_date`` = date of their first start."""
    return tasks.withColumn("work_date", F.to_date("first_start_ts"))


def accuracy_aggs() -> list[F.Column]:
    """tasks, errors, record_accuracy, unit_accuracy, net_diff over tasks."""
    both = F.col("qty_diff").isNotNull() & F.col("system_qty").isNotNull()
    sys_sum = F.sum(F.when(both, F.col("system_qty")))
    return [
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("is_error")).alias("errors"),
        (F.lit(1.0) - ratio(F.count_if(F.col("is_error")), F.count("is_error"))).alias("record_accuracy"),
        F.when(sys_sum != 0, F.lit(1.0) - F.sum(F.when(both, F.abs("qty_diff"))).cast("double")
               / sys_sum.cast("double")).alias("unit_accuracy"),
        F.sum("qty_diff").cast("bigint").alias("net_diff"),
    ]


def inventory_accuracy(tasks: DataFrame, by: tuple[str, ...] = ("work_date",)) -> DataFrame:
    """Share of recounted tasks without error and of units without
    discrepancy.  Recounted shelves are a biased sample (errors trigger
    recounts), so this is not whole-site accuracy."""
    return task_dates(tasks).groupBy(*by).agg(*accuracy_aggs())


def recount_funnel(cc: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per round: counts, errors, minutes, and tasks that closed there."""
    c = with_work_duration(with_qty_variance(cc))
    rows = c.groupBy("round_no").agg(
        F.count(F.lit(1)).alias("counts"),
        F.count_if(F.col("is_error")).alias("errors"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes"))
    closed = tasks.groupBy(F.col("round_no").alias("_r")).agg(F.count(F.lit(1)).alias("closed"))
    j = rows.join(closed, rows.round_no.eqNullSafe(closed._r), "full")
    return j.select(F.coalesce("round_no", "_r").alias("round_no"),
                    F.coalesce("counts", F.lit(0)).cast("bigint").alias("counts"),
                    F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
                    F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes"),
                    F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"))


def time_loss_aggs(sbc: F.Column | None = None, cc: F.Column | None = None) -> list[F.Column]:
    """Counts and minutes of base work (by default first counts) and rework (recounts)."""
    if sbc is None:
        sbc, cc = F.col("stage") == STAGE_SBC, F.col("stage") == STAGE_CC
    return [
        F.count_if(sbc).alias("base_counts"),
        F.coalesce(F.sum(F.when(sbc, F.col("minutes"))), F.lit(0)).cast("bigint").alias("base_minutes"),
        F.count_if(cc).alias("rework_counts"),
        F.coalesce(F.sum(F.when(cc, F.col("minutes"))), F.lit(0)).cast("bigint").alias("rework_minutes"),
    ]


def rework_share(base: F.Column, rework: F.Column) -> F.Column:
    return positive_ratio(rework, base + rework)


def lost_counts(base_counts: F.Column, base_minutes: F.Column, rework_minutes: F.Column) -> F.Column:
    """First counts the rework time could have produced at the base pace."""
    return F.when(base_minutes > 0, rework_minutes.cast("double") * base_counts.cast("double")
                  / base_minutes.cast("double"))


def time_loss(counts: DataFrame, by: tuple[str, ...] = ("work_date",)) -> DataFrame:
    """Daily minutes of first counts versus recount rework (baseline 'sbc':
    every recount is rework)."""
    c = with_work_duration(counts)
    g = c.groupBy(*by).agg(*time_loss_aggs())
    return g.withColumn("rework_share", rework_share(F.col("base_minutes"), F.col("rework_minutes")))


def _productivity() -> list[F.Column]:
    b, bm, rm = F.col("base_counts"), F.col("base_minutes"), F.col("rework_minutes")
    return [lost_counts(b, bm, rm).alias("lost_counts"),
            positive_ratio(F.lit(60) * b, bm).alias("base_per_hour"),
            positive_ratio(F.lit(60) * b, bm + rm).alias("effective_per_hour")]


def productivity_loss(loss: DataFrame) -> DataFrame:
    """Rework minutes as first counts forgone, and hourly pace with and
    without the rework time."""
    return loss.select("work_date", *_productivity())


def first_round_time_loss(cc: DataFrame) -> DataFrame:
    """Time and productivity lost inside recounting, per day a round starts.

    Rounds two and up are rework; first rounds, and rounds without a number,
    are the base work they are measured against.
    """
    again = F.coalesce(F.col("round_no") >= 2, F.lit(False))
    loss = with_work_duration(cc).groupBy("work_date").agg(*time_loss_aggs(~again, again))
    loss = loss.withColumn("rework_share", rework_share(F.col("base_minutes"), F.col("rework_minutes")))
    return loss.select("*", *_productivity())


def recount_delay(steps: DataFrame, by: tuple[str, ...] = ("zone",)) -> DataFrame:
    """Waits between recount rounds per zone: count, total, median, p90, max.

    ``percentile`` is exact with linear interpolation; its buffer holds one
    entry per distinct wait value, which stays small however many steps.
    """
    s = with_location_parts(steps.filter(F.col("wait_minutes").isNotNull()))
    return s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("steps"),
        F.sum("wait_minutes").cast("bigint").alias("total_wait"),
        F.percentile("wait_minutes", F.lit(0.5)).alias("median_wait"),
        F.percentile("wait_minutes", F.lit(0.9)).alias("p90_wait"),
        F.max("wait_minutes").cast("bigint").alias("max_wait"))


def plan_kpis(tasks: DataFrame, cc: DataFrame) -> DataFrame:
    """Per plan: error measures, minutes, rework, first-round share, run time."""
    g = tasks.groupBy("plan_id").agg(
        *error_measure_aggs(),
        F.sum("task_minutes").cast("bigint").alias("task_minutes"),
        F.sum("repeat_minutes").cast("bigint").alias("repeat_minutes"),
        ratio(F.count_if(F.col("confirmed_round") == 1), F.count("confirmed_round")).alias("first_round_share"),
        F.min("first_start_ts").alias("first_start"))
    ends = cc.groupBy("plan_id").agg(F.max("end_ts").alias("last_end"))
    return g.join(ends, "plan_id", "left").select(
        "plan_id", *ERROR_MEASURES, "task_minutes", "repeat_minutes", "first_round_share",
        "first_start", "last_end")


def rolling_site_accuracy(tasks: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day record accuracy per site.

    Daily totals first (one row per site and day), then a range window over
    day numbers; a site's partition holds one row per day, bounded by the
    time span.
    """
    t = with_location_parts(task_dates(tasks)).filter(
        F.col("site").isNotNull() & F.col("work_date").isNotNull())
    daily = t.groupBy("site", "work_date").agg(
        F.count(F.lit(1)).alias("_t"), F.count_if(F.col("is_error")).alias("_e"),
        F.count("is_error").alias("_m"))
    w = (Window.partitionBy("site").orderBy(F.unix_date("work_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "site", "work_date",
        F.sum("_t").over(w).cast("bigint").alias("tasks"),
        F.sum("_e").over(w).cast("bigint").alias("errors"),
        (F.lit(1.0) - ratio(F.sum("_e").over(w), F.sum("_m").over(w))).alias("record_accuracy"))


def product_variance_ledger(tasks: DataFrame) -> DataFrame:
    """Per product and day: net difference found by recounts and its running
    total.  A product's window holds one row per day (bounded by the time
    span), so even the busiest product stays small."""
    t = task_dates(tasks).filter(F.col("work_date").isNotNull())
    daily = t.groupBy("product_id", "work_date").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.coalesce(F.sum("qty_diff"), F.lit(0)).cast("bigint").alias("net_diff"))
    w = (Window.partitionBy("product_id").orderBy("work_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("cum_net_diff", F.sum("net_diff").over(w).cast("bigint"))


def recount_handoffs(steps: DataFrame) -> DataFrame:
    """Per (previous worker, worker): steps, changed counts, flipped verdicts."""
    return steps.groupBy("prev_worker_id", "worker_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("qty_change").isNotNull() & (F.col("qty_change") != 0)).alias("changed"),
        F.count_if((F.col("prev_verdict") == "mismatch") & (F.col("verdict") == "ok")).alias("overturned"),
        F.count_if((F.col("prev_verdict") == "mismatch") & (F.col("verdict") == "mismatch")).alias("confirmed"))
