"""How current the counts are: coverage of each zone, and accuracy by days since the last count."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcount.functions.columns import ratio
from stockcount.operators.prepare import STAGE_SBC, with_location_parts, with_qty_variance, with_work_duration


def count_coverage(counts: DataFrame, within_days: int = 7) -> DataFrame:
    """Per zone and day: locations first-counted that day, within the last days, and never so far.

    A location's count covers the days up to its next one, ``within_days`` at
    most, so these spans never overlap and plain counts replace distinct ones.
    Days without any first count at the site are left out.
    """
    place = ["site", "zone", "location"]
    c = with_location_parts(with_work_duration(counts)).where(F.col("site").isNotNull())
    # One row per location and day; recounts and undated counts only show that the location exists.
    days = c.select(*place, F.when(F.col("stage") == STAGE_SBC, F.col("work_date")).alias("counted")).distinct()
    zones = days.groupBy("site", "zone").agg(F.count_distinct("location").alias("locations"))
    counted = days.where(F.col("counted").isNotNull())
    order = Window.partitionBy(*place).orderBy("counted")
    until = F.least(F.date_add("counted", within_days - 1), F.date_sub(F.lead("counted").over(order), 1))
    covered = counted.select("site", "zone", "counted", until.alias("until"), F.lag("counted").over(order).isNull().alias("first"))
    covered = covered.withColumn("work_date", F.explode(F.sequence("counted", "until")))
    today = F.col("work_date") == F.col("counted")
    daily = covered.groupBy("site", "zone", "work_date").agg(
        F.count_if(today).alias("counted_today"), F.count(F.lit(1)).alias("counted_week"), F.count_if(today & F.col("first")).alias("new"))
    grid = zones.join(counted.select("site", F.col("counted").alias("work_date")).distinct(), "site")
    rows = grid.join(daily, ["site", "zone", "work_date"], "left").fillna(0, ["counted_today", "counted_week", "new"])
    so_far = F.sum("new").over(Window.partitionBy("site", "zone").orderBy("work_date"))
    return rows.select("site", "zone", "work_date", "locations", "counted_today", "counted_week",
                       (F.col("locations") - so_far).alias("never_counted"),
                       ratio(F.col("counted_week"), F.col("locations")).alias("coverage"))


def never_falling(rows: pd.DataFrame) -> pd.DataFrame:
    """Add ``fitted_rate``: of all rates that never fall with ``days``, the nearest by weighted squares.

    Neighbours whose rates fall are pooled until none do.
    """
    rows = rows.sort_values("days")
    pools: list[tuple[int, int, int]] = []
    for errors, counts in zip(rows["errors"].tolist(), rows["counts"].tolist()):
        size = 1
        while pools and pools[-1][0] * counts >= errors * pools[-1][1]:
            before = pools.pop()
            errors, counts, size = errors + before[0], counts + before[1], size + before[2]
        pools.append((errors, counts, size))
    return rows.assign(fitted_rate=np.repeat([e / n for e, n, _ in pools], [size for *_, size in pools]))


def accuracy_decay(counts: DataFrame) -> DataFrame:
    """Per category and days since the shelf's last count: the share of first counts that report an error.

    ``fitted_rate`` evens out chance, as the risk can only grow with time.
    """
    shelf = ["location", "product_id"]
    judged = (F.col("stage") == STAGE_SBC) & F.col("is_error").isNotNull()
    daily = with_qty_variance(with_work_duration(counts)).where(F.col("work_date").isNotNull()).groupBy(
        *shelf, F.unix_date("work_date").alias("day"), "category").agg(
        F.count_if(judged).alias("counts"), F.count_if(judged & F.col("is_error")).alias("errors"))
    earlier = Window.partitionBy(*shelf).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    rates = daily.withColumn("days", F.col("day") - F.max("day").over(earlier)).where(
        F.col("days").isNotNull() & (F.col("counts") > 0)).groupBy("category", "days").agg(
        F.sum("counts").alias("counts"), F.sum("errors").alias("errors"))
    rates = rates.withColumn("error_rate", ratio(F.col("errors"), F.col("counts")))
    # One row per day of the logs' time span in each category.
    return rates.groupBy("category").applyInPandas(
        never_falling, "category string, days int, counts bigint, errors bigint, error_rate double, fitted_rate double")
