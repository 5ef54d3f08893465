"""Dimensions derived from the count logs: products and shelf locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcount.operators.prepare import STAGE_CC, STAGE_SBC, with_location_parts


def product_dim(counts: DataFrame) -> DataFrame:
    """One row per product id: latest name and category, and name variants.

    The latest value is the one with the latest end time (missing ends count
    as earliest), then latest start, then the greatest value.  All of it is a
    single aggregation with a map-side partial step, so the hot product's
    many counts are reduced before the shuffle.
    """
    name, cat = F.col("product_name"), F.col("category")
    latest = lambda c: F.max(F.when(c.isNotNull(), F.struct("end_ts", "start_ts", c.alias("v"))))
    g = counts.groupBy("product_id").agg(
        latest(name).alias("_n"), latest(cat).alias("_c"),
        F.count_distinct(F.when(name.isNotNull() & cat.isNotNull(), F.struct(name, cat))).alias("variants"),
        F.count(F.lit(1)).alias("counts"))
    return g.select("product_id", F.col("_n.v").alias("product_name"),
                    F.col("_c.v").alias("category"), "variants", "counts")


def location_dim(counts: DataFrame) -> DataFrame:
    """One row per shelf code with its parts, activity and products seen."""
    g = counts.groupBy("location").agg(
        F.count(F.lit(1)).alias("counts"),
        F.count_if(F.col("stage") == STAGE_SBC).alias("sbc_counts_n"),
        F.count_if(F.col("stage") == STAGE_CC).alias("cc_counts_n"),
        F.count_distinct("product_id").alias("products"),
        F.min("start_ts").alias("first_seen"),
        F.max("start_ts").alias("last_seen"))
    return with_location_parts(g).select(
        "location", "site", "zone", "bay", "level", "slot", "counts", "sbc_counts_n",
        "cc_counts_n", "products", "first_seen", "last_seen")
