"""Making up for short shelves with the surplus of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcount.operators.prepare import with_location_parts

PRODUCT = ["site", "product_id"]


def match_units(corrections: DataFrame) -> DataFrame:
    """Surplus and missing units of each product and site, lined up by shelf.

    ``corrections`` has one row per ``location`` and ``product_id`` with the
    ``correction`` of its stock record.  Shelves are taken in the order of their
    codes on both sides.  Returns ``site``, ``product_id``, ``from_location``,
    ``to_location`` and ``units``; one location is null for units that the
    shorter side can't match.

    Running totals put every shelf's units into an interval.  The ends of all
    intervals of both sides cut the line into stretches, each of which lies in
    one shelf of either side, so no pairs are tried and no unit is handled by
    itself.  A product has at most one row per shelf of its site here.
    """
    shelves = with_location_parts(corrections).where("site is not null and correction <> 0")
    surplus = F.col("correction") > 0
    in_order = Window.partitionBy(*PRODUCT, surplus).orderBy("location").rowsBetween(Window.unboundedPreceding, 0)
    ends = shelves.select(*PRODUCT, F.when(surplus, F.col("location")).alias("from_location"),
                          F.when(~surplus, F.col("location")).alias("to_location"),
                          F.sum(F.abs(F.col("correction").cast("long"))).over(in_order).alias("end"))
    cuts = ends.groupBy(*PRODUCT, "end").agg(F.max("from_location").alias("from_location"), F.max("to_location").alias("to_location"))
    backwards = Window.partitionBy(*PRODUCT).orderBy(F.desc("end"))
    # The shelf a stretch lies in is the one with the next end.
    next_end = lambda c: F.last(c, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
    start = F.lead("end", 1, 0).over(backwards)
    return cuts.select(*PRODUCT, next_end("from_location"), next_end("to_location"), (F.col("end") - start).alias("units"))


def transfers(matched: DataFrame) -> DataFrame:
    """Which shelf can give how many units to which."""
    return matched.where("from_location is not null and to_location is not null")


def unmatched_units(matched: DataFrame) -> DataFrame:
    """Shelves with units left over (positive) or still missing (negative) after all transfers."""
    rest = matched.where("from_location is null or to_location is null")
    units = F.when(F.col("to_location").isNull(), F.col("units")).otherwise(-F.col("units"))
    return rest.groupBy(*PRODUCT, F.coalesce("from_location", "to_location").alias("location")).agg(F.sum(units).alias("units"))
