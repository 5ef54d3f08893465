"""Aggregate expressions for the error measures used by every report.

Given rows with ``is_error`` (boolean) and ``qty_diff`` (int):

* ``n`` – rows;
* ``errors`` – rows whose ``is_error`` is true;
* ``error_rate`` – errors over rows with a non-null ``is_error`` (null if none);
* ``net_diff`` – sum of ``qty_diff``; ``abs_diff`` – sum of its absolute value
  (nulls skipped; null when all are null).

They are plain declarative aggregates, so grouping runs as a partial
(map-side) plus final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcount.functions.columns import ratio, positive_ratio

ERROR_MEASURES = ["n", "errors", "error_rate", "net_diff", "abs_diff"]


def error_measure_aggs() -> list[Column]:
    """Aggregates producing n, errors, error_rate, net_diff, abs_diff."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_error")).alias("errors"),
        ratio(F.count_if(F.col("is_error")), F.count("is_error")).alias("error_rate"),
        F.sum("qty_diff").cast("bigint").alias("net_diff"),
        F.sum(F.abs("qty_diff")).cast("bigint").alias("abs_diff"),
    ]


def judged() -> Column:
    """Rows whose error flag is known (the denominator of error rates)."""
    return F.count("is_error")


def sum_minutes() -> Column:
    """Summed minutes, nulls skipped, null when all are null."""
    return F.sum("minutes").cast("bigint")


def counts_per_hour(counted: Column, minutes: Column) -> Column:
    """60 * counted / minutes; null unless minutes are positive."""
    return positive_ratio(F.lit(60) * counted, minutes)
