"""Row-level data rules and the daily data-quality summary.

``audit_rows`` lists each count once per broken rule; with ``audit_tasks`` of
:mod:`stockcount.operators.rounds` it forms the quarantine tables written next
to the prepared counts.  Quarantining never removes a count from the prepared
table: the analyses decide for themselves which nulls they skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcount.functions.columns import ratio
from stockcount.operators.prepare import STAGE_CC, STAGE_SBC, annotate_counts

# Columns each log fills: a null after preparation is a "missing_value".
SBC_FILLED = ["product_name", "category", "real_qty", "verdict", "start_ts", "end_ts",
              "recorded_diff"]
CC_FILLED = SBC_FILLED + ["confirmed_round"]

ROW_RULES = ["diff_inconsistent", "verdict_inconsistent", "non_positive_duration",
             "bad_location", "missing_value"]


def _any_null(cols: list[str]) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def audit_rows(counts: DataFrame) -> DataFrame:
    """One row per count and broken row-level rule."""
    c = annotate_counts(counts)
    quantities = F.col("real_qty").isNotNull() & F.col("system_qty").isNotNull()
    computed = F.try_subtract(F.col("real_qty"), F.col("system_qty"))
    missing = (F.when(F.col("stage") == STAGE_SBC, _any_null(SBC_FILLED))
               .when(F.col("stage") == STAGE_CC, _any_null(CC_FILLED))
               .otherwise(F.lit(False)))
    rules = F.array_compact(F.array(
        F.when(quantities & F.col("recorded_diff").isNotNull()
               & (F.col("recorded_diff") != computed), F.lit("diff_inconsistent")),
        F.when(quantities & F.col("verdict").isNotNull()
               & ((F.col("verdict") == "mismatch") != (F.col("real_qty") != F.col("system_qty"))),
               F.lit("verdict_inconsistent")),
        F.when(F.col("minutes") <= 0, F.lit("non_positive_duration")),
        F.when(F.col("site").isNull(), F.lit("bad_location")),
        F.when(missing, F.lit("missing_value")),
    ))
    return c.select("stage", "location", "product_id", "worker_id", "start_ts", "round_no",
                    F.explode(rules).alias("rule"))


def data_quality_report(counts: DataFrame, tasks: DataFrame, task_audit: DataFrame) -> DataFrame:
    """Per stage, work date and rule: violations and their share.

    Count rules are shared over the stage's counts of that date (date of
    ``start_ts``); task rules over that date's tasks (date of
    ``first_start_ts``).  A null date is a group of its own.
    """
    row_violations = (audit_rows(counts).withColumn("work_date", F.to_date("start_ts"))
                      .groupBy("stage", "work_date", "rule")
                      .agg(F.count(F.lit(1)).alias("violations")))
    row_totals = (counts.withColumn("work_date", F.to_date("start_ts"))
                  .groupBy("stage", "work_date").agg(F.count(F.lit(1)).alias("total")))
    task_dates = tasks.select("plan_id", "location", "product_id",
                              F.to_date("first_start_ts").alias("work_date"))
    task_violations = (task_audit.join(task_dates, ["plan_id", "location", "product_id"])
                       .groupBy("work_date", "rule")
                       .agg(F.count(F.lit(1)).alias("violations"))
                       .withColumn("stage", F.lit(STAGE_CC)))
    task_totals = (task_dates.groupBy("work_date").agg(F.count(F.lit(1)).alias("total"))
                   .withColumn("stage", F.lit(STAGE_CC)))

    def share(v: DataFrame, t: DataFrame) -> DataFrame:
        # Totals hold one row per stage and date: small, joined null-safely.
        t = t.withColumnsRenamed({"stage": "_s", "work_date": "_d"})
        j = v.join(t, (v.stage == t._s) & v.work_date.eqNullSafe(t._d), "left")
        return j.select("stage", "work_date", "rule", "violations",
                        ratio(F.col("violations"), F.col("total")).alias("share"))

    return share(row_violations, row_totals).unionByName(share(task_violations, task_totals))
