"""Recount tasks: reducing rounds to tasks, pairing rounds, task audits.

A recount task is one (plan_id, location, product_id).  Its rows are ordered by
``round_no, start_ts, end_ts, worker_id`` with nulls first; the last row is the
task's final state.  Tasks hold a handful of rows, so grouping by the task key
spreads evenly; every reduction below is an aggregate with a map-side partial
step rather than a window, which keeps one shuffle per operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcount.functions.columns import minutes_between
from stockcount.operators.prepare import STAGE_CC, with_qty_variance, with_work_duration
from stockcount.schemas import TASK_KEY

ROUND_ORDER = ["round_no", "start_ts", "end_ts", "worker_id"]
# Rows equal on the round order are told apart by their remaining values, so
# the order is total and every operator sees the same sequence.
TIE_BREAK = ["confirmed_round", "verdict", "system_qty", "real_qty", "product_name", "category"]

_FINAL_FIELDS = ["worker_id", "round_no", "confirmed_round", "verdict", "system_qty",
                 "real_qty", "start_ts", "end_ts", "product_name", "category"]


def task_window() -> Window:
    """Rows of one task in round order (nulls first)."""
    return Window.partitionBy(*TASK_KEY).orderBy(
        *[F.col(c).asc_nulls_first() for c in ROUND_ORDER + TIE_BREAK])


def cc_rows(counts: DataFrame) -> DataFrame:
    """The recount rows of a count table."""
    return counts.filter(F.col("stage") == STAGE_CC)


def final_counts(cc: DataFrame) -> DataFrame:
    """One row per task: its final round plus round count and time spent.

    ``max(struct(order..., fields...))`` picks the last row in round order
    (struct comparison puts nulls first), and runs as a sort-based partial
    aggregate, so even a task with very many rows is reduced map-side.
    """
    timed = with_work_duration(cc)
    last = F.max(F.struct(*ROUND_ORDER, *TIE_BREAK))
    agg = timed.groupBy(*TASK_KEY).agg(
        last.alias("last"),
        F.count(F.lit(1)).alias("rounds"),
        F.min("start_ts").alias("first_start_ts"),
        F.sum("minutes").cast("bigint").alias("task_minutes"),
        F.sum(F.when(F.col("round_no") >= 2, F.col("minutes"))).cast("bigint").alias("_rep"),
        F.count(F.when(F.col("round_no") >= 2, F.lit(1))).alias("_rep_rows"),
    )
    out = agg.select(*TASK_KEY, *[F.col(f"last.{c}").alias(c) for c in _FINAL_FIELDS],
                     "rounds", "first_start_ts", "task_minutes",
                     F.when(F.col("_rep_rows") == 0, F.lit(0).cast("bigint"))
                      .otherwise(F.col("_rep")).alias("repeat_minutes"))
    out = with_qty_variance(out)
    return out.select(*TASK_KEY, "worker_id", "round_no", "confirmed_round", "verdict",
                      "system_qty", "real_qty", "qty_diff", "is_error", "start_ts",
                      "end_ts", "product_name", "category", "rounds",
                      "first_start_ts", "task_minutes", "repeat_minutes")


def recount_steps(cc: DataFrame) -> DataFrame:
    """Each round paired with the previous row of its task."""
    w = task_window()
    prev = {c: F.lag(c).over(w) for c in ["worker_id", "verdict", "real_qty", "end_ts"]}
    stepped = cc.select(
        *TASK_KEY, "round_no", "worker_id", "start_ts", "verdict", "real_qty",
        prev["worker_id"].alias("prev_worker_id"),
        prev["verdict"].alias("prev_verdict"),
        prev["real_qty"].alias("prev_real_qty"),
        prev["end_ts"].alias("_prev_end"),
        F.row_number().over(w).alias("_pos"),
    ).filter(F.col("_pos") > 1)
    return stepped.select(
        *TASK_KEY, "round_no", "worker_id", "start_ts", "verdict", "real_qty",
        "prev_worker_id", "prev_verdict", "prev_real_qty",
        F.try_subtract(F.col("real_qty"), F.col("prev_real_qty")).alias("qty_change"),
        (F.col("worker_id") == F.col("prev_worker_id")).alias("same_worker"),
        minutes_between(F.col("_prev_end"), F.col("start_ts")).alias("wait_minutes"),
    )


def audit_tasks(cc: DataFrame) -> DataFrame:
    """One row per task and broken task-level rule.

    Rules: ``round_gap`` (rounds are not exactly 1..n), ``status_conflict``
    (confirmed round missing, inconsistent, or not the largest round),
    ``system_qty_changed`` and ``self_recount`` (same worker on two
    consecutive rows).
    """
    w = task_window()
    rows = cc.select(
        *TASK_KEY, "round_no", "confirmed_round", "system_qty",
        F.row_number().over(w).alias("pos"),
        (F.col("worker_id") == F.lag("worker_id").over(w)).alias("same_as_prev"),
    )
    per_task = rows.groupBy(*TASK_KEY).agg(
        F.bool_or(~F.col("round_no").eqNullSafe(F.col("pos").cast("int"))).alias("_sorted_gap"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("confirmed_round").alias("_confirmed"),
        F.min("confirmed_round").alias("_cmin"),
        F.max("confirmed_round").alias("_cmax"),
        F.max("round_no").alias("_rmax"),
        F.count_distinct("system_qty").alias("_sys"),
        F.bool_or(F.coalesce(F.col("same_as_prev"), F.lit(False))).alias("_self"),
    )
    status_conflict = ((F.col("_confirmed") < F.col("_rows"))
                       | (F.col("_cmin") != F.col("_cmax"))
                       | ~F.col("_cmax").eqNullSafe(F.col("_rmax")))
    rules = F.array_compact(F.array(
        F.when(F.col("_sorted_gap"), F.lit("round_gap")),
        F.when(status_conflict, F.lit("status_conflict")),
        F.when(F.col("_sys") > 1, F.lit("system_qty_changed")),
        F.when(F.col("_self"), F.lit("self_recount")),
    ))
    return per_task.select(*TASK_KEY, F.explode(rules).alias("rule"))
