"""The six analyses as report jobs, each writing a main mart and side marts.

A report prepares the raw logs once into a written count table and a written
task table below its output folder; every mart then reads those tables, so
the raw logs are parsed and de-duplicated once per run and the lineage of
each mart starts at a stored table (a lost executor recomputes from there).
Each function returns its main mart read back from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockcount.operators import (
    adjacency, categories, locations, operations, priority, rounds, workers)
from stockcount.operators.prepare import on_error_basis, prepare_counts
from stockcount.sources.marts import export_mart, read_mart


@dataclass
class Prepared:
    """Inputs of a report run, stored where several marts read them."""
    counts: DataFrame
    tasks: DataFrame | None
    out_dir: str


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def prepare_inputs(raw_sbc: DataFrame | None, raw_cc: DataFrame, out_dir: str, basis: str = "verdict") -> Prepared:
    """Write prepared counts and tasks below ``out_dir`` and read them back.

    All error measures of a report follow ``basis``, "verdict" or "quantity".
    """
    counts = stored(on_error_basis(prepare_counts(raw_sbc, raw_cc), basis), f"{out_dir}/input_counts")
    tasks = stored(rounds.final_counts(rounds.cc_rows(counts)), f"{out_dir}/input_tasks")
    return Prepared(counts, tasks, out_dir)


def _mart(p: Prepared, name: str, df: DataFrame) -> DataFrame:
    path = f"{p.out_dir}/{name}"
    export_mart(df, path, mode="overwrite")
    return read_mart(df.sparkSession, path)


def _worker_sums(p: Prepared) -> DataFrame:
    return stored(workers.worker_sums(p.counts), f"{p.out_dir}/input_worker_sums")


def worker_kpi_report(p: Prepared, worker_table: DataFrame) -> DataFrame:
    """Worker KPI and risk mart (mismatches reported, not mistakes proved)."""
    return _mart(p, "worker_kpi_report", workers.worker_kpi_mart(_worker_sums(p), worker_table))


def location_error_report(p: Prepared) -> DataFrame:
    _mart(p, "shelf_position_errors", locations.shelf_position_errors(p.tasks))
    _mart(p, "location_hotspots", locations.location_hotspots(p.tasks, k=10))
    return _mart(p, "location_errors", locations.location_errors(p.tasks))


def category_error_report(p: Prepared) -> DataFrame:
    _mart(p, "sku_errors", categories.sku_errors(p.tasks, k=3))
    _mart(p, "category_zone_matrix", categories.category_zone_matrix(p.tasks))
    _mart(p, "error_direction", categories.error_direction(p.tasks))
    _mart(p, "hourly_error_pattern", categories.hourly_error_pattern(p.counts))
    return _mart(p, "category_errors", categories.category_errors(p.tasks))


def adjacent_location_report(p: Prepared) -> DataFrame:
    pairs = _mart(p, "adjacent_pairs", adjacency.adjacent_pairs(p.tasks))
    _mart(p, "adjacent_offsets", adjacency.adjacent_offsets(pairs))
    _mart(p, "adjacency_lift", adjacency.adjacency_lift(p.tasks, pairs))
    return _mart(p, "adjacent_cross_table", adjacency.adjacent_cross_table(pairs))


def operations_kpi_report(p: Prepared) -> DataFrame:
    cc = rounds.cc_rows(p.counts)
    _mart(p, "recount_funnel", operations.recount_funnel(cc, p.tasks))
    loss = _mart(p, "time_loss", operations.time_loss(p.counts))
    _mart(p, "productivity_loss", operations.productivity_loss(loss))
    steps = rounds.recount_steps(cc)
    _mart(p, "recount_delay", operations.recount_delay(steps))
    _mart(p, "plan_kpis", operations.plan_kpis(p.tasks, cc))
    return _mart(p, "inventory_accuracy", operations.inventory_accuracy(p.tasks))


def improvement_report(p: Prepared) -> DataFrame:
    _mart(p, "error_pareto", priority.error_pareto(p.tasks))
    offsets = adjacency.adjacent_offsets(adjacency.adjacent_pairs(p.tasks))
    _mart(p, "operations_scorecard", priority.operations_scorecard(p.counts, p.tasks, offsets))
    return _mart(p, "improvement_priority", priority.improvement_priority(p.tasks, k=10))


def dashboard_marts(p: Prepared, worker_table: DataFrame) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The tables of the dashboard export and their partition columns."""
    pairs = adjacency.adjacent_pairs(p.tasks)
    offsets = adjacency.adjacent_offsets(pairs)
    return {
        "operations_scorecard": (priority.operations_scorecard(p.counts, p.tasks, offsets),
                                 ("site", "work_date")),
        "worker_kpi_report": (workers.worker_kpi_mart(_worker_sums(p), worker_table), ()),
        "location_errors": (locations.location_errors(p.tasks), ()),
        "category_errors": (categories.category_errors(p.tasks), ()),
        "adjacent_offsets": (offsets, ()),
        "recount_funnel": (operations.recount_funnel(rounds.cc_rows(p.counts), p.tasks), ()),
        "inventory_accuracy": (operations.inventory_accuracy(p.tasks), ()),
    }


def export_summary(spark, rows: dict[str, int], marts: dict) -> DataFrame:
    """One row per exported mart: rows written and partition columns."""
    data = [(name, int(rows[name]), ",".join(marts[name][1])) for name in marts]
    return spark.createDataFrame(data, "mart string, rows bigint, partition_by string")
