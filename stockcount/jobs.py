"""Runnable jobs: each reads the raw tables from a folder and returns a result.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``workers``, ``sbc_counts`` and ``cc_counts`` as ``.parquet`` or ``.csv``, runs the
preparation and the analysis end to end, and returns the result DataFrame
without triggering an action (jobs that must write tables write them and
return what they wrote).  They are the entry points a scheduler calls; the
operators they compose live in :mod:`stockcount.operators`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from stockcount.operators import (
    accuracy, adjacency, backlog, categories, causes, coverage, dims, estimates, intervals, locations, matching, models, operations,
    prepare, priority, quality, reliability, rounds, shifts, transfers, workers)
from stockcount.plans import ingest, reports
from stockcount.schemas import COUNT_COLUMNS
from stockcount.session import run_dir
from stockcount.sources import malformed_records, read_log_tables
from stockcount.sources.marts import publish_marts


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_log_tables(spark, tables_dir)


# What linking first counts to recounts takes of a first count.
MATCHED = ["stage", "location", "product_id", "worker_id", "start_ts", "end_ts", "verdict", "system_qty", "real_qty"]


def load_counts(spark: SparkSession, tables_dir: str, stages: str = "both", basis: str = "verdict",
                columns: list[str] | None = None) -> DataFrame:
    """Prepared counts of one or both logs, with errors judged by "verdict" or "quantity".

    ``columns`` limits them to the columns needed, so that less is shuffled.
    """
    t = _tables(spark, tables_dir)
    return prepare.on_error_basis(prepare.prepare_counts(
        t["sbc_counts"] if stages in ("both", "SBC") else None,
        t["cc_counts"] if stages in ("both", "CC") else None, columns), basis)


def load_tasks(spark: SparkSession, tables_dir: str, basis: str = "verdict") -> DataFrame:
    """Recount tasks (final round per task) from the recount log."""
    return rounds.final_counts(load_counts(spark, tables_dir, "CC", basis))


def _stored_stages(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """First counts and recount tasks, each stored once for steps that read them several times."""
    return (reports.stored(load_counts(spark, tables_dir, "SBC", columns=MATCHED), f"{out_dir}/first_counts"),
            reports.stored(load_tasks(spark, tables_dir), f"{out_dir}/tasks"))


def load_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir)["workers"]


# --- preparation -----------------------------------------------------------

def location_parts(spark, tables_dir):
    return prepare.location_parts(load_counts(spark, tables_dir))


def qty_variance(spark, tables_dir):
    return prepare.qty_variance(load_counts(spark, tables_dir))


def work_duration(spark, tables_dir):
    return prepare.work_duration(load_counts(spark, tables_dir))


# --- recount tasks ---------------------------------------------------------

def final_counts(spark, tables_dir):
    return load_tasks(spark, tables_dir)


def recount_steps(spark, tables_dir):
    return rounds.recount_steps(load_counts(spark, tables_dir, "CC"))


def audit_tasks(spark, tables_dir):
    return rounds.audit_tasks(load_counts(spark, tables_dir, "CC"))


# --- workers ---------------------------------------------------------------

def worker_productivity(spark, tables_dir):
    return workers.worker_productivity(load_counts(spark, tables_dir))


def worker_error_rate(spark, tables_dir):
    return workers.worker_error_rate(load_counts(spark, tables_dir))


def worker_contribution(spark, tables_dir):
    return workers.worker_contribution(load_counts(spark, tables_dir))


def worker_types(spark, tables_dir):
    return workers.worker_types(load_counts(spark, tables_dir))


def worker_risk_rank(spark, tables_dir, out_dir=None):
    sums = reports.stored(workers.worker_sums(load_counts(spark, tables_dir)),
                          f"{out_dir or run_dir(spark, 'worker_risk_rank')}/worker_sums")
    return workers.worker_risk_rank(sums, min_counts=1)


def worker_learning_curve(spark, tables_dir):
    return workers.worker_learning_curve(load_counts(spark, tables_dir))


def worker_day_kpis(spark, tables_dir):
    return workers.worker_day_kpis(load_counts(spark, tables_dir))


def enrich_workers(spark, tables_dir):
    return workers.enrich_workers(load_counts(spark, tables_dir), load_workers(spark, tables_dir))


def unknown_worker_counts(spark, tables_dir):
    return workers.unknown_worker_counts(load_counts(spark, tables_dir),
                                         load_workers(spark, tables_dir))


def worker_miscount_rate(spark, tables_dir):
    counts = load_counts(spark, tables_dir)
    tasks = rounds.final_counts(rounds.cc_rows(counts))
    return matching.worker_miscount_rate(matching.sbc_cc_match(matching.sbc_rows(counts), tasks))


# --- quality and dimensions ------------------------------------------------

def audit_rows(spark, tables_dir, out_dir=None):
    """Counts that break a rule, from the quarantine table written beside the prepared counts."""
    out_dir = out_dir or run_dir(spark, "audit_rows")
    ingest_counts(spark, tables_dir, out_dir)
    return ingest.read_quarantine(spark, out_dir, ingest.ROW_QUARANTINE)


def data_quality_report(spark, tables_dir, out_dir=None):
    """Daily shares of rule breaks; writes the prepared counts and both quarantine tables."""
    out_dir = out_dir or run_dir(spark, "data_quality_report")
    counts = ingest_counts(spark, tables_dir, out_dir)
    return quality.data_quality_report(counts, rounds.final_counts(rounds.cc_rows(counts)),
                                       ingest.read_quarantine(spark, out_dir, ingest.TASK_QUARANTINE))


def product_dim(spark, tables_dir):
    return dims.product_dim(load_counts(spark, tables_dir))


def location_dim(spark, tables_dir):
    return dims.location_dim(load_counts(spark, tables_dir))


# --- time on the floor -----------------------------------------------------

TIMED = ["stage", "location", "product_id", "worker_id", "start_ts", "end_ts"]
SCORED = ["stage", "location", "worker_id", "start_ts", "end_ts"]
JUDGED = ["stage", "worker_id", "start_ts", "end_ts", "verdict", "system_qty", "real_qty"]


def worker_overlaps(spark, tables_dir):
    return intervals.worker_overlaps(load_counts(spark, tables_dir, columns=TIMED))


def worker_floor_time(spark, tables_dir):
    return intervals.worker_floor_time(load_counts(spark, tables_dir, columns=["worker_id", "start_ts", "end_ts"]))


def worker_move_time(spark, tables_dir):
    return intervals.worker_move_time(load_counts(spark, tables_dir, columns=TIMED), longest_minutes=30)


def worker_sessions(spark, tables_dir):
    return intervals.worker_sessions(load_counts(spark, tables_dir, columns=JUDGED), gap_minutes=30)


def session_fatigue(spark, tables_dir):
    return intervals.session_fatigue(load_counts(spark, tables_dir, columns=JUDGED), gap_minutes=30)


# --- first counts and recounts ---------------------------------------------

def sbc_cc_match(spark, tables_dir):
    counts = load_counts(spark, tables_dir)
    return matching.sbc_cc_match(matching.sbc_rows(counts),
                                 rounds.final_counts(rounds.cc_rows(counts)), within_hours=24)


def unverified_mismatches(spark, tables_dir):
    counts = load_counts(spark, tables_dir)
    return matching.unverified_mismatches(matching.sbc_rows(counts),
                                          rounds.final_counts(rounds.cc_rows(counts)), within_hours=24)


def sbc_verification_outcome(spark, tables_dir):
    counts = load_counts(spark, tables_dir)
    return matching.sbc_verification_outcome(matching.sbc_rows(counts),
                                             rounds.final_counts(rounds.cc_rows(counts)), within_hours=24)


def recount_repeat_shelves(spark, tables_dir):
    counts = load_counts(spark, tables_dir)
    return matching.recount_repeat_shelves(matching.sbc_cc_match(
        matching.sbc_rows(counts), rounds.final_counts(rounds.cc_rows(counts)), within_hours=24))


def stock_record_corrections(spark, tables_dir):
    return locations.stock_record_corrections(load_counts(spark, tables_dir))


def stock_transfer_list(spark, tables_dir, out_dir=None):
    """Surplus shelves that can make up for short ones.

    Shelves with units left over or still missing are written to the table
    ``unmatched_units`` below ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "stock_transfer_list")
    matched = reports.stored(transfers.match_units(stock_record_corrections(spark, tables_dir)), f"{out_dir}/matched_units")
    transfers.unmatched_units(matched).write.mode("overwrite").parquet(f"{out_dir}/unmatched_units")
    return transfers.transfers(matched)


def site_stock_accuracy(spark, tables_dir, out_dir=None):
    return accuracy.site_stock_accuracy(*_stored_stages(
        spark, tables_dir, out_dir or run_dir(spark, "site_stock_accuracy")))


def recount_backlog(spark, tables_dir):
    counts = load_counts(spark, tables_dir)
    return backlog.recount_backlog(matching.sbc_rows(counts), rounds.final_counts(rounds.cc_rows(counts)))


def count_coverage(spark, tables_dir):
    return coverage.count_coverage(load_counts(spark, tables_dir, columns=["stage", "location", "start_ts", "end_ts"]), within_days=7)


def accuracy_decay(spark, tables_dir):
    return coverage.accuracy_decay(load_counts(spark, tables_dir))


def error_rate_shifts(spark, tables_dir):
    return shifts.error_rate_shifts(load_counts(spark, tables_dir, "SBC"))


# --- locations and categories ----------------------------------------------

def first_count_error_map(spark, tables_dir):
    return matching.first_count_error_map(load_counts(spark, tables_dir, "SBC", columns=[*MATCHED, "category"]),
                                          load_tasks(spark, tables_dir), within_hours=24)


def location_errors(spark, tables_dir, basis="verdict"):
    return locations.location_errors(load_tasks(spark, tables_dir, basis))


def shelf_position_errors(spark, tables_dir, basis="verdict"):
    return locations.shelf_position_errors(load_tasks(spark, tables_dir, basis))


def location_hotspots(spark, tables_dir, basis="verdict"):
    return locations.location_hotspots(load_tasks(spark, tables_dir, basis), k=10)


def chronic_error_locations(spark, tables_dir):
    return locations.chronic_error_locations(load_counts(spark, tables_dir), min_days=3)


def category_errors(spark, tables_dir, basis="verdict"):
    return categories.category_errors(load_tasks(spark, tables_dir, basis))


def category_recount_cost(spark, tables_dir):
    return categories.category_recount_cost(load_tasks(spark, tables_dir))


def sku_errors(spark, tables_dir, basis="verdict"):
    return categories.sku_errors(load_tasks(spark, tables_dir, basis), k=3)


def category_zone_matrix(spark, tables_dir, basis="verdict"):
    return categories.category_zone_matrix(load_tasks(spark, tables_dir, basis))


def error_direction(spark, tables_dir, basis="verdict"):
    return categories.error_direction(load_tasks(spark, tables_dir, basis))


def hourly_error_pattern(spark, tables_dir, basis="verdict"):
    return categories.hourly_error_pattern(load_counts(spark, tables_dir, basis=basis))


def category_weekly_trend(spark, tables_dir):
    return categories.category_weekly_trend(load_counts(
        spark, tables_dir, "SBC", columns=["stage", "category", "start_ts", "end_ts", "verdict", "system_qty", "real_qty"]))


# --- adjacent locations ----------------------------------------------------

def adjacent_pairs(spark, tables_dir):
    return adjacency.adjacent_pairs(load_tasks(spark, tables_dir))


def adjacent_cross_table(spark, tables_dir):
    return adjacency.adjacent_cross_table(adjacency.adjacent_pairs(load_tasks(spark, tables_dir)))


def adjacent_offsets(spark, tables_dir):
    return adjacency.adjacent_offsets(adjacency.adjacent_pairs(load_tasks(spark, tables_dir)))


def adjacency_lift(spark, tables_dir):
    tasks = load_tasks(spark, tables_dir)
    return adjacency.adjacency_lift(tasks, adjacency.adjacent_pairs(tasks))


def error_clusters(spark, tables_dir):
    tasks = load_tasks(spark, tables_dir)
    return adjacency.error_clusters(tasks, adjacency.adjacent_pairs(tasks))


def offset_chains(spark, tables_dir):
    tasks = load_tasks(spark, tables_dir)
    return adjacency.offset_chains(
        tasks, adjacency.adjacent_offsets(adjacency.adjacent_pairs(tasks)))


def first_count_neighbour_report(spark, tables_dir, out_dir=None, basis="verdict"):
    """Do first-count errors come in neighbouring shelves, and do they offset each other?

    Offsetting pairs are written to the table ``offset_pairs`` below ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "first_count_neighbour_report")
    days = reports.stored(adjacency.shelf_days(load_counts(spark, tables_dir, "SBC", basis, [*MATCHED, "category"])), f"{out_dir}/shelf_days")
    pairs = adjacency.first_count_pairs(days)
    adjacency.first_count_offsets(pairs).write.mode("overwrite").parquet(f"{out_dir}/offset_pairs")
    return adjacency.first_count_neighbour_report(pairs)


def product_mixups(spark, tables_dir, out_dir=None):
    days = adjacency.shelf_days(load_counts(spark, tables_dir, "SBC", columns=[*MATCHED, "category"]))
    return adjacency.product_mixups(reports.stored(days, f"{out_dir or run_dir(spark, 'product_mixups')}/shelf_days"))


# --- operations ------------------------------------------------------------

def inventory_accuracy(spark, tables_dir):
    return operations.inventory_accuracy(load_tasks(spark, tables_dir))


def recount_funnel(spark, tables_dir):
    cc = load_counts(spark, tables_dir, "CC")
    return operations.recount_funnel(cc, rounds.final_counts(cc))


def time_loss(spark, tables_dir):
    return operations.time_loss(load_counts(spark, tables_dir))


def productivity_loss(spark, tables_dir):
    return operations.productivity_loss(operations.time_loss(load_counts(spark, tables_dir)))


def first_round_time_loss(spark, tables_dir):
    return operations.first_round_time_loss(load_counts(spark, tables_dir, "CC"))


def recount_delay(spark, tables_dir):
    return operations.recount_delay(rounds.recount_steps(load_counts(spark, tables_dir, "CC")))


def plan_kpis(spark, tables_dir):
    cc = load_counts(spark, tables_dir, "CC")
    return operations.plan_kpis(rounds.final_counts(cc), cc)


def rolling_site_accuracy(spark, tables_dir):
    return operations.rolling_site_accuracy(load_tasks(spark, tables_dir), days=7)


def product_variance_ledger(spark, tables_dir):
    return operations.product_variance_ledger(load_tasks(spark, tables_dir))


def recount_handoffs(spark, tables_dir):
    return operations.recount_handoffs(rounds.recount_steps(load_counts(spark, tables_dir, "CC")))


# --- synthesis -------------------------------------------------------------

def error_pareto(spark, tables_dir, basis="verdict"):
    return priority.error_pareto(load_tasks(spark, tables_dir, basis))


def improvement_priority(spark, tables_dir, basis="verdict"):
    return priority.improvement_priority(load_tasks(spark, tables_dir, basis), k=10)


def error_basis_ranking(spark, tables_dir, out_dir=None):
    sums = reports.stored(priority.basis_sums(load_tasks(spark, tables_dir)),
                          f"{out_dir or run_dir(spark, 'error_basis_ranking')}/basis_sums")
    return priority.error_basis_ranking(sums)


def operations_scorecard(spark, tables_dir, out_dir=None):
    """Daily scorecard per site; recounts and their tasks are stored once, as several steps read them."""
    out_dir = out_dir or run_dir(spark, "operations_scorecard")
    recounts = reports.stored(load_counts(spark, tables_dir, "CC"), f"{out_dir}/recounts")
    tasks = reports.stored(rounds.final_counts(recounts), f"{out_dir}/tasks")
    counts = load_counts(spark, tables_dir, "SBC", columns=SCORED).unionByName(recounts.select(SCORED))
    offsets = adjacency.adjacent_offsets(adjacency.adjacent_pairs(tasks))
    return priority.operations_scorecard(counts, tasks, offsets)


# --- table-writing jobs ----------------------------------------------------

def ingest_counts(spark, tables_dir, out_dir=None):
    """Prepared count table written by work date, with quarantine tables."""
    t = _tables(spark, tables_dir)
    return ingest.ingest_counts(t["sbc_counts"], t["cc_counts"], out_dir or run_dir(spark, "ingest"))


def csv_log_load(spark, tables_dir, out_dir=None):
    """Prepared counts with worker names from CSV logs.

    Records with too few or too many fields are written to the table
    ``quarantine_records`` below ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "csv_log_load")
    malformed_records(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/{ingest.RECORD_QUARANTINE}")
    named = workers.with_worker_names(load_counts(spark, tables_dir), load_workers(spark, tables_dir))
    at = COUNT_COLUMNS.index("worker_id") + 1
    return named.select(*COUNT_COLUMNS[:at], "worker_name", *COUNT_COLUMNS[at:])


def _prepared(spark, tables_dir, out_dir, stages="both", basis="verdict"):
    t = _tables(spark, tables_dir)
    return reports.prepare_inputs(t["sbc_counts"] if stages == "both" else None,
                                  t["cc_counts"], out_dir, basis)


def worker_kpi_report(spark, tables_dir, out_dir=None, basis="verdict"):
    # Its counts are read once and its tasks never, so neither is stored.
    counts = load_counts(spark, tables_dir, basis=basis, columns=[*JUDGED, "location"])
    p = reports.Prepared(counts, None, out_dir or run_dir(spark, "worker_kpi_report"))
    return reports.worker_kpi_report(p, load_workers(spark, tables_dir))


def location_error_report(spark, tables_dir, out_dir=None, basis="verdict"):
    return reports.location_error_report(
        _prepared(spark, tables_dir, out_dir or run_dir(spark, "location_error_report"), "CC", basis=basis))


def category_error_report(spark, tables_dir, out_dir=None, basis="verdict"):
    return reports.category_error_report(
        _prepared(spark, tables_dir, out_dir or run_dir(spark, "category_error_report"), basis=basis))


def adjacent_location_report(spark, tables_dir, out_dir=None, basis="verdict"):
    return reports.adjacent_location_report(
        _prepared(spark, tables_dir, out_dir or run_dir(spark, "adjacent_location_report"), "CC", basis=basis))


def operations_kpi_report(spark, tables_dir, out_dir=None, basis="verdict"):
    return reports.operations_kpi_report(
        _prepared(spark, tables_dir, out_dir or run_dir(spark, "operations_kpi_report"), basis=basis))


def improvement_report(spark, tables_dir, out_dir=None, basis="verdict"):
    return reports.improvement_report(
        _prepared(spark, tables_dir, out_dir or run_dir(spark, "improvement_report"), basis=basis))


def bi_mart_export(spark, tables_dir, export_root=None, fmt="parquet"):
    """Publish the dashboard marts as one atomic export; one row per mart."""
    root = export_root or run_dir(spark, "bi_mart_export")
    p = _prepared(spark, tables_dir, f"{root}/inputs")
    marts = reports.dashboard_marts(p, load_workers(spark, tables_dir))
    _, rows = publish_marts(marts, root, fmt)
    return reports.export_summary(spark, rows, marts)


# --- bounded-memory estimates ----------------------------------------------

def approx_worker_location_reach(spark, tables_dir):
    return estimates.approx_worker_location_reach(load_counts(spark, tables_dir))


def approx_recount_delay_quantiles(spark, tables_dir):
    return estimates.approx_recount_delay_quantiles(
        rounds.recount_steps(load_counts(spark, tables_dir, "CC")))


def approx_frequent_products(spark, tables_dir):
    return estimates.approx_frequent_products(load_counts(spark, tables_dir, "SBC"))


def sampled_accuracy_estimate(spark, tables_dir, seed=7):
    return estimates.sampled_accuracy_estimate(load_tasks(spark, tables_dir), fraction=0.1, seed=seed)


# --- learned analyses ------------------------------------------------------

RISK_CUTOFF = datetime.date(2026, 5, 24)


def mismatch_risk_model(spark, tables_dir, model_dir=None, cutoff=RISK_CUTOFF):
    """Fit on first counts up to ``cutoff``, save, and score the later ones."""
    counts = load_counts(spark, tables_dir, "SBC", columns=[*MATCHED, "category"])
    model_dir = model_dir or run_dir(spark, "mismatch_risk_model")
    models.fit_mismatch_risk(counts, cutoff, model_dir)
    return models.score_mismatch_risk(spark, counts, cutoff + datetime.timedelta(days=1), model_dir)


def error_cause_effects(spark, tables_dir, out_dir=None):
    """What each worker, zone, level, category and hour adds to first-count errors, the others held equal."""
    cells = reports.stored(causes.factor_cells(load_counts(spark, tables_dir, "SBC")),
                           f"{out_dir or run_dir(spark, 'error_cause_effects')}/cells")
    return causes.error_cause_effects(cells, causes.fit_effects(cells))


def cc_volume_forecast(spark, tables_dir, out_dir=None):
    load = models.weekly_site_load(load_counts(spark, tables_dir, "SBC", columns=MATCHED), load_tasks(spark, tables_dir))
    return models.cc_volume_forecast(reports.stored(load, f"{out_dir or run_dir(spark, 'cc_volume_forecast')}/weekly_load"))


def worker_segments(spark, tables_dir, k=5, out_dir=None):
    counts = load_counts(spark, tables_dir)
    tasks = rounds.final_counts(rounds.cc_rows(counts))
    miscounts = matching.worker_miscount_rate(matching.sbc_cc_match(matching.sbc_rows(counts), tasks))
    # Clustering reads the workers once per iteration.
    behaviour = reports.stored(models.worker_behaviour(counts, miscounts),
                               f"{out_dir or run_dir(spark, 'worker_segments')}/behaviour")
    return models.worker_segments(behaviour, k=k)


def worker_reliability_estimate(spark, tables_dir, work_dir=None):
    work_dir = work_dir or run_dir(spark, "worker_reliability_estimate")
    sbc, tasks = _stored_stages(spark, tables_dir, work_dir)
    cc = load_counts(spark, tables_dir, "CC", columns=["plan_id", *MATCHED])
    matches = matching.sbc_cc_match(sbc, tasks, within_hours=24)
    return reliability.estimate_reliability(spark, reliability.task_reports(matches, sbc, cc), work_dir)
