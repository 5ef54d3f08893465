"""Streaming jobs: each starts an available-now query and reads its result.

``start_*`` functions start a query over landing folders of the two logs and
return it; the query keeps its state in ``checkpoint_dir``, so calling the
same function again after a stop resumes from the last committed batch.
``read_*`` functions read the result table back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcount.functions.scans import hour_bucket, merge_intervals
from stockcount.operators.prepare import with_location_parts, with_qty_variance
from stockcount.operators.rounds import ROUND_ORDER, TIE_BREAK
from stockcount.schemas import COUNT_COLUMNS, TASK_KEY
from stockcount.streaming.sources import (
    BATCH, DELETED, prepared_stream, read_log, read_upsert_log, upsert_log_writer)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer, checkpoint_dir: str):
    """Start a query whose state lies on the executors' disks, as every row ever seen is remembered."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:  # a query keeps the settings that it was started with
        return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


# --- prepared count table --------------------------------------------------

def start_count_ingest(spark: SparkSession, sbc_dir: str, cc_dir: str, out_dir: str,
                       checkpoint_dir: str, files_per_trigger: int | None = None):
    """Append prepared rows of both logs to a Parquet table, repeated raw rows
    dropped however late they come.  The file sink commits each batch once."""
    rows = prepared_stream(spark, sbc_dir, cc_dir, files_per_trigger)
    rows = rows.withColumn("work_date", F.to_date("start_ts"))
    return _start(spark, rows.writeStream.format("parquet").option("path", out_dir)
                  .partitionBy("work_date").outputMode("append"), checkpoint_dir)


def read_count_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(COUNT_COLUMNS)


# --- hourly counts per stage and site --------------------------------------

def start_hourly_site_counts(spark: SparkSession, sbc_dir: str, cc_dir: str, out_dir: str,
                             checkpoint_dir: str, files_per_trigger: int | None = None):
    """Counts and errors per stage, site and event-time hour.  A row updates
    its hour however late it comes, so the result never depends on the order
    of arrival; the state is one row per stage, site and hour."""
    rows = with_location_parts(with_qty_variance(
        prepared_stream(spark, sbc_dir, cc_dir, files_per_trigger))).filter(F.col("start_ts").isNotNull())
    agg = rows.groupBy("stage", "site", F.window("start_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("counts"), F.count_if(F.col("is_error")).alias("errors"))
    out = agg.select("stage", "site",
                     F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                     F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                     "counts", "errors")
    return _start(spark, out.writeStream.outputMode("update").foreachBatch(upsert_log_writer(out_dir)),
                  checkpoint_dir)


def read_hourly_site_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_log(spark, out_dir, ["stage", "site", "window_start"]).select(
        "stage", "site", "window_start", "window_end", "counts", "errors")


# --- event-time work sessions ----------------------------------------------

SESSION_KEY = ["worker_id", "session_start"]


def _minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def _covered_days(lo: Column, hi: Column) -> Column:
    return F.explode(F.sequence(F.to_date(lo), F.to_date(hi)))


def _stage_batch(batch: DataFrame, work_dir: str, batch_id: int) -> DataFrame:
    """Write the rows of one micro-batch once and read them back, so the
    batch's source and de-duplication state run once however often the rows
    are used; a replayed batch overwrites its own folder."""
    path = f"{work_dir}/{batch_id:012d}"
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.parquet(path)


def merge_sessions(stored: DataFrame | None, starts: DataFrame, gap_minutes: int) -> tuple[DataFrame, DataFrame]:
    """Fold new count starts into stored sessions.

    ``stored`` holds ``worker_id, first, last, counts`` (first and last
    start of each session); ``starts`` holds ``worker_id, start_ts``.  Only
    stored sessions within ``gap_minutes`` of a new start can change; they
    are found by an equi-join on worker and covered day, merged with the new
    starts, and returned with the merged sessions: ``(merged, replaced)``.
    """
    gap = _minutes(gap_minutes)
    points = starts.select("worker_id", F.col("start_ts").alias("first"),
                           F.col("start_ts").alias("last"), F.lit(1).cast("long").alias("counts"))
    if stored is None:
        touched = points.limit(0)
    else:
        p = points.select("worker_id", F.col("first").alias("_p"),
                          _covered_days(F.col("first") - gap, F.col("first") + gap).alias("_d"))
        s = stored.select("worker_id", "first", "last", "counts",
                          _covered_days(F.col("first"), F.col("last")).alias("_d"))
        touched = (s.join(p, ["worker_id", "_d"])
                   .filter((F.col("_p") < F.col("last") + gap) & (F.col("first") < F.col("_p") + gap))
                   .select("worker_id", "first", "last", "counts").distinct())
    labelled = merge_intervals(touched.unionByName(points), ["worker_id"], "first", "last",
                               gap_minutes, "session_start", gap_closes=True)
    merged = labelled.groupBy(*SESSION_KEY).agg(
        (F.max("last") + gap).alias("session_end"), F.sum("counts").alias("counts"))
    replaced = touched.select("worker_id", F.col("first").alias("session_start")) \
        .join(merged, SESSION_KEY, "left_anti")
    return merged, replaced


def _sessions_batch(out_dir: str, work_dir: str, gap_minutes: int):
    gap = _minutes(gap_minutes)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        starts = _stage_batch(batch.filter(F.col("start_ts").isNotNull())
                              .select("worker_id", "start_ts"), work_dir, batch_id)
        stored = read_upsert_log(spark, out_dir, SESSION_KEY, before=batch_id)
        if stored is not None:
            stored = stored.select("worker_id", F.col("session_start").alias("first"),
                                   (F.col("session_end") - gap).alias("last"), "counts")
        merged, replaced = merge_sessions(stored, starts, gap_minutes)
        changes = merged.withColumn(DELETED, F.lit(False)).unionByName(
            replaced.select(*SESSION_KEY, F.lit(None).cast("timestamp_ntz").alias("session_end"),
                            F.lit(0).cast("long").alias("counts"), F.lit(True).alias(DELETED)))
        upsert_log_writer(out_dir)(changes, batch_id)
    return run


def start_worker_sessions(spark: SparkSession, sbc_dir: str, cc_dir: str, out_dir: str,
                          checkpoint_dir: str, gap_minutes: int = 30,
                          files_per_trigger: int | None = None, work_dir: str | None = None):
    """Per worker, event-time sessions of count starts less than
    ``gap_minutes`` apart, whatever order the rows arrive in.

    The sessions written so far are the history: each micro-batch merges its
    starts with the stored sessions they touch, writes the merged sessions
    and marks the ones they replace deleted.  No per-worker state is held in
    memory, so a late row of any age bridges the sessions it falls between.
    """
    rows = prepared_stream(spark, sbc_dir, cc_dir, files_per_trigger)
    batches = work_dir or f"{checkpoint_dir}/batches"
    return _start(spark, rows.writeStream.foreachBatch(_sessions_batch(out_dir, batches, gap_minutes)),
                  checkpoint_dir)


def read_worker_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_log(spark, out_dir, SESSION_KEY).select(
        "worker_id", F.col("session_start").cast("timestamp_ntz").alias("session_start"),
        F.col("session_end").cast("timestamp_ntz").alias("session_end"), "counts")


# --- repeated mismatch alerts ----------------------------------------------

ALERT_KEY = ["location", "product_id", "stage", "worker_id", "start_ts"]
SHELF = ["location", "product_id"]


def window_mismatches(events: DataFrame, new: DataFrame, window_hours: int) -> DataFrame:
    """For every event whose trailing window gained a new event: the events
    in ``(start_ts - window, start_ts]`` of its shelf, all and new ones.

    ``events`` (all, new included) and ``new`` hold ``ALERT_KEY`` plus
    ``copies``.  Candidates are the shelf's events from its first new event
    to a window after its last; each is joined to the events of the hours
    its window covers, an equi-join on shelf and hour.
    """
    span = F.make_dt_interval(F.lit(0), F.lit(window_hours), F.lit(0))
    reach = new.groupBy(*SHELF).agg(F.min("start_ts").alias("_lo"), F.max("start_ts").alias("_hi"))
    candidates = (events.join(reach, SHELF)
                  .filter((F.col("start_ts") >= F.col("_lo")) & (F.col("start_ts") < F.col("_hi") + span))
                  .drop("_lo", "_hi"))
    hours = F.sequence(hour_bucket(F.col("start_ts") - span), hour_bucket(F.col("start_ts")),
                       F.expr("INTERVAL 1 HOUR"))
    c = candidates.withColumn("_h", F.explode(hours))
    marked = events.join(new.select(*ALERT_KEY, F.col("copies").alias("_new")), ALERT_KEY, "left")
    per_time = marked.groupBy(*SHELF, F.col("start_ts").alias("_t")).agg(
        F.sum("copies").alias("_all"), F.sum(F.coalesce("_new", F.lit(0))).alias("_fresh"))
    per_time = per_time.withColumn("_h", hour_bucket(F.col("_t")))
    joined = c.join(per_time, [*SHELF, "_h"]).filter(
        (F.col("_t") > F.col("start_ts") - span) & (F.col("_t") <= F.col("start_ts")))
    return joined.groupBy(*ALERT_KEY, "copies").agg(
        F.sum("_all").alias("mismatches_24h"), F.sum("_fresh").alias("new_in_window"))


def _alerts_batch(out_dir: str, history_dir: str, work_dir: str, threshold: int, window_hours: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _stage_batch(
            batch.filter((F.col("verdict") == "mismatch") & F.col("start_ts").isNotNull())
            .groupBy(*ALERT_KEY).agg(F.count(F.lit(1)).alias("copies")), work_dir, batch_id)
        dated = new.withColumn("_day", F.to_date("start_ts"))
        events, old = new, read_log(spark, history_dir, batch_id, dated.schema)
        # Only days a new event's window can reach are read (partition pruning).
        days = new.agg(F.min("start_ts").alias("lo"), F.max("start_ts").alias("hi")).first()
        if old is not None and days["lo"] is not None:
            lo = days["lo"].date() - datetime.timedelta(days=window_hours // 24 + 1)
            hi = days["hi"].date() + datetime.timedelta(days=window_hours // 24 + 1)
            events = old.where(F.col("_day").between(F.lit(lo), F.lit(hi))).select(*ALERT_KEY, "copies").unionByName(new) \
                .groupBy(*ALERT_KEY).agg(F.sum("copies").alias("copies"))
        counted = window_mismatches(events, new, window_hours)
        alerts = counted.filter((F.col("new_in_window") > 0) & (F.col("mismatches_24h") >= threshold)) \
            .drop("new_in_window")
        upsert_log_writer(history_dir, ("_day",))(dated, batch_id)
        upsert_log_writer(out_dir)(alerts, batch_id)
    return run


def start_mismatch_alerts(spark: SparkSession, sbc_dir: str, cc_dir: str, out_dir: str,
                          checkpoint_dir: str, threshold: int = 3, window_hours: int = 24,
                          files_per_trigger: int | None = None, work_dir: str | None = None):
    """One alert per mismatch that is at least the ``threshold``-th of its
    shelf and product within ``window_hours``; late rows count as on time.

    Mismatch events are kept in a history table partitioned by day.  Each
    micro-batch recounts only the events whose window gained a new event and
    upserts their alerts keyed by the mismatch they are raised on, so a late
    row raises the count of alerts already written, and each alert is held
    once, also after a restart.
    """
    rows = prepared_stream(spark, sbc_dir, cc_dir, files_per_trigger)
    base = work_dir or f"{checkpoint_dir}/work"
    return _start(spark, rows.writeStream.foreachBatch(_alerts_batch(
        out_dir, f"{base}/history", f"{base}/batches", threshold, window_hours)), checkpoint_dir)


def read_mismatch_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts, one row per mismatch count (identical counts each listed)."""
    current = read_upsert_log(spark, out_dir, ALERT_KEY)
    return current.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .select("location", "product_id", "stage", "worker_id",
                F.col("start_ts").cast("timestamp_ntz").alias("start_ts"), "mismatches_24h")


# --- current final round of every task -------------------------------------

def start_task_closure(spark: SparkSession, cc_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None):
    """Keep each recount task's final round and round count up to date."""
    rows = prepared_stream(spark, None, cc_dir, files_per_trigger).dropDuplicates()
    last = F.max(F.struct(*ROUND_ORDER, *TIE_BREAK)).alias("_last")
    agg = rows.groupBy(*TASK_KEY).agg(last, F.count(F.lit(1)).alias("rounds"))
    out = agg.select(*TASK_KEY, F.col("_last.round_no").alias("round_no"),
                     F.col("_last.worker_id").alias("worker_id"),
                     F.col("_last.verdict").alias("verdict"),
                     F.when(F.col("_last.verdict") == "mismatch", True)
                      .when(F.col("_last.verdict") == "ok", False).alias("is_error"),
                     F.col("_last.end_ts").alias("end_ts"), "rounds")
    return _start(spark, out.writeStream.outputMode("update").foreachBatch(upsert_log_writer(out_dir)),
                  checkpoint_dir)


def read_task_closure(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_upsert_log(spark, out_dir, TASK_KEY).select(
        *TASK_KEY, "round_no", "worker_id", "verdict", "is_error", "end_ts", "rounds")


# --- rows arriving behind the watermark ------------------------------------

def _late_rows_writer(out_dir: str, delay_minutes: int):
    progress = f"{out_dir}/_progress"
    late_path = f"{out_dir}/late"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_log(spark, progress, batch_id)
        wm = None if seen is None else seen.agg(F.max("max_event_ts")).first()[0]
        rows = with_location_parts(batch)
        limit = F.lit(wm).cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(delay_minutes))
        late = F.col("start_ts") < limit
        # One pass over the batch, as each would read its source and de-duplication state again.
        sites = rows.groupBy("stage", "site").agg(
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, F.timestamp_diff("MINUTE", F.col("start_ts"), limit))).alias("max_minutes_behind"),
            F.max("start_ts").alias("max_event_ts"))
        upsert_log_writer(progress)(sites, batch_id)
        sites = spark.read.schema(sites.schema).parquet(f"{progress}/{BATCH}={batch_id}")
        upsert_log_writer(late_path)(sites.where("late_rows > 0").drop("max_event_ts"), batch_id)
    return write


def start_late_rows(spark: SparkSession, sbc_dir: str, cc_dir: str, out_dir: str,
                    checkpoint_dir: str, delay_minutes: int = 4 * 24 * 60,
                    files_per_trigger: int | None = None):
    """Report, per stage and site, rows whose start lies behind the event-time
    watermark (latest start of earlier batches minus ``delay_minutes``) when
    they arrive; such rows would be dropped by windowed aggregations."""
    rows = prepared_stream(spark, sbc_dir, cc_dir, files_per_trigger)
    return _start(spark, rows.writeStream.foreachBatch(_late_rows_writer(out_dir, delay_minutes)),
                  checkpoint_dir)


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late rows per stage and site over all batches."""
    return read_log(spark, f"{out_dir}/late").groupBy("stage", "site").agg(
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.max("max_minutes_behind").alias("max_minutes_behind"))
