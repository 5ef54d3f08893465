"""Ingest: raw logs to the prepared count table, partitioned by work date.

The prepared table is what every report reads, so the raw logs are parsed and
de-duplicated once.  Rows that break a data rule are listed in a quarantine
table beside it (rows and tasks), but stay in the prepared table: nothing is
silently dropped.  Only the days of a run are replaced, and a day that has no
rows left is replaced by an empty one.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcount.operators.prepare import prepare_counts
from stockcount.operators.quality import audit_rows
from stockcount.operators.rounds import audit_tasks, cc_rows, final_counts
from stockcount.schemas import COUNT_COLUMNS, TASK_KEY
from stockcount.session import path_exists

COUNTS_TABLE = "counts"
ROW_QUARANTINE = "quarantine_rows"
TASK_QUARANTINE = "quarantine_tasks"
RECORD_QUARANTINE = "quarantine_records"  # records of CSV logs that don't fit the columns
PARTITION_ROWS = 250_000  # log rows that a task can de-duplicate and sort in memory
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # the folder Spark gives rows without a date


def _days(df: DataFrame) -> set[date | None]:
    return {r[0] for r in df.select("work_date").distinct().collect()}


def _write_by_day(df: DataFrame, path: str, days: list[date] | None) -> None:
    """Replace ``days`` of the table at ``path`` (all its days if None) by ``df``."""
    spark = df.sparkSession
    table = spark.read.schema(df.schema)
    replaced = set(days or [])
    if days is None and path_exists(spark, path):
        replaced = _days(table.parquet(path))
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("work_date").parquet(path))
    # Spark replaces the days it has rows for; the others get an empty file.
    gone = replaced - _days(df) if replaced else set()
    if not gone and table.parquet(path).isEmpty():
        gone = {None}
    for day in gone:
        (df.drop("work_date").limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{path}/work_date={day or NO_DATE}"))


def _gather(df: DataFrame) -> DataFrame:
    """Rows of a day together; Spark splits the rows of a busy day over several files."""
    return df.hint("rebalance", "work_date")


def _in_time_order(raw: DataFrame, start: str) -> DataFrame:
    """Log rows in partitions that follow each other in time, a busy minute's by shelf and product.

    Rows equal in every column share a partition and a day fills few of them, so one
    shuffle serves both to drop repeated rows and to write by day.
    """
    order = (start, "location", "product_id")
    # Spark merges small partitions by itself, but doesn't split those too large for memory.
    partitions = math.ceil(raw.count() / PARTITION_ROWS)
    return raw.repartitionByRange(partitions, *order) if partitions > 1 else raw.repartitionByRange(*order)


def counts_by_day(raw_sbc: DataFrame, raw_cc: DataFrame) -> DataFrame:
    """Prepared counts of both logs with their ``work_date``, the rows of a day in few partitions."""
    counts = prepare_counts(_in_time_order(raw_sbc, "start_worktime"), _in_time_order(raw_cc, "first_worktime"))
    return counts.withColumn("work_date", F.to_date("start_ts"))


def ingest_counts(raw_sbc: DataFrame, raw_cc: DataFrame, out_dir: str,
                  days: list[date] | None = None) -> DataFrame:
    """Prepare both logs, write them and their quarantine tables by work date.

    ``days`` limits the run to counts that started on those dates (a rerun
    of some days); other days' counts are left untouched.  A task's rounds can
    start on different days, so tasks are always audited over all stored
    rounds.  Returns the prepared counts of the run as read back.
    """
    spark = raw_sbc.sparkSession
    counts = counts_by_day(raw_sbc, raw_cc)
    counts_path = f"{out_dir}/{COUNTS_TABLE}"
    if days is not None:
        counts = counts.filter(F.col("work_date").isin(list(days)))
    _write_by_day(counts, counts_path, days)
    stored = spark.read.schema(counts.schema).parquet(counts_path)
    run = stored if days is None else stored.filter(F.col("work_date").isin(list(days)))
    run = run.select(COUNT_COLUMNS)
    _write_by_day(_gather(audit_rows(run).withColumn("work_date", F.to_date("start_ts"))),
                  f"{out_dir}/{ROW_QUARANTINE}", days)
    cc = cc_rows(stored.select(COUNT_COLUMNS))
    task_days = final_counts(cc).select(*TASK_KEY, F.to_date("first_start_ts").alias("work_date"))
    _write_by_day(_gather(audit_tasks(cc).join(task_days, TASK_KEY)), f"{out_dir}/{TASK_QUARANTINE}", None)
    return run


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The prepared count table, in its declared column order."""
    return spark.read.parquet(path).select(COUNT_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rule breaks listed by :func:`ingest_counts` in ``table``, without their folder's date."""
    return spark.read.parquet(f"{out_dir}/{table}").drop("work_date")
