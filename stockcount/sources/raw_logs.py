"""Scans of the worker table and the two count logs.

Logs come as Parquet (one file or folder per log) or as CSV exported by the
counting system.  Either way the columns are checked against the declared
schema before anything else runs, so a renamed or retyped column fails the
job instead of silently producing nulls.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcount import schemas
from stockcount.session import path_exists

MALFORMED = "_malformed"


class SchemaMismatch(ValueError):
    """A log does not have the declared column names and types."""


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has exactly the expected column names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(
            f"{what}: expected columns {[(n, t.simpleString()) for n, t in want]}, "
            f"got {[(n, t.simpleString()) for n, t in got]}")
    return df


def _read(spark: SparkSession, path: str, expected: T.StructType, what: str,
          fmt: str | None, headers: dict[str, str] | None = None) -> DataFrame:
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "parquet":
        return check_schema(spark.read.parquet(path), expected, what)
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}")
    rows = _csv_records(spark, path, expected, what, headers).where(F.col(MALFORMED).isNull())
    # Empty text stands for null; a number that can't be read becomes null too.
    value = lambda f: F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name)
    return check_schema(rows.select([value(f) for f in expected.fields]), expected, what)


def _csv_records(spark: SparkSession, path: str, expected: T.StructType, what: str,
                 headers: dict[str, str] | None = None) -> DataFrame:
    """Records of CSV files as text, with the expected column names in the files' order.

    A record with too few or too many fields has its whole text in column
    ``MALFORMED``.  Every file must have the same header line, or the read fails.

    Files in which a quoted value holds a line break are each read by one task, since
    only their start tells which line breaks end a record.  All others are split.
    Where the lines of a file end with CRLF, a CRLF in a value is read as a single LF.
    """
    found = [c.lstrip("\ufeff") for c in spark.read.option("header", True).option("escape", '"').csv(path).columns]
    names = [(headers or {}).get(c, c) for c in found]
    if sorted(names) != sorted(expected.names):
        raise SchemaMismatch(f"{what}: expected columns {expected.names}, got {names}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*found, MALFORMED]])

    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    broken = {r[0] for r in lines.where(quotes % 2 == 1).select(F.input_file_name()).distinct().collect()}
    whole = [f for f in lines.inputFiles() if f not in broken]
    parts = [spark.read.schema(schema).csv(
        [unquote(f) for f in sorted(files)], header=True, enforceSchema=False, escape='"', multiLine=multi_line,
        columnNameOfCorruptRecord=MALFORMED) for multi_line, files in ((False, whole), (True, broken)) if files]
    return reduce(DataFrame.unionAll, parts).toDF(*names, MALFORMED)


def read_workers(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The worker dimension: ``worker_id``, ``name``."""
    return _read(spark, path, schemas.WORKERS, "workers", fmt)


def read_sbc_counts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The first-count log, its 11 columns as logged."""
    return _read(spark, path, schemas.SBC_RAW, "sbc_counts", fmt)


def read_cc_counts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The recount log, its 14 columns as logged (Korean CSV headers accepted)."""
    return _read(spark, path, schemas.CC_RAW, "cc_counts", fmt,
                 headers=schemas.CC_KOREAN_HEADERS)


def _path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """``<name>.parquet`` below the folder, or ``<name>.csv`` where only that exists."""
    stem = f"{tables_dir.rstrip('/')}/{name}"
    csv_only = path_exists(spark, f"{stem}.csv") and not path_exists(spark, f"{stem}.parquet")
    return f"{stem}.csv" if csv_only else f"{stem}.parquet"


def read_log_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three tables stored as ``<name>.parquet``, else ``<name>.csv``, in one folder.

    Records of CSV logs with too few or too many fields are left out here;
    :func:`malformed_records` lists them.
    """
    return {
        "workers": read_workers(spark, _path(spark, tables_dir, "workers")),
        "sbc_counts": read_sbc_counts(spark, _path(spark, tables_dir, "sbc_counts")),
        "cc_counts": read_cc_counts(spark, _path(spark, tables_dir, "cc_counts")),
    }


def malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the CSV logs in a folder that have too few or too many fields.

    Returns ``log``, ``record`` (its text) and ``fields`` (what was found for the log's columns).
    """
    out = spark.createDataFrame([], "log string, record string, fields array<string>")
    logs = [("workers", schemas.WORKERS, None), ("sbc_counts", schemas.SBC_RAW, None),
            ("cc_counts", schemas.CC_RAW, schemas.CC_KOREAN_HEADERS)]
    for name, expected, headers in logs:
        path = _path(spark, tables_dir, name)
        if path.endswith(".csv"):
            records = _csv_records(spark, path, expected, name, headers)
            bad = records.where(F.col(MALFORMED).isNotNull()).select(
                F.lit(name).alias("log"), F.col(MALFORMED).alias("record"), F.array(expected.names).alias("fields"))
            out = out.unionAll(bad)
    return out
