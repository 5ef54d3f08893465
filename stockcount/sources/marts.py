"""Writers of result tables ("marts") for a BI tool.

``export_mart`` writes one table.  ``publish_marts`` writes a set of marts as
one export that replaces the previous one atomically without deleting
anything: each export goes to its own folder, and a commit file numbered one
above the last is created only after every mart was written.  Readers take the
export named by the highest commit (``current_export``), so a failed export
never becomes visible and the previous one stays in place.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMITS = "_commits"
SCHEMA = "_schema"


def export_mart(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] | list[str] = (),
                mode: str = "errorifexists") -> int:
    """Write ``df`` to ``path`` as Parquet or CSV (with header); returns rows.

    The rows are counted from the written files, so the number reported is
    what a reader gets back.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    if partition_by:
        # Opening a file for each folder takes the time, not the rows, so the folders are spread over all tasks.
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # Readers skip folders that start with an underscore.
    df.sparkSession.createDataFrame([(df.schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/{SCHEMA}")
    return read_mart(df.sparkSession, path, fmt).count()


def read_mart(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a mart written by :func:`export_mart`, with the types and column order it had."""
    schema = T.StructType.fromJson(json.loads(spark.read.text(f"{path}/{SCHEMA}").first()[0]))
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path).select(schema.names)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jvm


def _commit_numbers(spark: SparkSession, root: str) -> list[int]:
    fs, jvm = _fs(spark, root)
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}")
    if not fs.exists(folder):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(folder)
                  if s.getPath().getName().isdigit())


def current_export(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed export below ``root``, or None."""
    numbers = _commit_numbers(spark, root)
    if not numbers:
        return None
    fs, jvm = _fs(spark, root)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}/{numbers[-1]:012d}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        export_id = reader.readLine()
    finally:
        stream.close()
    return f"{root}/exports/{export_id}"


def publish_marts(marts: dict[str, tuple[DataFrame, tuple[str, ...]]], root: str,
                  fmt: str = "parquet") -> tuple[str, dict[str, int]]:
    """Write every mart, then commit the export; returns (folder, rows per mart).

    The commit file is created with ``overwrite=false``, so two concurrent
    exports cannot both take the same number: the loser fails and its export
    stays invisible.
    """
    spark = next(iter(marts.values()))[0].sparkSession
    export_id = uuid.uuid4().hex
    folder = f"{root}/exports/{export_id}"
    rows = {name: export_mart(df, f"{folder}/{name}", fmt, parts)
            for name, (df, parts) in marts.items()}
    numbers = _commit_numbers(spark, root)
    nxt = (numbers[-1] + 1) if numbers else 1
    fs, jvm = _fs(spark, root)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}/{nxt:012d}"), False)
    try:
        out.write(bytearray(export_id.encode("utf-8")))
    finally:
        out.close()
    return folder, rows
