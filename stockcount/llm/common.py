"""Helpers the corpus operators share: stored intermediate tables, joins with a
side of checked size, and connected components."""

from __future__ import annotations

import ctypes
import gc

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcount.session import run_dir

# A table of at most this many narrow rows is sent to every executor instead of
# shuffling the large side of a join.  Larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

# Rows that go to a Python worker together: few, as a text can be very long.
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    This cuts lineage: a lost executor recomputes only what follows.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, min(int(before), BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(ARROW_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return what this Python worker has freed to the system.

    Workers outlive their tasks, so an executor would otherwise hold what earlier
    stages needed beside the needs of this one.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def sized(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` (stored, narrow), marked for a broadcast if it has at most ``rows`` rows."""
    return F.broadcast(table) if table.count() <= rows else table


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges ``a``-``b`` (longs).

    Returns ``node``, ``component`` (the smallest node it can reach) for every
    node that is not itself the smallest of its component.

    Distributed union-find by star contraction: each pass hangs a node's
    larger neighbours, then its smaller ones, below the smallest, until every
    component is one star.  The passes grow with the logarithm of the longest
    path, no component is ever gathered in one place, and each pass is stored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(edges.distinct(), "edges")
    state = _digest(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "edges")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(lowest).distinct(), "edges")
        before, state = state, _digest(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def drop_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``dropped``; rows without an id stay."""
    return docs.join(sized(dropped.select("doc_id").distinct()), "doc_id", "left_anti")


def finite(vector: str) -> Column:
    """Whether the array in column ``vector`` is there and holds neither nulls nor non-finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrays of equal length, as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
