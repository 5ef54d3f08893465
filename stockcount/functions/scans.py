"""Ordered scans split into time buckets, so no key lands whole in one task.

A running maximum "over all earlier rows of the same key" is normally a window
partitioned by the key, which puts every row of a hot key (one worker with a
third of all counts) into a single task.  Here the scan is split in two:

1. a window partitioned by ``(key, bucket)`` covers the rows inside one time
   bucket (bounded by how much one key can do in one bucket);
2. a summary of one row per ``(key, bucket)`` -- bounded by the time span, not
   by the data volume -- carries the maximum of all earlier buckets forward;
3. the carry is joined back on ``(key, bucket)``; the large side keeps the
   hash partitioning of step 1, so only the small summary is shuffled.

Range frames over a long ordering key make the result independent of how ties
are broken: every row with the same ordering value sees the same frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a group whose places cut it into parts for ranking.
CUTS = 128

EPOCH = "1970-01-01 00:00:00"


def ts_micros(c: Column) -> Column:
    """Microseconds since 1970 of a timestamp_ntz (a monotone long key)."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)


def hour_bucket(c: Column) -> Column:
    """The hour a timestamp falls in, as a timestamp_ntz."""
    return F.date_trunc("hour", c).cast("timestamp_ntz")


def prefix_max(df: DataFrame, key: list[str], order: str, bucket: str,
               value: Column, out: str, strict: bool) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``key`` whose
    ``order`` (a long column) is smaller (``strict``) or not larger.

    ``bucket`` must be monotone in ``order`` (all rows of an earlier bucket
    have a smaller ``order``).
    """
    local_frame = (Window.partitionBy(*key, bucket).orderBy(order)
                   .rangeBetween(Window.unboundedPreceding, -1 if strict else 0))
    with_local = df.withColumn("_v", value).withColumn(
        "_local", F.max("_v").over(local_frame))
    summary = with_local.groupBy(*key, bucket).agg(F.max("_v").alias("_bmax"))
    carry_frame = (Window.partitionBy(*key).orderBy(bucket)
                   .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*key, bucket, F.max("_bmax").over(carry_frame).alias("_carry"))
    joined = with_local.join(carry, [*key, bucket], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_v", "_local", "_carry")


def previous_row(df: DataFrame, key: list[str], order: list[str], bucket: str,
                 fields: list[str], out: str) -> DataFrame:
    """Add ``out``: ``fields`` (a struct) of the row before in ``order`` among
    rows of the same ``key``; null for the first.

    ``bucket`` must be monotone in ``order``.  The first row of a bucket takes
    the last one of the bucket before.  Rows equal in ``order`` must be equal in
    ``fields`` for the result to be determined.
    """
    near = F.lag(F.struct(*fields)).over(Window.partitionBy(*key, bucket).orderBy(*order))
    last = df.groupBy(*key, bucket).agg(F.max(F.struct(*order, *[F.col(c).alias(f"_{c}") for c in fields])).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*key).orderBy(bucket)).alias("_before")
    joined = df.withColumn("_near", near).join(last.select(*key, bucket, before), [*key, bucket])
    carried = F.when(F.col("_before").isNotNull(), F.struct(*[F.col(f"_before._{c}").alias(c) for c in fields]))
    return joined.withColumn(out, F.coalesce("_near", carried)).drop("_near", "_before")


def ranked(df: DataFrame, group: list[str], order: list[Column], out: str) -> DataFrame:
    """Add ``out``: each row's number (from 1) within its group in ascending ``order``.

    A few rows of each group, picked by hash, cut it into parts of similar size.
    Rows are numbered within their part, after the sizes of the parts before, so
    no task sorts a whole group.  ``df`` is read three times; store it first if
    it is costly.
    """
    rows = df.withColumn("_place", F.struct(*order))
    pick = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("_place"), "_place"))
    cuts = rows.withColumn("_pick", pick).where(F.col("_pick") <= CUTS).groupBy(*group).agg(F.collect_list("_place").alias("_cuts"))
    # One row per group, with at most CUTS places.
    parts = rows.join(F.broadcast(cuts), group).withColumn(
        "_part", F.size(F.filter("_cuts", lambda cut: cut < F.col("_place")))).drop("_cuts")
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_size")).select(
        *group, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(*group, "_part").orderBy("_place"))
    numbered = parts.withColumn("_number", number).join(F.broadcast(sizes), [*group, "_part"])
    return numbered.withColumn(out, (F.col("_before") + F.col("_number")).cast("int")).drop("_place", "_part", "_number", "_before")


def merge_intervals(df: DataFrame, key: list[str], start: str, finish: str,
                    gap_minutes: int = 0, out: str = "block_start",
                    gap_closes: bool = False) -> DataFrame:
    """Label each interval with the start of its merged block.

    Intervals of one key, taken in start order, form one block while each
    start is at most ``gap_minutes`` after the latest finish of all earlier
    intervals; a later start opens a new block.  With ``gap_closes`` a start
    exactly ``gap_minutes`` after opens a new block too.  ``finish`` must not
    precede ``start``.
    """
    base = df.withColumns({"_o": ts_micros(F.col(start)), "_b": hour_bucket(F.col(start))})
    with_prev = prefix_max(base, key, "_o", "_b", F.col(finish), "_prev_finish", strict=True)
    limit = F.col("_prev_finish") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    opens = (F.col("_prev_finish").isNull()
             | ((F.col(start) >= limit) if gap_closes else (F.col(start) > limit)))
    flagged = with_prev.withColumn("_open", opens)
    labelled = prefix_max(flagged, key, "_o", "_b",
                          F.when(F.col("_open"), F.col(start)), out, strict=False)
    return labelled.drop("_o", "_b", "_prev_finish", "_open")
