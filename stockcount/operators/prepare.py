"""Preparation of the raw logs into one typed count table.

``prepare_counts`` is the ingest step every analysis starts from: both logs in
one shape, locations trimmed, ids padded, verdicts and statuses decoded, times
parsed.  The per-count derivations (``location_parts``, ``qty_variance``,
``work_duration``) are projections on top of it and cost no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcount.functions.columns import (
    confirmed_round, decode_verdict, location_part, minutes_between,
    pad_product_id, parse_time, row_digest, strip_space)
from stockcount.schemas import COUNT_COLUMNS, COUNT_ID

STAGE_SBC = "SBC"
STAGE_CC = "CC"


def _prepare_sbc(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        F.lit(STAGE_SBC).alias("stage"),
        F.lit(None).cast("string").alias("plan_id"),
        strip_space(F.col("location")).alias("location"),
        pad_product_id(F.col("product_id")).alias("product_id"),
        "product_name", "category", "worker_id",
        parse_time(F.col("start_worktime")).alias("start_ts"),
        parse_time(F.col("final_worktime")).alias("end_ts"),
        F.lit(None).cast("int").alias("round_no"),
        F.lit(None).cast("int").alias("confirmed_round"),
        decode_verdict(F.col("qty_result")).alias("verdict"),
        "system_qty", "real_qty",
        F.col("qty_diff").alias("recorded_diff"),
        *extra,
    )


def _prepare_cc(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        F.lit(STAGE_CC).alias("stage"),
        "plan_id",
        strip_space(F.col("location")).alias("location"),
        pad_product_id(F.col("product_id")).alias("product_id"),
        "product_name", "category", "worker_id",
        parse_time(F.col("first_worktime")).alias("start_ts"),
        parse_time(F.col("final_worktime")).alias("end_ts"),
        F.col("final_round").alias("round_no"),
        confirmed_round(F.col("work_status")).alias("confirmed_round"),
        decode_verdict(F.col("cc_status")).alias("verdict"),
        F.col("final_system_qty").alias("system_qty"),
        F.col("final_real_qty").alias("real_qty"),
        F.col("final_qty").alias("recorded_diff"),
        *extra,
    )


def _once(raw: DataFrame, prepare: Callable, columns: list[str] | None) -> DataFrame:
    """``raw`` prepared, its repeated rows once.

    With ``columns``, only these are shuffled, and a digest of the whole raw row
    keeps apart rows that differ in the other columns.
    """
    if columns is None:
        return prepare(raw.dropDuplicates())
    digest = row_digest(raw.columns)
    names = [f"_row{i + 1}" for i in range(len(digest))]
    rows = prepare(raw.select("*", *digest), tuple(names))
    return rows.select(*columns, *names).distinct().select(*columns)


def prepare_sbc(raw_sbc: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Prepared first counts; a row repeated in every column counts once."""
    return _once(raw_sbc, _prepare_sbc, columns)


def prepare_cc(raw_cc: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Prepared recount rounds; a row repeated in every column counts once."""
    return _once(raw_cc, _prepare_cc, columns)


def prepare_counts(raw_sbc: DataFrame | None, raw_cc: DataFrame | None,
                   columns: list[str] | None = None) -> DataFrame:
    """Both logs as one typed count table ("counts").

    Repeated raw rows are removed per log *before* preparation, so two raw
    rows that only become equal after trimming stay two counts.  The
    de-duplication is a hash aggregate with a map-side partial step, so a
    group of many identical copies collapses before the shuffle.  Nothing
    else is dropped: malformed values become nulls.  ``columns`` limits the
    result to those a caller needs, which makes the shuffle smaller.
    """
    parts = []
    if raw_sbc is not None:
        parts.append(prepare_sbc(raw_sbc, columns))
    if raw_cc is not None:
        parts.append(prepare_cc(raw_cc, columns))
    if not parts:
        raise ValueError("no log given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(columns or COUNT_COLUMNS)


def with_location_parts(df: DataFrame, location: str = "location") -> DataFrame:
    """Add ``site, zone, bay, level, slot`` parsed from the shelf code."""
    loc = F.col(location)
    return df.withColumns({
        "site": location_part(loc, 1, False),
        "zone": location_part(loc, 2, False),
        "bay": location_part(loc, 3, True),
        "level": location_part(loc, 4, True),
        "slot": location_part(loc, 5, True),
    })


def with_qty_variance(df: DataFrame) -> DataFrame:
    """Add ``qty_diff``, ``direction``, ``is_error`` and ``qty_mismatch``.

    ``is_error`` follows the reported verdict (the default error basis);
    ``qty_mismatch`` compares the quantities.  A reported mismatch is not
    necessarily a worker's mistake: finding truly missing stock reports one.
    """
    diff = F.try_subtract(F.col("real_qty"), F.col("system_qty"))
    return df.withColumns({
        "qty_diff": diff,
        "direction": F.when(diff > 0, "over").when(diff < 0, "short")
                      .when(diff == 0, "match"),
        "is_error": F.when(F.col("verdict") == "mismatch", True)
                     .when(F.col("verdict") == "ok", False),
        "qty_mismatch": F.col("real_qty") != F.col("system_qty"),
    })


def on_error_basis(counts: DataFrame, basis: str) -> DataFrame:
    """Counts whose errors are judged by ``basis``: "verdict" as reported, or "quantity".

    By quantity, the verdict is "mismatch" where counted and recorded stock
    differ, "ok" where they agree, and null where either is missing.
    """
    if basis not in ("verdict", "quantity"):
        raise ValueError(f"unknown error basis: {basis}")
    if basis == "verdict":
        return counts
    differ = F.col("real_qty") != F.col("system_qty")
    return counts.withColumn("verdict", F.when(differ, "mismatch").when(~differ, "ok"))


def with_work_duration(df: DataFrame) -> DataFrame:
    """Add ``minutes`` (end minus start), ``work_date`` and ``hour`` of start."""
    return df.withColumns({
        "minutes": minutes_between(F.col("start_ts"), F.col("end_ts")),
        "work_date": F.to_date("start_ts"),
        "hour": F.hour("start_ts"),
    })


def annotate_counts(counts: DataFrame) -> DataFrame:
    """Counts with every per-count derivation: parts, variance, duration."""
    return with_work_duration(with_qty_variance(with_location_parts(counts)))


def location_parts(counts: DataFrame) -> DataFrame:
    """Each count's identity with its parsed shelf-code parts."""
    return with_location_parts(counts).select(
        *COUNT_ID, "site", "zone", "bay", "level", "slot")


def qty_variance(counts: DataFrame) -> DataFrame:
    """Each count's identity with its quantity difference and error flags."""
    return with_qty_variance(counts).select(
        *COUNT_ID, "qty_diff", "direction", "is_error", "qty_mismatch")


def work_duration(counts: DataFrame) -> DataFrame:
    """Each count's identity with its minutes, work date and hour of day."""
    return with_work_duration(counts).select(
        *COUNT_ID, "minutes", "work_date", "hour")
