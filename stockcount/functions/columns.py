"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; bad values become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shelf code: site-zone-bay-{level}{slot}, e.g. 1000-4P1-05-601.
LOCATION_PATTERN = r"^(\d+)-([0-9A-Z]+)-(\d{2})-(\d)(\d{2})$"

# Time format of both logs; the hour may or may not be zero-padded.
TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d?:\d\d$"

# Verdict words of the counting system: ok and mismatch.
VERDICT_WORDS = {"정상": "ok", "불일치": "mismatch"}

# Task status "confirmed at round N".
CONFIRMED_PATTERN = r"^(\d+)차확정$"

PRODUCT_ID_WIDTH = 9

_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space."""
    return F.trim(c, F.lit(_SPACE))


def parse_time(c: Column) -> Column:
    """Parse a logged time to timestamp_ntz; anything malformed becomes null."""
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def pad_product_id(c: Column) -> Column:
    """Left-pad ids shorter than nine characters with zeros; longer ids stay."""
    return F.when(F.length(c) < PRODUCT_ID_WIDTH,
                  F.lpad(c, PRODUCT_ID_WIDTH, "0")).otherwise(c)


def decode_verdict(c: Column) -> Column:
    """Map the Korean verdict words to ``ok`` / ``mismatch``; others to null."""
    out = F.lit(None).cast("string")
    for word, code in VERDICT_WORDS.items():
        out = F.when(c == word, F.lit(code)).otherwise(out)
    return out


def confirmed_round(c: Column) -> Column:
    """N from a status ``N차확정``, else null."""
    return F.regexp_extract(c, CONFIRMED_PATTERN, 1).try_cast("int")


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together tell rows of ``columns`` apart.

    Hashing skips nulls, so which values are null is hashed too.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_row{seed}") for seed in (1, 2)]


def location_part(location: Column, group: int, as_int: bool,
                  pattern: str = LOCATION_PATTERN) -> Column:
    """One part of a trimmed shelf code; null when the code does not match."""
    trimmed = strip_space(location)
    part = F.when(trimmed.rlike(pattern), F.regexp_extract(trimmed, pattern, group))
    return part.try_cast("int") if as_int else part


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MINUTE", start, end)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def positive_ratio(num: Column, den: Column) -> Column:
    """``num / den``; null unless the denominator is positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def exact_long(c: Column) -> Column:
    """Cast to decimal(38,0) so products of large counts cannot overflow."""
    return c.cast("decimal(38,0)")
