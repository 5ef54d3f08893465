"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcount.llm.common import components, drop_documents, sized, stored


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(b" ".join(words), 42)]
    else:
        hashes = [digest(b" ".join(run), 42) for run in zip(*(words[i:] for i in range(shingle)))]
    # Summed in steps, so that a very long text needs no large bit matrix.
    hashes = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(x.as_py(), shingle) for x in batch.column(1)), pa.int64())
            yield pa.record_batch([batch.column(0), prints], ["doc_id", "print"])
    return run


def _ball(bits: int, radius: int, shift: int) -> list[int]:
    """All patterns with at most ``radius`` of ``bits`` bits set, as signed 64-bit masks."""
    masks = [sum(1 << (shift + i) for i in chosen)
             for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values in ``print`` that differ in at most ``max_bits`` bits.

    Multi-index hashing: fingerprints are cut into segments, and each segment
    is a table keyed by its value.  If two fingerprints differ in at most
    ``max_bits`` bits, one of the segments differs in so few that its small
    Hamming ball, enumerated here, hits the other's table entry.  Each hit is
    verified on all 64 bits.
    """
    width = 64 // segments
    wide, rest = divmod(max_bits, segments)
    tables, probes = [], []
    for i in range(segments):
        radius = wide if i <= rest else wide - 1
        if radius < 0:
            continue
        shift = i * width
        mask = ((1 << width) - 1) << shift
        mask = mask - (1 << 64) if mask >> 63 else mask
        own = F.col("print").bitwiseAND(F.lit(mask))
        tables.append(F.struct(F.lit(i).alias("segment"), own.alias("value")))
        probes += [F.struct(F.lit(i).alias("segment"), own.bitwiseXOR(F.lit(m)).alias("value"))
                   for m in _ball(width, radius, shift)]
    table = prints.select(F.col("print").alias("b"), F.explode(F.array(*tables)).alias("key"))
    probe = prints.select(F.col("print").alias("a"), F.explode(F.array(*probes)).alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (probe.select("a", "key.segment", "key.value").alias("p")
            .join(table.select("b", "key.segment", "key.value").alias("t"),
                  (F.col("p.segment") == F.col("t.segment")) & (F.col("p.value") == F.col("t.value")) & near)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose fingerprints are linked by at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over such links, one row per input row.
    Equal texts share a fingerprint and are linked through it, so copies are
    never expanded into pairs.  Null and empty texts have fingerprint zero.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle), "doc_id long, print long"),
                    "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    linked = components(close_pairs(distinct.select("print"), max_bits))
    rooted = distinct.join(linked, distinct["print"] == linked["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(roots, "root").select("print", "component_id"), "print-groups")
    return prints.join(sized(groups), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    If that id is on several rows, one of them stays.  A group without any id
    is left as it is.
    """
    groups = stored(near_duplicates(docs, shingle, max_bits), "near-duplicates")
    kept = drop_documents(docs, groups.where("doc_id <> component_id"))
    repeated = stored(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return kept
    again = kept.join(sized(repeated.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return drop_documents(kept, repeated).unionByName(again.select(*kept.columns))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
