"""WARC archives, and a fixity audit that locates damage by comparing Merkle trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockcount.llm.common import stored

BLOCK = 1 << 20    # bytes of an archive under one lowest node
FANOUT = 16        # nodes under one node of the next level


def warc_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """Lay out ``pages`` (``page_id``, ``url``, ``html``) as WARC/1.1 resource records.

    Returns ``archive``, ``position`` (byte offset in it), ``page_id`` and
    ``record`` (its bytes).  Pages go to archives by id, so that an archive's
    size doesn't grow with the table.  Null urls and pages are empty; pages
    without an id share archives by url.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:sha256:"), F.sha2(F.concat_ws("\n", "page_id", "url", "html"), 256),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    archive = F.coalesce(F.floor(F.col("page_id") / pages_per_archive), -1 - F.pmod(F.xxhash64("url"), F.lit(1 << 20)))
    records = pages.select(archive.alias("archive"), "page_id", F.concat(
        F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    size = F.octet_length("record").cast("long")
    order = W.partitionBy("archive").orderBy("page_id", F.sha2("record", 256))
    return records.withColumn("position", F.sum(size).over(order.rowsBetween(W.unboundedPreceding, 0)) - size)


def _leaves(records: DataFrame) -> DataFrame:
    return records.select("archive", "position", F.octet_length("record").cast("long").alias("length"),
                          F.sha2("record", 256).alias("digest"))


def _parents(nodes: DataFrame, place, parts) -> DataFrame:
    """One node for each ``place``: the digest of what lies under it, in order."""
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*parts))), lambda x: F.concat_ws(
        ":", *[x[p].cast("string") for p in parts])), ",")
    return nodes.groupBy("archive", place.alias("node")).agg(F.sha2(joined, 256).alias("digest"))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Where ``replica`` differs from ``original`` (``archive``, ``position``, ``record``).

    Both are hashed into trees: records, ranges of ``BLOCK`` bytes of offsets,
    then ``FANOUT`` ranges under each node up to one root per archive.  Roots
    are compared first, and only the branches that differ are followed down,
    so records are compared in damaged ranges alone.

    Returns ``archive``, ``position``, ``fault`` (``changed``, ``missing`` or
    ``extra``) and both digests, one row per record at fault.  A null record
    counts as missing.  Records repeated at a position are compared as a set.
    """
    sides = []
    for records, name in ((original, "original-leaves"), (replica, "replica-leaves")):
        sides.append(stored(_leaves(records.where("record is not null")), name))
    end = max(side.agg(F.max("position")).first()[0] or 0 for side in sides) // BLOCK
    levels = [[_parents(side, F.floor(F.col("position") / BLOCK), ["position", "length", "digest"]) for side in sides]]
    levels[0] = [stored(level, "merkle-nodes") for level in levels[0]]
    while end:
        end //= FANOUT
        levels.append([stored(_parents(nodes, F.floor(F.col("node") / FANOUT), ["node", "digest"]), "merkle-nodes")
                       for nodes in levels[-1]])
    suspects = None
    for one, other in reversed(levels):
        if suspects is not None:
            one, other = ((nodes.withColumn("parent", F.floor(F.col("node") / FANOUT))
                           .join(suspects.select("archive", F.col("node").alias("parent")), ["archive", "parent"], "left_semi"))
                          for nodes in (one, other))
        suspects = stored(_differing(one, other, "node").select("archive", "node"), "merkle-suspects")
    one, other = (side.withColumn("node", F.floor(F.col("position") / BLOCK)).join(suspects, ["archive", "node"], "left_semi")
                  .groupBy("archive", "position").agg(F.array_join(F.array_sort(F.collect_set("digest")), ",").alias("digest"))
                  for side in sides)
    fault = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "extra").otherwise("changed")
    return _differing(one, other, "position").select("archive", "position", fault.alias("fault"), "original", "replica")


def _differing(one: DataFrame, other: DataFrame, place: str) -> DataFrame:
    """Places whose digests differ or that one side lacks."""
    one = one.select("archive", place, F.col("digest").alias("original"))
    other = other.select("archive", place, F.col("digest").alias("replica"))
    return one.join(other, ["archive", place], "full").where(~F.col("original").eqNullSafe(F.col("replica")))
