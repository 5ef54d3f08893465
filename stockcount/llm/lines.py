"""Fuzzy line de-duplication: one line of each group of similar lines stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcount.llm.common import components, sized, stored

# Lines are signed in groups of about this many characters and lines, and
# hashed in steps of this many shingles, which bounds memory for any input.
GROUP_CHARS, GROUP_LINES, STEP = 2_000_000, 10_000, 1_000_000
# Lines are compared all with all in blocks of about this many characters, where
# each line counts as some more, and this many shingles at a time.
BLOCK, LINE, COLUMNS = 100_000, 200, 4096


def signatures(lines: list[str], shingle: int, size: int) -> np.ndarray:
    """MinHash signatures, one row of ``size`` values per line.

    One-permutation hashing: every character shingle is hashed once, into one
    of ``size`` bins, and each bin keeps its smallest hash.  An empty bin
    borrows from the next one that isn't.  A shorter line is one shingle.
    """
    codes = np.frombuffer("".join(x.ljust(shingle, "\0") for x in lines).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([max(len(x), shingle) for x in lines])
    ends = lengths.cumsum()
    inside = np.ones(len(codes), bool)
    inside[(ends[:, None] - np.arange(1, shingle)).ravel()] = False
    owner = np.repeat(np.arange(len(lines)), lengths)
    empty = np.iinfo(np.uint32).max
    best = np.full(len(lines) * size, empty, np.uint32)
    for i in range(0, len(codes) - shingle + 1, STEP):
        part = codes[i:i + STEP + shingle - 1].astype(np.uint64)
        hashes = np.zeros(len(part) - shingle + 1, np.uint64)
        for j in range(shingle):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += part[j:j + len(hashes)]
        keep = inside[i:i + len(hashes)]
        hashes = hashes[keep]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        bins = ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(best, owner[i:i + len(keep)][keep] * size + bins, hashes.astype(np.uint32))
    best = best.reshape(-1, size)
    while (gaps := best == empty).any():
        best = np.where(gaps, np.where(np.roll(gaps, -1, axis=1), empty, np.roll(best, -1, axis=1) + np.uint32(0x9E3779B1)), best)
    return best


def _bands(shingle: int, bands: int, rows: int):
    def signed(lines: list[str]) -> np.ndarray:
        values = signatures(lines, shingle, bands * rows).reshape(-1, bands, rows).astype(np.uint64)
        keys = np.arange(1, bands + 1, dtype=np.uint64)[None, :].repeat(len(lines), axis=0)
        for i in range(rows):
            keys = (keys ^ values[:, :, i]) * np.uint64(0xFF51AFD7ED558CCD)
            keys ^= keys >> np.uint64(32)
        return keys.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Line text is named by the XXH64 hash that Spark's xxhash64 gives too.
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            ids, docs, numbers, names, fresh = [], [], [], [], {}

            def flush():
                keys = signed(list(fresh.values())) if fresh else np.zeros((0, bands), np.int64)
                where = {name: i for i, name in enumerate(fresh)}
                # Only the first of equal lines here carries the band keys.
                lists = [keys[where.pop(n)] if n in where else None for n in names]
                return pa.record_batch(
                    [pa.array(ids, pa.int64()), pa.array(docs, pa.int64()), pa.array(numbers, pa.int32()),
                     pa.array(np.array(names, np.uint64).view(np.int64)), pa.array(lists, pa.list_(pa.int64()))],
                    ["doc_id", "doc", "number", "line", "bands"])

            chars = 0
            for doc_id, doc, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for number, line in enumerate((text or "").split("\n")):
                    if not line or line.isspace():
                        continue
                    name = digest(line.encode(), 42)
                    if name not in fresh:
                        fresh[name] = line
                        chars += len(line)
                    ids.append(doc_id)
                    docs.append(doc)
                    numbers.append(number)
                    names.append(name)
                    if chars >= GROUP_CHARS or len(names) >= GROUP_LINES:
                        yield flush()
                        ids, docs, numbers, names, fresh = [], [], [], [], {}
                        chars = 0
            if names:
                yield flush()
    return run


def _shingles(line: str, shingle: int) -> set[str]:
    return {line[i:i + shingle] for i in range(max(len(line) - shingle, 0) + 1)}


def _similar(shingle: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, set()
        for batch in batches:
            found = []
            for i, (x, y) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                if x != last:
                    last, known = x, _shingles(x, shingle)
                other = _shingles(y, shingle)
                if min(len(known), len(other)) >= least * max(len(known), len(other)):
                    shared = len(known & other)
                    if shared >= least * (len(known) + len(other) - shared):
                        found.append(i)
            yield pa.record_batch([c.take(pa.array(found, pa.int64())) for c in batch.columns[:2]], ["a", "b"])
    return run


def shared_counts(x: list[set[str]], y: list[set[str]]) -> np.ndarray:
    """How many members each set of ``x`` shares with each of ``y``."""
    place = {s: i for i, s in enumerate(set().union(*x) & set().union(*y))}
    sides = []
    for sets in (x, y):
        at = [[place[s] for s in one if s in place] for one in sets]
        sides.append((len(sets), np.repeat(np.arange(len(sets)), [len(a) for a in at]),
                      np.array([i for a in at for i in a], np.int64)))
    total = np.zeros((len(x), len(y)))
    for start in range(0, len(place), COLUMNS):
        width, parts = min(COLUMNS, len(place) - start), []
        for n, rows, columns in sides:
            inside = (columns >= start) & (columns < start + width)
            parts.append(np.zeros((n, width), np.float32))
            parts[-1][rows[inside], columns[inside] - start] = 1
        total += parts[0] @ parts[1].T
    return total


def _linked(shingle: int, least: float):
    def links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        sides = []
        for side in (0, 1):
            own = [(group, _shingles(text, shingle)) for _, at, group, text in rows if at == side]
            sides.append(own or sides[0])  # a block compared with itself comes once
        (a, x), (b, y) = (zip(*side) for side in sides)
        shared = shared_counts(x, y)
        sizes = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y])
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        i, j = np.nonzero((shared >= least * (sizes - shared)) & (a[:, None] != b))
        root: dict[int, int] = {}

        def top(group: int) -> int:
            while group in root:
                group = root[group]
            return group

        # Links that others already imply are left out, so they are fewer than the lines.
        for u, v in set(zip(a[i].tolist(), b[j].tolist())):
            u, v = top(u), top(v)
            if u != v:
                root[max(u, v)] = min(u, v)
                yield u, v

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            found = list(links(rows))
            return pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[0] != rows[0][0]:
                    yield flush()
                    rows = []
                rows.append(row)
        if rows:
            yield flush()
    return run


def _doc() -> Column:
    # Rows that repeat an id with another text are documents of their own.
    return F.xxhash64("doc_id", "text")


def _links_between(rest: DataFrame, texts: DataFrame, groups: DataFrame, shingle: int, least: float) -> DataFrame:
    """Links ``a``-``b`` between groups: all pairs of similar lines of ``rest`` that share a band but no group.

    ``rest`` has ``band``, ``line``; ``groups`` has the groups found so far, as
    ``node``, ``component``.  The lines of a band are dealt into blocks of
    bounded size, those of a large group into blocks of their own, and every
    two blocks are compared in one step, unless all their lines are one group.
    """
    rest = stored(rest.join(sized(groups), F.col("line") == F.col("node"), "left")
                  .select("band", "line", F.coalesce("component", "line").alias("group")), "line-rest")
    several = stored(rest.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                     .where("low < high").select("band"), "line-bands")
    rest = stored(rest.join(sized(several), "band").join(texts, "line"), "line-rest")
    weights = rest.groupBy("band", "group").agg(F.sum(F.length("content") + LINE).alias("weight"))
    weights = stored(weights.withColumn("pool", F.when(F.col("weight") > BLOCK / 2, F.col("group")).otherwise(F.lit(0))),
                     "line-weights")
    pools = weights.groupBy("band", "pool").agg(F.ceil(F.sum("weight") / BLOCK).alias("parts"))
    pools = stored(weights.join(pools, ["band", "pool"]).select("band", "group", "pool", "parts"), "line-pools")
    block = F.xxhash64("pool", F.pmod(F.xxhash64("line"), "parts"))
    rest = stored(rest.join(sized(pools), ["band", "group"]).select("band", block.alias("block"), "group", "content"),
                  "line-blocks")
    blocks = stored(rest.groupBy("band", "block").agg(F.min("group").alias("low"), F.max("group").alias("high")),
                    "line-blocks")
    others = blocks.select("band", *[F.col(c).alias(f"other_{c}") for c in ("block", "low", "high")])
    pairs = blocks.join(others, "band").where(
        (F.col("block") <= F.col("other_block")) & (F.least("low", "other_low") < F.greatest("high", "other_high")))
    sides = F.array(*[F.struct(F.col(c).alias("block"), F.lit(i).alias("side")) for i, c in enumerate(("block", "other_block"))])
    sides = stored(pairs.select("band", F.xxhash64("band", "block", "other_block").alias("pair"),
                                (F.col("block") == F.col("other_block")).alias("own"), F.explode(sides).alias("at"))
                   .where("not own or at.side = 0").select("band", "pair", "at.*"), "line-block-pairs")
    sent = rest.join(sized(sides), ["band", "block"]).select("pair", "side", "group", "content")
    return sent.repartition("pair").sortWithinPartitions("pair").mapInArrow(_linked(shingle, least), "a long, b long")


def similar_lines(docs: DataFrame, occurrences: DataFrame, shingle: int, least: float) -> DataFrame:
    """Components of similar lines, as ``node``, ``component`` (names of lines).

    Lines that share a band key are candidates.  In each band every line is
    first compared with up to six hubs: the smallest and largest name and some
    that a hash picks, one of them anew in every band.  This joins most near
    copies at a cost per line that doesn't depend on their number.  Then all
    other pairs of a band are compared whose lines are still apart.
    """
    keys = occurrences.where("bands is not null").select("line", F.explode("bands").alias("band"))
    # Most bands hold one line; only the others' keys are needed again.
    shared = stored(keys.groupBy("band").agg(F.min("line").alias("low"), F.max("line").alias("high"))
                    .where("low < high"), "line-bands")
    members = stored(keys.join(sized(shared), "band").distinct(), "line-candidates")
    picked = [F.min_by("line", F.xxhash64("line", key)) for key in (F.lit(1), F.lit(2), F.lit(3), F.col("band"))]
    hubs = members.groupBy("band").agg(F.array(F.min("low"), F.max("high"), *picked).alias("hubs"))
    members = stored(members.select("band", "line").join(hubs, "band"), "line-candidates")
    first = stored(members.select("line", F.explode("hubs").alias("hub")).where("line <> hub")
                   .select(F.least("line", "hub").alias("a"), F.greatest("line", "hub").alias("b")).distinct(),
                   "line-pairs")
    needed = stored(members.select("line").distinct(), "line-names")
    texts = stored(
        docs.select(F.explode(F.split("text", "\n")).alias("content"))
        .select(F.xxhash64("content").alias("line"), "content")
        .join(sized(needed), "line", "left_semi").dropDuplicates(["line"]), "line-texts")

    sides = (first.join(texts.select(F.col("line").alias("b"), F.col("content").alias("y")), "b")
             .join(texts.select(F.col("line").alias("a"), F.col("content").alias("x")), "a"))
    groups = components(sides.select("a", "b", "x", "y").mapInArrow(_similar(shingle, least), "a long, b long"))
    rest = members.where(~F.array_contains("hubs", F.col("line"))).select("band", "line")
    joined = components(_links_between(rest, texts, groups, shingle, least))
    wider = joined.select(F.col("node").alias("component"), F.col("component").alias("wider"))
    return (groups.join(sized(wider), "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
            .unionByName(joined))


def dedup_lines(docs: DataFrame, shingle: int = 10, least: float = 0.8, bands: int = 12, rows: int = 5) -> DataFrame:
    """Remove lines of ``docs`` (``doc_id``, ``text``) that repeat another line, exactly or nearly.

    Two lines are linked if the Jaccard similarity of their character shingles
    is ``least`` or more.  Of each connected group of lines, the first one (by
    ``doc_id``, then line number) stays, in all documents together.  Blank
    lines are left alone.  With the given bands, a pair at similarity 0.8 is
    found with probability 0.99, one at 0.9 practically always.

    Returns all columns of ``docs`` with the shortened ``text``.  A text that
    loses all its lines becomes empty; a null text stays null.  Rows equal in
    ``doc_id`` and ``text`` count as one document and are cut alike.
    """
    docs_key = docs.select("doc_id", _doc().alias("doc"), "text")
    occurrences = stored(docs_key.mapInArrow(
        _bands(shingle, bands, rows), "doc_id long, doc long, number int, line long, bands array<long>"), "lines")
    groups = sized(stored(similar_lines(docs, occurrences, shingle, least), "line-groups"))
    placed = occurrences.select("doc_id", "doc", "number", "line").join(
        groups, F.col("line") == F.col("node"), "left").select(
        F.coalesce("component", "line").alias("class"), F.struct("doc_id", "doc", "number").alias("at"))
    kept = stored(placed.groupBy("class").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
                  .select("class", "first"), "line-keepers")
    removed = stored(placed.join(sized(kept), "class").where("at <> first").groupBy("at.doc")
                     .agg(F.collect_set("at.number").alias("removed")), "removed-lines")
    # Names in one struct can't clash with the columns of docs.
    cut = sized(removed.select(F.struct("doc", "removed").alias("_cut")))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_cut.removed", i))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.concat_ws("\n", left))
    joined = docs.join(cut, _doc() == F.col("_cut.doc"), "left")
    return joined.withColumn("text", text).select(*docs.columns)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    return dedup_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
