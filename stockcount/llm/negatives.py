"""Mining hard negatives: rows of another label that score close behind an anchor's positives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockcount.llm.common import finite, matrix, stored

DIRECTIONS = 16     # reference directions to which every vector's angle is stored
BLOCK = 16_384      # vectors in one block
ANCHORS = 4_096     # anchors that meet a block in one task
SLACK = 1e-6        # kept around angles for rounding


def _measured(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """``vectors`` with their ``norm`` and the ``angles`` to the reference directions."""
    def run(batches):
        for batch in batches:
            points = matrix(batch["vector"]).astype(float)
            norms = np.linalg.norm(points, axis=1)
            cosines = points @ directions.T / np.maximum(norms, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            columns = [*batch.columns, pa.array(norms), pa.FixedSizeListArray.from_arrays(
                angles.ravel(), len(directions)).cast(pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "norm", "angles"])
    return vectors.mapInArrow(run, "vec_id long, label long, vector array<long>, norm double, angles array<double>")


def score_bounds(norm: float, angles: np.ndarray, norms: np.ndarray, all_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that one vector can have with each of the others.

    Two vectors with angles a and b to the same direction are at least ``|a - b|``
    apart, and at most ``a + b`` or, around the other side, ``2 pi - a - b``.  The
    tightest interval of all directions gives an interval of cosines.
    """
    least = np.abs(all_angles - angles).max(axis=1) - SLACK
    both = all_angles + angles
    most = np.minimum(both, 2 * np.pi - both).min(axis=1) + SLACK
    size = norm * norms
    rounding = 1 + 1e-9 * size
    return (size * np.cos(np.minimum(most, np.pi)) - rounding, size * np.cos(np.maximum(least, 0)) + rounding)


class Block:
    """Vectors of one block as arrays."""

    def __init__(self, table: pa.Table) -> None:
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors, self.angles = matrix(table["vector"]), matrix(table["angles"])
        self.norms = table["norm"].to_numpy()

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Positions within ``rows`` of the ``k`` highest scores, ties to smaller ids."""
        return np.lexsort((self.ids[rows], -scores))[:k]


def _positives(k: int):
    """For each anchor, the ``k`` best rows of its label in the block."""
    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and anchors.num_rows:
            others, asked = Block(block), Block(anchors)
            for i, anchor in enumerate(asked.vectors):
                same = np.flatnonzero((others.labels == asked.labels[i]) & (others.ids != asked.ids[i]))
                if not len(same):
                    continue
                _, highest = score_bounds(asked.norms[i], asked.angles[i], others.norms[same], others.angles[same])
                # The most promising rows set the score that the others must be able to reach.
                order = np.argsort(-highest)
                first, rest = np.split(same[order], [32 * k])
                scores = others.vectors[first] @ anchor
                if len(rest):
                    rest = rest[highest[order[32 * k:]] >= np.sort(scores)[-k]]
                    scores = np.concatenate([scores, others.vectors[rest] @ anchor])
                rows = np.concatenate([first, rest])
                best = others.best(rows, scores, k)
                found += [(asked.ids[i], other, score) for other, score in zip(others.ids[rows[best]], scores[best])]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(k: int, low: int, high: int):
    """For each anchor and positive, the ``k`` best rows of another label within the window of scores."""
    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and anchors.num_rows:
            others, asked = Block(block), Block(anchors)
            for i, positives in enumerate(anchors["positives"].to_pylist()):
                windows = [(p["positive_id"], p["positive_score"], -(-low * p["positive_score"] // 100),
                            high * p["positive_score"] // 100) for p in positives]
                lowest, highest = score_bounds(asked.norms[i], asked.angles[i], others.norms, others.angles)
                open_to = [(highest >= least) & (lowest <= most) for *_, least, most in windows]
                rows = np.flatnonzero(np.any(open_to, axis=0) & (others.labels != asked.labels[i]))
                scores = others.vectors[rows] @ asked.vectors[i]
                for positive, positive_score, least, most in windows:
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    best = inside[others.best(rows[inside], scores[inside], k)]
                    found += [(asked.ids[i], positive, positive_score, other, score)
                              for other, score in zip(others.ids[rows[best]], scores[best])]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return pa.table([pa.array(c) for c in columns], names)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score well, but not too well.

    ``vectors`` and ``anchors`` have ``vec_id``, ``label`` and ``vector`` (an array
    of integers).  Scores are inner products with the anchor; equal scores rank by
    ``vec_id``.  An anchor's positives are the ``positives`` best other rows with its
    label.  Negatives have another label and a score between ``low`` and ``high``
    percent of the positive's; the ``negatives`` best of them are returned.  Nulls,
    and vectors of another length than most have, take no part.  Repeated rows each
    count; an anchor without positives, and an empty table, give no rows.

    Vectors and anchors are dealt into blocks of bounded size, whatever their
    labels, and each pair of blocks is searched by itself.  Angles to a few
    reference directions, stored with each vector, bound its score, so only
    vectors that may lie in a window are multiplied out.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    lengths = vectors.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = lengths["n"] if lengths else 0
    usable = (F.size("vector") == dims) & F.expr("vec_id is not null and label is not null")
    columns = ["vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")]
    vectors, anchors = vectors.where(usable).select(columns), anchors.where(usable).select(columns)
    picked = [r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vector").limit(DIRECTIONS).collect()]
    directions = np.array(picked, float).reshape(len(picked), dims)
    directions /= np.maximum(np.linalg.norm(directions, axis=1), 1)[:, None]

    def dealt(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-df.count() // size))
        place = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
        return stored(_measured(df, directions).withColumn(name, place), name), blocks

    (points, blocks), (asked, shares) = dealt(vectors, BLOCK, "block"), dealt(anchors, ANCHORS, "share")
    points = points.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    close = points.groupBy("block", "share").cogroup(asked.select("*", everywhere).groupBy("block", "share")).applyInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long")
    rank = F.row_number().over(W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = close.withColumn("rank", rank).where(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(asked.join(best, "vec_id"), "anchors").select("*", everywhere)
    near = points.groupBy("block", "share").cogroup(asked.groupBy("block", "share")).applyInArrow(
        _negatives(negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return near.select("anchor_id", "positive_id", rank.alias("rank"), "negative_id", "positive_score", "negative_score").where(
        F.col("rank") <= negatives)


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of the ``embeddings`` table.

    Components are rounded down to 256ths.  Labels of every seventh row are
    moved on by one, which puts some wrong labels among the right ones.  Rows
    with a null or non-finite component, or without a label, take no part.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(finite("embedding") & F.col("label").isNotNull())
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", label.alias("label"), F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
