"""Exact top-k search by inner product with M-trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockcount.llm.common import stored

PAGE = 128        # entries of a node
TREE = 16_384     # vectors in one tree, and queries searched together
SLACK = 1e-6      # kept between bounds and distances for rounding


@dataclass
class Node:
    """A page of the tree: its centre, covering radius, and each entry's distance to the centre."""

    centre: np.ndarray
    radius: float
    entries: np.ndarray
    to_centre: np.ndarray


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _pages(points: np.ndarray) -> list[np.ndarray]:
    """Cut points into pages of neighbours: halve along the direction between two far ones."""
    pending, done = [np.arange(len(points))], []
    while pending:
        part = pending.pop()
        if len(part) <= PAGE:
            done.append(part)
            continue
        far = part[((points[part] - points[part[0]]) ** 2).sum(axis=1).argmax()]
        other = part[((points[part] - points[far]) ** 2).sum(axis=1).argmax()]
        order = part[np.argsort(points[part] @ (points[far] - points[other]), kind="stable")]
        pending += [order[:len(order) // 2], order[len(order) // 2:]]
    return done


def build_tree(points: np.ndarray) -> list[list[Node]]:
    """Levels of nodes, leaves first; the entries of upper nodes are nodes of the level below."""
    levels, centres, radii = [], points, np.zeros(len(points))
    while not levels or len(centres) > 1:
        nodes = []
        for entries in _pages(centres):
            centre = centres[entries].mean(axis=0)
            to_centre = _distances(centres[entries], centre[None])[:, 0]
            nodes.append(Node(centre, float((to_centre + radii[entries]).max()), entries, to_centre))
        levels.append(nodes)
        centres, radii = np.array([n.centre for n in nodes]), np.array([n.radius for n in nodes])
    return levels


def search(levels: list[list[Node]], points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest points of each query but itself: distances and positions, ties to smaller ids.

    Best first: each query opens the page whose centre and radius leave it the
    smallest possible distance, until that exceeds its k-th best so far.  In a
    page, the stored distance of an entry to the centre rules it out where the
    triangle inequality does.  Queries at the same page are compared with it together.
    """
    best = np.full((len(queries), k), np.inf)
    found = np.full((len(queries), k), -1)
    # Upper levels bound their children; a page is open to a query only if all above it are.
    least = np.zeros((len(queries), 1))
    for level in reversed(levels):
        centres = np.array([n.centre for n in level])
        own = np.maximum(_distances(queries, centres) - [n.radius for n in level], 0)
        if level is not levels[-1]:
            parent = np.empty(len(level), int)
            for i, node in enumerate(above):
                parent[node.entries] = i
            own = np.maximum(own, least[:, parent])
        least, above = own, level
    leaves = levels[0]
    order = np.argsort(least, axis=1)
    alive = np.arange(len(queries))
    for turn in range(len(leaves)):
        page = order[alive, turn]
        alive = alive[least[alive, page] <= best[alive, -1] + SLACK]
        if not len(alive):
            break
        page = order[alive, turn]
        by_page = alive[np.argsort(page, kind="stable")]
        bounds = np.searchsorted(np.sort(page), np.arange(len(leaves) + 1))
        for i in np.unique(page):
            at, node = by_page[bounds[i]:bounds[i + 1]], leaves[i]
            to_centre = _distances(queries[at], node.centre[None])
            useful = np.abs(to_centre - node.to_centre) <= best[at, -1:] + SLACK
            entries = node.entries[useful.any(axis=0)]
            if not len(entries):
                continue
            near = _distances(queries[at], points[entries])
            near[query_ids[at][:, None] == ids[entries]] = np.inf
            values = np.hstack([best[at], near])
            places = np.hstack([found[at], np.broadcast_to(entries, near.shape)])
            # Distances are rounded so that equal scores tie, then the smaller id wins.
            rank = np.lexsort((np.where(places < 0, np.iinfo(np.int64).max, ids[places]), np.round(values ** 2)), axis=1)[:, :k]
            best[at], found[at] = np.take_along_axis(values, rank, 1), np.take_along_axis(places, rank, 1)
    return best, found


def _search_block(k: int, largest: int):
    def run(key: tuple, points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if points.empty or queries.empty:
            return pd.DataFrame(columns=columns).astype("int64")
        ids, query_ids = points["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        x, q = np.stack(points["vector"]).astype(float), np.stack(queries["vector"]).astype(float)
        # One more coordinate gives all points the same length, so that the
        # nearest point is the one with the largest inner product.
        lifted = np.hstack([x, np.sqrt(np.maximum(largest - (x * x).sum(axis=1), 0))[:, None]])
        level_queries = np.hstack([q, np.zeros((len(q), 1))])
        _, found = search(build_tree(lifted), lifted, ids, level_queries, query_ids, k)
        rows, ranks = np.nonzero(found >= 0)
        at = found[rows, ranks]
        scores = (x[at] * q[rows]).sum(axis=1)
        return pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[at], "score": scores.astype("int64")})
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner product.

    Both have ``vec_id`` and ``vector`` (an array of integers, all as long).
    A row isn't its own answer, nor is any other with its id; ties go to the
    smaller ``vec_id``.  Null vectors, and vectors of another length than most
    have, take no part.

    Vectors are dealt into trees and queries into blocks of bounded size.
    Each pair of them is searched by itself, and the best of a query's answers
    from all trees stay.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``.
    """
    lengths = vectors.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = F.col("vector").isNotNull() & (F.size("vector") == (lengths["n"] if lengths else 0))
    dealt = lambda df, n: F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(n)).cast("int")
    vectors, queries = vectors.where(usable), queries.where(usable)
    trees, blocks = -(-vectors.count() // TREE) or 1, -(-queries.count() // TREE) or 1
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    largest = vectors.agg(F.max(square)).first()[0] or 0
    points = stored(vectors.select("vec_id", "vector", dealt(vectors, trees).alias("tree")), "vectors")
    asked = stored(queries.select("vec_id", "vector", dealt(queries, blocks).alias("block")), "queries")
    points = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    found = points.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInPandas(
        _search_block(k, largest), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches in the ``embeddings`` table for every twentieth vector of it.

    Components are rounded down to 64ths.  Vectors with a null or non-finite
    component take no part.
    """
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = rows.where(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
