"""Connected components of graphs that never span more than one group.

Shelf adjacency only links tasks of the same bay on the same day, so every
component lies inside one such group, whose size geometry bounds.  Nodes and
edges of a group are brought together by hash partitioning on the group key
and sorting within partitions; one ``mapInPandas`` pass then labels
components with a union-find, batch by batch, carrying only the rows of the
group still open at a batch boundary.  Python runs once per Arrow batch, not
once per group, and all counting and ranking of the components is left to
Spark afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _label(chunk: pd.DataFrame) -> pd.DataFrame:
    """Node rows of ``chunk`` with ``_comp`` = smallest node id of their component."""
    nodes = chunk[chunk["_kind"] == "n"]
    parent = {i: i for i in nodes["_id"]}

    def find(x: str) -> str:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    edges = chunk[chunk["_kind"] == "e"]
    for a, b in zip(edges["_a"], edges["_b"]):
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                if rb < ra:
                    ra, rb = rb, ra
                parent[rb] = ra
    out = nodes.drop(columns=["_kind", "_a", "_b"]).copy()
    out["_comp"] = [find(i) for i in out["_id"]]
    return out


def _labeller(group_cols: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            if batch.empty:
                continue
            last = batch[group_cols].iloc[-1]
            open_rows = (batch[group_cols] == last).all(axis=1)
            pending = batch[open_rows]
            done = batch[~open_rows]
            if not done.empty:
                yield _label(done)
        if pending is not None and not pending.empty:
            yield _label(pending)
    return run


def component_labels(nodes: DataFrame, edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Label each node with its component (the smallest node id in it).

    ``nodes`` needs ``group_cols``, a string ``_id`` unique per node, and any
    payload columns; ``edges`` needs ``group_cols`` and string ``_a``, ``_b``.
    Returns the node rows with a string column ``_comp``.
    """
    payload = [c for c in nodes.columns if c not in group_cols and c != "_id"]
    n = nodes.select(*group_cols, F.lit("n").alias("_kind"), "_id",
                     F.lit(None).cast("string").alias("_a"),
                     F.lit(None).cast("string").alias("_b"), *payload)
    e = edges.select(*group_cols, F.lit("e").alias("_kind"), F.lit(None).cast("string").alias("_id"),
                     "_a", "_b", *[F.lit(None).cast(nodes.schema[c].dataType).alias(c) for c in payload])
    both = n.unionByName(e).repartition(*group_cols).sortWithinPartitions(*group_cols)
    out_schema = T.StructType(
        [nodes.schema[c] for c in group_cols] + [T.StructField("_id", T.StringType())]
        + [nodes.schema[c] for c in payload] + [T.StructField("_comp", T.StringType())])
    return both.mapInPandas(_labeller(group_cols), out_schema)
