"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import textarrays

EDGES = "a long, b long"
FOREST_EDGES = 1 << 20


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of ``parent`` that hold a[i] and b[i]; every node then points at its smallest."""
    while len(a):
        left, right = parent[a], parent[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges by stars with the same components, a bounded number of edges at a time."""
    held: list[np.ndarray] = []

    def stars() -> pa.RecordBatch:
        nodes, at = np.unique(np.concatenate(held, axis=1), return_inverse=True)
        at = at.reshape(2, -1)
        parent = np.arange(len(nodes))
        join_roots(parent, at[0], at[1])
        leaf = np.flatnonzero(parent != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[leaf]), pa.array(nodes[parent[leaf]])], ["a", "b"])

    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        if sum(x.shape[1] for x in held) >= FOREST_EDGES:
            yield stars()
            held.clear()
    if held:
        yield stars()


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node each node can reach: one row (a: node, b: smallest) per node that isn't itself the smallest.

    ``edges`` has long columns ``a`` and ``b``. Works by star contraction: each
    pass links every node's neighbours to its smallest neighbour, first the
    larger ones, then the smaller ones, until nothing changes; the number of
    passes grows with the logarithm of the longest path. A node with very many
    neighbours only enters aggregates and joins that Spark can split. Each pass
    is written to ``folder`` in shared storage, so lost executors cost one pass.
    """
    spark = edges.sparkSession
    textarrays.map_arrow(edges.filter("a != b"), _thin, EDGES).write.parquet(f"{folder}/0")
    step, before = 0, None
    while True:
        now = spark.read.schema(EDGES).parquet(f"{folder}/{step}")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return now
        before, step = state, step + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller.union(least).distinct().write.parquet(f"{folder}/{step}")
