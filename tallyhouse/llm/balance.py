"""Dealing documents into shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form groups that stay together. Tasks difference their
groups in blocks of bounded size: every group starts as a partial partition with
all its bytes in one part, and the two partial partitions with the largest spread
are combined again and again, the largest part of one with the smallest of the
other. The blocks' results, one short row each, are combined in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import hasharrays, textarrays
from tallyhouse.llm.numbering import number_within
from tallyhouse.session import run_folder

GROUPS_AT_ONCE = 1 << 17  # differencing them takes about 130 MB


def difference(partials: list[list[int]], parts: int) -> np.ndarray:
    """Combine partial partitions; returns in which part each one's parts end up, a row for each.

    A partial partition is a list of its parts' sizes; missing ones are empty.
    """
    n = len(partials)
    if not n:
        return np.zeros((0, parts), np.int64)
    orders = np.empty((n - 1, 2, parts), np.int64)
    joined = np.empty((n - 1, 2), np.int64)
    heap = []
    for node, sizes in enumerate(partials):
        sizes = [*sizes, *[0] * (parts - len(sizes))]
        heap.append((min(sizes) - max(sizes), node, sizes))
    heapq.heapify(heap)
    for step in range(n - 1):
        _, a, left = heapq.heappop(heap)
        _, b, right = heap[0]
        down = sorted(range(parts), key=left.__getitem__, reverse=True)
        up = sorted(range(parts), key=right.__getitem__)
        sizes = [left[i] + right[j] for i, j in zip(down, up)]
        orders[step], joined[step] = (down, up), (a, b)
        heapq.heapreplace(heap, (min(sizes) - max(sizes), n + step, sizes))
    ends = np.empty((2 * n - 1, parts), np.int64)
    ends[-1] = np.arange(parts)
    for step in reversed(range(n - 1)):
        for side in (0, 1):
            ends[joined[step, side], orders[step, side]] = ends[n + step]
    return ends[:n]


def deal_by_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text", shards: int = 16) -> DataFrame:
    """Give every document a shard, so that the shards' bytes are nearly equal.

    A document's size is its text's UTF-8 bytes plus 1. Equal texts get the same
    shard; a null text counts as an empty one. Returns ``id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot`` (0, 1, 2, ... in each shard), a row
    for each row of ``docs``, repeated ones too. An empty table gives an empty one.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "shards")
    text_or_none = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    docs.select(F.col(f"`{id}`").alias("id"), F.xxhash64(text_or_none).alias("text_hash"),
                F.crc32(text_or_none).alias("text_crc32"),
                (F.octet_length(text_or_none) + 1).cast("long").alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], TaskContext.get().partitionId() << 32

        def dealt() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            part = difference([[b] for b in rows["bytes"].to_pylist()], shards)[:, 0]
            columns = [rows["text_hash"], rows["bytes"], np.full(len(part), block), part]
            return pa.Table.from_arrays(columns, ["text_hash", "bytes", "block", "part"]).to_batches()[0]

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= GROUPS_AT_ONCE:
                yield dealt()
                held, block = [], block + 1
        if held:
            yield dealt()

    groups = sizes.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    kinds = "text_hash long, bytes long, block long, part long"
    textarrays.map_arrow(groups, local, kinds).write.parquet(f"{folder}/groups")
    groups = spark.read.schema(kinds).parquet(f"{folder}/groups")

    partials: dict[int, list[int]] = {}  # one short list per block
    for row in groups.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")).collect():
        partials.setdefault(row.block, [0] * shards)[row.part] = row.bytes
    ends = difference(list(partials.values()), shards)
    dealt = spark.createDataFrame([(b, p, int(s)) for b, to in zip(partials, ends) for p, s in enumerate(to)],
                                  "block long, part long, shard long")
    shard_of = hasharrays.lookup(groups.join(dealt, ["block", "part"]).select(
        F.col("text_hash").alias("key"), F.col("shard").alias("value")), f"{folder}/shards")
    placed = sizes.select("id", "size", "text_crc32", shard_of(F.col("text_hash")).cast("int").alias("shard"))
    return number_within(placed, "shard", "slot", f"{folder}/slots")
