"""Near duplicates by SimHash fingerprints that differ in few bits.

Fingerprints within ``distance`` bits are found by deletion variants: the bits
are cut into so few segments that one of them differs by at most one bit. Each
fingerprint is filed under every segment with each one of its bits blanked out,
so two such fingerprints meet under an equal key and are then compared. Keys
shared by very many fingerprints are cut again by the bits they leave free, so
no task compares more than a bounded number at once and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import hasharrays, textarrays
from tallyhouse.llm.components import connected, join_roots
from tallyhouse.session import run_folder

SEED = 42
LARGEST_DISTANCE = 3
COMPARED_AT_ONCE = 2048
ROWS_AT_ONCE = 1 << 18
FILED = "key long, free long, fingerprint long, id long"


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``size`` words, joined by spaces, and how many stand before each text.

    A text of fewer words, but some, has one shingle: all of them.
    """
    starts, ends, first = textarrays.words(data, offsets)
    spaced, at = textarrays.take_spans(np.append(textarrays.LOWER[data], np.uint8(32)), starts, ends + 1)
    spaced[at[1:] - 1] = 32
    n_words = np.diff(first)
    counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
    before = np.concatenate([[0], np.cumsum(counts)])
    begin = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], counts)
    end = np.minimum(begin + size, np.repeat(first[1:], counts))
    text = spaced.tobytes()
    spans = map(slice, at[begin].tolist(), (at[end] - 1).tolist())
    hashes = map(xxhash.xxh64_intdigest, map(text.__getitem__, spans), repeat(SEED))
    return np.fromiter(hashes, np.uint64, int(before[-1])), before


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the bits that are set in over half its hashes; 0 without any."""
    counts = np.diff(first)
    filled = np.flatnonzero(counts)
    result = np.zeros(len(counts), np.uint64)
    if not len(filled):
        return result
    # Sum eight bits at once, each in a byte of its own, over at most 255 hashes.
    runs = -(-counts[filled] // 255)
    before = np.concatenate([[0], np.cumsum(runs)])
    begin = (np.arange(before[-1]) - np.repeat(before[:-1], runs)) * 255 + np.repeat(first[:-1][filled], runs)
    ones = np.empty((len(begin), 8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        ones[:, bit] = np.add.reduceat(lanes, begin).view(np.uint8).reshape(-1, 8)
    ones = np.add.reduceat(ones, before[:-1], axis=0)
    value = np.uint64(1) << (np.arange(8)[:, None] + 8 * np.arange(8)).astype(np.uint64)
    result[filled] = np.where(2 * ones > counts[filled][:, None, None], value, np.uint64(0)).sum((1, 2), np.uint64)
    return result


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Struct columns ``row`` and ``found`` with ``fingerprint``, a long. Texts without words have 0."""

    def make():
        def run(column: pa.Array) -> dict:
            found = [majority_bits(*shingle_hashes(data, offsets, shingle))
                     for _, _, data, offsets in textarrays.blocks(column)]
            return {"fingerprint": np.concatenate(found).view(np.int64)}

        return run

    return textarrays.with_found(docs, text, make, "fingerprint long", keep)


def _cut(free: int, segments: int) -> list[int]:
    """Masks that share out the bits of ``free``."""
    bits = [i for i in range(64) if free >> i & 1]
    size = -(-len(bits) // segments)
    return [sum(1 << i for i in bits[k:k + size]) for k in range(0, len(bits), size)]


def _file_variants(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, free, prints, ids = (c.to_numpy().view(np.uint64) for c in batch.columns)
            for mask in np.unique(free):
                rows = np.flatnonzero(free == mask)
                for segment in _cut(int(mask), distance // 2 + 1):
                    wild = np.array([1 << i for i in range(64) if segment >> i & 1], np.uint64)
                    kept = (prints[rows, None] & np.uint64(segment)) | wild
                    keys = textarrays.pair_hash(textarrays.pair_hash(key[rows, None], kept), wild)
                    columns = (keys, np.full(keys.shape, int(mask) & ~segment, np.uint64),
                               np.broadcast_to(prints[rows, None], keys.shape),
                               np.broadcast_to(ids[rows, None], keys.shape))
                    yield pa.RecordBatch.from_arrays([pa.array(c.ravel().view(np.int64)) for c in columns],
                                                     ["key", "free", "fingerprint", "id"])

    return run


def _compare(distance: int):
    """Link rows with equal keys, which come one after the other; pass on keys with too many rows."""

    def links(key: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parent, left, step = np.arange(len(key)), np.arange(len(key) - 1), 1
        held, size = [], 0
        while len(left):
            left = left[left + step < len(key)]
            left = left[key[left + step] == key[left]]
            near = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
            held.append((near, near + step))
            size += len(near)
            step += 1
            if size > ROWS_AT_ONCE or not len(left):
                join_roots(parent, *(np.concatenate(x) for x in zip(*held)))
                held, size = [], 0
        leaf = np.flatnonzero(parent != np.arange(len(key)))
        return ids[leaf], ids[parent[leaf]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)
        crowded = None  # a key with too many rows, whose rows are passed on as they come

        def result(a: np.ndarray, b: np.ndarray | None, rows: np.ndarray | None = None) -> pa.RecordBatch:
            n = len(a) if rows is None else rows.shape[1]
            none = pa.nulls(n, pa.int64())
            columns = [pa.array(a), pa.array(b), none, none, none, none] if rows is None \
                else [none, none, *map(pa.array, rows)]
            return pa.RecordBatch.from_arrays(columns, ["a", "b", "key", "free", "fingerprint", "id"])

        def settle(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            _, at, n = np.unique(rows[0], return_inverse=True, return_counts=True)
            many = n[at] > COMPARED_AT_ONCE
            if many.any():
                yield result(None, None, rows[:, many])
            few = rows[:, ~many & (n[at] > 1)]
            if few.shape[1]:
                yield result(*links(few[0], few[2].view(np.uint64), few[3]))

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if crowded is not None:
                same = rows[0] == crowded
                if same.any():
                    yield result(None, None, rows[:, same])
                rows = rows[:, ~same]
            held = np.concatenate([held, rows], axis=1)
            if held.shape[1] >= ROWS_AT_ONCE:
                last = int(np.searchsorted(held[0], held[0, -1]))  # the last key may go on
                if held.shape[1] - last > COMPARED_AT_ONCE:
                    crowded, last = held[0, -1], held.shape[1]
                yield from settle(held[:, :last])
                held = held[:, last:]
        if held.shape[1]:
            yield from settle(held)

    return run


def group(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Groups of fingerprints linked by ``distance`` differing bits or fewer, directly or over others.

    ``prints`` has distinct longs ``fingerprint`` and their ``id``; returns
    ``id`` and ``component_id``, the smallest id of its group, for ids that have
    a smaller one in their group.
    """
    if not 0 <= distance <= LARGEST_DISTANCE:
        raise ValueError(f"distance must be 0 to {LARGEST_DISTANCE}: a longer one leaves groups of unbounded size")
    spark, folder = prints.sparkSession, run_folder(prints.sparkSession, "near-duplicates")
    left = prints.select(F.lit(0).cast("long").alias("key"), F.lit(-1).cast("long").alias("free"), "fingerprint", "id")
    found, level = None, 0
    while True:
        filed = textarrays.map_arrow(left, _file_variants(distance), FILED)
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_keys = filed.repartition(parts, "key").sortWithinPartitions("key")
        textarrays.map_arrow(sorted_keys, _compare(distance), f"a long, b long, {FILED}") \
            .write.parquet(f"{folder}/level-{level}")
        seen = spark.read.schema(f"a long, b long, {FILED}").parquet(f"{folder}/level-{level}")
        links = seen.filter("a is not null").select("a", "b")
        found = links if found is None else found.union(links)
        left = seen.filter("a is null").select("key", "free", "fingerprint", "id")
        level += 1
        if left.isEmpty():
            return connected(found, f"{folder}/components").toDF("id", "component_id")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """Per document: ``id``, ``fingerprint`` (long) and ``component_id``, the smallest id it is linked to.

    Documents link if their fingerprints differ in ``distance`` bits or fewer;
    links carry on over other documents. Null texts and texts without words have
    fingerprint 0 and link like any other. Ids are integers; rows with a null id
    link nothing and get a null component. Rows that share an id are one
    document. An empty table gives an empty table.
    """
    folder = run_folder(docs.sparkSession, "fingerprints")
    fingerprints(docs, text, shingle, [id]).select(F.col(f"row.`{id}`").cast("long").alias("id"), "found.fingerprint") \
        .write.parquet(folder)
    prints = docs.sparkSession.read.schema("id long, fingerprint long").parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"), F.max("id").alias("last")).filter("id is not null")
    linked = distinct.join(group(distinct, distance), "id", "left").filter("component_id is not null or id < last")
    component = hasharrays.lookup(linked.select(F.col("fingerprint").alias("key"),
                                                F.coalesce("component_id", "id").alias("value")), f"{folder}-components")
    return prints.select("id", "fingerprint", F.when(
        F.col("id").isNotNull(), F.coalesce(component(F.col("fingerprint")), "id")).alias("component_id"))
