"""Choosing texts like a target sample by importance resampling.

Two generative models of hashed word n-grams, one of good texts and one of all
texts, give each text a weight: how much likelier its n-grams are under the
first. The texts with the largest weights plus Gumbel noise are a sample without
replacement, drawn in proportion to the weights' exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import textarrays
from tallyhouse.session import run_folder

BUCKET_BITS = 18
SHARPNESS = 4.0
TARGET_TEXTS = 20_000
SORTED_AT_ONCE = 10_000


def buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and pairs of neighbouring words, and how many stand before each text."""
    starts, ends, first = textarrays.words(data, offsets)
    hashes = textarrays.span_hashes(textarrays.LOWER[data], starts, ends)
    # Each word is followed by its pair with the word before it; a text's first word has none.
    pairs = textarrays.pair_hash(hashes[:-1], hashes[1:])
    both = np.stack([hashes, np.concatenate([hashes[:1], pairs])], axis=1).ravel()
    opens = np.zeros(len(both), bool)
    opens[2 * first[:-1][np.diff(first) > 0] + 1] = True
    before = np.concatenate([[0], np.cumsum(~opens)])
    return (both[~opens] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), before[2 * first]


def log_ratios(docs: DataFrame, text: str, target: str) -> np.ndarray:
    """Per bucket, log of its share in the texts flagged ``target`` over its share in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            flags = batch.column(1).to_numpy(zero_copy_only=False)
            for a, b, data, offsets in textarrays.blocks(batch.column(0)):
                found, first = buckets(data, offsets)
                total[0] += np.bincount(found, minlength=1 << BUCKET_BITS)
                total[1] += np.bincount(found[np.repeat(flags[a:b], np.diff(first))], minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x[used]) for x in total)], ["bucket", "every", "good"])

    texts = docs.select(F.col(f"`{text}`").cast("string"), F.col(target))
    sums = textarrays.map_arrow(texts, count, "bucket long, every long, good long").groupBy("bucket").agg(
        F.sum("every").alias("every"), F.sum("good").alias("good"))
    every, good = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    sums = sums.toArrow()  # one row per bucket at most
    every[sums["bucket"].to_numpy()] = sums["every"].to_numpy()
    good[sums["bucket"].to_numpy()] = sums["good"].to_numpy()
    # Both counts as if from texts as many as the target's, plus one, so rare n-grams weigh little.
    return np.log(good + 1) - np.log(every * (good.sum() / max(1, every.sum())) + 1)


def _cut(scored: DataFrame, k: int) -> tuple[float, int | None]:
    """The key and id of the k-th row by falling key, then id."""
    low, high, above = *scored.agg(F.min("key"), F.max("key")).first(), 0
    while True:
        inside = scored.filter(F.col("key").between(low, high))
        if low == high:
            return low, None
        if inside.count() <= SORTED_AT_ONCE:
            return tuple(inside.select("key", "id").orderBy(F.desc("key"), F.desc("id")).collect()[k - above - 1])
        width = (high - low) / 1000
        step = F.least(F.floor((F.lit(high) - F.col("key")) / width), F.lit(999))
        for row in inside.groupBy(step.alias("step")).agg(
                F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("step").collect():
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n


def resample(docs: DataFrame, good: DataFrame, share: float, id: str = "doc_id", text: str = "text", seed: int = 1,
             target_texts: int = TARGET_TEXTS, sharpness: float = SHARPNESS) -> DataFrame:
    """Per row: ``id``, ``weight`` and ``kept``, true for ``share`` of the rows.

    ``good`` has the ids of texts to learn the target from; about
    ``target_texts`` of them are used, drawn at random. All texts count for the
    other model. A weight is the sum of a text's log ratios over the square root
    of their number, since neighbouring n-grams tell little anew, times
    ``sharpness``: the larger it is, the less the noise decides. A text without
    words, or null, weighs 0. Rows that share an id get the same noise. Without
    good texts all weights rest on noise alone; an empty table gives an empty one.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "importance")
    ids = good.select(F.col(f"`{id}`").alias("id")).dropna().distinct()
    n_good = ids.count()
    chosen = ids.filter(F.xxhash64("id", F.lit(seed)) % 1_000_000 / 1e6 < 2 * min(1.0, target_texts / max(1, n_good)) - 1)
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    flagged = texts.join(F.broadcast(chosen.withColumn("good", F.lit(True))), "id", "left") \
        .select("text", F.coalesce("good", F.lit(False)).alias("good"))
    ratios = log_ratios(flagged, "text", "good") if n_good else np.zeros(1 << BUCKET_BITS)

    def make():
        def weigh(column: pa.Array) -> dict:
            weights = []
            for _, _, data, offsets in textarrays.blocks(column):
                found, first = buckets(data, offsets)
                weights.append(sharpness * textarrays.sums(ratios[found], first) / np.sqrt(np.maximum(np.diff(first), 1)))
            return {"weight": np.concatenate(weights)}

        return weigh

    draw = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed + 1)), 11) + 0.5) / 2.0**53
    textarrays.with_found(texts, "text", make, "weight double", ["id"]).select("row.id", "found.weight") \
        .withColumn("key", F.col("weight") - F.log(-F.log(draw))).write.parquet(folder)
    scored = spark.read.parquet(folder)
    k = round(share * scored.count())
    if not k:
        return scored.select("id", "weight", F.lit(False).alias("kept"))
    key, last = _cut(scored, k)
    kept = F.col("key") > key
    kept |= (F.col("key") == key) & (F.lit(True) if last is None else F.coalesce(F.col("id") >= last, F.lit(False)))
    return scored.select("id", "weight", kept.alias("kept"))
