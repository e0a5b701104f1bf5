"""Removing lines that many documents share.

Every line has a key: the line without white space at its ends, A-Z in lower
case. Spark counts in how many documents each key occurs. Keys that reach the
limit go into a sharded minimal perfect hash: each shard maps its keys to
0..n-1 without gaps and without storing them, and keeps a compact fingerprint
and count per key. Documents probe these arrays; lines are never joined.

A line can go from all its documents, or stay in the one with the smallest id.
Then of many copies of a document one keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import hasharrays, textarrays
from tallyhouse.session import run_folder

NEW_LINE = ord("\n")
NO_ID = 2**63 - 1


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and how many lines stand before each text."""
    breaks = np.flatnonzero(data == NEW_LINE)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    return starts, ends, np.searchsorted(breaks, offsets) + np.arange(len(offsets))


def line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Lines as in ``split_lines``, two independent hashes of each key, and its length in code points."""
    starts, ends, first = split_lines(data, offsets)
    word_starts, word_ends, _ = textarrays.words(data, offsets)
    a, b = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    filled = b > a
    key_starts, key_ends = starts.copy(), starts.copy()
    key_starts[filled], key_ends[filled] = word_starts[a[filled]], word_ends[b[filled] - 1]
    lower = textarrays.LOWER[data]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return (starts, ends, first, textarrays.span_hashes(lower, key_starts, key_ends),
            textarrays.firm_hashes(lower, key_starts, key_ends), points[key_ends] - points[key_starts])


def _ids(keeper: str | None) -> Column:
    """The ids that say which document keeps a line; those without one come last."""
    return F.coalesce(F.col(f"`{keeper}`").cast("long"), F.lit(NO_ID)) if keeper else F.lit(NO_ID)


def count_lines(docs: DataFrame, text: str, min_chars: int = 1, keeper: str | None = None) -> DataFrame:
    """In how many documents each line key occurs: ``line``, ``check`` (its two hashes), ``docs`` and ``first``.

    ``first`` is the smallest value of the column ``keeper`` among these documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], batch.column(1).to_numpy()
            for begin, _, data, offsets in textarrays.blocks(batch.column(0)):
                _, _, first, line, check, size = line_keys(data, offsets)
                doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
                once = np.unique(textarrays.pair_hash(doc, line ^ textarrays.mix(check)), return_index=True)[1]
                once = once[size[once] >= min_chars]
                found.append((line[once], check[once], ids[begin + doc[once].astype(np.int64)]))
            if found:
                line, check, id = (np.concatenate(x) for x in zip(*found))
                by_id = np.argsort(id, kind="stable")  # so the first place of a key is that of its smallest id
                line, check, id = line[by_id], check[by_id], id[by_id]
                _, at, n = np.unique(line ^ textarrays.mix(check), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(line[at].view(np.int64)), pa.array(check[at].view(np.int64)), pa.array(n), pa.array(id[at])],
                    ["line", "check", "docs", "first"])

    texts = docs.select(F.col(f"`{text}`").cast("string"), _ids(keeper))
    return (textarrays.map_arrow(texts, count, "line long, check long, docs long, first long")
            .groupBy("line", "check").agg(F.sum("docs").alias("docs"), F.min("first").alias("first")))


def _level_hashes(line: np.ndarray, check: np.ndarray, level: int) -> np.ndarray:
    return textarrays.mix(line + textarrays.mix(check + np.uint64(level)))


def perfect_hash(line: np.ndarray, check: np.ndarray) -> dict[str, np.ndarray]:
    """A minimal perfect hash of distinct pairs of 64-bit hashes, as bits by level.

    On each level every remaining key picks one bit of about twice as many; keys
    that pick a bit alone keep it, the others go on to the next level. A key's
    place is the number of set bits before its own.
    """
    levels, sizes, level = [], [], 0
    while len(line):
        size = 64 * (len(line) // 32 + 1)
        at = (_level_hashes(line, check, level) % np.uint64(size)).astype(np.int64)
        level_bits = np.bincount(at, minlength=size) == 1
        levels.append(level_bits)
        sizes.append(size)
        line, check = line[~level_bits[at]], check[~level_bits[at]]
        level += 1
    return textarrays.ranked_bits(np.concatenate(levels or [np.zeros(0, bool)])) | {"sizes": np.array(sizes, np.int64)}


def places(hashed: dict[str, np.ndarray], line: np.ndarray, check: np.ndarray) -> np.ndarray:
    """The place of each key; for keys that weren't hashed, some place or -1."""
    found = np.full(len(line), -1, np.int64)
    left, begin = np.arange(len(line)), 0
    for level, size in enumerate(hashed["sizes"]):
        at = (_level_hashes(line[left], check[left], level) % np.uint64(size)).astype(np.int64) + begin
        hit, before = textarrays.bit_and_rank(hashed, at)
        found[left[hit]] = before[hit]
        left, begin = left[~hit], begin + int(size)
    return found


def _pack(rows: pa.Table, bits: int) -> dict[str, np.ndarray]:
    line, check = (rows[c].to_numpy().view(np.uint64) for c in ("line", "check"))
    hashed = perfect_hash(line, check)
    at = places(hashed, line, check)
    prints, counts, firsts = np.zeros(len(line), np.uint64), np.zeros(len(line), np.uint32), np.zeros(len(line), np.int64)
    prints[at], counts[at], firsts[at] = check, np.minimum(rows["docs"].to_numpy(), 2**32 - 1), rows["first"].to_numpy()
    return hashed | {"prints": prints, "counts": counts, "firsts": firsts}


def shared_lines(docs: DataFrame, text: str, min_docs: int, min_chars: int = 1,
                 keeper: str | None = None) -> hasharrays.Shards:
    """The sharded perfect hash of all line keys that at least ``min_docs`` documents hold."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "shared-lines")
    count_lines(docs, text, min_chars, keeper).filter(F.col("docs") >= min_docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    return hasharrays.write_shards(counts, "line", counts.count(), f"{folder}/arrays", _pack)


def document_counts(shards: hasharrays.Shards, line: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In how many documents each line key occurs, 0 where that is below the limit, and the smallest id of these."""
    counts, firsts = np.zeros(len(line), np.int64), np.full(len(line), NO_ID)
    for which, arrays in shards.parts(line):
        if len(arrays["prints"]):
            at = places(arrays, line[which], check[which])
            same = (at >= 0) & (arrays["prints"][at] == check[which])
            counts[which[same]], firsts[which[same]] = arrays["counts"][at[same]], arrays["firsts"][at[same]]
    return counts, firsts


def drop_shared_lines(docs: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1,
                      keep: list[str] | None = None, keeper: str | None = None) -> DataFrame:
    """Remove lines whose key occurs in ``min_docs`` documents or more.

    They go from all of these documents; with ``keeper``, a column of whole
    numbers, they stay in the document where it is smallest. Keys shorter than ``min_chars`` code points always stay. Returns the struct
    columns ``row`` (the columns in ``keep``, default all) and ``found``:
    ``text`` (the other lines, joined by line feeds), ``n_lines`` (before) and
    ``n_dropped``. A null or empty text is one empty line and becomes an empty
    text; an empty table gives an empty table. Rows are kept, repeated ones too.
    """
    shards = shared_lines(docs, text, min_docs, min_chars, keeper)

    def make():
        def drop(column: pa.Array, ids: pa.Array) -> dict:
            texts, lines, dropped, ids = [], [], [], ids.to_numpy()
            for begin, _, data, offsets in textarrays.blocks(column):
                starts, ends, first, line, check, size = line_keys(data, offsets)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                counts, firsts = document_counts(shards, line, check)
                stays = (counts < min_docs) | (size < min_chars)
                if keeper:
                    stays |= firsts == ids[begin + doc]
                kept_before = np.concatenate([[0], np.cumsum(stays)])
                joined = stays & (kept_before[:-1] > kept_before[first[doc]])  # another kept line comes before
                # a kept line takes the line feed before it along, but for the first
                begins = starts[stays] - joined[stays]
                out, at = textarrays.take_spans(data, begins, ends[stays])
                texts.append(textarrays.string_array(out, at[kept_before[first]]))
                lines.append(np.diff(first))
                dropped.append(np.diff(first) - np.diff(kept_before[first]))
            return {"text": pa.concat_arrays(texts), "n_lines": np.concatenate(lines),
                    "n_dropped": np.concatenate(dropped)}

        return drop

    return textarrays.with_found(docs, text, make, "text string, n_lines long, n_dropped long", keep, (_ids(keeper),))
