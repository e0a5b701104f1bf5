"""Packing tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of its documents' squared lengths). Documents go in by falling length, each into
the sequence that it fits under every capacity and that it leaves with the
smallest weighted residual norm. Only a document's length matters for that, so
the plan is made for the counts per length, which number at most one sequence's
tokens however many documents there are; then every piece looks up its place.

Each distinct word is tokenized once. This holds for tokenizers that split at
white space and drop it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import hasharrays, textarrays
from tallyhouse.llm.numbering import number_within
from tallyhouse.session import run_folder

WORDS_PER_SHARD = 1 << 17
ENCODED_AT_ONCE = 1 << 12
WEIGHTS = (1.0, 0.001, 0.001)
SLICES = 64  # tasks that may share the pieces of one length when these look up their places


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Lower-case bytes, starts, ends, words before each text, and hashes.

    Texts that hold "<|" keep their case, since special tokens' names are found before the tokenizer lowers it.
    """
    lower = textarrays.LOWER[data]
    marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    for doc in np.unique(np.searchsorted(offsets, marks, "right") - 1):
        lower[offsets[doc]:offsets[doc + 1]] = data[offsets[doc]:offsets[doc + 1]]
    starts, ends, first = textarrays.words(data, offsets)
    return lower, starts, ends, first, textarrays.span_hashes(lower, starts, ends)


def word_tokens(docs: DataFrame, text: str, tokenizer: str) -> hasharrays.Shards:
    """The token ids of every distinct word, in sharded hash arrays."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "word-tokens")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.uint64)
            for _, _, data, offsets in textarrays.blocks(batch.column(0)):
                lower, starts, ends, _, hashes = _words(data, offsets)
                keys, at = np.unique(hashes, return_index=True)
                if len(seen):
                    new = seen[np.minimum(np.searchsorted(seen, keys), len(seen) - 1)] != keys
                    keys, at = keys[new], at[new]
                seen = np.sort(np.concatenate([seen, keys]))
                words = textarrays.string_array(*textarrays.take_spans(lower, starts[at], ends[at]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), words.cast(pa.string())],
                                                 ["key", "word"])

    def pack(rows: pa.Table, bits: int) -> dict[str, np.ndarray]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        keys, order = hasharrays.sorted_rows(rows, "key")
        encode, words = Tokenizer.from_file(tokenizer).encode_batch_fast, rows["word"].take(pa.array(order))
        sizes, ids = [], []
        for begin in range(0, len(words), ENCODED_AT_ONCE):
            some = [x.ids for x in encode(words.slice(begin, ENCODED_AT_ONCE).to_pylist(), add_special_tokens=False)]
            sizes += map(len, some)
            ids.append(np.array([i for x in some for i in x], np.uint32))
        return hasharrays.index(keys, bits) | {"at": np.concatenate([[0], np.cumsum(sizes)]), "ids": np.concatenate(ids)}

    found = textarrays.map_arrow(docs.select(F.col(f"`{text}`").cast("string")), distinct, "key long, word string")
    found.distinct().write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    return hasharrays.write_shards(words, "key", words.count(), f"{folder}/tokens", pack, WORDS_PER_SHARD)


def token_ids(tokens: hasharrays.Shards, data: np.ndarray, offsets: np.ndarray, end: int) \
        -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each closed by ``end``, and where each text's ids start."""
    _, _, _, first, hashes = _words(data, offsets)
    sizes, found = np.zeros(len(hashes), np.int64), []
    for which, arrays in tokens.parts(hashes):
        at = hasharrays.find(arrays, tokens.bits, hashes[which])
        begin, stop = arrays["at"][at], arrays["at"][at + 1]
        sizes[which] = stop - begin
        found.append((which, arrays["ids"], begin, stop))
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    begins = np.cumsum(sizes) - sizes + doc  # each earlier text adds one end
    at = np.concatenate([[0], np.cumsum(textarrays.sums(sizes, first) + 1)])
    ids = np.full(at[-1], end, np.uint32)
    for which, source, begin, stop in found:
        values, before = textarrays.take_spans(source, begin, stop)
        ids[np.arange(len(values)) + np.repeat(begins[which] - before[:-1], stop - begin)] = values
    return ids, at


def pieces(docs: DataFrame, text: str, tokenizer: str, most: int, end: int, keep: list[str] | None) -> DataFrame:
    """Struct columns ``row`` and ``found``: ``pieces``, the document's runs of at most ``most`` ids."""
    tokens = word_tokens(docs, text, tokenizer)

    def make():
        def cut(column: pa.Array) -> dict:
            counts, starts, lengths, sums = [], [], [], []
            for _, _, data, offsets in textarrays.blocks(column):
                ids, at = token_ids(tokens, data, offsets, end)
                n = -(-np.diff(at) // most)
                start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * most
                begin = start + np.repeat(at[:-1], n)
                stop = np.minimum(begin + most, np.repeat(at[1:], n))
                view = memoryview(ids.astype("<u4").view(np.uint8))
                sums.append(np.array([zlib.crc32(view[4 * a:4 * b]) for a, b in zip(begin.tolist(), stop.tolist())],
                                     np.int64))
                counts.append(n)
                starts.append(start)
                lengths.append(stop - begin)
            start = np.concatenate(starts)
            rows = pa.StructArray.from_arrays([pa.array(x) for x in (
                start // most, start, np.concatenate(lengths), np.concatenate(sums))],
                ["piece", "start", "length", "ids_crc32"])
            at = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            return {"pieces": pa.LargeListArray.from_arrays(at, rows)}

        return cut

    kind = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    return textarrays.with_found(docs, text, make, kind, keep)


def best_fit(counts: dict[int, int], tokens: int, documents: int, attention: int,
             weights: tuple[float, float, float] = WEIGHTS) -> dict[str, np.ndarray]:
    """Places for ``counts[n]`` documents of ``n`` tokens each, for every n.

    Sequences in the same state are handled together: a row of the result puts
    documents of one length, by their number within it, ``each`` to a sequence
    into the sequences from ``sequence`` on, behind the ``offset`` tokens there.
    """
    capacity = np.array([tokens, documents, attention], np.int64)
    scale = np.array(weights) / capacity
    left = np.zeros((0, 3), np.int64)  # what is left in each range of equally filled sequences
    begin, size = np.zeros(0, np.int64), np.zeros(0, np.int64)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, placed = np.array([length, 1, length * length]), 0
        while placed < counts[length]:
            rest = counts[length] - placed
            fits = np.flatnonzero((left >= need).all(1) & (size > 0))
            if len(fits):
                norm = (((left[fits] - need) * scale) ** 2).sum(1)
                best = fits[np.argmin(norm)]
                room, first, n = left[best], begin[best], size[best]
            else:
                if (need > capacity).any():
                    raise ValueError(f"a document of {length} tokens fits no sequence")
                best, room, first, n = None, capacity, opened, rest
            each = min(int((room // need).min()), rest)
            used = min(int(n), rest // each)
            plan.append((length, placed, first, each, tokens - room[0]))
            placed += used * each
            if best is None:
                opened += used
            else:
                begin[best] += used
                size[best] -= used
            left = np.vstack([left, room - each * need])
            begin, size = np.append(begin, first), np.append(size, used)
            live = size > 0
            left, begin, size = left[live], begin[live], size[live]
    rows = np.array(plan, np.int64).reshape(-1, 5)
    return dict(zip(("length", "number", "sequence", "each", "offset"), rows.T))


def pack(docs: DataFrame, tokenizer: str, text: str = "text", tokens: int = 2048, documents: int | None = None,
         attention: int | None = None, end: int = 0, keep: list[str] | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``tokens`` ids.

    A document is its text's ids by ``tokenizer`` (a file of the tokenizers
    library, at a path the executors can read), then ``end``. Longer ones are cut
    into pieces of ``tokens`` ids and a rest. ``documents`` and ``attention``
    limit a sequence further; by default neither is tighter than ``tokens``.
    Returns struct columns ``row`` and ``found`` (``piece``, ``start``,
    ``length``, ``ids_crc32``), and ``sequence_id`` and ``offset``, a row for
    each piece. Null and empty texts are one ``end``; repeated rows are packed
    each; an empty table gives an empty one.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "packing")
    cut = pieces(docs, text, tokenizer, tokens, end, keep)
    rows = cut.select("row", F.explode("found.pieces").alias("found")).withColumn("length", F.col("found.length"))
    rows.write.parquet(f"{folder}/cut")  # so that no task runs two Python workers, one to cut and one to number
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/cut")
    numbered = number_within(rows, "length", "number", f"{folder}/pieces")
    counts = spark.read.parquet(f"{folder}/pieces").groupBy("length").count().collect()  # at most ``tokens`` rows
    plan = best_fit({r["length"]: r["count"] for r in counts}, tokens, documents or tokens, attention or tokens**2)
    order = np.lexsort((plan["number"], plan["length"]))
    plan = {k: v[order] for k, v in plan.items()}
    steps = spark.createDataFrame(
        pa.table({"length": plan["length"], "first": plan["number"], "last": _next(plan), "sequence": plan["sequence"],
                  "each": plan["each"], "before": plan["offset"]}).to_pandas(),
        "length long, first long, last long, sequence long, each long, before long")
    by_length = steps.groupBy("length").agg(F.sort_array(F.collect_list(F.struct(
        "first", "last", "sequence", "each", "before"))).alias("steps"))
    by_length = by_length.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))))
    at = F.col("number") - F.col("step.first")
    return (numbered.withColumn("slice", F.col("number") % SLICES).join(by_length, ["length", "slice"])
            .withColumn("step", F.filter("steps", lambda s: (s["first"] <= F.col("number")) & (F.col("number") < s["last"]))[0])
            .select("row", "found", (F.col("step.sequence") + F.floor(at / F.col("step.each"))).alias("sequence_id"),
                    (F.col("step.before") + at % F.col("step.each") * F.col("length")).alias("offset")))


def _next(plan: dict[str, np.ndarray]) -> np.ndarray:
    """Where the next row of the plan for the same length begins."""
    if not len(plan["number"]):
        return plan["number"]
    last = np.append(plan["number"][1:], 0)
    last[np.append(np.diff(plan["length"]) != 0, True)] = np.iinfo(np.int64).max
    return last
