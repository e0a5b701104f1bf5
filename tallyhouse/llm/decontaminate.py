"""Finding and removing benchmark passages in training texts.

Each task indexes the words of its shard of documents as an FM-index: the
Burrows-Wheeler transform of the word sequence in a wavelet matrix. All windows
of the benchmark items are searched backwards in it at once, their places are
found by walking back to sampled suffixes, and the spans are merged per
document. Words that no benchmark item holds can't be part of a window, so they
only separate what is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import hasharrays, textarrays
from tallyhouse.session import run_folder

#: Letters and digits, and every character beyond ASCII.
WORD_BYTES = textarrays.outside(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
SAMPLE_EVERY = 16
BENCHMARK_BYTES = 8 << 20
INDEXED_WORDS = 1 << 20


class WordIndex:
    """FM-index of ``codes``: word codes from 1, with a 0 after each run of words."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        separators = codes == 0
        # Separators differ from each other, so no comparison goes past the end of a run.
        rank = np.where(separators, np.cumsum(separators) - 1, codes + separators.sum())
        step = 1
        while True:
            following = np.zeros(len(rank), np.int64)
            following[:-step] = rank[step:] + 1
            pair = rank * (int(rank.max()) + 2) + following
            suffixes = np.argsort(pair, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(pair[suffixes]) != 0)])
            rank = np.empty_like(rank)
            rank[suffixes] = new
            if new[-1] == len(new) - 1:
                break
            step *= 2
        self.size = len(codes)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=n_codes + 1))])[:-1]
        before = codes[suffixes - 1]
        sampled = (suffixes % SAMPLE_EVERY == 0) | (before == 0)  # a walk back never crosses a separator
        self.sampled, self.samples = textarrays.ranked_bits(sampled), suffixes[sampled]
        self.levels = []
        for bit in reversed(range(int(n_codes).bit_length())):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, textarrays.ranked_bits(ones), int((~ones).sum())))
            before = np.concatenate([before[~ones], before[ones]])
        self.origin = self._descend(np.arange(n_codes + 1), np.zeros(n_codes + 1, np.int64))

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ranked, zeros in self.levels:
            ones = textarrays.bit_and_rank(ranked, at)[1]
            at = np.where(code >> bit & 1, zeros + ones, at - ones)
        return at

    def _extend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.smaller[code] + self._descend(code, at) - self.origin[code]

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase, a row of codes filled up with 0, its range of suffixes."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(phrases.shape[1]):
            on = np.flatnonzero((step < sizes) & (low < high))
            code = phrases[on, sizes[on] - 1 - step]
            low[on], high[on] = self._extend(code, low[on]), self._extend(code, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these ranks begin."""
        found, left, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            marked, rank = textarrays.bit_and_rank(self.sampled, rows)
            found[left[marked]] = self.samples[rank[marked]] + steps
            left, at, code = left[~marked], rows[~marked], np.zeros((~marked).sum(), np.int64)
            for bit, ranked, zeros in self.levels:
                one, ones = textarrays.bit_and_rank(ranked, at)
                at = np.where(one, zeros + ones, at - ones)
                code |= one.astype(np.int64) << bit
            rows = self.smaller[code] + at - self.origin[code]
            steps += 1
        return found


def _phrases(items: pa.Table, window: int) -> dict[str, np.ndarray]:
    """All windows of the items as rows of word codes, and the items that hold each."""
    found, which, sizes, seen = [], [], [], 0
    for _, _, data, offsets in textarrays.blocks(items["text"]):
        starts, ends, first = textarrays.words(data, offsets, WORD_BYTES)
        found.append(textarrays.span_hashes(textarrays.LOWER[data], starts, ends))
        sizes.append(np.diff(first))
    hashes, counts = np.concatenate(found), np.concatenate(sizes)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    before = np.concatenate([[0], np.cumsum(counts)])
    windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    item = np.repeat(np.arange(len(counts)), windows)
    begin = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + before[item]
    places = begin[:, None] + np.arange(window)
    rows = np.where(places < before[item + 1][:, None], np.append(codes + 1, 0)[np.minimum(places, len(codes))], 0)
    phrases, at = np.unique(rows, axis=0, return_inverse=True)
    order = np.argsort(at.ravel(), kind="stable")
    return {"vocabulary": vocabulary, "phrases": phrases.astype(np.int64).ravel(), "items": item[order],
            "item_at": np.searchsorted(at.ravel()[order], np.arange(len(phrases) + 1))}


def save_phrases(benchmark: DataFrame, item: str, text: str, window: int) -> list[tuple[str, list[str | None]]]:
    """Write the benchmark's windows to shared storage, in sets of bounded size; returns their addresses."""
    folder = run_folder(benchmark.sparkSession, "benchmark")
    table = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{text}`").alias("text"))
    size = table.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("item"), F.lit(0)))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            rows = pa.Table.from_batches(batches)
            names = rows["item"].combine_chunks().cast(pa.large_string())
            _, _, data, offsets = next(textarrays.blocks(names, 1 << 62))
            arrays = _phrases(rows, window) | {"names": data, "name_at": offsets, "named": names.is_valid().to_numpy(
                zero_copy_only=False)}
            yield pa.RecordBatch.from_pydict({"file": [hasharrays.save(folder, arrays)]})

    sets = textarrays.map_arrow(table.repartition(1 + size // BENCHMARK_BYTES), write, "file string")
    return [r.file for r in sets.collect()]


def _occurrences(hashes: np.ndarray, first: np.ndarray, phrases: dict[str, np.ndarray], window: int) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases occur among all words: phrase, first word, number of words."""
    rows = phrases["phrases"].reshape(-1, window)
    sizes = (rows > 0).sum(1)
    none = np.zeros(0, np.int64)
    if not len(rows) or not len(hashes):
        return none, none, none
    vocabulary = phrases["vocabulary"]
    head = np.zeros(1 << 16, bool)  # most words fall out here, before the search by halves
    head[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(head[(hashes >> np.uint64(48)).astype(np.int64)])
    at = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    codes = np.zeros(len(hashes), np.int64)
    codes[maybe] = np.where(vocabulary[at] == hashes[maybe], at + 1, 0)
    # Runs of known words within a text, if long enough for the shortest phrase.
    known = np.concatenate([[False], codes > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1])
    cut = np.unique(first[1:-1])
    cut = cut[known[cut] & known[cut + 1]]
    begin, end = np.sort(np.concatenate([edges[::2], cut])), np.sort(np.concatenate([edges[1::2], cut]))
    long = end - begin >= sizes.min()
    begin, end = begin[long], end[long]
    if not len(begin):
        return none, none, none
    text, at = textarrays.take_spans(np.append(codes, 0), begin, end + 1)
    text[at[1:] - 1] = 0
    place = np.arange(at[-1]) + np.repeat(begin - at[:-1], np.diff(at))
    index = WordIndex(text, len(vocabulary))
    low, high = index.search(rows, sizes)
    which = np.repeat(np.arange(len(rows)), high - low)
    ranks = np.arange(len(which)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)
    return which, place[index.locate(ranks)], sizes[which]


def _search_block(found: list, phrase_sets: list[dict], window: int) -> dict:
    """Hit words, spans and items of the texts in ``found``: (starts, ends, hashes, words per text, bytes per text)."""
    starts, ends, hashes, n_words, _ = (np.concatenate(x) for x in zip(*found))
    first = np.concatenate([[0], np.cumsum(n_words)])
    doc = np.repeat(np.arange(len(n_words)), n_words)
    change, docs, items = np.zeros(len(hashes) + 1, np.int64), [], []
    for phrases in phrase_sets:
        which, begin, size = _occurrences(hashes, first, phrases, window)
        change += np.bincount(begin, minlength=len(change)) - np.bincount(begin + size, minlength=len(change))
        pairs = np.unique(np.stack([doc[begin], which]), axis=1)
        at = phrases["item_at"]
        counts = at[pairs[1] + 1] - at[pairs[1]]
        item = phrases["items"][np.arange(counts.sum()) + np.repeat(at[pairs[1]] - np.cumsum(counts) + counts, counts)]
        pairs = np.unique(np.stack([np.repeat(pairs[0], counts), item]), axis=1)
        pairs = pairs[:, phrases["named"][pairs[1]]]
        docs.append(pairs[0])
        items.append(textarrays.string_array(phrases["names"], phrases["name_at"]).take(pa.array(pairs[1])))
    hit = np.cumsum(change[:-1]) > 0
    named = pa.table({"doc": np.concatenate(docs), "item": pa.concat_arrays(items)}).group_by(["doc", "item"]) \
        .aggregate([]).sort_by([("doc", "ascending"), ("item", "ascending")])
    item_at = np.searchsorted(named["doc"].to_numpy(), np.arange(len(n_words) + 1))
    opens = hit & ~np.concatenate([[False], hit[:-1] & (doc[1:] == doc[:-1])])[:len(hit)]
    closes = hit & ~np.concatenate([hit[1:] & (doc[1:] == doc[:-1]), [False]])[:len(hit)]
    span_at = np.concatenate([[0], np.cumsum(np.bincount(doc[opens], minlength=len(n_words)))])
    spans = pa.StructArray.from_arrays([pa.array(starts[opens]), pa.array(ends[closes])], ["begin", "end"])
    return {"n_words": n_words, "n_hit": textarrays.sums(hit, first),
            "items": pa.LargeListArray.from_arrays(item_at, named["item"].combine_chunks()),
            "spans": pa.LargeListArray.from_arrays(span_at, spans)}


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10, keep: list[str] | None = None,
                  clean: bool = False) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item in the texts.

    An item of fewer words, but some, is searched as a whole. Words are runs of
    letters, digits and characters beyond ASCII, A-Z in lower case. Returns the
    struct columns ``row`` (columns in ``keep``, default all) and ``found``:
    ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted
    distinct item ids as strings), ``spans`` (the merged places, ``begin`` and
    ``end`` in UTF-8 bytes) and, if ``clean``, ``text`` without those spans.
    Null texts have no words. Items without an id hit words but aren't listed;
    items that share an id are one. Either table may be empty.
    """
    files = save_phrases(benchmark, item, item_text, window)

    def make():
        phrase_sets = [hasharrays.load(f) for f in files]

        def search(column: pa.Array) -> dict:
            results, held, size, cleaned = [], [], 0, []
            for _, last, data, offsets in textarrays.blocks(column):
                starts, ends, first = textarrays.words(data, offsets, WORD_BYTES)
                hashes = textarrays.span_hashes(textarrays.LOWER[data], starts, ends)
                begins = np.repeat(offsets[:-1], np.diff(first))
                held.append((starts - begins, ends - begins, hashes, np.diff(first), np.diff(offsets)))
                size += len(hashes)
                if size >= INDEXED_WORDS or last == len(column):
                    results.append(_search_block(held, phrase_sets, window) if phrase_sets else _nothing(held))
                    held, size = [], 0
            joined = {k: pa.concat_arrays([pa.array(r[k]) if isinstance(r[k], np.ndarray) else r[k] for r in results])
                      for k in results[0]}
            if clean:
                seen = 0
                for first, last, data, offsets in textarrays.blocks(column):
                    cleaned.append(_without(data, offsets, joined["spans"].slice(first, last - first)))
                joined["text"] = pa.concat_arrays(cleaned)
            return joined

        return search

    found = "n_words long, n_hit long, items array<string>, spans array<struct<begin: long, end: long>>"
    return textarrays.with_found(docs, text, make, found + ", text string" * clean, keep)


def _nothing(found: list) -> dict:
    n_words = np.concatenate([x[3] for x in found])
    empty = np.zeros(len(n_words) + 1, np.int64)
    spans = pa.StructArray.from_arrays([pa.array([], pa.int64())] * 2, ["begin", "end"])
    return {"n_words": n_words, "n_hit": np.zeros(len(n_words), np.int64),
            "items": pa.LargeListArray.from_arrays(empty, pa.array([], pa.large_string())),
            "spans": pa.LargeListArray.from_arrays(empty, spans)}


def _without(data: np.ndarray, offsets: np.ndarray, spans: pa.Array) -> pa.Array:
    """The texts without their spans."""
    begin = np.repeat(offsets[:-1], np.diff(spans.offsets.to_numpy()))
    flat = spans.flatten()
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, flat.field("begin").to_numpy() + begin, 1)
    np.add.at(change, flat.field("end").to_numpy() + begin, -1)
    stays = np.cumsum(change[:-1]) == 0
    return textarrays.string_array(data[stays], np.concatenate([[0], np.cumsum(stays)])[offsets])
