"""A word bigram model with interpolated modified Kneser-Ney smoothing.

Spark counts all tokens and all pairs of neighbouring tokens of the training
texts. The counts go into sorted hash arrays in shared storage, which the
scoring tasks map into memory: every pair, also those seen once. Words seen once
share one class, whose probability is spread evenly over them and one unseen word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import hasharrays, textarrays
from tallyhouse.session import run_folder

END = np.uint64(1)  # the token that closes each text
PLACE_BITS = 22  # a word's id: its shard, then its place there
LARGEST_BITS = 9
RARE = 1023 << PLACE_BITS  # the class of words seen once or never
START = RARE + 1  # the context of a text's first token


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, with an end after each text; and how many stand before each text."""
    starts, ends, first = textarrays.words(data, offsets)
    hashes = np.insert(textarrays.span_hashes(textarrays.LOWER[data], starts, ends), first[1:], END)
    return hashes, first + np.arange(len(first))


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1)
                          for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


@dataclass
class Model:
    vocabulary: hasharrays.Shards  # by token hash: count
    words: dict[int, str]  # by shard of the ids: arrays by place
    pairs: hasharrays.Shards  # by mixed pair of ids: count
    n_tokens: int
    n_distinct: int
    n_single: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spread: float  # the share of the lower order that goes to all words alike

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and training count of each token."""
        ids, counts = np.full(len(hashes), RARE), np.zeros(len(hashes), np.int64)
        for which, arrays in self.vocabulary.parts(hashes):
            at = hasharrays.find(arrays, self.vocabulary.bits, hashes[which])
            which, at = which[at >= 0], at[at >= 0]
            counts[which] = arrays["count"][at]
            shard = self.vocabulary.shard_of(hashes[which])
            ids[which] = np.where(counts[which] > 1, (shard << PLACE_BITS) + at, RARE)
        return ids, counts

    def about(self, ids: np.ndarray, opened: dict[int, dict]) -> tuple[np.ndarray, ...]:
        """Of each id: tokens after it, types after it by count 1, 2 and more, types before it."""
        out = np.zeros((5, len(ids)), np.int64)
        shards = ids >> PLACE_BITS
        for shard in np.flatnonzero(np.bincount(shards)).tolist():
            if shard in self.words:
                if shard not in opened:
                    opened[shard] = hasharrays.load(self.words[shard])
                table = opened[shard]["about"].reshape(5, -1)
                which = np.flatnonzero(shards == shard)
                place = ids[which] & ((1 << PLACE_BITS) - 1)
                inside = place < table.shape[1]
                out[:, which[inside]] = table[:, place[inside]]
        return tuple(out)

    def log10(self, ids: np.ndarray, contexts: np.ndarray, opened: dict[int, dict]) -> np.ndarray:
        """log10 of each token's probability after its context."""
        before = self.about(ids, opened)[4]
        lower = (before - self.word_discounts[np.minimum(before, 3)]) / max(1, self.n_pairs)
        lower += self.spread / (self.n_distinct - self.n_single + 1)
        after, n1, n2, n3, _ = self.about(contexts, opened)
        count = self.pairs.values(pair_keys(contexts, ids), count=0)["count"]
        _, d1, d2, d3 = self.pair_discounts
        rest = np.where(after > 0, (d1 * n1 + d2 * n2 + d3 * n3) / np.maximum(after, 1), 1.0)
        found = (count - self.pair_discounts[np.minimum(count, 3)]) / np.maximum(after, 1)
        return np.log10((found + rest * lower) / np.where(ids == RARE, self.n_single + 1, 1))


def pair_keys(contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return textarrays.mix((contexts.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64))


def contexts_of(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    contexts = np.empty_like(ids)
    contexts[1:] = ids[:-1]
    contexts[first[:-1]] = START
    return contexts


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(data, offsets)[0] for _, _, data, offsets in textarrays.blocks(batch.column(0))]
        if found:
            token, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, [np.bincount(at, v, len(keys)).astype(np.int64) for v in values]


ABOUT = ["after", "once", "twice", "more", "before"]


def _about_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From files of pairs and their counts: what they add up to by context and by word.

    Rows with a negative key count the pairs seen once to four times.
    """
    for batch in batches:
        for file in batch.column(0).to_pylist():
            arrays = hasharrays.load(file)
            pair, n = textarrays.unmix(arrays["keys"][:-1]), arrays["count"].astype(np.int64)
            context, word = (pair >> np.uint64(32)).astype(np.int64), (pair & np.uint64(2**32 - 1)).astype(np.int64)
            counts = np.bincount(np.minimum(n, 5), minlength=6)[1:5]
            for of, about in ((context, {"after": n, "once": n == 1, "twice": n == 2, "more": n > 2}),
                              (word, {"before": np.ones(len(n))}), (-np.arange(1, 5), {"after": counts})):
                keys, sums = _sums(of, *about.values())
                sums = dict(zip(about, sums))
                yield pa.RecordBatch.from_pydict({"key": keys} | {c: sums.get(c, np.zeros(len(keys), np.int64)) for c in ABOUT})


def train(docs: DataFrame, text: str = "text") -> Model:
    """Count a model from all texts of ``docs``; a null text counts as an empty one."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "ngram-lm")
    texts = docs.select(F.col(f"`{text}`").cast("string"))
    counted = textarrays.map_arrow(texts, _count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{folder}/tokens")
    counted = spark.read.parquet(f"{folder}/tokens")
    n_tokens, n_distinct, n_single = counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()

    def pack_tokens(rows: pa.Table, bits: int) -> dict[str, np.ndarray]:
        keys, order = hasharrays.sorted_rows(rows, "token")
        return hasharrays.index(keys, bits) | {"count": rows["n"].to_numpy()[order]}

    vocabulary = hasharrays.write_shards(counted, "token", n_distinct, f"{folder}/vocabulary", pack_tokens)
    if vocabulary.bits > LARGEST_BITS:
        raise ValueError(f"{n_distinct} distinct words are more than ids can tell apart")
    model = Model(vocabulary, {}, hasharrays.Shards(0, {}), n_tokens, n_distinct, n_single, 0, discounts([0] * 4),
                  discounts([0] * 4), 1.0)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in textarrays.blocks(batch.column(0)):
                hashes, first = tokens(data, offsets)
                ids = model.ids(hashes)[0]
                found.append(pair_keys(contexts_of(ids, first), ids))
            if found:
                pair, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n)], ["pair", "n"])

    def pack_pairs(rows: pa.Table, bits: int) -> dict[str, np.ndarray]:
        keys, (counts,) = _sums(rows["pair"].to_numpy().view(np.uint64), rows["n"].to_numpy())
        return hasharrays.index(keys, bits) | {"count": counts.astype(np.uint32)}

    # No more pairs than tokens; counts of one pair from several tasks are added up where its shard is written.
    pairs = textarrays.map_arrow(texts, count_pairs, "pair long, n long")
    model.pairs = hasharrays.write_shards(pairs, "pair", n_tokens, f"{folder}/pairs", pack_pairs)
    files = spark.createDataFrame([(f,) for f in model.pairs.files.values()], "file string").repartition(max(1, len(model.pairs.files)))
    textarrays.map_arrow(files, _about_pairs, ", ".join(f"{c} long" for c in ("key", *ABOUT))).groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ABOUT)).write.parquet(f"{folder}/by-word")
    words = spark.read.parquet(f"{folder}/by-word").filter("key >= 0")

    def pack_words(rows: pa.Table) -> dict[str, np.ndarray]:
        place = rows["key"].to_numpy() & ((1 << PLACE_BITS) - 1)
        about = np.zeros((5, int(place.max()) + 1), np.int64)
        about[:, place] = [rows[c].to_numpy() for c in ABOUT]
        return {"about": about.ravel()}

    model.words = hasharrays.write_parts(words, F.shiftright("key", PLACE_BITS), 1 << vocabulary.bits,
                                         f"{folder}/words", pack_words)

    of_pairs = {-r.key: r.after for r in spark.read.parquet(f"{folder}/by-word").filter("key < 0").collect()}
    of_words = words.filter("before > 0").groupBy(F.least("before", F.lit(5)).alias("before")).agg(
        F.count("*").alias("n"), F.sum(words.before).alias("sum")).collect()
    types = {r.before: r.n for r in of_words}
    model.n_pairs = sum(r["sum"] for r in of_words)
    model.pair_discounts = discounts([of_pairs.get(k, 0) for k in range(1, 5)])
    model.word_discounts = discounts([types.get(k, 0) for k in range(1, 5)])
    taken = sum(model.word_discounts[min(k, 3)] * n for k, n in types.items())
    model.spread = taken / model.n_pairs if model.n_pairs else 1.0
    return model


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Struct columns ``row`` and ``found``, a row for each row of ``docs``.

    ``found`` has ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (log10 probability under single-token counts plus
    one), ``score`` (under the model) and ``perplexity``. A null text is an empty
    one: its end alone.
    """

    def make():
        opened: dict[int, dict] = {}

        def run(column: pa.Array) -> dict:
            out = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
            for _, _, data, offsets in textarrays.blocks(column):
                hashes, first = tokens(data, offsets)
                ids, counts = model.ids(hashes)
                base = np.log10((counts + 1) / (model.n_tokens + model.n_distinct + 1))
                out["n_tokens"].append(np.diff(first))
                out["n_known"].append(textarrays.sums(counts > 0, first))
                out["base_score"].append(np.add.reduceat(base, first[:-1]))
                out["score"].append(np.add.reduceat(model.log10(ids, contexts_of(ids, first), opened), first[:-1]))
            result = {k: np.concatenate(v) for k, v in out.items()}
            return result | {"perplexity": 10 ** (-result["score"] / result["n_tokens"])}

        return run

    return textarrays.with_found(
        docs, text, make, "n_tokens long, n_known long, base_score double, score double, perplexity double", keep)
