"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the characters within
words, kept as sorted hash arrays. A text gets the language whose model codes it
with the lowest cross-entropy per character. Texts set aside from the labelled
sample fix two numbers: the temperature that turns cross-entropies into a score
between 0 and 1, and per language the cross-entropy beyond which a prediction is
rejected as unlike anything that was learned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import hasharrays, textarrays
from tallyhouse.session import run_folder, ship_package

UNDETERMINED = "und"
ORDER = 5
ALPHABET = 1 << 12  # characters that share the lowest order's probability
TEXTS_PER_LANGUAGE = 1000
HELD_BACK = 0.2
REJECTED_SHARE = 0.001
BLOCK_BYTES = 4 << 20

BOUNDARY = ord("\n")
LETTER_BYTES = textarrays.outside(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The words' characters in lower case, with a boundary before, between and after the words."""
    spaced, at = textarrays.take_spans(np.append(data, np.uint8(BOUNDARY)), starts, ends + 1)
    spaced[at[1:] - 1] = BOUNDARY
    text = "\n" + spaced.tobytes().decode("utf-8", "replace").lower()
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 1 to ORDER characters that end at each place, and the longest that fits in its word."""
    at = np.arange(len(codes))
    begins = np.maximum.accumulate(np.where(codes == BOUNDARY, at, 0))
    begins = np.concatenate([[0], begins[:-1]])  # the boundary before each character, also for a closing boundary
    found = np.zeros((ORDER + 1, len(codes)), np.uint64)
    for k in range(1, ORDER + 1):
        found[k, k - 1:] = textarrays.pair_hash(found[k - 1, k - 1:], codes[:len(codes) - k + 1])
    return found, np.minimum(at - begins + 1, ORDER)


def train_model(texts: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Shares of each character after its context, and each context's share for the next lower order."""
    keys, counts = [], []
    pieces = []
    for _, _, data, offsets in textarrays.blocks(texts, BLOCK_BYTES):
        starts, ends, _ = textarrays.words(data, offsets, LETTER_BYTES)
        if len(starts):
            pieces.append(characters(data, starts, ends))
    if not pieces:
        return {}
    found, longest = (np.concatenate(x, axis=-1) for x in zip(*((f[:, 1:], m[1:]) for f, m in map(grams, pieces))))
    before = np.concatenate([grams(p)[0][:, :-1] for p in pieces], axis=1)
    share, rest, gram_keys, context_keys = [], [], [], []
    for k in range(ORDER, 0, -1):
        fits = longest >= k
        # Characters whose word begins inside the gram count each time, others once for each character before them.
        if k < ORDER:
            _, once = np.unique(found[k + 1][longest > k], return_index=True)
            counted = np.concatenate([np.flatnonzero(longest > k)[once], np.flatnonzero(longest == k)])
        else:
            counted = np.flatnonzero(fits)
        keys, first, counts = np.unique(found[k][counted], return_index=True, return_counts=True)
        contexts, which = np.unique(before[k - 1][counted[first]], return_inverse=True)
        total = np.bincount(which, counts)
        once, twice = max(1, (counts == 1).sum()), max(1, (counts == 2).sum())
        discount = once / (once + 2 * twice)
        share.append((counts - discount) / total[which])
        rest.append(discount * np.bincount(which) / total)
        gram_keys.append(keys)
        context_keys.append(textarrays.mix(contexts + np.uint64(k)))
    arrays = {}
    for name, keys, values in (("gram", gram_keys, share), ("context", context_keys, rest)):
        keys, values = np.concatenate(keys), np.concatenate(values)
        order = np.argsort(keys)
        arrays |= {f"{name}_{k}": v for k, v in hasharrays.index(keys[order], 0).items()} | {f"{name}_share": values[order]}
    return arrays


def _look_up(model: dict[str, np.ndarray], name: str, keys: np.ndarray, missing: float) -> np.ndarray:
    at = hasharrays.find({"keys": model[f"{name}_keys"], "heads": model[f"{name}_heads"]}, 0, keys)
    return np.where(at >= 0, model[f"{name}_share"][at], missing)


def code_lengths(models: list[dict[str, np.ndarray]], data: np.ndarray, offsets: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nats that each model needs for each text, characters coded, and whether the text has a letter."""
    starts, ends, first = textarrays.words(data, offsets, LETTER_BYTES)
    if not len(starts):
        return np.zeros((len(offsets) - 1, len(models))), np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, bool)
    _, one, word = np.unique(textarrays.span_hashes(textarrays.LOWER[data], starts, ends),
                             return_index=True, return_inverse=True)
    codes = characters(data, starts[one], ends[one])
    found, longest = grams(codes)
    _, place, event = np.unique(found[longest, np.arange(len(codes))][1:], return_index=True, return_inverse=True)
    place += 1
    nats = np.empty((len(place), len(models)))
    for i, model in enumerate(models):
        chance = np.full(len(place), 1 / ALPHABET)
        for k in range(1, ORDER + 1):
            fits = np.flatnonzero(longest[place] >= k)
            at = place[fits]
            context = textarrays.mix(found[k - 1, at - 1] + np.uint64(k))
            chance[fits] = (_look_up(model, "gram", found[k, at], 0.0)
                            + _look_up(model, "context", context, 1.0) * chance[fits])
        nats[:, i] = -np.log(chance)
    word_at = np.flatnonzero(codes == BOUNDARY)[:-1]  # an event's place is one behind its character's
    kinds, kind = np.unique(codes, return_inverse=True)
    alphabetic = np.array([chr(c).isalpha() for c in kinds.tolist()])[kind][1:]
    letters = np.add.reduceat(alphabetic.astype(np.int64), word_at)[word]
    sizes = np.diff(np.append(word_at, len(event)))[word]
    per_word = np.add.reduceat(nats[event], word_at, axis=0)[word]
    totals = np.concatenate([np.zeros((1, len(models))), np.cumsum(per_word, axis=0)])
    return totals[first[1:]] - totals[first[:-1]], textarrays.sums(sizes, first), textarrays.sums(letters, first) > 0


@dataclass
class Identifier:
    languages: list[str]
    files: list[str]
    temperature: float = 0.1
    most: list[float] = field(default_factory=list)  # cross-entropy up to which each language is accepted


def cross_entropies(docs: DataFrame, text: str, files: list[str], keep: list[str] | None = None) -> DataFrame:
    """Struct columns ``row`` and ``found``: ``entropies`` by model, nats per character; null without a letter."""

    def make() -> Callable[[pa.Array], dict]:
        models = [hasharrays.load(f) for f in files]

        def run(column: pa.Array) -> dict:
            parts, known = [], []
            for _, _, data, offsets in textarrays.blocks(column, BLOCK_BYTES):
                nats, sizes, letters = code_lengths(models, data, offsets)
                parts.append(nats / np.maximum(sizes, 1)[:, None])
                known.append(letters)
            values, known = np.concatenate(parts), np.concatenate(known)
            at = np.concatenate([[0], np.cumsum(known * len(files))])
            lists = pa.LargeListArray.from_arrays(at, pa.array(values[known].ravel()), mask=pa.array(~known))
            return {"entropies": lists}

        return run

    return textarrays.with_found(docs, text, make, "entropies array<double>", keep)


def train(docs: DataFrame, text: str = "text", language: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> Identifier:
    """Learn from about ``texts_per_language`` whole texts of each language, drawn at random from all.

    Rows without a text or a language are left out. A fifth of the sample is set
    aside to fix the temperature and the limits for rejection.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "languages")
    labelled = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang")).dropna()
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    labelled.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in counts.items()}, seed=7) \
        .withColumn("held_back", F.rand(11) < HELD_BACK).write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")

    def learn(key: tuple, rows: pa.Table) -> pa.Table:
        model = train_model(rows["text"])
        return pa.table({"lang": pa.array([key[0].as_py()] if model else [], pa.string()),
                         "file": pa.array([hasharrays.save(folder, model)] if model else [], pa.string())})

    ship_package(spark)
    models = sorted(sample.filter("not held_back").groupBy("lang").applyInArrow(learn, "lang string, file string").collect())
    known = Identifier([m.lang for m in models], [m.file for m in models], most=[float("inf")] * len(models))
    held = cross_entropies(sample.filter("held_back"), "text", known.files, ["lang"]).select("row.lang", "found.entropies")
    held = [r for r in held.dropna().collect() if r.lang in known.languages] if models else []
    if held:
        right = np.array([known.languages.index(r.lang) for r in held])
        values = np.array([r.entropies for r in held])
        grid = np.geomspace(0.01, 1, 21)
        known.temperature = float(min(grid, key=lambda t: -np.log(np.maximum(
            _shares(values, t)[np.arange(len(right)), right], 1e-300)).sum()))
        for i in range(len(models)):
            if len(own := values[right == i, i]) >= 20:
                known.most[i] = float(np.quantile(own, 1 - REJECTED_SHARE) + own.std())
    return known


def _shares(entropies: np.ndarray, temperature: float) -> np.ndarray:
    weights = np.exp((entropies.min(1, keepdims=True) - entropies) / temperature)
    return weights / weights.sum(1, keepdims=True)


def identify(docs: DataFrame, known: Identifier, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Per row: ``id``, ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``accepted``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if nothing was learned. Of languages that code a text equally
    well, the first by name is taken. ``accepted`` is false for texts that their
    language's model codes far worse than it does texts of that language.
    """
    if not known.files:
        return docs.select(F.col(f"`{id}`").alias("id"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    names, limits = F.array(*map(F.lit, known.languages)), F.array(*map(F.lit, known.most))
    values = cross_entropies(docs, text, known.files, [id]).select(
        F.col(f"row.`{id}`").alias("id"), F.col("found.entropies").alias("e"), F.array_min("found.entropies").alias("least"))
    place = F.array_position("e", F.col("least")).cast("int") - 1
    weight = F.aggregate("e", F.lit(0.0), lambda s, x: s + F.exp((F.col("least") - x) / known.temperature))
    return values.select("id", F.coalesce(F.get(names, place), F.lit(UNDETERMINED)).alias("lang_pred"),
                         F.coalesce(1 / weight, F.lit(0.0)).alias("score"), F.col("least").alias("cross_entropy"),
                         F.coalesce(F.col("least") <= F.get(limits, place), F.lit(False)).alias("accepted"))
