"""Quality rules for texts, as DataFrame expressions in a short-circuit cascade.

Each rule says whether it rejects a text. A sample shows what each rule costs
and how often it rejects; the rules then run in the order of rejections per
cost, and a text that one rule rejects reaches no later one. The verdict doesn't
depend on the order, only the time does.

Abusive texts are told by how many of their words are abusive terms. Those are
learned from labelled documents, so they cover the languages that these have.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SAMPLE_TEXTS = 500
TERM_RATIO = 20
LABELLED_TEXTS = 20_000
MOST_TERMS = 2_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long")


def symbols(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(of: Column) -> Column:
    """Words that stand in a run of three words found twice or more in the text; ``of`` has its words."""
    runs = F.transform(F.slice(of, 3, F.greatest(F.size(of), F.lit(1))),
                       lambda w, i: F.xxhash64(F.get(of, i), F.get(of, i + 1), w))

    def covered(runs: Column) -> Column:
        in_order = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = _let(in_order, lambda s: F.filter(F.transform(s, lambda x, k: F.when(
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)), x["i"])), lambda i: i.isNotNull()))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))

    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))).cast("long")


def measures(text: Column) -> Column:
    """A struct of the base measures of a text; a null text has no words."""
    return _let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), word_chars(text).alias("word_chars"), symbols(text).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"), repeated_words(w).alias("n_repeat_words")))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or mostly repetition."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Column], Column]


def terms(text: Column) -> Column:
    """The runs of letters in a text, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+"), lambda w: w != "")


def learn_abusive_terms(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                        toxic: str = "toxic", most_texts: int = LABELLED_TEXTS, most_terms: int = MOST_TERMS) -> list[str]:
    """Terms that toxic documents hold ``TERM_RATIO`` times as often as clean ones.

    ``labels`` says by ``id`` whether a document is toxic (1) or clean (0). About
    ``most_texts`` of either kind are learned from, drawn by a hash of their id,
    so only their ids go to the tasks and no text is shuffled. One clean document
    more than counted is assumed for each term, so that a term needs several toxic
    documents to count; of more than ``most_terms`` terms, those that most toxic
    documents hold are taken. Null texts hold no term; without toxic documents, or
    in an empty table, there are none. A row that is repeated counts each time.
    """
    known = labels.select(F.col(f"`{id}`").alias("id"), (F.col(f"`{toxic}`") == 1).alias("toxic")).dropna()
    share = {r.toxic: most_texts / r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
    chosen = known.filter(draw < F.when(F.col("toxic"), share.get(True, 0.0)).otherwise(share.get(False, 0.0)))
    texts = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    held = texts.join(F.broadcast(chosen), "id").select("toxic", F.array_distinct(terms(F.col("text"))).alias("terms")).persist()
    try:
        n_toxic, n_clean = held.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
        counts = held.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
            F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
        telling = F.col("toxic") * float(n_clean) >= TERM_RATIO * (F.col("clean") + 1) * float(n_toxic)
        found = counts.filter(telling & (F.col("toxic") > 2)).orderBy(F.desc("toxic"), "term").limit(most_terms)
        return sorted(r.term for r in found.collect())
    finally:
        held.unpersist()


def abusive(known: Iterable[str]) -> Rule:
    """Rejects texts where at least two words, and more than one in a hundred, are ``known`` terms."""
    known = list(known)
    hits = lambda w: F.size(F.filter(w, lambda x: x.isin(known)))
    return Rule("abusive", lambda t: _let(terms(t), lambda w: _let(hits(w), lambda n: (n > 1) & (100 * n > F.size(w)))))


BASE_RULES = (
    Rule("short_or_repetitive", lambda t: _let(words(t), lambda w: base_failed(F.size(w), repeated_words(w)))),
)
FORM_RULES = (
    Rule("symbols", lambda t: 10 * symbols(t) > word_chars(t)),
    Rule("capitals", lambda t: 2 * F.regexp_count(t, F.lit(r"\p{Lu}")) > word_chars(t)),
    Rule("repeated_lines", lambda t: 2 * duplicate_lines(t) > F.size(F.split(t, "\n"))),
)


def order_rules(docs: DataFrame, text: str, rules: tuple[Rule, ...], sample: int = SAMPLE_TEXTS) -> list[Rule]:
    """The rules by falling rejections per second, measured on about ``sample`` texts from all over the table.

    What a job takes that tests nothing is taken off each rule's time.
    """
    share = min(1.0, sample / max(1, docs.count()))
    texts = docs.select(F.col(f"`{text}`").alias("text")).sample(share, seed=1).filter("text is not null").coalesce(1).persist()

    def timed(test: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return texts.filter(test).count(), time.perf_counter() - began

    try:
        if not texts.count():
            return list(rules)
        idle = min(timed(F.length("text") < 0)[1] for _ in range(3))
        worth = {}
        for rule in rules:
            rejected, seconds = timed(rule.rejects(F.col("text")))
            worth[rule.name] = (rejected + 0.5) / max(seconds - idle, 1e-3)
        return sorted(rules, key=lambda r: worth[r.name], reverse=True)
    finally:
        texts.unpersist()


def rejected(text: Column, ordered: list[Rule]) -> Column:
    """Whether any rule rejects the text; later rules only see what earlier ones let through."""
    verdict = F.lit(False)
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(F.coalesce(text, F.lit(""))), True).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + FORM_RULES) -> DataFrame:
    """The rows whose text no rule rejects, with all their columns.

    A null text counts as an empty one, which the base rule rejects as too short.
    Repeated rows fare alike; an empty table stays empty.
    """
    return docs.filter(~rejected(F.col(f"`{text}`"), order_rules(docs, text, rules)))
