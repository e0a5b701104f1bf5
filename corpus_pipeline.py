"""From raw documents to packed training sequences, one stage after the other.

Each stage takes what the one before it kept. ``run`` writes every stage's rows
as Parquet in the shared folder and reads them again for the next one, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontaminate, hasharrays, lines, packing, rules, simhash
from tallyhouse.session import run_folder
from tallyhouse.sources.tables import read_table


def _with_text(found: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with their text, and its length if they have one, replaced by what an operator made of it."""
    new = {"text": F.coalesce(F.col("found.text"), F.lit("")), "n_chars": F.length("found.text")}
    kinds = dict(found.select("row.*").dtypes) | {"text": "string"}
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).cast(kinds[c]).alias(c) for c in columns))


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that every quality rule lets pass."""
    abusive = rules.abusive(rules.learn_abusive_terms(docs, read_table(spark, tables_dir, "labels")))
    return rules.keep_good(docs, rules=(*rules.BASE_RULES, *rules.FORM_RULES, abusive))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten of them or more share; one left without any word goes.

    The document with the smallest id keeps such a line, so one of many copies stays.
    """
    found = lines.drop_shared_lines(docs, min_docs=10, keep=[c for c in docs.columns if c != "text"], keeper="doc_id")
    return _with_text(found, docs.columns).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    found = simhash.near_duplicates(docs, shingle=3, distance=3)
    others = found.filter("id != component_id").select(F.col("id").alias("key"), F.lit(1).cast("long").alias("value"))
    copy = hasharrays.lookup(others.distinct(), run_folder(spark, "copies"))
    return docs.filter(copy(F.col("doc_id")).isNull())


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items hold too; one left without any word goes."""
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"), window=10, clean=True,
                                        keep=[c for c in docs.columns if c != "text"])
    return _with_text(found, docs.columns).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' places in training sequences of 2048 tokens and 32 documents at most."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(docs, tokenizer, tokens=2048, documents=32, keep=["doc_id"])
    return packed.select("row.doc_id", "found.*", "sequence_id", "offset")


STAGES = [
    ("quality rules", drop_poor),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all documents through the stages; returns the last one's rows."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
