"""Runnable jobs of the text operators over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    balance, decontaminate, importance, language, lines, ngram_lm, packing, rules, secrets, simhash, warc,
)
from tallyhouse.session import run_folder
from tallyhouse.sources.tables import read_table


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because ten documents or more share them, digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    done = lines.drop_shared_lines(docs, min_docs=10, min_chars=1, keep=["doc_id"])
    return done.select("row.doc_id", "found.n_lines", "found.n_dropped",
                       F.sha2(F.col("found.text"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: SimHash fingerprint of three-word shingles and its group at three bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words in ten-word windows of benchmark items, and the items found."""
    docs = read_table(spark, tables_dir, "documents")
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"), window=10, keep=["doc_id"])
    return found.select("row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")


def web_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into web archives under the shared folder, then describe each record read back."""
    files = warc.write_archives(read_table(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    found = warc.read_archives(spark, files, payloads=False).filter(F.col("record_type").isin("response", "revisit"))
    page = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"), "target_uri")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16, nearly equal in bytes, with equal texts together."""
    dealt = balance.deal_by_bytes(read_table(spark, tables_dir, "documents"), shards=16)
    return dealt.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; default: the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer, tokens=2048, keep=["doc_id"])
    return packed.select("row.doc_id", "found.*", "sequence_id", "offset")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's base measures and whether it passes them and the cascade of style rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    abusive = rules.abusive(rules.learn_abusive_terms(docs, read_table(spark, tables_dir, "labels")))
    style = rules.rejected(F.col("text"), rules.order_rules(docs, "text", (*rules.FORM_RULES, abusive)))
    failed = rules.base_failed(F.col("m.n_words"), F.col("m.n_repeat_words"))
    return (docs.select("doc_id", "text", rules.measures(F.col("text")).alias("m"))
            .select("doc_id", "m.*", failed.alias("base_failed"), F.when(failed, False).otherwise(~style).alias("kept")))


def _fold(folds: int) -> Column:
    """The document's fold, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of six of seven folds of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = ngram_lm.train(docs.filter(_fold(7) != 2))
    scored = ngram_lm.score(docs, model, keep=["doc_id"]).select("row.doc_id", "found.*")
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three of four folds of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    known = language.train(docs.filter(_fold(4) != 2))
    found = language.identify(docs, known).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: those that stand openly, counted and as a digest, and all with those in encoded parts."""
    found = secrets.scan(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    plain = F.filter("found.spans", lambda s: s["encodings"] == "")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(number, secrets.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("found.spans")).alias("spans"), F.col("found.closed").alias("n_closed"))


def importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to good documents, and whether it is in the sample.

    The sample is as large a share of all documents as good ones, of high quality
    and not toxic, are of the labelled.
    """
    labels = read_table(spark, tables_dir, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0] or 0.0
    found = importance.resample(read_table(spark, tables_dir, "documents"), labels.filter(good), share)
    return found.withColumnRenamed("id", "doc_id")
