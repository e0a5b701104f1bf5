"""Load watermarks: the high-water mark of load time per pipeline.

A load processes the records whose load time is strictly after its
pipeline's mark, and afterwards moves the mark to the newest load time it
processed, rejected records included. This is an ingestion mark, not an
event-time watermark: an old sale that lands today is loaded today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merge import upsert

EPOCH = dt.datetime(1900, 1, 1)  # mark of a pipeline that never ran


def ts_literal(value: dt.datetime | str) -> Column:
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def current_mark(watermarks: DataFrame, pipeline: str) -> dt.datetime:
    """The pipeline's mark, or 1900-01-01 if it has no row or a NULL one.

    The control table holds one row per pipeline, so this reads one value.
    """
    row = (watermarks.where(F.col("pipeline_name") == pipeline)
           .agg(F.max("last_insert_date").alias("m")).first())
    return row["m"] if row and row["m"] is not None else EPOCH


def file_set_key(drops: DataFrame) -> str:
    """A short text that names the exact set of landing files in ``drops``."""
    files = drops.select("landing_file").distinct().select(F.xxhash64("landing_file").alias("h"),
                                                           F.xxhash64("landing_file", F.lit(1)).alias("g"))
    n, h, g = files.agg(F.count("*"), F.bit_xor("h"), F.bit_xor("g")).first()
    return f"{n}-{(h or 0) % 2**64:016x}{(g or 0) % 2**64:016x}"


def after_mark(records: DataFrame, mark: dt.datetime, time_col: str) -> DataFrame:
    """Records loaded strictly after ``mark`` (pushed down to the scan)."""
    return records.where(F.col(time_col) > ts_literal(mark))


def advance(watermarks: DataFrame, pipeline: str, batch: DataFrame, time_col: str) -> DataFrame:
    """The control table after a batch: the pipeline's mark becomes the
    batch's newest ``time_col``; an empty batch changes nothing."""
    newest = batch.agg(F.max(time_col).alias("last_insert_date")).where(F.col("last_insert_date").isNotNull())
    source = newest.select(F.lit(pipeline).alias("pipeline_name"), "last_insert_date")
    merged = upsert(watermarks.select("pipeline_name", "last_insert_date"), source, "pipeline_name",
                    overwrite=["last_insert_date"], run_ts=F.lit(None), insert_col="__none",
                    stamp_col="__none")
    return merged
