"""The time a run stamps on the rows it inserts or updates.

Precedence: an explicit ``run_ts`` argument; else the session setting
``tallyhouse.run_ts``; else the run's logical time, the newest load time
among its inputs. The logical time makes a replay of the same inputs
reproduce the same rows, which keeps reruns and restarts idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.incremental import EPOCH, ts_literal

RUN_TS_KEY = "tallyhouse.run_ts"


def resolve(spark: SparkSession, inputs: Sequence[tuple[DataFrame, str]],
            run_ts: dt.datetime | str | None = None) -> dt.datetime | str:
    if run_ts is not None:
        return run_ts
    configured = spark.conf.get(RUN_TS_KEY, None)
    if configured:
        return configured
    newest = [df.select(F.max(c).cast("timestamp_ntz").alias("t")) for df, c in inputs]
    row = reduce(lambda a, b: a.unionByName(b), newest).agg(F.max("t").alias("t")).first()
    return row["t"] if row and row["t"] is not None else EPOCH


def column(value: dt.datetime | str) -> Column:
    return ts_literal(value)
