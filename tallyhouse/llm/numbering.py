"""Gapless numbering of rows within groups, whatever their size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm import textarrays


def number_within(table: DataFrame, key: str, name: str, folder: str) -> DataFrame:
    """Add the long column ``name``: 0, 1, 2, ... within each value of the integer column ``key``.

    Each task numbers its own rows and the numbers are written to ``folder``;
    then every task's rows move up by what earlier tasks hold of the same value.
    So a value with most of the rows is never gathered in one task.
    """
    schema = T.StructType([*table.schema, T.StructField("_task", T.LongType()), T.StructField("_number", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            keys, at, counts = np.unique(batch.column(key).to_numpy(), return_inverse=True, return_counts=True)
            numbers = np.empty(len(at), np.int64)
            numbers[np.argsort(at, kind="stable")] = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            numbers += np.array([seen[k] for k in keys.tolist()], np.int64)[at] if len(at) else 0
            for k, n in zip(keys.tolist(), counts.tolist()):
                seen[k] += n
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(at), task)), pa.array(numbers)],
                                             schema.names)

    textarrays.map_arrow(table, number, schema).write.parquet(folder)
    rows = table.sparkSession.read.schema(schema).parquet(folder)
    earlier = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(key, "_task").count().select(
        key, "_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(counts, [key, "_task"]).select(*table.columns, (F.col("_before") + F.col("_number")).alias(name))
