"""Finding rows whose key is missing from a dimension.

One key may hold a large share of all rows, so the rows themselves are never
shuffled to their dimension. Their distinct keys are looked up instead, and only
the keys without a match, as a rule few, are joined back to the rows. Each of
those is repeated once per slice and the rows are dealt over the slices, so even
a missing key with very many rows is shared by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 16


def flag_listed(rows: DataFrame, key: str, listed: DataFrame, flag: str, row_id: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: true if ``key`` is in ``listed``, which holds each key once."""
    sliced = listed.select(F.col(key).alias("__listed"),
                           F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("__its_slice"))
    dealt = rows.withColumn("__slice", F.pmod(F.hash(row_id), F.lit(SLICES)))
    found = dealt.join(sliced, (F.col(key) == F.col("__listed")) & (F.col("__slice") == F.col("__its_slice")), "left")
    return found.withColumn(flag, F.col("__listed").isNotNull()).select(*rows.columns, flag)


def flag_missing(rows: DataFrame, key: str, dimension: DataFrame, flag: str, row_id: str = "transaction_id") -> DataFrame:
    """``rows`` with a boolean column ``flag``: true if ``key`` is NULL or not in ``dimension``."""
    lacking = rows.select(key).distinct().join(dimension.select(key), key, "left_anti")
    return flag_listed(rows, key, lacking, flag, row_id).withColumn(flag, F.col(key).isNull() | F.col(flag))
