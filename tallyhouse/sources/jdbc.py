"""Warehouse tables to and from a relational database over JDBC.

Reads split a numeric or date column into ranges so that executors read in
parallel; writes go in batches of rows per round trip, one connection per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH_ROWS = 1000


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
                batch_rows: int = WRITE_BATCH_ROWS, partitions: int | None = None) -> None:
    out = df.repartition(partitions) if partitions else df
    (out.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
     .option("batchsize", batch_rows).options(**(properties or {})).save())


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: str | int | None = None, upper: str | int | None = None,
               partitions: int = 8) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
