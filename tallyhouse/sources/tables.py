"""Reading the warehouse's tables from a folder of parquet files.

A folder holds one ``<name>.parquet`` per table: the landing feeds
(``sale_drops``, ``customer_drops``), the control table ``load_watermarks``
and the silver and gold layers. Reads are lazy; column pruning and filter
pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sale_drops", "customer_drops", "load_watermarks", "silver_sales", "silver_customers",
    "gold_customers", "gold_products", "gold_facts",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).gold_facts``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
