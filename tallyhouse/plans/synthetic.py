"""Synthetic sales grown from the silver tables, for load and scale tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import amplify as A
from tallyhouse.sources.tables import Tables

GROWTH_FACTOR = 1.0  # new records per seed row


def sales_amplify(spark: SparkSession, tables_dir: str, factor: float = GROWTH_FACTOR, seed: int = 42) -> DataFrame:
    """Silver sales plus as many synthetic records again (``factor`` x S)."""
    t = Tables(spark, tables_dir)
    seeds = t.silver_sales
    n = int(seeds.count() * factor)
    return A.amplify_sales(spark, seeds, t.silver_customers, n, seed)


def sales_fault_injection(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Silver sales with NULL customers, negative quantities and NULL
    discounts injected at fixed weights."""
    return A.inject_faults(Tables(spark, tables_dir).silver_sales, seed=seed)
