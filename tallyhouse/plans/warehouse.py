"""The whole warehouse refresh: sales and customer landing loads, then the
gold promotion over their silver outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.customers import load_customers
from tallyhouse.plans.gold import PromotionResult, promote
from tallyhouse.plans.sales import load_sales
from tallyhouse.session import run_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables


def refresh(spark: SparkSession, tables: Tables, store: TableStore,
            run_ts: dt.datetime | str | None = None) -> PromotionResult:
    """Run both landing loads, then promote; every table is written under
    ``store`` and the promotion reads the silver tables just written."""
    sales = load_sales(spark, tables.sale_drops, tables.silver_sales, tables.load_watermarks, store, run_ts)
    customers = load_customers(spark, tables.customer_drops, tables.silver_customers, store, run_ts)
    return promote(spark, sales.silver, customers.silver, tables.gold_customers, tables.gold_products,
                   tables.gold_facts, store, run_ts)


def full_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore(spark, run_folder(spark, "full_warehouse_refresh"))
    return refresh(spark, Tables(spark, tables_dir), store).facts
