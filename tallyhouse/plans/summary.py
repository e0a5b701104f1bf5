"""The dashboard's monthly summary of the gold fact, kept up to date by promotions.

A row per month and sale region holds what the cards show: counts, sales, and a
sketch of the buyers that can be merged with others. After a promotion only the
months that it rewrote are summed up again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import incremental as I
from tallyhouse.operators import star
from tallyhouse.plans import clock, gold
from tallyhouse.session import run_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables

HIGH_VALUE = 1000
SKETCH_BITS = 12  # a relative error of 1.6 %


def summarize(facts: DataFrame) -> DataFrame:
    """Facts with ``total_value`` -> one row per sale month and region, NULL being a region."""
    return facts.groupBy(F.date_format("transaction_datetime", "yyyy-MM").alias("sale_month"), "region").agg(
        F.count("*").alias("transactions"), F.sum("total_value").cast("decimal(24,2)").alias("total_sales"),
        F.count_if(F.col("total_value") > HIGH_VALUE).alias("high_value_transactions"),
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers_sketch"))


def refresh(store: TableStore, months: Sequence[int]) -> None:
    """Sum up ``months`` (yyyyMM) of the stored fact anew; all of them if there is no summary yet."""
    number = F.regexp_replace("sale_month", "-", "").cast("int")
    store.rewrite("sales_summary", F.coalesce(number, F.lit(0)), lambda: list(months),
                  summarize(store.read("gold_facts")),
                  lambda there: summarize(store.read("gold_facts", months)) if store.exists("sales_summary") else there,
                  "region")


def with_buyers(summary: DataFrame) -> DataFrame:
    return summary.withColumn("buyers", F.hll_sketch_estimate("buyers_sketch")).drop("buyers_sketch")


def buyers_between(summary: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct buyers per region over several months (yyyy-MM), from the summary alone."""
    return summary.where(F.col("sale_month").between(first, last)).groupBy("region").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers_sketch")).alias("buyers"))


def sales_summary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and summarize the fact, promote the sales changed since the last promotion, and refresh the summary."""
    t, store = Tables(spark, tables_dir), TableStore(spark, run_folder(spark, "sales_summary_refresh"))
    gold.write_fact_months(store, star.with_line_value(t.gold_facts), lambda facts: facts, list)
    refresh(store, [])
    changed = I.after_mark(t.silver_sales, I.current_mark(t.load_watermarks, schemas.GOLD_PIPELINE), "update_date")
    run_ts = clock.resolve(spark, [(changed, "update_date"), (t.gold_facts, "update_date")])
    promoted = gold.promote_facts(spark, changed, t.gold_facts, t.gold_customers, t.gold_products, store, run_ts)
    refresh(store, promoted.months)
    return with_buyers(store.read("sales_summary"))


# ``buyers`` is exact here; the summary's may differ by the sketch's error.
SALES_SUMMARY_REFRESH_SQL = f"""
SELECT strftime(transaction_datetime, '%Y-%m') AS sale_month, region, COUNT(*) AS transactions,
       CAST(SUM(total_value) AS DECIMAL(24,2)) AS total_sales,
       COUNT(*) FILTER (WHERE total_value > {HIGH_VALUE}) AS high_value_transactions, COUNT(DISTINCT customer_id) AS buyers
FROM ({gold.GOLD_INCREMENTAL_PROMOTION_SQL}) GROUP BY 1, 2
"""
