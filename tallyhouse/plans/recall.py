"""Who bought a recalled product, without reading the whole fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_folder
from tallyhouse.sources import sinks
from tallyhouse.sources.tables import Tables

PUSHED_PRODUCTS = 1000  # of more recalled products, the scan isn't told the ids


def recall_notices(facts: DataFrame, recalled: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per recalled product and customer who bought it, with contact data and what was bought.

    The ids of recalled products go into the scan of ``facts``, which skips what
    can't hold them. Sales are added up before customers are looked up.
    """
    ids = [r.product_id for r in recalled.select("product_id").limit(PUSHED_PRODUCTS + 1).collect()]
    sold = facts.where(F.col("product_id").isin(ids)) if len(ids) <= PUSHED_PRODUCTS else facts
    bought = sold.groupBy("product_id", "customer_id").agg(
        F.count("*").alias("transactions"), F.sum("quantity").cast("long").alias("units"),
        F.min("transaction_datetime").alias("first_sale"), F.max("transaction_datetime").alias("last_sale"))
    contact = customers.select("customer_id", "customer_name", "email")
    return bought.join(recalled.select("product_id", "product_name"), "product_id").join(contact, "customer_id", "left").select(
        "product_id", "product_name", "customer_id", "customer_name", "email", "transactions", "units", "first_sale", "last_sale")


def product_recall_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact for access by product and customer, then list the buyers of each category's last product."""
    t, path = Tables(spark, tables_dir), run_folder(spark, "product_recall_notice") + "/facts"
    sinks.write_fact_by_product(t.gold_facts, path)
    last = t.gold_products.groupBy("category").agg(F.max("product_id").alias("product_id")).select("product_id")
    return recall_notices(spark.read.parquet(path), t.gold_products.join(last, "product_id", "left_semi"), t.gold_customers)


PRODUCT_RECALL_NOTICE_SQL = """
SELECT f.product_id, ANY_VALUE(p.product_name) AS product_name, f.customer_id, ANY_VALUE(c.customer_name) AS customer_name,
       ANY_VALUE(c.email) AS email, COUNT(*) AS transactions, CAST(SUM(f.quantity) AS BIGINT) AS units,
       MIN(f.transaction_datetime) AS first_sale, MAX(f.transaction_datetime) AS last_sale
FROM gold_facts f JOIN gold_products p ON f.product_id = p.product_id
LEFT JOIN gold_customers c ON f.customer_id = c.customer_id
WHERE f.product_id IN (SELECT MAX(product_id) FROM gold_products GROUP BY category)
GROUP BY f.product_id, f.customer_id
"""
