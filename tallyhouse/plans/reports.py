"""Revenue reports over the gold star, as jobs over a tables folder.

Each ``*_SQL`` constant states the same report in plain SQL over the tables
(registered as views under their names); the tests run it with DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import reports as R
from tallyhouse.sources.tables import Tables

# Per-row line value in SQL: exact product, rounded half up to cents.
LINE_VALUE_SQL = "CAST(f.quantity * f.price * (1 - f.discount) AS DECIMAL(14,2))"
RAW_VALUE_SQL = "(f.quantity * f.price * (1 - f.discount))"


def sales_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.sales_by_region_category(t.gold_facts, t.gold_products)


SALES_BY_REGION_CATEGORY_SQL = f"""
SELECT f.region, p.category, CAST(SUM({LINE_VALUE_SQL}) AS DECIMAL(24,2)) AS total_sales
FROM gold_facts f JOIN gold_products p ON f.product_id = p.product_id
GROUP BY f.region, p.category
ORDER BY f.region ASC NULLS LAST, total_sales DESC
"""


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.top_products(t.gold_facts, t.gold_products)


TOP_PRODUCTS_SQL = f"""
SELECT f.product_id, p.product_name, CAST(SUM({LINE_VALUE_SQL}) AS DECIMAL(24,2)) AS total_revenue
FROM gold_facts f JOIN gold_products p ON f.product_id = p.product_id
GROUP BY f.product_id, p.product_name
ORDER BY total_revenue DESC, f.product_id ASC
LIMIT 5
"""


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_sales(Tables(spark, tables_dir).gold_facts)


MONTHLY_SALES_SQL = f"""
SELECT strftime(f.transaction_datetime, '%Y-%m') AS sales_month,
       CAST(SUM({LINE_VALUE_SQL}) AS DECIMAL(24,2)) AS monthly_sales
FROM gold_facts f
GROUP BY 1
ORDER BY sales_month
"""


def avg_discount_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_discount_by_region(Tables(spark, tables_dir).gold_facts)


AVG_DISCOUNT_BY_REGION_SQL = """
SELECT f.region, CAST(SUM(f.discount) AS DOUBLE) / COUNT(f.discount) AS avg_discount_percentage
FROM gold_facts f
GROUP BY f.region
ORDER BY avg_discount_percentage DESC NULLS LAST, f.region ASC NULLS LAST
"""


def high_value_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.high_value_count(Tables(spark, tables_dir).gold_facts)


HIGH_VALUE_COUNT_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE {LINE_VALUE_SQL} > 1000.00) AS BIGINT) AS high_value_transactions
FROM gold_facts f
"""


def sales_by_customer_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.sales_by_customer_region(t.gold_facts, t.gold_customers, t.gold_products)


SALES_BY_CUSTOMER_REGION_SQL = f"""
SELECT c.region, p.category, CAST(SUM({RAW_VALUE_SQL}) AS DECIMAL(38,4)) AS total_sales
FROM gold_facts f
JOIN gold_customers c ON f.customer_id = c.customer_id
JOIN gold_products p ON f.product_id = p.product_id
GROUP BY c.region, p.category
ORDER BY c.region ASC NULLS LAST, p.category ASC NULLS LAST
"""


def top_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.top_product_names(t.gold_facts, t.gold_products)


TOP_PRODUCT_NAMES_SQL = f"""
SELECT p.product_name, CAST(SUM({RAW_VALUE_SQL}) AS DECIMAL(38,4)) AS total_revenue
FROM gold_facts f JOIN gold_products p ON f.product_id = p.product_id
GROUP BY p.product_name
ORDER BY total_revenue DESC, p.product_name ASC NULLS LAST
LIMIT 5
"""


def monthly_sales_trunc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_sales_trunc(Tables(spark, tables_dir).gold_facts)


MONTHLY_SALES_TRUNC_SQL = f"""
SELECT CAST(date_trunc('month', f.transaction_datetime) AS TIMESTAMP) AS month,
       CAST(SUM({RAW_VALUE_SQL}) AS DECIMAL(38,4)) AS total_sales
FROM gold_facts f
GROUP BY 1
ORDER BY month
"""


def avg_discount_pct_by_customer_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.avg_discount_pct_by_customer_region(t.gold_facts, t.gold_customers)


AVG_DISCOUNT_PCT_BY_CUSTOMER_REGION_SQL = """
SELECT c.region, CAST(SUM(f.discount * 100) AS DOUBLE) / COUNT(f.discount) AS avg_discount_pct
FROM gold_facts f JOIN gold_customers c ON f.customer_id = c.customer_id
GROUP BY c.region
ORDER BY c.region ASC NULLS LAST
"""


def high_value_count_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.high_value_count_unrounded(Tables(spark, tables_dir).gold_facts)


HIGH_VALUE_COUNT_UNROUNDED_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE {RAW_VALUE_SQL} > 1000) AS BIGINT) AS high_value_transactions
FROM gold_facts f
"""


def line_total_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.line_total_value(Tables(spark, tables_dir).gold_facts)


LINE_TOTAL_VALUE_SQL = """
SELECT f.transaction_id,
       CAST(f.quantity * f.price * (1 - f.discount) AS DECIMAL(14,2)) AS value_fraction,
       CAST(f.quantity * f.price * (1 - f.discount * 0.01) AS DECIMAL(14,2)) AS value_percent
FROM gold_facts f
"""
