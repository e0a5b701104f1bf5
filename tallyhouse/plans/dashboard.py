"""Dashboard cards, time series, slices and scorecards as jobs.

``*_SQL`` constants state the same result in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import approx as A
from tallyhouse.operators import measures as M
from tallyhouse.plans.reports import LINE_VALUE_SQL
from tallyhouse.sources.tables import Tables

HV = f"{LINE_VALUE_SQL} > 1000.00"


def total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.total_sales(Tables(spark, tables_dir).gold_facts)


TOTAL_SALES_SQL = f"SELECT CAST(SUM({LINE_VALUE_SQL}) AS DECIMAL(24,2)) AS total_sales FROM gold_facts f"


def avg_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.avg_sale(Tables(spark, tables_dir).gold_facts)


AVG_SALE_SQL = f"SELECT CAST(SUM({LINE_VALUE_SQL}) AS DOUBLE) / COUNT(*) AS avg_sale FROM gold_facts f"


def total_loyalty_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.total_loyalty_points(Tables(spark, tables_dir).gold_customers)


TOTAL_LOYALTY_POINTS_SQL = "SELECT CAST(SUM(loyalty_points) AS BIGINT) AS total_loyalty_points FROM gold_customers"


def high_value_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.high_value_sales(Tables(spark, tables_dir).gold_facts)


HIGH_VALUE_SALES_SQL = f"""
SELECT CAST(SUM({LINE_VALUE_SQL}) FILTER (WHERE {HV}) AS DECIMAL(24,2)) AS high_value_sales FROM gold_facts f
"""


def total_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.total_customers(Tables(spark, tables_dir).gold_customers)


TOTAL_CUSTOMERS_SQL = "SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers FROM gold_customers"


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sales_by_region(Tables(spark, tables_dir).gold_facts)


SALES_BY_REGION_SQL = f"""
SELECT f.region, CAST(SUM({LINE_VALUE_SQL}) AS DECIMAL(24,2)) AS total_sales
FROM gold_facts f GROUP BY f.region
ORDER BY total_sales DESC NULLS LAST, f.region ASC NULLS LAST
"""


def loyalty_share_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.loyalty_share_by_region(Tables(spark, tables_dir).gold_customers)


LOYALTY_SHARE_BY_REGION_SQL = """
WITH r AS (SELECT region, CAST(SUM(loyalty_points) AS BIGINT) AS points FROM gold_customers GROUP BY region)
SELECT region, points,
       CASE WHEN SUM(points) OVER () <> 0
            THEN CAST(points AS DOUBLE) * 100 / CAST(SUM(points) OVER () AS DOUBLE) END AS share_pct
FROM r ORDER BY region ASC NULLS LAST
"""


def sales_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sales_ytd(Tables(spark, tables_dir).gold_facts)


SALES_YTD_SQL = f"""
WITH d AS (SELECT CAST(f.transaction_datetime AS DATE) AS day, {LINE_VALUE_SQL} AS v FROM gold_facts f),
     a AS (SELECT MAX(day) AS as_of FROM d)
SELECT a.as_of,
       CAST((SELECT SUM(v) FROM d WHERE d.day >= date_trunc('year', a.as_of) AND d.day <= a.as_of)
            AS DECIMAL(24,2)) AS sales_ytd
FROM a
"""


def ytd_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ytd_series(Tables(spark, tables_dir).gold_facts)


YTD_SERIES_SQL = f"""
WITH d AS (SELECT CAST(f.transaction_datetime AS DATE) AS day, SUM({LINE_VALUE_SQL}) AS s
           FROM gold_facts f GROUP BY 1),
     cal AS (SELECT CAST(x AS DATE) AS day
             FROM (SELECT MIN(day) lo, MAX(day) hi FROM d) b,
                  range(CAST(date_trunc('year', b.lo) AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY,
                        INTERVAL 1 DAY) t(x))
SELECT cal.day, CAST(COALESCE(d.s, 0) AS DECIMAL(24,2)) AS day_sales,
       CAST(SUM(COALESCE(d.s, 0)) OVER (PARTITION BY year(cal.day) ORDER BY cal.day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS sales_ytd
FROM cal LEFT JOIN d ON cal.day = d.day
ORDER BY cal.day
"""


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.date_dimension(Tables(spark, tables_dir).gold_facts)


DATE_DIMENSION_SQL = """
WITH b AS (SELECT MIN(transaction_datetime) lo, MAX(transaction_datetime) hi FROM gold_facts),
     cal AS (SELECT CAST(x AS DATE) AS day FROM b,
             range(date_trunc('year', b.lo), date_trunc('year', b.hi) + INTERVAL 1 YEAR, INTERVAL 1 DAY) t(x))
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month, CAST(day(day) AS INTEGER) AS day_of_month,
       strftime(day, '%Y-%m') AS sales_month, CAST(date_trunc('year', day) AS DATE) AS year_start
FROM cal ORDER BY day
"""


def dashboard_kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.dashboard_kpi_cards(t.gold_facts, t.gold_customers)


DASHBOARD_KPI_CARDS_SQL = f"""
WITH v AS (SELECT CAST(f.transaction_datetime AS DATE) AS day, {LINE_VALUE_SQL} AS v FROM gold_facts f),
     a AS (SELECT MAX(day) AS as_of FROM v),
     fr AS (SELECT CAST(SUM(v) AS DECIMAL(24,2)) AS total_sales,
                   CAST(SUM(v) AS DOUBLE) / COUNT(*) AS avg_sale,
                   CAST(COUNT(*) FILTER (WHERE v > 1000.00) AS BIGINT) AS high_value_transactions,
                   CAST(SUM(v) FILTER (WHERE v > 1000.00) AS DECIMAL(24,2)) AS high_value_sales,
                   CAST(SUM(v) FILTER (WHERE day >= date_trunc('year', (SELECT as_of FROM a))
                                         AND day <= (SELECT as_of FROM a)) AS DECIMAL(24,2)) AS sales_ytd
            FROM v),
     cr AS (SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers,
                   CAST(SUM(loyalty_points) AS BIGINT) AS total_loyalty_points FROM gold_customers)
SELECT total_sales, avg_sale, high_value_transactions, high_value_sales, total_customers,
       total_loyalty_points, sales_ytd
FROM fr, cr
"""


def sliced_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard with no slicer set: every fact with both dimensions."""
    t = Tables(spark, tables_dir)
    return M.sliced_kpis(t.gold_facts, t.gold_customers, t.gold_products)


SLICED_KPIS_SQL = f"""
WITH k AS (SELECT {LINE_VALUE_SQL} AS v FROM gold_facts f
           WHERE f.customer_id IN (SELECT customer_id FROM gold_customers)
             AND f.product_id IN (SELECT product_id FROM gold_products)),
     fr AS (SELECT CAST(SUM(v) AS DECIMAL(24,2)) AS total_sales, CAST(SUM(v) AS DOUBLE) / COUNT(*) AS avg_sale,
                   CAST(COUNT(*) FILTER (WHERE v > 1000.00) AS BIGINT) AS high_value_transactions,
                   CAST(SUM(v) FILTER (WHERE v > 1000.00) AS DECIMAL(24,2)) AS high_value_sales FROM k),
     cr AS (SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_customers,
                   CAST(SUM(loyalty_points) AS BIGINT) AS total_loyalty_points FROM gold_customers)
SELECT * FROM fr, cr
"""


def drill_down_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.drill_down_rollup(t.gold_facts, t.gold_products)


DRILL_DOWN_ROLLUP_SQL = f"""
WITH b AS (SELECT CAST(year(f.transaction_datetime) AS INTEGER) AS year,
                  CAST(quarter(f.transaction_datetime) AS INTEGER) AS quarter,
                  CAST(month(f.transaction_datetime) AS INTEGER) AS month,
                  p.category, f.product_id, {LINE_VALUE_SQL} AS v
           FROM gold_facts f JOIN gold_products p ON f.product_id = p.product_id),
t AS (
  SELECT 'time' AS hierarchy, 0 AS level, NULL::INTEGER AS year, NULL::INTEGER AS quarter, NULL::INTEGER AS month,
         NULL::VARCHAR AS category, NULL::VARCHAR AS product_id, SUM(v) AS s, COUNT(*) AS n FROM b
  UNION ALL SELECT 'time', 1, year, NULL, NULL, NULL, NULL, SUM(v), COUNT(*) FROM b GROUP BY year
  UNION ALL SELECT 'time', 2, year, quarter, NULL, NULL, NULL, SUM(v), COUNT(*) FROM b GROUP BY year, quarter
  UNION ALL SELECT 'time', 3, year, quarter, month, NULL, NULL, SUM(v), COUNT(*) FROM b GROUP BY year, quarter, month
  UNION ALL SELECT 'product', 0, NULL, NULL, NULL, NULL, NULL, SUM(v), COUNT(*) FROM b
  UNION ALL SELECT 'product', 1, NULL, NULL, NULL, category, NULL, SUM(v), COUNT(*) FROM b GROUP BY category
  UNION ALL SELECT 'product', 2, NULL, NULL, NULL, category, product_id, SUM(v), COUNT(*) FROM b
            GROUP BY category, product_id)
SELECT hierarchy, CAST(level AS INTEGER) AS level, year, quarter, month, category, product_id,
       CAST(s AS DECIMAL(24,2)) AS total_sales, CAST(n AS BIGINT) AS transactions
FROM t
ORDER BY hierarchy, level, year NULLS LAST, quarter NULLS LAST, month NULLS LAST, category NULLS LAST,
         product_id NULLS LAST
"""


def region_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.region_scorecard(Tables(spark, tables_dir).gold_facts)


REGION_SCORECARD_SQL = f"""
WITH r AS (SELECT f.region, SUM({LINE_VALUE_SQL}) AS s, COUNT(*) AS n, COUNT(DISTINCT f.customer_id) AS buyers,
                  CAST(SUM(f.discount) AS DOUBLE) / COUNT(f.discount) AS avg_discount,
                  COUNT(*) FILTER (WHERE {HV}) AS hv
           FROM gold_facts f GROUP BY f.region)
SELECT region, CAST(s AS DECIMAL(24,2)) AS total_sales,
       CASE WHEN SUM(s) OVER () <> 0 THEN CAST(s AS DOUBLE) * 100 / CAST(SUM(s) OVER () AS DOUBLE) END AS share_pct,
       CAST(n AS BIGINT) AS transactions, CAST(buyers AS BIGINT) AS buyers, avg_discount,
       CAST(hv AS BIGINT) AS high_value_transactions
FROM r ORDER BY total_sales DESC NULLS LAST, region ASC NULLS LAST
"""


def monthly_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.monthly_category_trend(t.gold_facts, t.gold_products)


MONTHLY_CATEGORY_TREND_SQL = f"""
WITH m AS (SELECT strftime(f.transaction_datetime, '%Y-%m') AS sales_month, p.category,
                  SUM({LINE_VALUE_SQL}) AS s, COUNT(*) AS n
           FROM gold_facts f JOIN gold_products p ON f.product_id = p.product_id GROUP BY 1, 2)
SELECT sales_month, category, CAST(s AS DECIMAL(24,2)) AS total_sales, CAST(n AS BIGINT) AS transactions,
       CASE WHEN SUM(s) OVER (PARTITION BY sales_month) <> 0
            THEN CAST(s AS DOUBLE) * 100 / CAST(SUM(s) OVER (PARTITION BY sales_month) AS DOUBLE) END
            AS month_share_pct
FROM m ORDER BY sales_month, category NULLS LAST
"""


def high_value_transactions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.high_value_transactions_by_month(Tables(spark, tables_dir).gold_facts)


HIGH_VALUE_TRANSACTIONS_BY_MONTH_SQL = f"""
SELECT strftime(f.transaction_datetime, '%Y-%m') AS sales_month, f.region,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(*) FILTER (WHERE {HV}) AS BIGINT) AS high_value_transactions,
       CAST(SUM({LINE_VALUE_SQL}) FILTER (WHERE {HV}) AS DECIMAL(24,2)) AS high_value_sales
FROM gold_facts f GROUP BY 1, 2
ORDER BY sales_month, f.region NULLS LAST
"""


def approx_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.buyers_by_month(Tables(spark, tables_dir).gold_facts)


def approx_sale_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sale_value_quantiles(Tables(spark, tables_dir).gold_facts)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.top_products(t.gold_facts, t.gold_products)
