"""Gold jobs: dimension upserts, product derivation, the fact upsert with
quarantine, promotion, key checks and the fact's file layout.

``*_SQL`` constants state each job's result in plain SQL over the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import incremental as I
from tallyhouse.operators import quality as Q
from tallyhouse.operators import star
from tallyhouse.operators.merge import upsert
from tallyhouse.plans import clock
from tallyhouse.session import run_folder
from tallyhouse.sources import sinks
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables

LV = "CAST(quantity * price * (1 - discount) AS DECIMAL(14,2))"


def gold_customers_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run_ts = clock.resolve(spark, [(t.silver_customers, "update_date"), (t.gold_customers, "update_date")])
    store = TableStore(spark, run_folder(spark, "gold_customers_upsert"))
    store.replace("gold_customers", star.upsert_customers(t.gold_customers, t.silver_customers,
                                                          clock.column(run_ts)))
    return store.read("gold_customers")


_CUSTOMER_CLOCK = "GREATEST((SELECT MAX(update_date) FROM silver_customers), (SELECT MAX(update_date) FROM gold_customers))"

GOLD_CUSTOMERS_UPSERT_SQL = f"""
SELECT COALESCE(s.customer_id, g.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.customer_name ELSE g.customer_name END AS customer_name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE g.email END AS email,
       CASE WHEN s.customer_id IS NOT NULL THEN s.region ELSE g.region END AS region,
       CASE WHEN s.customer_id IS NOT NULL THEN s.join_date ELSE g.join_date END AS join_date,
       CASE WHEN s.customer_id IS NOT NULL THEN s.loyalty_points ELSE g.loyalty_points END AS loyalty_points,
       CASE WHEN g.customer_id IS NOT NULL THEN g.insert_date ELSE s.insert_date END AS insert_date,
       CASE WHEN s.customer_id IS NOT NULL THEN {_CUSTOMER_CLOCK} ELSE g.update_date END AS update_date
FROM gold_customers g FULL OUTER JOIN silver_customers s ON g.customer_id = s.customer_id
"""


def gold_products_derive(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run_ts = clock.resolve(spark, [(t.silver_sales, "update_date"), (t.gold_products, "update_date")])
    store = TableStore(spark, run_folder(spark, "gold_products_derive"))
    store.replace("gold_products", star.derive_products(t.gold_products, t.silver_sales, clock.column(run_ts)))
    return store.read("gold_products")


def _products_sql(clock_sql: str) -> str:
    return f"""
WITH s AS (SELECT product_id, product_name, category FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id
                                          ORDER BY update_date DESC, insert_date DESC, transaction_id DESC) AS rn
             FROM silver_sales WHERE product_id IS NOT NULL AND product_name IS NOT NULL) WHERE rn = 1)
SELECT COALESCE(s.product_id, g.product_id) AS product_id,
       CASE WHEN s.product_id IS NOT NULL THEN s.product_name ELSE g.product_name END AS product_name,
       CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE g.category END AS category,
       CASE WHEN g.product_id IS NOT NULL THEN g.insert_date ELSE {clock_sql} END AS insert_date,
       CASE WHEN s.product_id IS NOT NULL THEN {clock_sql} ELSE g.update_date END AS update_date
FROM gold_products g FULL OUTER JOIN s ON g.product_id = s.product_id
"""


GOLD_PRODUCTS_DERIVE_SQL = _products_sql(
    "GREATEST((SELECT MAX(update_date) FROM silver_sales), (SELECT MAX(update_date) FROM gold_products))")


@dataclass
class PromotionResult:
    facts: DataFrame
    quarantine: DataFrame
    months: list[int]  # those rewritten, as yyyyMM


def month_number(time: str) -> Column:
    """The month of a time as the number yyyyMM; 0 for NULL."""
    return F.coalesce(100 * F.year(time) + F.month(time), F.lit(0))


def write_fact_months(store: TableStore, facts: DataFrame, changed: Callable[[DataFrame], DataFrame],
                      touched: Callable[[], list[int]]) -> list[int]:
    """Rewrite some months of the stored fact (all of ``facts`` the first time), sorted by region and time."""
    return store.rewrite("gold_facts", month_number("transaction_datetime"), touched, facts, changed, "transaction_id",
                         ["region", "transaction_datetime"], **sinks.LOOKUP_OPTIONS)


def promote_facts(spark: SparkSession, silver_sales: DataFrame, facts: DataFrame, customers: DataFrame,
                  products: DataFrame, store: TableStore, run_ts) -> PromotionResult:
    """Qualify silver sales, quarantine the rest with reasons and merge the
    qualifying ones into the fact.

    The fact is kept by sale month. Only months that hold one of these sales,
    before or after, are rewritten; ``fact_months`` tells where each sale is, since
    a corrected date can move it.
    """
    qualified = star.qualify_sales(silver_sales, customers, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.replace("fact_quarantine", qualified.where(F.col("fact_errors") != ""))
        good = qualified.where(F.col("fact_errors") == "")
        dated = good.select("transaction_id", month_number("date").alias("month"))
        keep_months = lambda source, initial: store.merge("fact_months", "transaction_id", source, initial, lambda target: upsert(
            target, source, "transaction_id", overwrite=["month"], run_ts=F.lit(None), insert_col="__none", stamp_col="__none"))

        def touched() -> list[int]:
            if not store.exists("fact_months"):
                held = store.read("gold_facts").select("transaction_id", month_number("transaction_datetime").alias("month"))
                keep_months(held.limit(0), held)
            before = store.read("fact_months").join(dated.select("transaction_id"), "transaction_id", "left_semi")
            return [r.month for r in dated.unionByName(before).select("month").distinct().collect()]

        months = write_fact_months(store, facts, lambda target: star.upsert_facts(target, good, clock.column(run_ts)), touched)
        if store.exists("fact_months"):
            keep_months(dated, dated)
    finally:
        qualified.unpersist()
    return PromotionResult(store.read("gold_facts").select(*star.FACT_COLUMNS), store.read("fact_quarantine"), months)


def gold_facts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run_ts = clock.resolve(spark, [(t.silver_sales, "update_date"), (t.gold_facts, "update_date")])
    store = TableStore(spark, run_folder(spark, "gold_facts_upsert"))
    return promote_facts(spark, t.silver_sales, t.gold_facts, t.gold_customers, t.gold_products, store,
                         run_ts).facts


def _facts_sql(source: str, customers: str, products: str, clock_sql: str, facts: str = "gold_facts") -> str:
    return f"""
WITH q AS (SELECT * FROM {source} s
           WHERE s.quantity > 0 AND s.discount >= 0 AND s.discount <= 1 AND s.price IS NOT NULL
             AND s.date IS NOT NULL
             AND s.customer_id IN (SELECT customer_id FROM {customers})
             AND s.product_id IN (SELECT product_id FROM {products})),
m AS (
SELECT COALESCE(q.transaction_id, f.transaction_id) AS transaction_id,
       CASE WHEN f.transaction_id IS NOT NULL THEN f.customer_id ELSE q.customer_id END AS customer_id,
       CASE WHEN f.transaction_id IS NOT NULL THEN f.product_id ELSE q.product_id END AS product_id,
       CASE WHEN q.transaction_id IS NOT NULL THEN q.quantity ELSE f.quantity END AS quantity,
       CASE WHEN q.transaction_id IS NOT NULL THEN q.discount ELSE f.discount END AS discount,
       CAST(CASE WHEN q.transaction_id IS NOT NULL THEN q.price ELSE f.price END AS DECIMAL(12,2)) AS price,
       CASE WHEN q.transaction_id IS NOT NULL THEN q.region ELSE f.region END AS region,
       CASE WHEN q.transaction_id IS NOT NULL THEN q.date ELSE f.transaction_datetime END AS transaction_datetime,
       CASE WHEN f.transaction_id IS NOT NULL THEN f.insert_date ELSE q.insert_date END AS insert_date,
       CASE WHEN q.transaction_id IS NOT NULL THEN {clock_sql} ELSE f.update_date END AS update_date
FROM {facts} f FULL OUTER JOIN q ON f.transaction_id = q.transaction_id)
SELECT transaction_id, customer_id, product_id, quantity, discount, price, {LV} AS total_value, region,
       transaction_datetime, insert_date, update_date
FROM m
"""


GOLD_FACTS_UPSERT_SQL = _facts_sql(
    "silver_sales", "gold_customers", "gold_products",
    "GREATEST((SELECT MAX(update_date) FROM silver_sales), (SELECT MAX(update_date) FROM gold_facts))")


def promote(spark: SparkSession, silver_sales: DataFrame, silver_customers: DataFrame, gold_customers: DataFrame,
            gold_products: DataFrame, gold_facts: DataFrame, store: TableStore,
            run_ts: dt.datetime | str | None = None) -> PromotionResult:
    """Silver -> gold: customers, then products, then the fact, each
    written before the next reads it."""
    run_ts = clock.resolve(spark, [(silver_sales, "update_date"), (silver_customers, "update_date"),
                                   (gold_customers, "update_date"), (gold_products, "update_date"),
                                   (gold_facts, "update_date")], run_ts)
    ts = clock.column(run_ts)
    store.replace("gold_customers", star.upsert_customers(gold_customers, silver_customers, ts))
    store.replace("gold_products", star.derive_products(gold_products, silver_sales, ts))
    return promote_facts(spark, silver_sales, gold_facts, store.read("gold_customers"),
                         store.read("gold_products"), store, run_ts)


def gold_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = TableStore(spark, run_folder(spark, "gold_promotion"))
    return promote(spark, t.silver_sales, t.silver_customers, t.gold_customers, t.gold_products, t.gold_facts,
                   store).facts


_PROMOTION_CLOCK = ("GREATEST((SELECT MAX(update_date) FROM silver_sales), "
                    "(SELECT MAX(update_date) FROM silver_customers), (SELECT MAX(update_date) FROM gold_customers), "
                    "(SELECT MAX(update_date) FROM gold_products), (SELECT MAX(update_date) FROM gold_facts))")

GOLD_PROMOTION_SQL = _facts_sql(
    "silver_sales",
    "(SELECT customer_id FROM gold_customers UNION SELECT customer_id FROM silver_customers)",
    "(SELECT product_id FROM gold_products UNION SELECT product_id FROM silver_sales "
    "WHERE product_id IS NOT NULL AND product_name IS NOT NULL)",
    _PROMOTION_CLOCK)

_GOLD_MARK_SQL = ("COALESCE((SELECT MAX(last_insert_date) FROM load_watermarks "
                  "WHERE pipeline_name = 'gold_promotion'), TIMESTAMP '1900-01-01 00:00:00')")


def gold_incremental_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote only silver sales changed since the gold_promotion mark."""
    t = Tables(spark, tables_dir)
    mark = I.current_mark(t.load_watermarks, schemas.GOLD_PIPELINE)
    changed = I.after_mark(t.silver_sales, mark, "update_date")
    run_ts = clock.resolve(spark, [(changed, "update_date"), (t.gold_facts, "update_date")])
    store = TableStore(spark, run_folder(spark, "gold_incremental_promotion"))
    result = promote_facts(spark, changed, t.gold_facts, t.gold_customers, t.gold_products, store, run_ts)
    store.replace("load_watermarks", I.advance(t.load_watermarks, schemas.GOLD_PIPELINE, changed, "update_date"))
    return result.facts


GOLD_INCREMENTAL_PROMOTION_SQL = _facts_sql(
    f"(SELECT * FROM silver_sales WHERE update_date > {_GOLD_MARK_SQL})", "gold_customers", "gold_products",
    f"GREATEST((SELECT MAX(update_date) FROM silver_sales WHERE update_date > {_GOLD_MARK_SQL}), "
    "(SELECT MAX(update_date) FROM gold_facts))")


# -- checks ----------------------------------------------------------------

def gold_primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.primary_key_violations({name: (t[name], key) for name, key in schemas.PRIMARY_KEYS.items()})


GOLD_PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS n_rows "
    f"FROM {name} GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1"
    for name, key in schemas.PRIMARY_KEYS.items())


def gold_foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.foreign_key_orphans({"gold_facts": t.gold_facts, "silver_sales": t.silver_sales},
                                 t.gold_customers, t.gold_products)


GOLD_FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{src}' AS source_table, r.transaction_id, r.customer_id, r.product_id,
         concat_ws('; ', CASE WHEN r.customer_id IS NULL OR r.customer_id NOT IN (SELECT customer_id FROM gold_customers
                                                            WHERE customer_id IS NOT NULL) THEN 'customer' END,
                         CASE WHEN r.product_id IS NULL OR r.product_id NOT IN (SELECT product_id FROM gold_products
                                                            WHERE product_id IS NOT NULL) THEN 'product' END) AS missing
  FROM {src} r) WHERE missing <> ''""" for src in ("gold_facts", "silver_sales"))


def gold_row_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.row_violations(Tables(spark, tables_dir).silver_sales)


GOLD_ROW_CONSTRAINTS_SQL = """
SELECT transaction_id, violations FROM (
  SELECT transaction_id, concat_ws('; ',
    CASE WHEN quantity IS NULL THEN 'quantity is NULL' END,
    CASE WHEN quantity <= 0 THEN 'quantity <= 0' END,
    CASE WHEN discount < 0 OR discount > 1 THEN 'discount out of range' END,
    CASE WHEN price IS NULL THEN 'price is NULL' END,
    CASE WHEN date IS NULL THEN 'date is NULL' END,
    CASE WHEN length(transaction_id) > 30 THEN 'transaction_id too long' END,
    CASE WHEN length(customer_id) > 20 THEN 'customer_id too long' END,
    CASE WHEN length(product_id) > 20 THEN 'product_id too long' END,
    CASE WHEN length(region) > 50 THEN 'region too long' END) AS violations
  FROM silver_sales) WHERE violations <> ''
"""


def gold_fact_layout_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact partitioned by month and sorted by region and time
    inside each file; return it read back."""
    facts = star.with_line_value(Tables(spark, tables_dir).gold_facts)
    facts = facts.withColumn("sales_month", F.date_format("transaction_datetime", "yyyy-MM"))
    path = run_folder(spark, "gold_fact_layout") + "/gold_facts"
    sinks.write_fact_layout(facts, path)
    return spark.read.parquet(path).select(*star.FACT_COLUMNS, "sales_month")


GOLD_FACT_LAYOUT_WRITE_SQL = f"""
SELECT transaction_id, customer_id, product_id, quantity, discount, price, {LV} AS total_value, region,
       transaction_datetime, insert_date, update_date, strftime(transaction_datetime, '%Y-%m') AS sales_month
FROM gold_facts
"""
