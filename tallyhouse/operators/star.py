"""The gold star: customer and product dimensions and the sales fact.

Gold takes silver's newest state through the keyed merge. The product
dimension is derived from sales (one row per product id, its latest
attributes); a sale enters the fact only if it passes the fact's row
constraints and both of its dimension keys exist. Sales that do not are
returned as a quarantine with the failed constraints named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import fact_line_value
from tallyhouse.operators import rules as R
from tallyhouse.operators.lookup import flag_missing
from tallyhouse.operators.merge import upsert
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, column_names, GOLD_FACTS

FACT_COLUMNS = column_names(GOLD_FACTS)
FACT_UPDATED = ["quantity", "discount", "price", "region", "transaction_datetime"]

# Row constraints of the fact, in report order.
QUANTITY_NULL = "quantity is NULL"
QUANTITY_NOT_POSITIVE = "quantity <= 0"
DISCOUNT_RANGE = "discount out of range"
PRICE_NULL = "price is NULL"
DATE_NULL = "date is NULL"
# Column length limits of the fact (column, limit).
LENGTH_LIMITS = (("transaction_id", 30), ("customer_id", 20), ("product_id", 20), ("region", 50))
MISSING_CUSTOMER = "customer not in gold_customers"
MISSING_PRODUCT = "product not in gold_products"


def with_line_value(facts: DataFrame, discount_unit: str = "fraction") -> DataFrame:
    """Facts with ``total_value`` in the fact's column order."""
    out = facts.withColumn("total_value", fact_line_value(discount_unit))
    extra = [c for c in out.columns if c not in FACT_COLUMNS]
    return out.select(*[c for c in FACT_COLUMNS if c in out.columns], *extra)


def row_constraint_rules(include_lengths: bool = True) -> list[R.Rule]:
    rules = [
        (QUANTITY_NULL, F.col("quantity").isNull()),
        (QUANTITY_NOT_POSITIVE, F.col("quantity") <= 0),
        (DISCOUNT_RANGE, (F.col("discount") < 0) | (F.col("discount") > 1)),
        (PRICE_NULL, F.col("price").isNull()),
        (DATE_NULL, F.col("date").isNull()),
    ]
    if include_lengths:
        rules += [(f"{c} too long", F.length(c) > n) for c, n in LENGTH_LIMITS]
    return rules


def row_violations(silver_sales: DataFrame) -> DataFrame:
    """Silver sales failing a fact row constraint, with all violations."""
    annotated = R.annotate(silver_sales, row_constraint_rules(), "violations")
    return annotated.where(F.col("violations") != "").select("transaction_id", "violations")


def qualify_sales(silver_sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver sales with ``fact_errors``: failed row constraints and missing
    dimension keys, '' when the sale may enter the fact."""
    flagged = flag_missing(silver_sales, "customer_id", customers, "__no_customer")
    flagged = flag_missing(flagged, "product_id", products, "__no_product")
    rules = row_constraint_rules(include_lengths=False) + [
        (MISSING_CUSTOMER, F.col("__no_customer")),
        (MISSING_PRODUCT, F.col("__no_product")),
    ]
    return R.annotate(flagged, rules, "fact_errors").drop("__no_customer", "__no_product")


def upsert_facts(facts: DataFrame, qualifying: DataFrame, run_ts: Column,
                 discount_unit: str = "fraction") -> DataFrame:
    """Merge qualifying silver sales into the fact.

    Existing keys take the sale's quantity, discount, price, region and
    time and keep customer, product and insert_date; new keys take the
    sale's values. The line value is recomputed on every row.
    """
    target = facts.select(*[c for c in FACT_COLUMNS if c != "total_value"])
    source = qualifying.select(
        "transaction_id", "customer_id", "product_id", "quantity", "discount",
        F.col("price").cast("decimal(12,2)").alias("price"), "region",
        F.col("date").alias("transaction_datetime"), "insert_date", "update_date",
    )
    merged = upsert(target, source, "transaction_id", overwrite=FACT_UPDATED, run_ts=run_ts)
    return with_line_value(merged, discount_unit)


def upsert_customers(target: DataFrame, silver_customers: DataFrame, run_ts: Column) -> DataFrame:
    """Promote every silver customer: attributes overwritten, gold's
    insert_date kept, update_date moved on every promoted id."""
    return upsert(target, silver_customers.select(*target.columns), "customer_id",
                  overwrite=list(CUSTOMER_ATTRIBUTES), run_ts=run_ts)


def product_observations(silver_sales: DataFrame, run_ts: Column) -> DataFrame:
    """Product attributes as seen on silver sales, ordered for the merge."""
    return silver_sales.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()).select(
        "product_id", "product_name", "category",
        F.col("update_date").alias("__o1"), F.col("insert_date").alias("__o2"),
        F.col("transaction_id").alias("__o3"),
    ).withColumns({"insert_date": run_ts, "update_date": run_ts})


def derive_products(target: DataFrame, silver_sales: DataFrame, run_ts: Column) -> DataFrame:
    """One product row per id, from its sale last by update_date,
    insert_date, transaction_id; merged into the product dimension."""
    source = product_observations(silver_sales, run_ts)
    return upsert(target, source, "product_id", overwrite=["product_name", "category"], run_ts=run_ts,
                  order_by=["__o1", "__o2", "__o3"])
