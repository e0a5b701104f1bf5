"""Revenue reports over the gold star.

Each report first adds the fact up by the dimension keys it needs, then joins
these sums to the dimension and adds them up by its attribute. Dimensions are
unique on their keys, so inner joins never multiply sums. Aggregations are
partial before the shuffle, so a customer with a tenth of all sales reaches the
join as a few rows, not as all its sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import fact_line_value, fact_raw_value, is_high_value


def _valued(facts: DataFrame) -> DataFrame:
    return facts.withColumn("__value", fact_line_value())


def sales_by_region_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    sums = _valued(facts).groupBy("region", "product_id").agg(F.sum("__value").alias("__value"))
    return (sums.join(products.select("product_id", "category"), "product_id").groupBy("region", "category")
            .agg(F.sum("__value").cast("decimal(24,2)").alias("total_sales"))
            .orderBy(F.asc_nulls_last("region"), F.desc("total_sales")))


def top_products(facts: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    sums = _valued(facts).groupBy("product_id").agg(F.sum("__value").alias("total_revenue"))
    return (sums.join(products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "total_revenue")
            .orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(k))


def monthly_sales(facts: DataFrame) -> DataFrame:
    return (_valued(facts).groupBy(F.date_format("transaction_datetime", "yyyy-MM").alias("sales_month"))
            .agg(F.sum("__value").alias("monthly_sales")).orderBy("sales_month"))


def avg_discount_by_region(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("region").agg((F.sum("discount").cast("double") / F.count("discount")).alias("avg_discount_percentage"))
            .orderBy(F.desc_nulls_last("avg_discount_percentage"), F.asc_nulls_last("region")))


def high_value_count(facts: DataFrame) -> DataFrame:
    return facts.agg(F.count_if(is_high_value(fact_line_value())).alias("high_value_transactions"))


def _raw_valued(facts: DataFrame) -> DataFrame:
    return facts.withColumn("__raw", fact_raw_value())


def sales_by_customer_region(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    j = (_raw_valued(facts).groupBy("customer_id", "product_id").agg(F.sum("__raw").alias("__raw"))
         .join(customers.select("customer_id", "region"), "customer_id")
         .join(products.select("product_id", "category"), "product_id"))
    return (j.groupBy("region", "category").agg(F.sum("__raw").cast("decimal(38,4)").alias("total_sales"))
            .orderBy(F.asc_nulls_last("region"), F.asc_nulls_last("category")))


def top_product_names(facts: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    sums = _raw_valued(facts).groupBy("product_id").agg(F.sum("__raw").alias("__raw"))
    j = sums.join(products.select("product_id", "product_name"), "product_id")
    return (j.groupBy("product_name").agg(F.sum("__raw").cast("decimal(38,4)").alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_name")).limit(k))


def monthly_sales_trunc(facts: DataFrame) -> DataFrame:
    month = F.date_trunc("month", "transaction_datetime").cast("timestamp_ntz")
    return (_raw_valued(facts).groupBy(month.alias("month"))
            .agg(F.sum("__raw").cast("decimal(38,4)").alias("total_sales")).orderBy("month"))


def avg_discount_pct_by_customer_region(facts: DataFrame, customers: DataFrame) -> DataFrame:
    sums = facts.groupBy("customer_id").agg(F.sum(F.col("discount") * 100).alias("__sum"), F.count("discount").alias("__n"))
    j = sums.join(customers.select("customer_id", "region"), "customer_id")
    return (j.groupBy("region").agg((F.sum("__sum").cast("double") / F.sum("__n")).alias("avg_discount_pct"))
            .orderBy(F.asc_nulls_last("region")))


def high_value_count_unrounded(facts: DataFrame) -> DataFrame:
    return facts.agg(F.count_if(fact_raw_value() > 1000).alias("high_value_transactions"))


def line_total_value(facts: DataFrame) -> DataFrame:
    """Each fact's line value under the fraction and the percent rule."""
    return facts.select(
        "transaction_id",
        fact_line_value("fraction").alias("value_fraction"),
        fact_line_value("percent").alias("value_percent"),
    )
