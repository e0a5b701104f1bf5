"""Approximate dashboard figures with bounded memory per task.

Distinct buyers use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partial sketches across partitions, so state per group
stays small however many rows a group holds. Top products come from sums over
hashes of the products, which tell where the exact ones must be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import fact_line_value

BUYERS_RELATIVE_SD = 0.01      # HLL++ standard error; 2 sigma stays under 5 %
QUANTILE_ACCURACY = 10_000      # rank error at most 1/accuracy of the group's rows


def buyers_by_month(facts: DataFrame, rsd: float = BUYERS_RELATIVE_SD) -> DataFrame:
    return (facts.groupBy(F.date_format("transaction_datetime", "yyyy-MM").alias("sales_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("buyers")).orderBy("sales_month"))


def sale_value_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of line value per sale region; each
    returned value is an actual line value of its region."""
    q = F.percentile_approx(fact_line_value(), [0.5, 0.9, 0.99], accuracy)
    per = facts.groupBy("region").agg(q.alias("__q"))
    return per.select(
        "region",
        F.col("__q")[0].cast("decimal(14,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(14,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(14,2)").alias("p99"),
    ).orderBy(F.asc_nulls_last("region"))


def top_products(facts: DataFrame, products: DataFrame, k: int = 5, buckets: int = 1 << 16,
                 candidates: int = 1 << 10) -> DataFrame:
    """Top ``k`` products by revenue with their exact revenues.

    A first pass adds up line values by ``buckets`` hashes of the product, so its
    state doesn't grow with the number of products. No product earns more than
    the positive line values of its bucket. A second pass takes exact revenues
    of the products in the heaviest ``candidates`` buckets. They hold the top
    ``k`` if the last of these earns more than the next bucket could; where
    revenue is spread too evenly for that, every product is added up.
    """
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets))
    most = facts.groupBy(bucket.alias("bucket")).agg(F.sum(F.greatest(fact_line_value(), F.lit(0))).alias("most"))
    heavy = most.orderBy(F.desc("most")).limit(candidates + 1).collect()
    top = _top_revenues(facts.where(bucket.isin([r.bucket for r in heavy[:candidates]])), k)
    if len(heavy) > candidates:
        least = top.agg(F.count("total_revenue").alias("n"), F.min("total_revenue").alias("revenue")).first()
        if least.n < k or least.revenue <= heavy[candidates].most:
            top = _top_revenues(facts, k)
    names = products.select("product_id", "product_name")
    return (top.join(names, "product_id", "left")
            .select("product_id", "product_name", "total_revenue")
            .orderBy(F.desc("total_revenue"), F.asc("product_id")))


def _top_revenues(facts: DataFrame, k: int) -> DataFrame:
    revenue = facts.groupBy("product_id").agg(F.sum(fact_line_value()).alias("total_revenue"))
    return revenue.orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(k)
