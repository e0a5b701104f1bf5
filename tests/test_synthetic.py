"""Grown and damaged sales follow their rules. All rows are made up for the tests."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import amplify as A


def _seeds(spark, n=40):
    rows = [(f"S{i:03d}", None if i < 30 else "C1", f"P{i % 7}", f"Thing {i % 7}", "Home", Decimal(10 + i % 7), 1,
             Decimal("0.10"), datetime(2024, 1, 1), "North", datetime(2024, 1, 1), None) for i in range(n)]
    return spark.createDataFrame(rows, schemas.SILVER_SALES)


def test_numbers_are_dense_and_follow_the_order(spark):
    rows = spark.range(1000).select(F.format_string("k%04d", F.pmod(F.col("id") * 7, 1000)).alias("k")).repartition(13)
    found = A.numbered(rows, "k")
    assert [r.idx for r in found.orderBy("k").collect()] == list(range(1000))
    assert A.numbered(rows.limit(0), "k").count() == 0


def test_grown_sales(spark):
    seeds = _seeds(spark)
    customers = spark.createDataFrame([("C1",), ("C2",), (None,), ("C2",)], "customer_id string")
    grown = A.amplify_sales(spark, seeds, customers, 300)
    rows = grown.collect()
    new = [r for r in rows if r.transaction_id.startswith("T")]
    assert len(rows) == 340 and sorted(r.transaction_id for r in new) == [f"T{i:06d}" for i in range(41, 341)]
    price = {f"P{i}": 10 + i for i in range(7)}
    for r in new:
        assert r.product_name == f"Thing {r.product_id[1:]}"
        assert price[r.product_id] * 0.9 - 0.01 <= r.price <= price[r.product_id] * 1.1 + 0.01
        assert 1 <= r.quantity <= 5 and r.date.startswith("2023-") and r.region in A.SYNTHETIC_REGIONS
        assert r.discount in {Decimal(d) for d in A.SYNTHETIC_DISCOUNTS}
    assert {r.customer_id for r in new} == {"C1", "C2"}
    again = A.amplify_sales(spark, seeds.repartition(5), customers, 300)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_faults_hit_at_their_weights(spark):
    sales = spark.range(20_000).select(F.col("id").cast("string").alias("transaction_id"), F.lit("C1").alias("customer_id"),
                                       F.lit(3).alias("quantity"), F.lit("0.10").cast("decimal(5,2)").alias("discount"))
    n, customers, quantities, discounts = A.inject_faults(sales).agg(
        F.count("*"), F.count_if(F.col("customer_id").isNull()), F.count_if(F.col("quantity") == -1),
        F.count_if(F.col("discount").isNull())).first()
    assert n == 20_000
    for found, weight in ((customers, 2 / 12), (quantities, 1 / 6), (discounts, 1 / 5)):
        assert abs(found / n - weight) < 0.015
    untouched = A.inject_faults(sales, customer_null_weight=0, negative_quantity_weight=0, null_discount_weight=0)
    assert untouched.exceptAll(sales).count() == 0
