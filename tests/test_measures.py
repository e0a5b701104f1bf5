"""Slicers, as-of dates and key lookups on a few rows made up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import measures as M
from tallyhouse.operators import reports as R
from tallyhouse.operators.lookup import flag_missing


@pytest.fixture
def star(spark):
    facts = spark.createDataFrame(
        [("T1", "C1", "P1", 1, Decimal("0"), Decimal("100"), "North", datetime(2023, 12, 31, 23, 59, 59)),
         ("T2", "C1", "P2", 2, Decimal("0.5"), Decimal("2000"), "South", datetime(2024, 1, 1)),
         ("T3", "C2", "P1", 3, Decimal("0"), Decimal("10"), "North", datetime(2024, 2, 1, 12)),
         ("T4", "C9", "P1", 1, Decimal("0"), Decimal("7"), None, datetime(2024, 2, 2))],
        "transaction_id string, customer_id string, product_id string, quantity int, discount decimal(5,2), "
        "price decimal(12,2), region string, transaction_datetime timestamp_ntz")
    customers = spark.createDataFrame([("C1", "EAST", 10), ("C2", "WEST", 5), ("C3", "WEST", 1)],
                                      "customer_id string, region string, loyalty_points int")
    products = spark.createDataFrame([("P1", "Lamp", "Home"), ("P2", "Desk", None)],
                                     "product_id string, product_name string, category string")
    return facts, customers, products


@pytest.mark.parametrize("slicer,sales,high,people", [
    ({}, 2130, 1, 3), ({"region": "North"}, 130, 0, 3), ({"customer_region": "WEST"}, 30, 0, 2),
    ({"category": "Home"}, 130, 0, 3), ({"product_id": "P2"}, 2000, 1, 3), ({"product_name": "Lamp"}, 130, 0, 3),
    ({"start": "2024-01-01"}, 2030, 1, 3), ({"end": "2024-01-01"}, 2100, 1, 3),
    ({"region": "Nowhere"}, None, 0, 3)])
def test_each_slicer(star, slicer, sales, high, people):
    row = M.sliced_kpis(*star, **slicer).first()
    assert (row.total_sales, row.high_value_transactions, row.total_customers) == (sales, high, people)


def test_year_to_date_as_of(star):
    ytd = lambda day: M.sales_ytd(star[0], day).first().sales_ytd
    assert [ytd("2023-12-31"), ytd("2024-01-01"), ytd("2024-02-01"), ytd(None)] == [100, 2000, 2030, 2037]


def test_levels_of_both_hierarchies(star):
    rows = M.drill_down_rollup(star[0], star[2]).collect()
    tops = [(r.hierarchy, r.total_sales, r.transactions) for r in rows if r.level == 0]
    assert tops == [("product", 2137, 4), ("time", 2137, 4)]
    assert [(r.category, r.total_sales) for r in rows if (r.hierarchy, r.level) == ("product", 1)] == [
        ("Home", 137), (None, 2000)]
    assert len(rows) == 2 + 2 + 2 + (2 + 2 + 3)


def test_missing_keys_are_flagged(spark):
    rows = spark.range(500).select(F.col("id").alias("transaction_id"),
                                   F.when(F.col("id") % 5 == 0, None).when(F.col("id") < 300, "hot").otherwise("C1").alias("k"))
    found = flag_missing(rows, "k", spark.createDataFrame([("C1",), (None,)], "k string"), "gone")
    assert found.count() == 500
    assert {(r.k, r.gone) for r in found.distinct().collect()} == {(None, True), ("hot", True), ("C1", False)}


def test_sales_are_added_up_before_they_meet_customers(star):
    plan = R.sales_by_customer_region(*star)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate [customer_id") > plan.index("Join Inner")
