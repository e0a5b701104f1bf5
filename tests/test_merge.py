"""Keyed merge laws on small tables built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import star
from tallyhouse.plans import sales as S

T0, T1, T2, RUN = (dt.datetime(2024, 1, d) for d in (1, 2, 3, 9))


def _silver(spark, rows):
    return spark.createDataFrame(rows, schemas.SILVER_SALES)


def _valid(spark, rows):
    ddl = ("transaction_id string, customer_id string, product_id string, product_name string, category string, "
           "price decimal(10,2), quantity int, discount decimal(5,2), date timestamp_ntz, region string, "
           "insert_date timestamp_ntz, source_file string, source_pos int")
    return spark.createDataFrame(rows, ddl)


def test_resend_overwrites_keeps_insert_date_and_last_wins(spark):
    silver = _silver(spark, [("T1", "C1", "P1", "n", "c", Decimal("1.00"), 1, Decimal("0"), T0, "North", T0, T0),
                             ("T9", "C9", "P9", "n", "c", Decimal("9.00"), 9, Decimal("0"), T0, "West", T0, T0)])
    valid = _valid(spark, [
        ("T1", "C1", "P1", "n", "c", Decimal("2.00"), 2, Decimal("0"), T1, None, T1, "a", 0),  # NULL overwrites
        ("T2", "C2", "P2", "n", "c", Decimal("3.00"), 1, Decimal("0"), T1, "East", T1, "a", 1),
        ("T2", "C2", "P2", "n", "c", Decimal("4.00"), 1, Decimal("0"), T2, "East", T2, "b", 0),  # later wins
    ])
    out = {r["transaction_id"]: r for r in S.merge_valid_into_silver(silver, valid, RUN).collect()}
    assert out["T1"]["price"] == Decimal("2.00") and out["T1"]["region"] is None
    assert out["T1"]["insert_date"] == T0 and out["T1"]["update_date"] == RUN
    assert out["T2"]["price"] == Decimal("4.00") and out["T2"]["insert_date"] == T1
    assert out["T9"]["update_date"] == T0
    again = S.merge_valid_into_silver(spark.createDataFrame(list(out.values()), schemas.SILVER_SALES), valid, RUN)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.values()))


def test_fact_upsert_keeps_customer_and_product(spark):
    facts = spark.createDataFrame(
        [("T1", "C1", "P1", 1, Decimal("0"), Decimal("5.00"), Decimal("5.00"), "North", T0, T0, T0)],
        schemas.GOLD_FACTS)
    sale = _silver(spark, [("T1", "C2", "P2", "n", "c", Decimal("10.00"), 3, Decimal("0.10"), T1, "South", T1, T1)])
    row = star.upsert_facts(facts, sale, F.lit(RUN).cast("timestamp_ntz")).first()
    assert (row["customer_id"], row["product_id"], row["quantity"]) == ("C1", "P1", 3)
    assert row["total_value"] == Decimal("27.00") and row["insert_date"] == T0


def test_quarantine_names_missing_keys(spark):
    sale = _silver(spark, [("T1", "C404", "P1", "n", "c", Decimal("1.00"), 1, Decimal("0"), T1, "N", T1, T1)])
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    row = star.qualify_sales(sale, customers, products).first()
    assert row["fact_errors"] == star.MISSING_CUSTOMER
