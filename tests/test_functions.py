"""Edge cases of the cleaning and parsing rules, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import clean, money, parse
from tallyhouse.operators import sales as S


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_customer_id(spark):
    got = one_col(spark, [" C7 ", "C12C12", "xC5y", "c5", "", None, "ID-C000000123-X", "GUEST"], clean.customer_id)
    assert got == ["C7", "C12", "C5", None, None, None, "C000000123", None]


def test_sale_dates_month_and_day_first(spark):
    texts = ["2021/06/01 08:00:00", "2021-06-01T08:00:00Z", "04-06-2021", "junk", "2021-02-30",
             "2021-06-01 24:00:00", "2021-06-01", "2021-6-1", "2021-06-01T08:00:00"]
    month = one_col(spark, texts, parse.sale_datetime)
    day = one_col(spark, texts, lambda c: parse.sale_datetime(c, day_first=True))
    at8 = dt.datetime(2021, 6, 1, 8)
    assert month == [at8, at8, dt.datetime(2021, 4, 6), None, None, None, dt.datetime(2021, 6, 1), None, None]
    assert day == [at8, at8, dt.datetime(2021, 6, 4), None, None, None, dt.datetime(2021, 6, 1), None, at8]


def test_customer_name(spark):
    got = one_col(spark, ["Ann Lee 7", "Ann 7 ", "123", "A&B", "   ", None, "x" * 101, "O'Neil"], clean.customer_name)
    assert got == ["Ann Lee", "Ann 7", "", "NA", "NA", "NA", "NA", "O'Neil"]


def test_email(spark):
    got = one_col(spark, ["A@Ex.COM", "a@b", " a@ex.com", "a@ex.com\n", "a" * 140 + "@example.com"], clean.email)
    assert got == ["a@ex.com", None, None, None, None]


def test_region(spark):
    assert one_col(spark, [" north ", "unknown", "", None], clean.customer_region) == ["NORTH", "NA", "NA", "NA"]


def test_join_date(spark):
    got = one_col(spark, ["2021-06-01", "2021/06/01", "2021-06-01T23:00:00Z", "06/01/2021 00:00:00", "2021-02-30"],
                  clean.join_date)
    d = dt.date(2021, 6, 1)
    assert got == [d, d, d, None, None]


def test_loyalty_points(spark):
    got = one_col(spark, [None, "", "-1", "abc", "42", " 42", "1000000", "1000001", "3000000000", "12.5", "1e3"],
                  clean.loyalty_points)
    assert got == [0, 0, 0, 0, 42, 42, 1000000, 1000000, 1000000, 0, 0]


def test_decimal_text_rounds_half_up(spark):
    got = one_col(spark, ["1.005", "-1.005", "12,50", "1e2", "", "abc", "7"], lambda c: parse.decimal_text(c))
    assert got == [Decimal("1.01"), Decimal("-1.01"), None, None, None, None, Decimal("7.00")]


def test_line_value_fraction_and_percent(spark):
    df = spark.createDataFrame([(3, Decimal("10.05"), Decimal("0.10"))], "q int, p decimal(12,2), d decimal(5,2)")
    row = df.select(money.line_value(F.col("q"), F.col("p"), F.col("d")).alias("f"),
                    money.line_value(F.col("q"), F.col("p"), F.col("d"), "percent").alias("p")).first()
    assert (row["f"], row["p"]) == (Decimal("27.14"), Decimal("30.12"))


def test_high_value_threshold(spark):
    df = spark.createDataFrame([(Decimal("1000.00"),), (Decimal("1000.01"),)], "v decimal(14,2)")
    assert [r[0] for r in df.select(money.is_high_value(F.col("v"))).collect()] == [False, True]


SALES_ROW = "transaction_id string, customer_id string, product struct<id:string,name:string,category:string,price:string>, " \
            "quantity string, discount string, date string, region string, landing_file string, file_pos int, landed_at timestamp_ntz"


def _validate(spark, rows):
    t = dt.datetime(2024, 1, 1)
    full = [(*r, "f.json", i, t) for i, r in enumerate(rows)]
    return S.validated_landing(spark.createDataFrame(full, SALES_ROW)).orderBy("source_pos").collect()


def test_sales_rules_order_and_parse_failures(spark):
    p = ("P1", "n", "c", "10.00")
    rows = _validate(spark, [
        ("T1", None, p, "0", "0", "2021-06-01", "North"),      # missing customer, invalid quantity
        ("T2", "C1", p, "1", None, None, "North"),             # NULL discount filled, NULL date passes
        ("T3", "C1", p, "1", "1", "2021-06-01", "North"),      # discount 1 passes
        ("T4", "C1", p, "1", "1.01", "2021-06-01", "North"),   # above 1 fails
        ("T5", "C1", p, "1", "-0.01", "2021-06-01", "North"),  # below 0 fails
        ("T6", "C1", p, "1", "abc", "2021-06-01", "North"),    # unparsable discount, not filled
        ("T7", "C1", None, "1", "0", "2021-06-01", "North"),   # NULL product: missing price
        ("T8", "C1", ("P1", "n", "c", "-3.005"), None, "0", "junk", "North"),  # negative price passes
    ])
    errs = [r["dq_errors"] for r in rows]
    assert errs == ["Missing customer_id; Invalid quantity", "", "", "Invalid discount", "Invalid discount",
                    "Unparsable discount", "Missing price", "Unparsable date"]
    assert rows[1]["discount"] == Decimal("0.00")
    assert rows[5]["discount"] is None
    assert rows[7]["price"] == Decimal("-3.01")


CUSTOMER_ROW = "customer_id string, customer_name string, email string, region string, join_date string, " \
               "loyalty_points string, landing_file string, file_pos int, landed_at timestamp_ntz"
