"""Customers are erased, their sales stay. All rows are made up for the test."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans.erasure import erase_customers
from tallyhouse.sources.store import TableStore

NOW = datetime(2024, 1, 1)
CUSTOMERS = ("customer_id string, customer_name string, email string, region string, join_date date, loyalty_points int, "
             "insert_date timestamp_ntz, update_date timestamp_ntz")


def tables(spark):
    """Rows of the customers C1, to be erased, and C12, in every spelling that a feed may bring."""
    ids = ["C1", " c1 ", "xC1y", "C12", "C1C12", "C12C1", None, "GUEST"]
    drops = [(i, "Ann", None, "North", None, "5", "a.json", n, NOW) for n, i in enumerate(ids)]
    sent = [(f"T{n}", i, None, "1", None, None, "North", "a.json", n, NOW) for n, i in enumerate([*ids, "C1"])]
    persons = [(i, "Ann", "ann@example.com", "NORTH", None, 5, NOW, NOW) for i in ("C1", "C12")]
    sales = [(f"T{n}", i, "P1", "Lamp", "Home", Decimal(n), 1, Decimal(0), NOW, "North", NOW, NOW)
             for n, i in enumerate(["C1", "C12", "C1"])]
    make = spark.createDataFrame
    silver = make(sales, schemas.SILVER_SALES)
    customers = make(persons, CUSTOMERS)
    return {
        "customer_drops": make(drops, f"{schemas.CUSTOMER_LANDING}, {schemas.LANDING_ORIGIN}"),
        "sale_drops": make(sent, f"{schemas.SALES_LANDING}, {schemas.LANDING_ORIGIN}"),
        "silver_customers": customers, "gold_customers": customers, "silver_sales": silver,
        "gold_facts": silver.select("transaction_id", "customer_id", "price", F.col("date").alias("transaction_datetime")),
    }


def test_sales_stay_without_the_person(spark, scratch_dir):
    given, store = tables(spark), TableStore(spark, scratch_dir)
    asked = spark.createDataFrame([("C1",), ("C1",), ("C99",)], "customer_id string")
    for requests in (asked, asked.limit(0)):  # a repeated run goes by the requests that the first one noted
        found = {r[0]: tuple(r)[1:] for r in erase_customers(spark, given, requests, store).collect()}
        assert found == {"customer_drops": (4, 0, 4), "silver_customers": (1, 0, 1), "gold_customers": (1, 0, 1),
                         "sale_drops": (0, 5, 4), "silver_sales": (0, 2, 1), "gold_facts": (0, 2, 1)}
        ids = lambda name: sorted(str(r[0]) for r in store.read(name).select("customer_id").collect())
        assert ids("customer_drops") == ["C12", "C12C1", "GUEST", "None"]
        assert ids("silver_customers") == ["C12"] and ids("gold_customers") == ["C0", "C12"]
        assert ids("silver_sales") == ids("gold_facts") == ["C0", "C0", "C12"]
        for name in ("sale_drops", "silver_sales", "gold_facts"):
            same = lambda df: sorted(map(str, df.drop("customer_id").collect()))
            assert same(store.read(name)) == same(given[name])
        nobody = store.read("gold_customers").where("customer_id = 'C0'").first()
        assert (nobody.customer_name, nobody.email, nobody.region, nobody.loyalty_points) == ("NA", None, "NA", 0)


def test_nobody_joins_only_if_needed(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    given = {name: rows.limit(0) if name == "customer_drops" else rows for name, rows in tables(spark).items()}
    found = erase_customers(spark, given, spark.createDataFrame([("C99",)], "customer_id string"), store).collect()
    assert len(found) == 6 and all(r.n_removed == r.n_anonymised == 0 for r in found)
    assert store.read("gold_customers").where("customer_id = 'C0'").isEmpty()
