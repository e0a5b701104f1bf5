"""Erasing customers on request, while past revenue stays as it was.

Customer tables lose the person's rows. Sales keep everything but the person:
their customer becomes ``NOBODY``, who is in the customer dimension if the fact
needs one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.clean import NO_VALUE
from tallyhouse.operators.lookup import flag_listed
from tallyhouse.plans import clock
from tallyhouse.sources.store import TableStore

NOBODY = "C0"
ANY_CASE_ID = r"[Cc][0-9]+"
# The column that tells a table's rows of one customer apart, to share them among tasks.
PERSON_TABLES = {"customer_drops": "file_pos", "silver_customers": "customer_id", "gold_customers": "customer_id"}
SALES_TABLES = {"sale_drops": "transaction_id", "silver_sales": "transaction_id", "gold_facts": "transaction_id"}


def flag_persons(rows: DataFrame, requests: DataFrame, row_id: str) -> DataFrame:
    """``rows`` with ``erase``: whether the first customer id in ``customer_id``, in either case, is requested."""
    person = F.upper(F.regexp_substr("customer_id", F.lit(ANY_CASE_ID)))
    listed = requests.select(F.col("customer_id").alias("__person")).distinct()
    return flag_listed(rows.withColumn("__person", person), "__person", listed, "erase", row_id).drop("__person")


def erase_customers(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame, store: TableStore,
                    run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Write the landing, silver and gold ``tables`` without the customers in ``requests`` (``customer_id``).

    Returns per table how many of its rows were removed, made anonymous or left
    as they were. ``tables`` names those of ``PERSON_TABLES`` and ``SALES_TABLES``.

    ``store`` must be a new one: it then never held the erased rows. Point readers
    to it and have the owner of the old tables delete them, since this job deletes
    nothing. A stopped run can be repeated with the same tables and store.
    """
    run_ts = clock.resolve(spark, [(tables[t], "update_date") for t in ("silver_customers", "gold_customers")], run_ts)
    if not store.exists("erasure_requests"):
        store.replace("erasure_requests", requests.select("customer_id").distinct())
    requests = store.read("erasure_requests")
    flagged = {name: flag_persons(tables[name], requests, row_id) for name, row_id in (PERSON_TABLES | SALES_TABLES).items()}

    for name in SALES_TABLES:
        customer = F.when(F.col("erase"), F.lit(NOBODY)).otherwise(F.col("customer_id"))
        store.replace(name, flagged[name].withColumn("customer_id", customer).drop("erase"))
    for name in PERSON_TABLES:
        kept = flagged[name].where(~F.col("erase")).drop("erase")
        if name == "gold_customers":
            kept = kept.unionByName(_nobody(store.read("gold_facts"), kept, run_ts))
        store.replace(name, kept)

    def counts(name: str) -> DataFrame:
        hit, none = F.count_if("erase"), F.lit(0).cast("long")
        removed, anonymised = (hit, none) if name in PERSON_TABLES else (none, hit)
        return flagged[name].agg(removed.alias("n_removed"), anonymised.alias("n_anonymised"), F.count_if(~F.col("erase")).alias("n_unchanged")) \
            .select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(counts, flagged))


def _nobody(facts: DataFrame, customers: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """The customer that stands for all erased ones, if ``facts`` name it and ``customers`` lack it."""
    wanted = facts.where(F.col("customer_id") == NOBODY).select("customer_id").distinct().join(customers, "customer_id", "left_anti")
    known = {"customer_id": F.col("customer_id"), "customer_name": F.lit(NO_VALUE), "region": F.lit(NO_VALUE),
             "loyalty_points": F.lit(0), "insert_date": clock.column(run_ts), "update_date": clock.column(run_ts)}
    return wanted.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in customers.schema])
