"""Promotions touch only what changed. Facts and sales are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import star
from tallyhouse.plans import gold, recall, summary
from tallyhouse.sources import sinks
from tallyhouse.sources.store import TableStore

DAY = lambda month, day=1: dt.datetime(2024, month, day)


def _fact(i, month, quantity=1, region="North"):
    return f"T{i}", f"C{i % 40}", f"P{i % 7}", quantity, Decimal("0.10"), Decimal("600"), None, region, DAY(month), DAY(1), DAY(1)


def _sale(i, month, quantity):
    return f"T{i}", f"C{i % 40}", f"P{i % 7}", "n", "c", Decimal("600"), quantity, Decimal("0.10"), DAY(month, 2), "North", DAY(1), DAY(9)


def test_a_changed_sale_rewrites_its_months_and_their_summary(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    facts = star.with_line_value(spark.createDataFrame(
        [_fact(i, 1 + i % 4, region=None if i % 3 else "North") for i in range(200)] + [_fact(900, 6)], schemas.GOLD_FACTS))
    customers = spark.createDataFrame([(f"C{i}",) for i in range(40)], "customer_id string")
    products = spark.createDataFrame([(f"P{i}",) for i in range(7)], "product_id string")
    gold.write_fact_months(store, facts, lambda there: there, list)
    summary.refresh(store, [])
    before = store.locations("gold_facts"), store.locations("sales_summary")

    # T900 leaves June, which held nothing else, for March; then a new sale in March.
    for sale, months in ((_sale(900, 3, 2), [202403, 202406]), (_sale(901, 3, 1), [202403])):
        changed = spark.createDataFrame([sale], schemas.SILVER_SALES)
        done = gold.promote_facts(spark, changed, facts, customers, products, store, DAY(10))
        assert done.months == months
        summary.refresh(store, done.months)
    after = store.locations("gold_facts"), store.locations("sales_summary")
    for old, new in zip(before, after):
        assert {part for part in new if new[part] != old.get(part)} == {202403, 202406}
    stored = done.facts
    assert stored.count() == 202 and stored.where("transaction_id = 'T900'").first().transaction_datetime == DAY(3, 2)

    rows = lambda d: sorted(map(str, d.collect()))
    kept = store.read("sales_summary")
    assert rows(summary.with_buyers(kept)) == rows(summary.with_buyers(summary.summarize(stored)))
    spring = {r.region: r.buyers for r in summary.buyers_between(kept, "2024-02", "2024-03").collect()}
    exact = stored.where(F.month("transaction_datetime").isin(2, 3)).groupBy("region").agg(F.count_distinct("customer_id").alias("n"))
    assert all(abs(spring[r.region] - r.n) <= max(1, 0.05 * r.n) for r in exact.collect())


def _rows_scanned(table) -> int:
    table.collect()
    plan = table._jdf.queryExecution().executedPlan()
    scan = next(p for p in (plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())))
    return scan.metrics().apply("numOutputRows").value()


def test_lookups_skip_row_groups(spark, scratch_dir):
    facts = spark.range(20_000).select(
        F.concat(F.lit("T"), "id").alias("transaction_id"), F.concat(F.lit("C"), F.col("id") * 7919 % 20_000).alias("customer_id"),
        F.concat(F.lit("P"), F.lpad((F.col("id") * 31 % 200).cast("string"), 3, "0")).alias("product_id"),
        F.lit(2).alias("quantity"), F.lit(DAY(1)).cast("timestamp_ntz").alias("transaction_datetime"))
    path = f"{scratch_dir}/facts"
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the eight partitions, and plain plans
        sinks.write_fact_by_product(facts, path)
        stored = spark.read.parquet(path)
        assert _rows_scanned(stored.where("customer_id = 'C17'")) < 20_000 / 4
        assert _rows_scanned(stored.where("product_id in ('P003', 'P199')")) < 20_000 / 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    recalled = spark.createDataFrame([("P003", "Lamp"), ("P900", "Unsold")], "product_id string, product_name string")
    none = spark.createDataFrame([], "customer_id string, customer_name string, email string")
    found = recall.recall_notices(stored, recalled, none).collect()
    assert sum(r.units for r in found) == 200 and {r.product_id for r in found} == {"P003"}
