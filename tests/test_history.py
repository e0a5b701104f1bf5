"""Repairs, restatements and looking up past states, on rows made up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.operators.repair import repaired_sales
from tallyhouse.operators.restatement import restatements
from tallyhouse.plans import repair
from tallyhouse.sources import sinks
from tallyhouse.sources.store import TableStore
from tests.oracle import assert_same

LANDING = f"{schemas.SALES_LANDING}, {schemas.LANDING_ORIGIN}"


def sale(id, landed, pos=0, customer="C1", price="10.00", quantity="1", discount="0", date="2024-01-05"):
    return id, customer, ("P1", "Lamp", "Home", price), quantity, discount, date, "North", f"{landed:%Y%m%d}.json", pos, landed


def test_a_sale_that_changes_month_leaves_the_old_one(spark):
    january, february, march = (datetime(2024, m, 10) for m in (2, 3, 4))
    drops = spark.createDataFrame([
        sale("T1", january), sale("T1", january), sale("T2", january, 1, price="5"),
        sale("T1", february, date="2024-02-05"), sale("T2", february, 1, price="5", quantity="3"),
        sale("T1", march, quantity="0"), sale("T2", march, 1, price="5", quantity="3"), sale(None, march, 2)], LANDING)
    found = [tuple(r) for r in restatements(drops).orderBy("sale_month", "known_month").collect()]
    assert found == [("2024-01", "2024-02", 2, 0, 0, Decimal("15.00"), Decimal("15.00")),
                     ("2024-01", "2024-03", 0, 1, 1, Decimal("0.00"), Decimal("15.00")),
                     ("2024-02", "2024-03", 1, 0, 0, Decimal("10.00"), Decimal("10.00"))]


@pytest.mark.parametrize("given,repaired,column,value", [
    ({"customer": " c12"}, "customer_id", "customer_id", "C12"),
    ({"price": "12,50"}, "price", "price", Decimal("12.50")),
    ({"quantity": "2.00"}, "quantity", "quantity", 2),
    ({"discount": "10%"}, "discount", "discount", Decimal("0.10")),
    ({"discount": "15", "customer": "c3"}, "customer_id,discount", "discount", Decimal("0.15")),
    ({}, None, None, None), ({"customer": "c1C2"}, None, None, None), ({"price": "1,250"}, None, None, None),
    ({"quantity": "0.0"}, None, None, None), ({"discount": "150%"}, None, None, None), ({"discount": "101"}, None, None, None),
    ({"discount": "99999999999%"}, None, None, None), ({"discount": "10%", "date": "soon"}, None, None, None),
])
def test_repairs(spark, given, repaired, column, value):
    found = repaired_sales(spark.createDataFrame([sale("T1", datetime(2024, 1, 1), **given)], LANDING)).collect()
    assert [(r.repaired, r[column]) for r in found] == ([(repaired, value)] if repaired else [])


def test_only_the_last_record_of_a_sale_is_repaired(spark, scratch_dir):
    first, last = datetime(2024, 1, 1), datetime(2024, 1, 2)
    drops = spark.createDataFrame([
        sale("T1", first, 0, quantity="2.0"), sale("T1", last, 0, quantity="3"),     # corrected since
        sale("T2", first, 1, quantity="2"), sale("T2", last, 1, quantity="3.0"),
        sale("T3", last, 2, price="abc", quantity="3.0"), sale(None, last, 3, quantity="3.0")], LANDING)
    store = TableStore(spark, scratch_dir)
    for _ in range(2):  # a repeated run ends in the same state
        found = repair.repair_quarantine(spark, drops, spark.createDataFrame([], schemas.SILVER_SALES), store)
        assert [(r.transaction_id, r.quantity) for r in found.collect()] == [("T2", 3)]
        assert [(r.transaction_id, r.quantity) for r in store.read("silver_sales").collect()] == [("T2", 3)]
        kept = sinks.read_sales_rejects(store).select("transaction_id").collect()
        assert sorted(str(r[0]) for r in kept) == ["None", "T1", "T3"]


def test_repair_matches_sql(spark, sf_small):
    assert assert_same(repair.quarantine_repair(spark, sf_small), repair.QUARANTINE_REPAIR_SQL, sf_small)
