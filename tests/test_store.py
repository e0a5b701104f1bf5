"""Stored tables hold what was written last. The rows are made up for the tests."""

from pyspark.sql import functions as F

from tallyhouse.sources.store import TableStore


def _merge(store, rows):
    store.merge("t", "id", rows, rows.limit(0), lambda there: there.join(rows, "id", "left_anti").unionByName(rows))


def test_replaced_rows_stay_away_after_the_next_merge(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    ids = lambda *numbers: spark.createDataFrame([(i,) for i in numbers], "id long")
    _merge(store, ids(*range(100)))
    store.replace("t", ids(1, 2, 3))
    _merge(store, ids(500))
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 3, 500]
    _merge(store, ids(501))
    assert store.read("t").count() == 5


def test_a_part_can_lose_its_last_row(spark, scratch_dir):
    store, part = TableStore(spark, scratch_dir), F.col("id") % 3
    store.rewrite("t", part, list, spark.range(9), lambda there: there, "id")
    before = store.locations("t")
    assert store.rewrite("t", part, lambda: [1], spark.range(0), lambda there: there.where("id < 0"), "id") == [1]
    after = store.locations("t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 2, 3, 5, 6, 8]
    assert {p for p in after if after[p] != before[p]} == {1}
    assert store.read("t", [0]).count() == 3 and store.read("t", [1]).count() == 0
