"""Repairs of rejected sales. The records are made up for the test."""

from datetime import datetime

from tallyhouse import schemas
from tallyhouse.operators import repair as R


def test_only_repaired_records_carry_their_values_to_the_choice_of_the_last(spark, monkeypatch):
    product = ("P1", "Lamp", "Home", "10")
    rows = [(t, "C1", product, quantity, "0", "2024-07-01", "North", "a.json", i, datetime(2024, 7, 1))
            for i, (t, quantity) in enumerate([("T1", "1"), ("T1", "2.0"), ("T2", "3.0"), ("T2", "4"), ("T3", "5")])]
    drops = spark.createDataFrame(rows, schemas.SALES_LANDING + ", landing_file string, file_pos int, landed_at timestamp_ntz")
    seen, choose = [], R.latest_per_key
    monkeypatch.setattr(R, "latest_per_key", lambda df, *rest: seen.append(df) or choose(df, *rest))
    assert [(r.transaction_id, r.quantity, r.source_pos, r.repaired) for r in R.repaired_sales(drops).collect()] == [("T1", 2, 1, "quantity")]
    assert {r.source_pos: r.sale is not None for r in seen[0].collect()} == {0: False, 1: True, 2: True, 3: False, 4: False}
