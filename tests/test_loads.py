"""Loads lose no delivery, however files are grouped. All records here are made up for the tests."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.sources import sinks

SALE = {"customer_id": "C1", "product": {"id": "P1", "name": "Lamp", "category": "Home", "price": "10"},
        "quantity": "1", "discount": "0", "date": "2024-07-01", "region": "North"}
CUSTOMER_DROPS = schemas.CUSTOMER_LANDING + ", landing_file string, file_pos int, landed_at timestamp_ntz"


def _write_files(root, n=7):
    os.makedirs(root)
    for i in range(n):
        rows = [SALE | {"transaction_id": f"T{i}"}, SALE | {"transaction_id": "T-again", "quantity": str(i + 1)}]
        with open(f"{root}/day{i}.json", "w") as out:
            json.dump(rows + rows[:1] * (i == 2), out)
        os.utime(f"{root}/day{i}.json", (1_720_000_000 + i, 1_720_000_000 + i))
    with open(f"{root}/broken.json", "w") as out:
        out.write('[{"transaction_id": "T9", ')
    os.utime(f"{root}/broken.json", (1_720_000_003, 1_720_000_003))


def _drops(spark, file, *rows):
    base = {"email": "a@example.com", "region": "North", "join_date": "2024-01-01", "loyalty_points": "1",
            "customer_name": "Ann"}
    names = schemas.column_names(CUSTOMER_DROPS)
    rows = [base | r | {"landing_file": file, "file_pos": i, "landed_at": datetime(2024, 7, 1)} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[c] for c in names) for r in rows], CUSTOMER_DROPS)


def test_one_large_month_is_written_by_several_tasks(spark, scratch_dir):
    facts = spark.range(20_000).select(F.lit("2024-07").alias("sales_month"), F.lit("North").alias("region"),
                                       F.timestamp_seconds("id").alias("transaction_datetime"))
    with_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in with_settings}
    try:
        for k, v in with_settings.items():
            spark.conf.set(k, v)
        sinks.write_fact_layout(facts, scratch_dir + "/facts")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len([f for f in os.listdir(scratch_dir + "/facts/sales_month=2024-07") if f.endswith(".parquet")]) > 1
