"""Plan shape: no Python UDFs, filters and pruning reach the scan, and
results do not depend on how the work is partitioned."""

import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.operators import incremental as I
from tallyhouse.operators import sales as S
from tallyhouse.plans import dashboard, gold, reports, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf_tiny):
    for job in (reports.sales_by_region_category, dashboard.dashboard_kpi_cards, sales.sales_validation_split,
                gold.gold_row_constraints, dashboard.drill_down_rollup):
        plan = _plan(job(spark, sf_tiny))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_incremental_filter_pushed_to_scan(spark, sf_tiny):
    drops = spark.read.parquet(sf_tiny + "/sale_drops.parquet")
    df = I.after_mark(S.to_raw(drops), dt.datetime(2024, 6, 30, 23, 59, 59), "insert_date")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at," in plan


def test_report_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(reports.monthly_sales(spark, sf_tiny))
    assert "ReadSchema: struct<quantity:int,discount:decimal(5,2),price:decimal(12,2),transaction_datetime" in plan


def test_results_do_not_depend_on_partitioning(spark, sf_tiny):
    def rows():
        return sorted(map(tuple, sales.silver_sales_rebuild(spark, sf_tiny).drop("update_date").collect()), key=str)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_split_is_complete(spark, sf_tiny):
    drops = spark.read.parquet(sf_tiny + "/sale_drops.parquet")
    annotated = S.validated_landing(drops)
    valid, rejected = S.split_valid(annotated)
    assert valid.count() + rejected.count() == drops.count()
    assert rejected.where(F.col("dq_errors") == "").count() == 0
