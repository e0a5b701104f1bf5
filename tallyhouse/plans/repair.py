"""Bringing quarantined sales back whose only fault is how a value is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import repair as R
from tallyhouse.operators import sales as S
from tallyhouse.plans import clock
from tallyhouse.plans.sales import merge_into_store, reject_records
from tallyhouse.plans.sales_sql import SALES_COLUMNS_SQL, SALES_VALIDATED_SQL
from tallyhouse.session import run_folder
from tallyhouse.sources import sinks
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables


def repair_quarantine(spark: SparkSession, drops: DataFrame, silver: DataFrame, store: TableStore) -> DataFrame:
    """Merge the sales that can be repaired into silver and keep all other rejects in quarantine.

    Returns the repaired sales. Every step can be repeated: a second run finds and merges the same.
    """
    run_ts = clock.resolve(spark, [(drops, "landed_at"), (silver, "update_date")])
    store.replace("repaired_sales", R.repaired_sales(drops))
    repaired = store.read("repaired_sales")
    merge_into_store(store, repaired, silver, run_ts)
    rejected = S.validated_landing(drops).where(F.col("dq_errors") != "")
    beyond = rejected.join(repaired.select("source_file", "source_pos"), ["source_file", "source_pos"], "left_anti")
    sinks.write_sales_rejects(store, reject_records(beyond, run_ts).withColumn("run", F.lit("beyond_repair")), "run", gather=False)
    return repaired.select(*schemas.SALES_COLUMNS, "repaired")


def quarantine_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the rejected sales of the landing feed that a repair makes valid."""
    t = Tables(spark, tables_dir)
    return repair_quarantine(spark, t.sale_drops, t.silver_sales, TableStore(spark, run_folder(spark, "quarantine_repair")))


QUARANTINE_REPAIR_SQL = f"""
WITH given AS (SELECT DISTINCT * FROM main.sale_drops WHERE transaction_id IS NOT NULL
               QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, landing_file DESC, file_pos DESC) = 1),
sale_drops AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(customer_id, 'C[0-9]') THEN customer_id
         ELSE regexp_replace(customer_id, 'c([0-9])', 'C\\1', 'g') END AS customer_id,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+\\.0+') THEN split_part(quantity, '.', 1) ELSE quantity END AS quantity,
    CASE WHEN regexp_full_match(discount, '[0-9]+%') OR (regexp_full_match(discount, '[0-9]+')
              AND TRY_CAST(discount AS INTEGER) BETWEEN 2 AND 100)
         THEN CAST(CAST(CAST(rtrim(discount, '%') AS INTEGER) * 0.01 AS DECIMAL(12,2)) AS VARCHAR) ELSE discount END AS discount,
    struct_pack(id := product.id, name := product.name, category := product.category,
                price := CASE WHEN regexp_full_match(product.price, '[+-]?[0-9]+,[0-9][0-9]?')
                              THEN replace(product.price, ',', '.') ELSE product.price END) AS product)
  FROM given),
r AS (SELECT v.*, concat_ws(',', CASE WHEN v.raw_customer_id <> g.customer_id THEN 'customer_id' END,
                            CASE WHEN v.price_text <> g.product.price THEN 'price' END,
                            CASE WHEN v.quantity_text <> g.quantity THEN 'quantity' END,
                            CASE WHEN v.discount_text <> g.discount THEN 'discount' END) AS repaired
      FROM ({SALES_VALIDATED_SQL}) v JOIN given g USING (transaction_id))
SELECT {SALES_COLUMNS_SQL}, repaired FROM r WHERE dq_errors = '' AND repaired <> ''
"""
