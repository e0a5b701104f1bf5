"""Sales jobs: raw append, incremental extract, validation, rejects and the
landing-to-silver load.

``*_SQL`` constants state each job's result in plain SQL over the tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions import parse
from tallyhouse.operators import incremental as I
from tallyhouse.operators import quality as Q
from tallyhouse.operators import sales as S
from tallyhouse.operators.merge import ARRIVAL, upsert, with_arrival
from tallyhouse.plans import clock
from tallyhouse.plans.sales_sql import SALES_COLUMNS_SQL, SALES_TYPED_SQL, SALES_VALIDATED_SQL
from tallyhouse.session import run_folder
from tallyhouse.sources import sinks
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables

log = logging.getLogger(__name__)

SILVER_ORDER = ["insert_date", "source_file", "source_pos"]  # a record's landing order
SILVER_COLUMNS = schemas.column_names(schemas.SILVER_SALES)


# -- raw -------------------------------------------------------------------

def append_raw(store: TableStore, raw: DataFrame) -> DataFrame:
    """Append raw rows, one partition per landing file; a retried file
    replaces its own partition. Returns the raw table read back."""
    store.write_batches("raw_sales", raw.withColumn("batch", F.col("source_file")), "batch")
    return store.read_batches("raw_sales").drop("batch")


def sales_raw_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    drops = Tables(spark, tables_dir).sale_drops
    store = TableStore(spark, run_folder(spark, "sales_raw_append"))
    return append_raw(store, S.to_raw(drops)).select(*S.RAW_ORDER)


SALES_RAW_APPEND_SQL = f"""
SELECT {SALES_COLUMNS_SQL}, insert_date, source_file, source_pos, parse_errors FROM ({SALES_TYPED_SQL})
"""


def sales_incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    mark = I.current_mark(t.load_watermarks, schemas.SALES_PIPELINE)
    return I.after_mark(S.to_raw(t.sale_drops), mark, "insert_date").drop("parse_errors")


_SALES_MARK_SQL = ("COALESCE((SELECT MAX(last_insert_date) FROM load_watermarks "
                   "WHERE pipeline_name = 'sales_silver'), TIMESTAMP '1900-01-01 00:00:00')")

SALES_INCREMENTAL_EXTRACT_SQL = f"""
SELECT {SALES_COLUMNS_SQL}, insert_date, source_file, source_pos FROM ({SALES_TYPED_SQL})
WHERE insert_date > {_SALES_MARK_SQL}
"""


def sales_watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    mark = I.current_mark(t.load_watermarks, schemas.SALES_PIPELINE)
    batch = I.after_mark(t.sale_drops, mark, "landed_at")
    return I.advance(t.load_watermarks, schemas.SALES_PIPELINE, batch, "landed_at")


SALES_WATERMARK_ADVANCE_SQL = f"""
WITH b AS (SELECT MAX(landed_at) AS m FROM sale_drops WHERE landed_at > {_SALES_MARK_SQL})
SELECT pipeline_name,
       CASE WHEN pipeline_name = 'sales_silver' AND (SELECT m FROM b) IS NOT NULL THEN (SELECT m FROM b)
            ELSE last_insert_date END AS last_insert_date
FROM load_watermarks
UNION ALL
SELECT 'sales_silver', m FROM b
WHERE m IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_watermarks WHERE pipeline_name = 'sales_silver')
"""


# -- validation and rejects ------------------------------------------------

def sales_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing record, cleaned and annotated; valid rows have ''."""
    return S.validation_view(S.validated_landing(Tables(spark, tables_dir).sale_drops))


SALES_VALIDATION_SPLIT_SQL = f"""
SELECT source_file, source_pos, {SALES_COLUMNS_SQL}, insert_date, dq_errors FROM ({SALES_VALIDATED_SQL})
"""


def sales_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sales_reject_reasons(Tables(spark, tables_dir).sale_drops)


SALES_REJECT_REASONS_SQL = f"""
WITH v AS (SELECT strftime(insert_date, '%Y-%m') AS landing_month, dq_errors FROM ({SALES_VALIDATED_SQL})),
     m AS (SELECT landing_month, COUNT(*) AS n FROM v GROUP BY 1),
     r AS (SELECT landing_month, unnest(string_split(dq_errors, '; ')) AS reason FROM v WHERE dq_errors <> '')
SELECT r.landing_month, r.reason, CAST(COUNT(*) AS BIGINT) AS n_records,
       CAST(COUNT(*) AS DOUBLE) / ANY_VALUE(m.n) AS share
FROM r JOIN m ON r.landing_month = m.landing_month
GROUP BY r.landing_month, r.reason
"""


def sales_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sales_run_metrics(Tables(spark, tables_dir).sale_drops)


SALES_RUN_METRICS_SQL = f"""
SELECT source_file AS landing_file, MAX(insert_date) AS landed_at, CAST(COUNT(*) AS BIGINT) AS n_input,
       CAST(COUNT(*) FILTER (WHERE discount_text IS NULL) AS BIGINT) AS n_discount_filled,
       CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) AS n_null_date,
       CAST(COUNT(*) FILTER (WHERE dq_errors = '') AS BIGINT) AS n_valid,
       CAST(COUNT(*) FILTER (WHERE dq_errors <> '') AS BIGINT) AS n_invalid,
       CAST(COUNT(DISTINCT transaction_id) FILTER (WHERE dq_errors = '') AS BIGINT) AS n_loaded
FROM ({SALES_VALIDATED_SQL})
GROUP BY source_file
"""


def sales_date_parse_day_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct date text read day first and month first."""
    drops = Tables(spark, tables_dir).sale_drops.where(F.col("date").isNotNull())
    per_text = drops.groupBy(F.col("date").alias("date_text")).agg(F.count(F.lit(1)).alias("n_rows"))
    return per_text.select(
        "date_text",
        parse.sale_datetime(F.col("date_text"), day_first=True).alias("day_first"),
        parse.sale_datetime(F.col("date_text"), day_first=False, iso_without_zone=True).alias("month_first"),
        "n_rows",
    )


def _day_first_sql() -> str:
    from tallyhouse.plans.sales_sql import HMS
    return f"""
CASE
  WHEN regexp_full_match(date_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} {HMS}') THEN replace(date_text, '/', '-')
  WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{HMS}Z?')
    THEN substr(date_text, 1, 10) || ' ' || substr(date_text, 12, 8)
  WHEN regexp_full_match(date_text, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
    THEN substr(date_text, 7, 4) || '-' || substr(date_text, 4, 2) || '-' || substr(date_text, 1, 2) || ' 00:00:00'
  WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {HMS}') THEN date_text
  WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN date_text || ' 00:00:00'
END"""


def _date_parse_sql() -> str:
    from tallyhouse.plans.sales_sql import DATE_CANON_SQL, HMS
    return f"""
SELECT date_text, TRY_CAST({_day_first_sql()} AS TIMESTAMP) AS day_first,
       TRY_CAST(CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{HMS}')
                     THEN replace(date_text, 'T', ' ') ELSE {DATE_CANON_SQL} END AS TIMESTAMP) AS month_first, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM (SELECT date AS date_text FROM sale_drops WHERE date IS NOT NULL)
GROUP BY date_text
"""


SALES_DATE_PARSE_DAY_FIRST_SQL = _date_parse_sql()


def reject_records(rejected: DataFrame, run_ts) -> DataFrame:
    """Rejected rows in the reject file's shape (silver columns + reasons)."""
    return rejected.select(*schemas.SALES_COLUMNS, "insert_date",
                           clock.column(run_ts).alias("update_date"), "dq_errors", "source_file")


def sales_reject_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected landing records as JSON, one folder per landing
    file, and return the files read back as text."""
    drops = Tables(spark, tables_dir).sale_drops
    run_ts = clock.resolve(spark, [(drops, "landed_at")])
    annotated = S.validated_landing(drops)
    rejected = annotated.where(F.col("dq_errors") != "")
    store = TableStore(spark, run_folder(spark, "sales_reject_export"))
    sinks.write_sales_rejects(store, reject_records(rejected, run_ts))
    return sinks.read_sales_rejects(store)


SALES_REJECT_EXPORT_SQL = f"""
SELECT transaction_id, customer_id, product_id, product_name, category,
       CAST(price AS VARCHAR) AS price, CAST(quantity AS VARCHAR) AS quantity, CAST(discount AS VARCHAR) AS discount,
       strftime(date, '%Y-%m-%d %H:%M:%S') AS date, region,
       strftime(insert_date, '%Y-%m-%d %H:%M:%S') AS insert_date,
       strftime((SELECT MAX(landed_at) FROM sale_drops), '%Y-%m-%d %H:%M:%S') AS update_date, dq_errors
FROM ({SALES_VALIDATED_SQL}) WHERE dq_errors <> ''
"""


# -- silver ----------------------------------------------------------------

def merge_valid_into_silver(silver: DataFrame, valid: DataFrame, run_ts) -> DataFrame:
    """Valid cleaned records into silver sales: per key the record last in
    landing order sets every column but insert_date (NULLs included);
    new keys take the landing time of their first valid record. ``silver`` may
    carry the columns of ``with_arrival``."""
    source = valid.select(*schemas.SALES_COLUMNS, *SILVER_ORDER, F.col("insert_date").alias("__first"))
    source = source.withColumn("update_date", F.lit(None).cast("timestamp_ntz"))
    overwrite = [c for c in SILVER_COLUMNS if c not in ("transaction_id", "insert_date", "update_date")]
    return upsert(silver.select(*SILVER_COLUMNS, *[c for c in ARRIVAL if c in silver.columns]), source, "transaction_id", overwrite=overwrite,
                  run_ts=clock.column(run_ts), order_by=SILVER_ORDER, first_seen="__first")


def merge_into_store(store: TableStore, valid: DataFrame, silver: DataFrame, run_ts) -> None:
    """Merge valid records into the stored silver sales, which start from ``silver``. Records that came
    earlier than what is there change nothing, so loads may take files in any order."""
    store.merge("silver_sales", "transaction_id", valid, silver,
                lambda target: merge_valid_into_silver(with_arrival(target), valid, run_ts))


def silver_sales_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every valid landing record into silver sales, whatever the
    watermark; the merged table is written as a new version."""
    t = Tables(spark, tables_dir)
    drops, silver = t.sale_drops, t.silver_sales
    run_ts = clock.resolve(spark, [(drops, "landed_at"), (silver, "update_date")])
    valid = S.validated_landing(drops).where(F.col("dq_errors") == "")
    store = TableStore(spark, run_folder(spark, "silver_sales_upsert"))
    store.replace("silver_sales", merge_valid_into_silver(silver, valid, run_ts))
    return store.read("silver_sales")


def _silver_merge_sql(source_filter: str, clock_sql: str, with_target: bool = True) -> str:
    target = "silver_sales" if with_target else "(SELECT * FROM silver_sales WHERE FALSE)"
    return f"""
WITH v AS (SELECT * FROM ({SALES_VALIDATED_SQL}) WHERE dq_errors = '' AND {source_filter}),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
                                   ORDER BY insert_date DESC, source_file DESC, source_pos DESC) AS rn,
             MIN(insert_date) OVER (PARTITION BY transaction_id) AS first_landed FROM v),
s AS (SELECT * FROM w WHERE rn = 1),
t AS (SELECT * FROM {target})
SELECT COALESCE(s.transaction_id, t.transaction_id) AS transaction_id,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.customer_id ELSE t.customer_id END AS customer_id,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.product_id ELSE t.product_id END AS product_id,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.product_name ELSE t.product_name END AS product_name,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.category ELSE t.category END AS category,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.price ELSE t.price END AS price,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.quantity ELSE t.quantity END AS quantity,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.discount ELSE t.discount END AS discount,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.date ELSE t.date END AS date,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.region ELSE t.region END AS region,
       CASE WHEN t.transaction_id IS NOT NULL THEN t.insert_date ELSE s.first_landed END AS insert_date,
       CASE WHEN s.transaction_id IS NOT NULL THEN {clock_sql} ELSE t.update_date END AS update_date
FROM t FULL OUTER JOIN s ON t.transaction_id = s.transaction_id
"""


SILVER_SALES_UPSERT_SQL = _silver_merge_sql(
    "TRUE", "GREATEST((SELECT MAX(landed_at) FROM sale_drops), (SELECT MAX(update_date) FROM silver_sales))")


def silver_sales_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill silver sales from every landing record, from empty."""
    drops = Tables(spark, tables_dir).sale_drops
    run_ts = clock.resolve(spark, [(drops, "landed_at")])
    empty = spark.createDataFrame([], schemas.SILVER_SALES)
    valid = S.validated_landing(drops).where(F.col("dq_errors") == "")
    store = TableStore(spark, run_folder(spark, "silver_sales_rebuild"))
    store.replace("silver_sales", merge_valid_into_silver(empty, valid, run_ts))
    return store.read("silver_sales")


SILVER_SALES_REBUILD_SQL = _silver_merge_sql("TRUE", "(SELECT MAX(landed_at) FROM sale_drops)", with_target=False)


# -- the landing-to-silver load ----------------------------------------------

@dataclass
class SalesLoadResult:
    silver: DataFrame
    watermarks: DataFrame
    counts: dict
    stopped_early: bool


def load_sales(spark: SparkSession, drops: DataFrame, silver: DataFrame, watermarks: DataFrame,
               store: TableStore, run_ts: dt.datetime | str | None = None,
               since: dt.datetime | None = None, run_key: str | None = None) -> SalesLoadResult:
    """Landing records -> raw -> silver sales, with rejects and watermark.

    Every record goes to raw, each file once however often it is loaded;
    records newer than the watermark are validated and merged. Order of
    writes: raw, rejects, silver, watermark last, so a stop at any point
    leaves either the old state or a state a rerun completes. Every write is
    repeatable. ``since`` replaces the stored mark as the lower bound (a
    stream passes the mark it started from). ``run_key`` names what is being
    loaded (a stream passes its micro-batch); by default it follows from the
    mark and the exact set of landing files.
    """
    silver = store.read_or("silver_sales", silver).select(*SILVER_COLUMNS)
    watermarks = store.read_or("load_watermarks", watermarks)
    old_mark = I.current_mark(watermarks, schemas.SALES_PIPELINE)
    mark = since if since is not None else old_mark
    run_key = run_key or f"sales-{I.file_set_key(drops)}-{mark:%Y%m%dT%H%M%S}"
    done = store.done_steps(run_key)
    if "raw" not in done:
        append_new_files(store, drops, run_key)
        store.mark_step(run_key, "raw")
    annotated = S.validated_landing(I.after_mark(drops, mark, "landed_at")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = annotated.agg(
            F.count(F.lit(1)).alias("n_input"),
            F.count_if(F.col("dq_errors") == "").alias("n_valid"),
            F.count_if(F.col("dq_errors") != "").alias("n_invalid"),
        ).first().asDict()
        if not counts["n_input"]:
            return SalesLoadResult(silver, watermarks, counts, True)
        run_ts = clock.resolve(spark, [(annotated, "insert_date"), (silver, "update_date")], run_ts)
        if "rejects" not in done:
            rejected = reject_records(annotated.where(F.col("dq_errors") != ""), run_ts)
            sinks.write_sales_rejects(store, rejected.withColumn("run", F.lit(run_key)), "run", gather=False)
            store.mark_step(run_key, "rejects")
        if "silver" not in done:
            valid = annotated.where(F.col("dq_errors") == "")
            merge_into_store(store, valid, silver, run_ts)
            store.mark_step(run_key, "silver")
        newer = annotated.where(F.col("insert_date") > I.ts_literal(old_mark))
        store.replace("load_watermarks", I.advance(watermarks, schemas.SALES_PIPELINE, newer, "insert_date"))
    finally:
        annotated.unpersist()
    log.info("%s: %s records in, %s valid, %s rejected", run_key, *counts.values())
    return SalesLoadResult(store.read("silver_sales").select(*SILVER_COLUMNS), store.read("load_watermarks"), counts, False)


def append_new_files(store: TableStore, drops: DataFrame, run_key: str) -> None:
    """Append the records of files that no other run has put in raw, as one partition for this run."""
    raw = S.to_raw(drops).withColumn("batch", F.lit(run_key))
    there = store.read_batches("raw_sales")
    if there is not None:
        known = there.where(F.col("batch").cast("string") != run_key).select("source_file").distinct()
        raw = raw.join(known, "source_file", "left_anti")
    store.write_batches("raw_sales", raw.select(*S.RAW_ORDER, "batch"), "batch", gather=False)


def sales_restartable_load(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The landing-to-silver load with its state in ``state_dir``: started
    again after a stop at any point, it skips the finished steps and ends
    in the state of one uninterrupted run."""
    t = Tables(spark, tables_dir)
    store = TableStore(spark, state_dir or run_folder(spark, "sales_restartable_load"))
    return load_sales(spark, t.sale_drops, t.silver_sales, t.load_watermarks, store).silver


def sales_landing_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = TableStore(spark, run_folder(spark, "sales_landing_to_silver"))
    return load_sales(spark, t.sale_drops, t.silver_sales, t.load_watermarks, store).silver


SALES_RESTARTABLE_LOAD_SQL = SALES_LANDING_TO_SILVER_SQL = _silver_merge_sql(
    f"insert_date > {_SALES_MARK_SQL}",
    f"GREATEST((SELECT MAX(landed_at) FROM sale_drops WHERE landed_at > {_SALES_MARK_SQL}), "
    "(SELECT MAX(update_date) FROM silver_sales))")


def product_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    landing = t.sale_drops.select(F.col("product.id").alias("product_id"), F.col("product.name").alias("product_name"),
                                  F.col("product.category").alias("category"))
    silver = t.silver_sales.select("product_id", "product_name", "category")
    return Q.product_attribute_conflicts(landing.unionByName(silver))


PRODUCT_ATTRIBUTE_CONFLICTS_SQL = """
WITH o AS (SELECT product.id AS product_id, product.name AS product_name, product.category AS category
           FROM sale_drops WHERE product.id IS NOT NULL
           UNION ALL SELECT product_id, product_name, category FROM silver_sales WHERE product_id IS NOT NULL),
g AS (SELECT product_id,
             COUNT(DISTINCT product_name) + MAX(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) AS n_names,
             COUNT(DISTINCT category) + MAX(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS n_categories,
             COUNT(*) AS n_rows
      FROM o GROUP BY product_id)
SELECT product_id, CAST(n_names AS BIGINT) AS n_names, CAST(n_categories AS BIGINT) AS n_categories,
       CAST(n_rows AS BIGINT) AS n_rows
FROM g WHERE n_names > 1 OR n_categories > 1
"""
