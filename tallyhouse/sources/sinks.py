"""Reject files and laid-out tables.

Sales rejects are JSON objects that keep NULL fields and print times to
the second; customer rejects are a CSV file with a header and three error
columns. Both are written one folder per batch, so a retried batch replaces
its own file and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.store import TableStore

SECONDS = "yyyy-MM-dd HH:mm:ss"

SALES_REJECT_FIELDS = ["transaction_id", "customer_id", "product_id", "product_name", "category", "price",
                       "quantity", "discount", "date", "region", "insert_date", "update_date", "dq_errors"]
CUSTOMER_REJECT_FIELDS = ["customer_id", "customer_name", "email", "region", "loyalty_points", "insert_date",
                          "join_date", "err_customer_id", "err_email", "err_customer_name"]

# Parquet Bloom filters of the fact: a lookup of a customer or product skips row groups that can't hold it.
# Each filter is as large as its row group needs.
LOOKUP_OPTIONS = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ("customer_id", "product_id")} | {
    "parquet.bloom.filter.adaptive.enabled": "true"}

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": SECONDS, "timestampFormat": SECONDS}
_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
                "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def write_sales_rejects(store: TableStore, rejects: DataFrame, batch_col: str = "source_file",
                        gather: bool = True) -> None:
    """Rejected sales as JSON, one folder per batch. Money is written as
    numbers with two decimals and never as NaN; NULL fields are kept."""
    out = rejects.select(*SALES_REJECT_FIELDS, F.col(batch_col).alias("batch"))
    store.write_batches("sales_rejects", out, "batch", fmt="json", gather=gather, **_JSON_OPTIONS)


def read_sales_rejects(store: TableStore) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in SALES_REJECT_FIELDS) + ", batch string"
    df = store.read_batches("sales_rejects", schema=schema, fmt="json")
    return df.select(*SALES_REJECT_FIELDS)


def write_customer_rejects(store: TableStore, rejects: DataFrame, batch_col: str = "landing_file",
                           gather: bool = True) -> None:
    """Gate rejects as CSV with a header, one folder per batch. Values are
    written untrimmed; NULLs and empty texts as empty fields; values with
    commas, quotes or line breaks are quoted."""
    out = rejects.select(
        "customer_id", "customer_name", "email", "region", "loyalty_points",
        F.date_format("landed_at", SECONDS).alias("insert_date"), "join_date",
        "err_customer_id", "err_email", "err_customer_name", F.col(batch_col).alias("batch"))
    store.write_batches("customer_rejects", out, "batch", fmt="csv", gather=gather, **_CSV_OPTIONS)


def read_customer_rejects(store: TableStore) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in CUSTOMER_REJECT_FIELDS) + ", batch string"
    df = store.read_batches("customer_rejects", schema=schema, fmt="csv", multiLine="true", **_CSV_OPTIONS)
    return df.select(*CUSTOMER_REJECT_FIELDS)


def write_fact_layout(facts: DataFrame, path: str, month_col: str = "sales_month") -> None:
    """Write the fact partitioned by sale month, rows sorted inside each
    file by region then time, so a month filter reads only that month's
    folder and region/time filters skip row groups by their statistics.
    Rows are dealt by range, so several tasks share a large month."""
    (facts.repartitionByRange(month_col, "region", "transaction_datetime")
     .sortWithinPartitions(month_col, "region", "transaction_datetime")
     .write.mode("overwrite").partitionBy(month_col).parquet(path))


def write_fact_by_product(facts: DataFrame, path: str) -> None:
    """Write the fact sorted by product, so a product's sales lie in few row
    groups, with Bloom filters that lead to a customer's. A product with very
    many sales is shared among tasks."""
    (facts.repartitionByRange("product_id", "transaction_id").sortWithinPartitions("product_id", "transaction_id")
     .write.mode("overwrite").options(**LOOKUP_OPTIONS).parquet(path))
