"""Table schemas of the warehouse, as Spark DDL strings.

Landing feeds keep every JSON leaf as text; raw sales are typed on entry;
customers stay text until silver. Timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SALES_LANDING = (
    "transaction_id string, customer_id string, "
    "product struct<id:string, name:string, category:string, price:string>, "
    "quantity string, discount string, date string, region string"
)
CUSTOMER_LANDING = (
    "customer_id string, customer_name string, email string, region string, "
    "join_date string, loyalty_points string"
)
# Landing records as delivered to the warehouse: file, position and arrival.
LANDING_ORIGIN = "landing_file string, file_pos int, landed_at timestamp_ntz"

SALES_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "product_name", "category",
    "price", "quantity", "discount", "date", "region",
)
RAW_SALES = (
    "transaction_id string, customer_id string, product_id string, product_name string, "
    "category string, price decimal(10,2), quantity int, discount decimal(5,2), "
    "date timestamp_ntz, region string, insert_date timestamp_ntz, source_file string, "
    "source_pos int, parse_errors string"
)
SILVER_SALES = (
    "transaction_id string, customer_id string, product_id string, product_name string, "
    "category string, price decimal(10,2), quantity int, discount decimal(5,2), "
    "date timestamp_ntz, region string, insert_date timestamp_ntz, update_date timestamp_ntz"
)
RAW_CUSTOMERS = (
    "customer_id string, customer_name string, email string, region string, join_date string, "
    "loyalty_points string, insert_date timestamp_ntz, source_file string, source_pos int"
)
CUSTOMER_ATTRIBUTES = ("customer_name", "email", "region", "join_date", "loyalty_points")
CUSTOMERS = (
    "customer_id string, customer_name string, email string, region string, join_date date, "
    "loyalty_points int, insert_date timestamp_ntz, update_date timestamp_ntz"
)
WATERMARKS = "pipeline_name string, last_insert_date timestamp_ntz"
GOLD_PRODUCTS = (
    "product_id string, product_name string, category string, insert_date timestamp_ntz, "
    "update_date timestamp_ntz"
)
GOLD_FACTS = (
    "transaction_id string, customer_id string, product_id string, quantity int, "
    "discount decimal(5,2), price decimal(12,2), total_value decimal(14,2), region string, "
    "transaction_datetime timestamp_ntz, insert_date timestamp_ntz, update_date timestamp_ntz"
)
SALES_REJECTS = SILVER_SALES + ", dq_errors string"
CUSTOMER_REJECT_COLUMNS = (
    "customer_id", "customer_name", "email", "region", "loyalty_points", "insert_date",
    "join_date", "err_customer_id", "err_email", "err_customer_name",
)

# Primary keys of the warehouse tables.
PRIMARY_KEYS = {
    "silver_sales": "transaction_id",
    "silver_customers": "customer_id",
    "gold_customers": "customer_id",
    "gold_products": "product_id",
    "gold_facts": "transaction_id",
    "load_watermarks": "pipeline_name",
}

# Pipelines that keep a load watermark.
SALES_PIPELINE = "sales_silver"
CUSTOMERS_PIPELINE = "customers_silver"
GOLD_PIPELINE = "gold_promotion"


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL string, without needing a session."""
    names, depth, field = [], 0, ""
    for ch in ddl + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(field.strip().split()[0])
            field = ""
        else:
            field += ch
    return names
