"""Grow a seed sales table with synthetic records, and inject faults.

Every draw is a hash of (seed, record number, field), so a record's values
depend only on the seed and its number: the output is the same however the
work is partitioned, and a rerun reproduces it. Seed rows and customers
are numbered densely after a distributed sort by key, and new records find
their drawn seed row and customer through ordinary joins on that number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import run_folder

# Regions a synthetic sale is drawn from.
SYNTHETIC_REGIONS = ["North", "South", "East", "West"]
# Discounts a synthetic sale is drawn from (fractions).
SYNTHETIC_DISCOUNTS = ["0", "0.05", "0.1", "0.15"]
SYNTHETIC_YEAR = 2023
PRICE_JITTER = (0.9, 1.1)
SECONDS = "yyyy-MM-dd HH:mm:ss"
PLACE_BITS = 33  # of monotonically_increasing_id: the row's place in its partition

OUTPUT = ["transaction_id", "customer_id", "product_id", "product_name", "category", "price", "quantity",
          "discount", "date", "region"]


def draw(seed: int, i: Column, field: str, n: int | Column) -> Column:
    """A number in [0, n) that depends only on (seed, i, field)."""
    return F.pmod(F.xxhash64(F.lit(seed), i, F.lit(field)), n if isinstance(n, Column) else F.lit(n))


def numbered(df: DataFrame, order_col: str, name: str = "idx") -> DataFrame:
    """``df`` with a dense 0-based number in ``order_col`` order, ties by the other columns.

    The sort is a distributed range sort. Its rows are written once with their
    partition and place there; a row's number is its place plus the row count
    of the partitions before, a table with one row per partition.
    """
    path = run_folder(df.sparkSession, "numbered")
    ordered = df.orderBy(order_col, *[c for c in df.columns if c != order_col])
    ordered.withColumn("__at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("__part", F.shiftright("__at", PLACE_BITS))
    sizes = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")
    place = F.col("__at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return rows.join(sizes.select("__part", before.alias("__before")), "__part").select(
        *df.columns, (F.col("__before") + place).alias(name))


def amplify_sales(spark: SparkSession, seed_sales: DataFrame, customers: DataFrame, n: int,
                  seed: int = 42) -> DataFrame:
    """The seed rows plus ``n`` synthetic records.

    Record i (1..n) gets id ``T`` + (S + i) padded to six digits, copies a
    drawn seed row's product with its price scaled by a factor in
    [0.9, 1.1], and draws a customer id, a region, a second within 2023, a
    quantity of 1-5 and a discount.
    """
    seeds = numbered(seed_sales.select("transaction_id", "product_id", "product_name", "category", "price"),
                     "transaction_id")
    ids = numbered(customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct(),
                   "customer_id")
    s_count = seeds.count()
    c_count = ids.count()
    i = F.col("i")
    lo, hi = PRICE_JITTER
    steps = 20_000  # price factor resolution
    year_seconds = (F.unix_timestamp(F.lit(f"{SYNTHETIC_YEAR + 1}-01-01 00:00:00"))
                    - F.unix_timestamp(F.lit(f"{SYNTHETIC_YEAR}-01-01 00:00:00")))
    new = spark.range(1, n + 1).select(
        F.col("id").alias("i"),
    ).select(
        "i",
        F.format_string("T%06d", F.lit(s_count) + i).alias("transaction_id"),
        draw(seed, i, "product", s_count).alias("__seed_idx"),
        draw(seed, i, "customer", max(c_count, 1)).alias("__cust_idx"),
        (F.lit(lo) + draw(seed, i, "price", steps + 1) * F.lit((hi - lo) / steps)).alias("__factor"),
        (draw(seed, i, "quantity", 5) + 1).cast("int").alias("quantity"),
        F.element_at(F.array(*[F.lit(d) for d in SYNTHETIC_DISCOUNTS]),
                     (draw(seed, i, "discount", len(SYNTHETIC_DISCOUNTS)) + 1).cast("int"))
        .cast("decimal(5,2)").alias("discount"),
        F.date_format(F.timestamp_seconds(F.unix_timestamp(F.lit(f"{SYNTHETIC_YEAR}-01-01 00:00:00"))
                                          + draw(seed, i, "date", year_seconds)), SECONDS).alias("date"),
        F.element_at(F.array(*[F.lit(r) for r in SYNTHETIC_REGIONS]),
                     (draw(seed, i, "region", len(SYNTHETIC_REGIONS)) + 1).cast("int")).alias("region"),
    )
    products = seeds.select(F.col("idx").alias("__seed_idx"), "product_id", "product_name", "category",
                            F.col("price").alias("__seed_price"))
    cust = ids.select(F.col("idx").alias("__cust_idx"), "customer_id")
    grown = new.join(products, "__seed_idx").join(cust, "__cust_idx", "left").select(
        "transaction_id", "customer_id", "product_id", "product_name", "category",
        (F.col("__seed_price") * F.col("__factor")).cast("decimal(10,2)").alias("price"),
        "quantity", "discount", "date", "region")
    base = seed_sales.select(
        "transaction_id", "customer_id", "product_id", "product_name", "category",
        F.col("price").cast("decimal(10,2)").alias("price"), "quantity",
        F.col("discount").cast("decimal(5,2)").alias("discount"),
        F.date_format("date", SECONDS).alias("date"), "region")
    return base.unionByName(grown).select(*OUTPUT)


def inject_faults(sales: DataFrame, seed: int = 7, customer_null_weight: float = 2 / 12,
                  negative_quantity_weight: float = 1 / 6, null_discount_weight: float = 1 / 5,
                  key: str = "transaction_id") -> DataFrame:
    """Dirty a sales table the way the landing feeds arrive dirty.

    Per record, drawn from (seed, key, field): the customer becomes NULL,
    the quantity -1 and the discount NULL, each at its own weight. Other
    columns are unchanged; so is the row count.
    """
    scale = 1_000_000
    k = F.col(key)

    def hit(field: str, weight: float) -> Column:
        return draw(seed, k, field, scale) < F.lit(int(round(weight * scale)))

    return sales.withColumns({
        "customer_id": F.when(hit("customer", customer_null_weight), F.lit(None).cast("string"))
        .otherwise(F.col("customer_id")),
        "quantity": F.when(hit("quantity", negative_quantity_weight), F.lit(-1).cast("int"))
        .otherwise(F.col("quantity")),
        "discount": F.when(hit("discount", null_discount_weight), F.lit(None).cast(sales.schema["discount"].dataType))
        .otherwise(F.col("discount")),
    })
