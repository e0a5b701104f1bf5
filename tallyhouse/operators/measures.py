"""Dashboard measures: cards, year-to-date, shares, slices and drill-down.

Fact measures and customer measures are computed separately and only then
put side by side, so a customer's points are never multiplied by their
number of sales. Time measures first reduce the fact to one row per day;
everything after that (calendar, running totals, the as-of date) works on
the day table, whose size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import fact_line_value, is_high_value



def _all() -> Window:
    """A window over a whole, already aggregated (bounded) table."""
    return Window.partitionBy()


def customer_cards() -> list[Column]:
    return [
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("loyalty_points").cast("bigint").alias("total_loyalty_points"),
    ]


def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row results (global aggregates) next to each other."""
    k = "__one"
    return left.withColumn(k, F.lit(1)).join(right.withColumn(k, F.lit(1)), k).drop(k)


def total_sales(facts: DataFrame) -> DataFrame:
    return facts.agg(F.sum(fact_line_value()).alias("total_sales"))


def avg_sale(facts: DataFrame) -> DataFrame:
    v = fact_line_value()
    return facts.agg((F.sum(v).cast("double") / F.count(F.lit(1))).alias("avg_sale"))


def total_loyalty_points(customers: DataFrame) -> DataFrame:
    return customers.agg(F.sum("loyalty_points").cast("bigint").alias("total_loyalty_points"))


def high_value_sales(facts: DataFrame) -> DataFrame:
    v = fact_line_value()
    return facts.agg(F.sum(F.when(is_high_value(v), v)).alias("high_value_sales"))


def total_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count_distinct("customer_id").alias("total_customers"))


def sales_by_region(facts: DataFrame) -> DataFrame:
    return (facts.groupBy("region").agg(F.sum(fact_line_value()).alias("total_sales"))
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("region")))


def share_pct(value: str, over: Window | None = None) -> Column:
    """100 x value / total of value over the window; NULL when the total is 0."""
    total = F.sum(value).over(over if over is not None else _all())
    return F.when(total != 0, F.col(value).cast("double") * 100 / total.cast("double"))


def loyalty_share_by_region(customers: DataFrame) -> DataFrame:
    per_region = customers.groupBy("region").agg(F.sum("loyalty_points").cast("bigint").alias("points"))
    return per_region.withColumn("share_pct", share_pct("points")).orderBy(F.asc_nulls_last("region"))


# -- time -----------------------------------------------------------------

def daily_sales(facts: DataFrame) -> DataFrame:
    """One row per transaction day: sales, transactions, high-value figures."""
    v = fact_line_value()
    hv = is_high_value(v)
    return facts.groupBy(F.to_date("transaction_datetime").alias("day")).agg(
        F.sum(v).alias("day_sales"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(hv).alias("high_value_transactions"),
        F.sum(F.when(hv, v)).alias("high_value_sales"),
    )


def _as_of(daily: DataFrame, as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.max("day").over(_all())
    return F.lit(as_of).cast("date")


def sales_ytd(facts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Sales from 1 January of ``as_of``'s year through ``as_of`` inclusive;
    ``as_of`` defaults to the latest transaction date."""
    daily = daily_sales(facts).withColumn("as_of", _as_of(None, as_of))
    in_range = (F.col("day") >= F.trunc("as_of", "year")) & (F.col("day") <= F.col("as_of"))
    out = daily.agg(F.max("as_of").alias("as_of"), F.sum(F.when(in_range, F.col("day_sales"))).alias("sales_ytd"))
    if as_of is not None:
        out = out.withColumn("as_of", F.lit(as_of).cast("date"))
    return out.select("as_of", F.col("sales_ytd").cast("decimal(24,2)").alias("sales_ytd"))


def calendar(first_day: Column, last_day: Column, bounds: DataFrame) -> DataFrame:
    """Every day from ``first_day`` to ``last_day``, evaluated over the
    single-row ``bounds`` frame."""
    days = bounds.select(F.explode(F.sequence(first_day, last_day, F.expr("interval 1 day"))).alias("day"))
    return days


def date_dimension(facts: DataFrame) -> DataFrame:
    """Gap-free calendar over the whole years spanning the fact's dates."""
    bounds = facts.agg(F.min("transaction_datetime").alias("lo"), F.max("transaction_datetime").alias("hi"))
    days = calendar(F.trunc(F.to_date("lo"), "year"),
                    F.date_add(F.add_months(F.trunc(F.to_date("hi"), "year"), 12), -1), bounds)
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"),
        F.date_format("day", "yyyy-MM").alias("sales_month"),
        F.trunc("day", "year").alias("year_start"),
    ).orderBy("day")


def ytd_series(facts: DataFrame) -> DataFrame:
    """Daily running year-to-date sales over a gap-free calendar."""
    daily = daily_sales(facts).select("day", "day_sales")
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = calendar(F.trunc("lo", "year"), F.col("hi"), bounds)
    filled = days.join(daily, "day", "left").withColumn(
        "day_sales", F.coalesce("day_sales", F.lit(0).cast("decimal(24,2)")))
    running = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "day",
        F.col("day_sales").cast("decimal(24,2)").alias("day_sales"),
        F.sum("day_sales").over(running).cast("decimal(24,2)").alias("sales_ytd"),
    ).orderBy("day")


# -- composite cards and slices -------------------------------------------

def dashboard_kpi_cards(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every card in one row; fact and customer measures computed apart."""
    daily = daily_sales(facts).withColumn("as_of", F.max("day").over(_all()))
    in_ytd = (F.col("day") >= F.trunc("as_of", "year")) & (F.col("day") <= F.col("as_of"))
    fact_row = daily.agg(
        F.sum("day_sales").cast("decimal(24,2)").alias("total_sales"),
        (F.sum("day_sales").cast("double") / F.sum("transactions")).alias("avg_sale"),
        F.coalesce(F.sum("high_value_transactions"), F.lit(0)).cast("bigint").alias("high_value_transactions"),
        F.sum("high_value_sales").cast("decimal(24,2)").alias("high_value_sales"),
        F.sum(F.when(in_ytd, F.col("day_sales"))).cast("decimal(24,2)").alias("sales_ytd"),
    )
    cust_row = customers.agg(*customer_cards())
    return side_by_side(fact_row, cust_row).select(
        "total_sales", "avg_sale", "high_value_transactions", "high_value_sales", "total_customers",
        "total_loyalty_points", "sales_ytd")


def sliced_kpis(facts: DataFrame, customers: DataFrame, products: DataFrame, *,
                region: str | None = None, customer_region: str | None = None,
                category: str | None = None, product_id: str | None = None,
                product_name: str | None = None, start: dt.date | str | None = None,
                end: dt.date | str | None = None) -> DataFrame:
    """Dashboard measures under slicers.

    Filters flow from the dimensions to the fact only: product, sale region
    and period narrow the fact, while the customer cards see only the
    customer-region slicer. Each slicer is optional (None = no filter).
    """
    f = facts
    if region is not None:
        f = f.where(F.col("region") == region)
    day = F.to_date("transaction_datetime")
    if start is not None:
        f = f.where(day >= F.lit(start).cast("date"))
    if end is not None:
        f = f.where(day <= F.lit(end).cast("date"))
    p = products
    if category is not None:
        p = p.where(F.col("category") == category)
    if product_id is not None:
        p = p.where(F.col("product_id") == product_id)
    if product_name is not None:
        p = p.where(F.col("product_name") == product_name)
    c = customers
    if customer_region is not None:
        c = c.where(F.col("region") == customer_region)
    v = fact_line_value()
    hv = is_high_value(v)
    sums = f.groupBy("customer_id", "product_id").agg(  # before the joins, so no customer's sales meet in one task
        F.sum(v).alias("__sales"), F.count(F.lit(1)).alias("__n"), F.count_if(hv).alias("__n_high"),
        F.sum(F.when(hv, v)).alias("__high"))
    kept = (sums.join(c.select("customer_id"), "customer_id", "left_semi")
            .join(p.select("product_id"), "product_id", "left_semi"))
    fact_row = kept.agg(
        F.sum("__sales").cast("decimal(24,2)").alias("total_sales"),
        (F.sum("__sales").cast("double") / F.sum("__n")).alias("avg_sale"),
        F.coalesce(F.sum("__n_high"), F.lit(0)).cast("bigint").alias("high_value_transactions"),
        F.sum("__high").cast("decimal(24,2)").alias("high_value_sales"))
    return side_by_side(fact_row, c.agg(*customer_cards())).select(
        "total_sales", "avg_sale", "high_value_transactions", "high_value_sales", "total_customers",
        "total_loyalty_points")


def drill_down_rollup(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales at every level of the time and product hierarchies.

    The fact is added up once, by month and product. All levels of both
    hierarchies are then rolled up together from these few rows; the grand
    total is the top of both.
    """
    by_month = facts.groupBy(
        F.year("transaction_datetime").alias("year"),
        F.quarter("transaction_datetime").alias("quarter"),
        F.month("transaction_datetime").alias("month"),
        "product_id",
    ).agg(F.sum(fact_line_value()).alias("__value"), F.count(F.lit(1)).alias("__n"))
    base = by_month.join(products.select("product_id", "category"), "product_id")
    sets = [[], ["year"], ["year", "quarter"], ["year", "quarter", "month"], ["category"],
            ["category", "product_id"]]
    cols = ["year", "quarter", "month", "category", "product_id"]
    agg = base.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        F.sum("__value").cast("decimal(24,2)").alias("total_sales"), F.sum("__n").alias("transactions"),
        F.grouping_id(*cols).alias("__gid"))
    # grouping_id bits: year=16, quarter=8, month=4, category=2, product_id=1 (1 = not grouped)
    gid = F.col("__gid")
    place = lambda hierarchy, level: F.struct(F.lit(hierarchy).alias("hierarchy"), F.lit(level).alias("level"))
    places = (F.when(gid == 31, F.array(place("time", 0), place("product", 0)))
              .when(gid == 15, F.array(place("time", 1))).when(gid == 7, F.array(place("time", 2)))
              .when(gid == 3, F.array(place("time", 3))).when(gid == 29, F.array(place("product", 1)))
              .otherwise(F.array(place("product", 2))))
    return agg.select(F.inline(places), *cols, "total_sales", "transactions").orderBy(
        "hierarchy", "level", F.asc_nulls_last("year"), F.asc_nulls_last("quarter"), F.asc_nulls_last("month"),
        F.asc_nulls_last("category"), F.asc_nulls_last("product_id"))


def region_scorecard(facts: DataFrame) -> DataFrame:
    v = fact_line_value()
    per_region = facts.groupBy("region").agg(
        F.sum(v).alias("total_sales"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("buyers"),
        (F.sum("discount").cast("double") / F.count("discount")).alias("avg_discount"),
        F.count_if(is_high_value(v)).alias("high_value_transactions"),
    )
    return per_region.select(
        "region", "total_sales", share_pct("total_sales").alias("share_pct"), "transactions", "buyers",
        "avg_discount", "high_value_transactions",
    ).orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("region"))


def monthly_category_trend(facts: DataFrame, products: DataFrame) -> DataFrame:
    v = fact_line_value()
    sums = facts.groupBy(F.date_format("transaction_datetime", "yyyy-MM").alias("sales_month"), "product_id").agg(
        F.sum(v).alias("__value"), F.count(F.lit(1)).alias("__n"))
    per = sums.join(products.select("product_id", "category"), "product_id").groupBy("sales_month", "category").agg(
        F.sum("__value").cast("decimal(24,2)").alias("total_sales"), F.sum("__n").alias("transactions"))
    month = Window.partitionBy("sales_month")
    return per.withColumn("month_share_pct", share_pct("total_sales", month)).orderBy(
        "sales_month", F.asc_nulls_last("category"))


def high_value_transactions_by_month(facts: DataFrame) -> DataFrame:
    v = fact_line_value()
    hv = is_high_value(v)
    return facts.groupBy(F.date_format("transaction_datetime", "yyyy-MM").alias("sales_month"), "region").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(hv).alias("high_value_transactions"),
        F.sum(F.when(hv, v)).alias("high_value_sales"),
    ).orderBy("sales_month", F.asc_nulls_last("region"))
