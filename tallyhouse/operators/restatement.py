"""How monthly sales figures changed as late and corrected records arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import raw_value
from tallyhouse.operators import sales as S

MONEY = "decimal(24,2)"


def restatements(drops: DataFrame) -> DataFrame:
    """Per month of sale and landing month: sales that entered, left or were revalued, and the figure from then on.

    At the end of a landing month each sale stands as its last valid record with a
    time and a quantity. Landing months that changed nothing in a sale month are left out.

    A sale's records are reduced to one per landing month first, and months to one
    row per change, so neither a sale sent many times nor a busy month meets in one task.
    """
    value = raw_value(F.col("quantity"), F.col("price"), F.col("discount")).cast(MONEY)
    month = lambda c: F.date_format(c, "yyyy-MM")
    counted = S.validated_landing(drops).where((F.col("dq_errors") == "") & F.col("quantity").isNotNull() & F.col("date").isNotNull())
    stands = counted.groupBy("transaction_id", month("insert_date").alias("known_month")).agg(
        F.max(F.struct("insert_date", "source_file", "source_pos", month("date").alias("sale_month"), value.alias("value"))).alias("now"))
    by_sale = Window.partitionBy("transaction_id").orderBy("known_month")
    steps = stands.select("known_month", "now", F.lag("now").over(by_sale).alias("old"))

    moved = ~F.col("now.sale_month").eqNullSafe(F.col("old.sale_month"))
    no, zero = F.lit(False), F.lit(0).cast(MONEY)
    event = lambda sale_month, entered, left, revalued, change: F.struct(
        sale_month.alias("sale_month"), entered.alias("entered"), left.alias("left"), revalued.alias("revalued"),
        change.cast(MONEY).alias("change"))
    into = event(F.col("now.sale_month"), moved, no, ~moved & (F.col("now.value") != F.col("old.value")),
                 F.col("now.value") - F.when(moved, zero).otherwise(F.col("old.value")))
    out_of = F.when(moved & F.col("old").isNotNull(), event(F.col("old.sale_month"), no, F.lit(True), no, -F.col("old.value")))
    events = steps.select("known_month", F.explode(F.array(into, out_of)).alias("e")).where("e.entered OR e.left OR e.revalued")
    changes = events.groupBy("e.sale_month", "known_month").agg(
        F.count_if("e.entered").alias("n_entered"), F.count_if("e.left").alias("n_left"),
        F.count_if("e.revalued").alias("n_revalued"), F.sum("e.change").cast(MONEY).alias("change"))
    so_far = Window.partitionBy("sale_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("total_sales", F.sum("change").over(so_far).cast(MONEY))
