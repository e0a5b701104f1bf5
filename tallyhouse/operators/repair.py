"""Repairs of sales values that are only written in an unusual way.

A value that reads well stays as it is, and so does text that no repair fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clean, parse
from tallyhouse.operators import sales as S
from tallyhouse.operators.merge import latest_per_key

SMALL_ID = r"c([0-9]+)"                              # c12 for C12
# 12,50 for 12.50. Three digits after the comma may as well be thousands, so such a price isn't touched.
DECIMAL_COMMA = r"^[+-]?[0-9]+,[0-9]{1,2}\z"
WHOLE_WITH_POINT = r"^[+-]?[0-9]+\.0+\z"             # 2.0 for 2
PERCENTAGE = r"^[0-9]+%\z"                           # 10% for 0.10
WHOLE_NUMBER = r"^[0-9]+\z"                          # 15 for 0.15


def repairs() -> dict[str, Column]:
    """The repaired text of each repairable value of a landing record; NULL where nothing is to repair."""
    id, price, quantity, discount = F.col("customer_id"), F.col("product.price"), F.col("quantity"), F.col("discount")
    share = parse.decimal_text(discount, 5, 2)
    percent = F.regexp_extract(discount, r"^([0-9]+)%?\z", 1).try_cast("int")
    as_percentage = discount.rlike(PERCENTAGE) | (discount.rlike(WHOLE_NUMBER) & percent.between(2, 100))
    return {
        "customer_id": F.when(clean.customer_id(id).isNull() & id.rlike(SMALL_ID), F.regexp_replace(id, SMALL_ID, "C$1")),
        "price": F.when(price.rlike(DECIMAL_COMMA), F.translate(price, ",", ".")),
        "quantity": F.when(quantity.rlike(WHOLE_WITH_POINT), F.regexp_replace(quantity, r"\.0+\z", "")),
        "discount": F.when((share.isNull() | ~share.between(0, 1)) & as_percentage,
                           (percent.cast("decimal(10,0)") / 100).cast("decimal(12,2)").cast("string")),
    }


def repaired_sales(drops: DataFrame) -> DataFrame:
    """The sales whose last landing record is rejected as it is, but valid once repaired.

    Cleaned rows as ``operators.sales.validated_landing`` gives them, with the
    repaired columns listed in ``repaired``. A valid earlier record of the sale
    doesn't matter, nor does a rejected one.
    """
    fixed = repairs()
    noted = drops.withColumns({f"__{c}": text for c, text in fixed.items()})
    names = F.concat_ws(",", *[F.when(F.col(f"__{c}").isNotNull(), F.lit(c)) for c in fixed])
    better = lambda c: F.coalesce(f"__{c}", c)
    mended = noted.withColumn("repaired", names).withColumns({
        **{c: better(c) for c in ("customer_id", "quantity", "discount")},
        "product": F.when(F.col("__price").isNotNull(), F.col("product").withField("price", F.col("__price"))).otherwise(F.col("product"))})
    checked = S.validated_landing(mended.where("transaction_id IS NOT NULL"), repaired=F.col("repaired"))
    order = ["insert_date", "source_file", "source_pos"]
    values = [c for c in checked.columns if c not in ("transaction_id", *order)]
    # Most records were never in need of repair: they take part with their place only, which keeps the sort by sale small.
    sale = F.when((F.col("dq_errors") == "") & (F.col("repaired") != ""), F.struct(*values)).alias("sale")
    last = latest_per_key(checked.select("transaction_id", *order, sale), "transaction_id", order).where("sale IS NOT NULL")
    return last.select(*[F.col(f"sale.{c}").alias(c) if c in values else F.col(c) for c in checked.columns])
