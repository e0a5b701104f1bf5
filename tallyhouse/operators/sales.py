"""Sales landing records: flatten, type, clean and validate.

Landing record -> raw row: the nested product is flattened and the text
leaves are typed; every conversion failure is recorded in ``parse_errors``
instead of failing the load. Raw row -> clean row: the customer id is
normalised and a missing discount is filled with 0. The clean row is then
annotated with its ordered data-quality reasons; rows with none are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import clean, parse
from tallyhouse.operators import rules as R
from tallyhouse.schemas import SALES_COLUMNS

# Fields whose text is converted, in the order parse errors are listed.
PARSED_FIELDS = ("price", "quantity", "discount", "date")

# Data-quality messages, in the order they are reported.
MISSING_TRANSACTION_ID = "Missing transaction_id"
MISSING_CUSTOMER_ID = "Missing customer_id"
MISSING_PRICE = "Missing price"
INVALID_QUANTITY = "Invalid quantity"
INVALID_DISCOUNT = "Invalid discount"
UNPARSABLE = {f: f"Unparsable {f}" for f in PARSED_FIELDS}
REASONS = (MISSING_TRANSACTION_ID, MISSING_CUSTOMER_ID, MISSING_PRICE, INVALID_QUANTITY, INVALID_DISCOUNT,
           *UNPARSABLE.values())

RAW_ORDER = ["transaction_id", "customer_id", "product_id", "product_name", "category", "price", "quantity",
             "discount", "date", "region", "insert_date", "source_file", "source_pos", "parse_errors"]


def typed_fields(day_first: bool = False) -> dict[str, Column]:
    """Typed values of the text leaves of a landing record."""
    return {
        "price": parse.decimal_text(F.col("product.price"), 10, 2),
        "quantity": parse.integer_text(F.col("quantity")),
        "discount": parse.decimal_text(F.col("discount"), 5, 2),
        "date": parse.sale_datetime(F.col("date"), day_first=day_first),
    }


def _texts() -> dict[str, Column]:
    return {"price": F.col("product.price"), "quantity": F.col("quantity"),
            "discount": F.col("discount"), "date": F.col("date")}


def _raw_select(drops: DataFrame, with_flags: bool, **also: Column) -> DataFrame:
    typed = typed_fields()
    texts = _texts()
    failed = {f: parse.failed(texts[f], typed[f]) for f in PARSED_FIELDS}
    errs = F.concat_ws(",", *[F.when(failed[f], F.lit(f)) for f in PARSED_FIELDS])
    flags = [failed[f].alias(_flag(f)) for f in PARSED_FIELDS] if with_flags else []
    return drops.select(
        "transaction_id",
        "customer_id",
        F.col("product.id").alias("product_id"),
        F.col("product.name").alias("product_name"),
        F.col("product.category").alias("category"),
        *[typed[f].alias(f) for f in ("price", "quantity", "discount", "date")],
        "region",
        F.col("landed_at").alias("insert_date"),
        F.col("landing_file").alias("source_file"),
        F.col("file_pos").alias("source_pos"),
        errs.alias("parse_errors"),
        *flags,
        *[value.alias(name) for name, value in also.items()],
    )


def to_raw(drops: DataFrame) -> DataFrame:
    """Landing records -> raw sales rows, one per record, duplicates kept.

    ``drops`` has the landing columns plus landing_file, file_pos and
    landed_at. Text is kept as given; a NULL product gives NULL product
    fields; ``insert_date`` is the file's arrival time; every conversion
    failure is listed in ``parse_errors``.
    """
    return _raw_select(drops, with_flags=False).select(*RAW_ORDER)


def _listed_failure(field: str) -> Column:
    """True where a stored raw row lists ``field`` in its parse errors."""
    return F.instr(F.concat(F.lit(","), F.col("parse_errors"), F.lit(",")), f",{field},") > 0


def _flag(field: str) -> str:
    return f"__failed_{field}"


def _clean_and_annotate(rows: DataFrame) -> DataFrame:
    """Rows with typed values and one boolean failure flag per parsed
    field -> cleaned rows with ``dq_errors``; the flags are dropped."""
    cleaned = rows.withColumns({
        "customer_id": clean.customer_id(F.col("customer_id")),
        "discount": F.when(F.col("discount").isNull() & ~F.col(_flag("discount")),
                           F.lit(0).cast("decimal(5,2)")).otherwise(F.col("discount")),
    })
    return R.annotate(cleaned, sales_rules()).drop(*[_flag(f) for f in PARSED_FIELDS])


def sales_rules() -> list[R.Rule]:
    """The ordered validation rules of a cleaned sales row (with failure
    flags beside the typed values)."""
    return [
        (MISSING_TRANSACTION_ID, F.col("transaction_id").isNull()),
        (MISSING_CUSTOMER_ID, F.col("customer_id").isNull()),
        (MISSING_PRICE, F.col("price").isNull()),
        (INVALID_QUANTITY, F.col("quantity") <= 0),
        (INVALID_DISCOUNT, (F.col("discount") < 0) | (F.col("discount") > 1)),
        *[(UNPARSABLE[f], F.col(_flag(f))) for f in PARSED_FIELDS],
    ]


def validate(raw: DataFrame) -> DataFrame:
    """Stored raw rows -> cleaned rows with ``dq_errors`` ('' when valid).

    Failures are read from the stored ``parse_errors``; a discount whose
    text failed stays NULL and is reported, only a NULL text is filled.
    """
    return _clean_and_annotate(raw.withColumns({_flag(f): _listed_failure(f) for f in PARSED_FIELDS}))


def validated_landing(drops: DataFrame, **also: Column) -> DataFrame:
    """Landing records -> cleaned, annotated rows in one projection.

    ``also`` adds columns by name, computed from the landing record.

    Failure flags are computed from the texts directly, so a filter on the
    result that Spark pushes below the projection evaluates each parse a
    bounded number of times.
    """
    return _clean_and_annotate(_raw_select(drops, with_flags=True, **also))


def validation_view(annotated: DataFrame) -> DataFrame:
    """The split's row shape: origin, sales columns, insert time, reasons."""
    return annotated.select("source_file", "source_pos", *SALES_COLUMNS, "insert_date", "dq_errors")


def split_valid(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    return R.split(annotated, "dq_errors")
