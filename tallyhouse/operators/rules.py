"""Data-quality rules as ordered (message, predicate) pairs.

A rule fails where its predicate is true; a NULL predicate is no failure.
``annotate`` joins the messages of the failed rules, in rule order, into one
text column, so adding a rule is adding a pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def reasons(rules: Sequence[Rule], sep: str = "; ") -> Column:
    """Messages of the failed rules joined by ``sep``; '' when all pass."""
    return F.concat_ws(sep, *[F.when(pred, F.lit(msg)) for msg, pred in rules])


def annotate(df: DataFrame, rules: Sequence[Rule], name: str = "dq_errors", sep: str = "; ") -> DataFrame:
    return df.withColumn(name, reasons(rules, sep))


def error_columns(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One column per rule: its message where it fails, else ''."""
    return df.withColumns(
        {name: F.when(F.coalesce(pred, F.lit(False)), F.lit(msg)).otherwise(F.lit("")) for name, msg, pred in rules}
    )


def split(df: DataFrame, flag: str = "dq_errors") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) from one annotated frame: valid rows have ''.

    The caller persists ``df`` when both outputs are written, so the input
    is read once.
    """
    return df.where(F.col(flag) == ""), df.where(F.col(flag) != "")
