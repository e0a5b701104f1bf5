"""Cleaning rules for customer and sales attributes.

Every function maps a text column to its cleaned value and is pure, so the
rules compose into one projection that Spark fuses into a single stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First customer id inside a text: a capital C followed by digits.
CUSTOMER_ID_PATTERN = r"C[0-9]+"
# Any of these characters turns a customer name into 'NA'.
NAME_SPECIAL_CHARACTERS = r"[!@#$%^&*()]"
# A well-formed e-mail address (matched case-insensitively, whole text).
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
# Region spellings that mean "no region".
UNKNOWN_REGION = "UNKNOWN"
NO_VALUE = "NA"


def customer_id(c: Column) -> Column:
    """First case-sensitive ``C[0-9]+`` in the text, else NULL.

    ``" C7 "`` -> ``C7``; ``C12C12`` -> ``C12``; ``xC5y`` -> ``C5``;
    ``c5`` -> NULL. Trimming first would not change an unanchored search.
    """
    return F.regexp_substr(c, F.lit(CUSTOMER_ID_PATTERN))


def is_blank(c: Column) -> Column:
    """NULL or only spaces."""
    return c.isNull() | (F.trim(c) == "")


def customer_name(c: Column, max_length: int = 100) -> Column:
    """'NA' for NULL, blank, special characters or over ``max_length``;
    otherwise a trailing run of digits (and the white space before it) is
    removed and the result trimmed."""
    stripped = F.trim(F.regexp_replace(c, r"\s*[0-9]+\z", ""))
    return (
        F.when(is_blank(c), F.lit(NO_VALUE))
        .when(c.rlike(NAME_SPECIAL_CHARACTERS), F.lit(NO_VALUE))
        .when(F.length(c) > max_length, F.lit(NO_VALUE))
        .otherwise(stripped)
    )


def email(c: Column, max_length: int = 150) -> Column:
    """Lower-cased address if at most ``max_length`` characters and well
    formed over the whole text; otherwise NULL. No trimming."""
    pattern = "(?i)" + EMAIL_PATTERN[:-1] + r"\z"
    return F.when((F.length(c) <= max_length) & c.rlike(pattern), F.lower(c))


def customer_region(c: Column) -> Column:
    """Upper-cased and trimmed; NULL, blank or UNKNOWN become 'NA'."""
    up = F.upper(F.trim(c))
    return F.when(is_blank(c) | (up == UNKNOWN_REGION), F.lit(NO_VALUE)).otherwise(up)


def join_date(c: Column) -> Column:
    """yyyy-MM-dd, yyyy/MM/dd, or the first ten characters of an ISO
    timestamp text; other shapes and impossible dates give NULL."""
    canon = (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c)
        .when(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.translate(c, "/", "-"))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T"), F.substring(c, 1, 10))
    )
    return canon.try_cast("date")


def loyalty_points(c: Column, cap: int = 1_000_000) -> Column:
    """Integer text clamped to 0..cap; NULL, blank or non-integer text is 0."""
    from tallyhouse.functions.parse import bounded_integer_text

    return bounded_integer_text(c, 0, cap, 0)
