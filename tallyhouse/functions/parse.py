"""Typed readings of landing text.

Landing feeds carry every JSON leaf as text. Each converter here returns
NULL for text that does not fit its shape, so one bad value rejects one row
instead of failing a whole load. The shapes are checked with a regular
expression first and only then cast, which keeps the conversion exact and
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An integer: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An integer that may be surrounded by white space.
PADDED_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"

_HMS = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_YMD = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Sale date shapes, in the order they are tried (all are mutually exclusive).
SALE_DATE_SHAPES = {
    "dash_datetime": rf"^{_YMD} {_HMS}\z",                      # yyyy-MM-dd HH:mm:ss
    "slash_datetime": rf"^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} {_HMS}\z", # yyyy/MM/dd HH:mm:ss
    "iso_zulu": rf"^{_YMD}T{_HMS}Z\z",                          # yyyy-MM-ddTHH:mm:ssZ
    "two_two_four": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z",           # MM-dd-yyyy or dd-MM-yyyy
    "dash_date": rf"^{_YMD}\z",                                 # yyyy-MM-dd
}
# The day-first helper also accepts an ISO text without the trailing Z.
ISO_LOCAL = rf"^{_YMD}T{_HMS}\z"


def decimal_text(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text -> decimal(precision, scale), rounded half up.

    Anything else (thousands separators, exponents, words, blanks, values
    too large for the type) gives NULL.
    """
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def integer_text(c: Column) -> Column:
    """Optional sign and digits -> int; other text or overflow gives NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def failed(text: Column, value: Column) -> Column:
    """True where a non-NULL text did not convert."""
    return text.isNotNull() & value.isNull()


def _canonical_sale_datetime(c: Column, day_first: bool, iso_without_zone: bool) -> Column:
    s = SALE_DATE_SHAPES
    if day_first:
        two_two_four = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"),
                                F.substring(c, 1, 2), F.lit(" 00:00:00"))
    else:
        two_two_four = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"),
                                F.substring(c, 4, 2), F.lit(" 00:00:00"))
    iso = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    chain = (
        F.when(c.rlike(s["dash_datetime"]), c)
        .when(c.rlike(s["slash_datetime"]), F.translate(c, "/", "-"))
        .when(c.rlike(s["iso_zulu"]), iso)
    )
    if iso_without_zone:
        chain = chain.when(c.rlike(ISO_LOCAL), iso)
    return (
        chain.when(c.rlike(s["two_two_four"]), two_two_four)
        .when(c.rlike(s["dash_date"]), F.concat(c, F.lit(" 00:00:00")))
    )


def sale_datetime(c: Column, day_first: bool = False, iso_without_zone: bool | None = None) -> Column:
    """Sale date text -> timestamp_ntz.

    Month first (the live loader's reading) accepts yyyy-MM-dd HH:mm:ss,
    yyyy/MM/dd HH:mm:ss, yyyy-MM-ddTHH:mm:ssZ (the Z is dropped, the clock
    time kept), MM-dd-yyyy and yyyy-MM-dd. With ``day_first`` the two-two-four
    shape reads as dd-MM-yyyy and an ISO text without the Z is accepted too;
    ``iso_without_zone`` says otherwise.
    Impossible dates and any other text give NULL.
    """
    canon = _canonical_sale_datetime(c, day_first=day_first,
                                     iso_without_zone=day_first if iso_without_zone is None else iso_without_zone)
    return canon.try_cast("timestamp_ntz")


def bounded_integer_text(c: Column, low: int, high: int, default: int) -> Column:
    """Integer text (white space allowed) clamped to [low, high]; else ``default``.

    Clamping happens on a wide decimal, so text such as 3000000000 clamps to
    ``high`` instead of overflowing.
    """
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)\s*\z", 1)
    wide = F.when(c.rlike(PADDED_INTEGER_TEXT), digits.try_cast("decimal(38,0)"))
    clamped = F.least(F.greatest(wide, F.lit(low)), F.lit(high)).cast("int")
    return F.coalesce(clamped, F.lit(default))
