"""The lossy digit-and-dot rule that turns scraped stock and price text into
numbers.

Every character except ASCII digits and ``.`` is deleted first, so signs,
exponents, thousands separators and decimal commas are lost on purpose:
``1,234 In Stock`` is 1234, ``-5`` is 5, ``1e3`` is 13 and ``1.234,56 €`` is
1.23456 as a price.  Text with nothing usable left gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,6)"
MAX_PRICE_INT_DIGITS = 12


def _digits_and_dots(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9.]", "")


def clean_quantity(col: Column | str) -> Column:
    """Leading run of digits as BIGINT; null when the cleaned text does not
    start with a digit or the number does not fit."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(_digits_and_dots(c), r"^([0-9]+)", 1)
    return _to_bigint(digits)


def _to_bigint(digits: Column) -> Column:
    # Leading zeros are harmless; more than 19 significant digits overflow.
    trimmed = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    fits = (F.length(trimmed) < 19) | (
        (F.length(trimmed) == 19) & (trimmed <= F.lit("9223372036854775807"))
    )
    return F.when((digits != "") & fits, trimmed.cast("bigint"))


def clean_price(col: Column | str) -> Column:
    """Leading ``digits[.digits]`` as DECIMAL(18,6), rounded half up.

    Null when nothing or only a dot is left, or when the integer part has more
    than twelve digits.
    """
    c = F.col(col) if isinstance(col, str) else col
    cleaned = _digits_and_dots(c)
    int_part = F.regexp_extract(cleaned, r"^([0-9]*)", 1)
    frac_part = F.regexp_extract(cleaned, r"^[0-9]*\.([0-9]*)", 1)
    int_sig = F.regexp_replace(int_part, "^0+", "")
    usable = (int_part != "") | (frac_part != "")
    # Half-up rounding to six places only depends on the seventh decimal.
    frac7 = F.rpad(F.substring(frac_part, 1, 7), 7, "0")
    text = F.concat(F.when(int_sig == "", F.lit("0")).otherwise(int_sig), F.lit("."), frac7)
    value = F.round(text.cast("decimal(20,7)"), 6)
    in_range = F.length(int_sig) <= MAX_PRICE_INT_DIGITS
    rounded_ok = value < F.lit(10 ** MAX_PRICE_INT_DIGITS).cast("decimal(20,7)")
    return F.when(usable & in_range & rounded_ok, value.cast(PRICE_TYPE))
