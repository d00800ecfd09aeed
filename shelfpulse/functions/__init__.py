"""Column expressions shared by the operators.  All are Spark built-ins, so
they run inside the JVM and whole-stage code generation."""

from shelfpulse.functions.dates import iso_utc_label, utc_date
from shelfpulse.functions.numbers import clean_price, clean_quantity
from shelfpulse.functions.text import attribute_key, unicode_trim

__all__ = [
    "attribute_key",
    "clean_price",
    "clean_quantity",
    "iso_utc_label",
    "unicode_trim",
    "utc_date",
]
