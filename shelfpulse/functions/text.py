"""String rules: Unicode trimming and attribute-key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.  Spark's plain trim() only
# strips the ASCII space, so scraped values padded with tabs or no-break spaces
# need this explicit set.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col: Column | str) -> Column:
    """Strip Unicode white space from both ends of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def attribute_key(col: Column | str) -> Column:
    """Normalise a raw field name into an attribute key.

    Lowercase, drop double quotes, turn each run of characters outside
    ``a-z0-9`` into one underscore and strip underscores at both ends.  A name
    with nothing left gives null.  ``Pitch (0.1")`` becomes ``pitch_0_1`` and
    ``Größe`` becomes ``gr_e``.
    """
    return F.nullif(attribute_key_text(col), F.lit(""))


def attribute_key_text(col: Column | str) -> Column:
    """``attribute_key``, but with empty text for a name with nothing left.
    Inside a lambda it costs half as much, where ``nullif`` would normalise
    each name twice."""
    c = F.col(col) if isinstance(col, str) else col
    k = F.replace(F.lower(c), F.lit('"'), F.lit(""))
    return F.btrim(F.regexp_replace(k, "[^a-z0-9]+", "_"), F.lit("_"))
