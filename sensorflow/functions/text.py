"""Column expressions for turning raw reading text into typed values.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measurement is a plain decimal or scientific number (either case of the
# exponent letter), or one of the special values NaN and [+-]Infinity.
# Anything else (n/a, -, 1.5f, hex) is bad text and reads as null.
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?Infinity$|^NaN$"

POS_INF = float("inf")


def float32_from_text(c: Column | str) -> Column:
    """Trim spaces and read the text as the nearest 32-bit float.

    NaN stays NaN, Infinity and numbers beyond the float range become
    infinities, and null, empty or other text becomes null.  The cast never
    fails, whatever the session's ANSI setting.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("float"))


def double_from_text(c: Column | str) -> Column:
    """As ``float32_from_text``, but read as a double."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def finite_or_null(c: Column) -> Column:
    """The number, or null where it is NaN or infinite."""
    return F.when(is_finite(c), c)


def device_name(c: Column | str) -> Column:
    """A device id in lower case without spaces around it; null where nothing is left."""
    return F.nullif(F.lower(F.trim(F.col(c) if isinstance(c, str) else c)), F.lit(""))


def flag_as_int(c: Column | str) -> Column:
    """1 when the text is exactly "true", else 0 (also for null, "True" or "1")."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit("true"), F.lit(1)).otherwise(F.lit(0))


def is_finite(c: Column | str) -> Column:
    """True when the value is present and neither NaN nor infinite."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(~F.isnan(col) & (F.abs(col) != F.lit(POS_INF)), F.lit(False))


def all_finite(cols) -> Column:
    """True when every one of the columns is finite."""
    return reduce(lambda a, b: a & b, [is_finite(c) for c in cols])


def float32_as_decimal_double(c: Column | str) -> Column:
    """The double whose decimal text is the float's shortest text.

    A 32-bit 19.8 widened to a double is 19.799999237060547 and fails a
    bound of 19.8; read back from its decimal text it is exactly 19.8.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").cast("double")


def file_stem(path: Column | str) -> Column:
    """File name without its folder and its final extension."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"([^/]+?)(\.[^./]*)?$", 1)


def is_blank(c: Column | str) -> Column:
    """True for null text or text made only of white space."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | col.rlike(r"^\s*$")
