"""Conversion of numeric text fields, with the loader's notion of a bad value.

A value is *blank* when NULL or ''; blank converts to 0.  Otherwise the text,
stripped of surrounding whitespace, must be well formed, or the value is *bad*
(and the line that holds it ends its file's ingest).  Spark's own casts accept
forms such as '1d' or '0x1p3' and reject '1_000', so the shape is decided by a
regular expression first and only well-formed text is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

_DIGITS = r"[0-9](?:_?[0-9])*"
# Optional sign and ASCII digits, single underscores between digits.
INT_PATTERN = rf"^[+-]?{_DIGITS}$"
# The same digits with optional fraction and exponent, or a special value.
DOUBLE_PATTERN = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)
SPECIAL_PATTERN = r"(?i)^[+-]?(?:inf|infinity|nan)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_number(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_bad_double(c: Column | str) -> Column:
    c = _col(c)
    s = strip_ws(c)
    return ~is_blank_number(c) & ~(s.rlike(DOUBLE_PATTERN) | s.rlike(SPECIAL_PATTERN))


def is_bad_int(c: Column | str) -> Column:
    c = _col(c)
    return ~is_blank_number(c) & ~strip_ws(c).rlike(INT_PATTERN)


def coerce_double(c: Column | str) -> Column:
    """Text to DOUBLE: blank gives 0.0, bad text NULL, 'nan'/'inf' the IEEE values."""
    c = _col(c)
    s = strip_ws(c)
    low = F.lower(F.regexp_replace(s, r"^\+", ""))
    return (F.when(is_blank_number(c), F.lit(0.0))
            .when(s.rlike(DOUBLE_PATTERN), F.regexp_replace(s, "_", "").try_cast("double"))
            .when(s.rlike(SPECIAL_PATTERN),
                  F.when(low.isin("inf", "infinity"), F.lit(float("inf")))
                  .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
                  .otherwise(F.lit(float("nan")))))


def coerce_int(c: Column | str) -> Column:
    """Text to INT: blank gives 0; well-formed text outside 32 bits gives NULL, not bad."""
    c = _col(c)
    s = strip_ws(c)
    return (F.when(is_blank_number(c), F.lit(0))
            .when(s.rlike(INT_PATTERN), F.regexp_replace(s, "_", "").try_cast("int")))


def first_bad_field(fields: list[tuple[str, str]]) -> Column:
    """Name of the first field, in the given order, whose text is bad; else NULL."""
    checks = [F.when(is_bad_double(n) if t == "double" else is_bad_int(n), F.lit(n))
              for n, t in fields]
    return F.coalesce(*checks)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """DOUBLE to DECIMAL(p, s), rounding half away from zero; overflow and NaN give NULL.

    Spark converts a double through its shortest decimal text, so 1.005 gives
    1.01 and 4.25 gives 4.3 at scale 1.
    """
    return _col(c).try_cast(f"decimal({precision},{scale})")


def decimal_violates(c: Column | str, precision: int, scale: int) -> Column:
    """True when a non-NULL double does not fit DECIMAL(p, s) after rounding."""
    c = _col(c)
    return c.isNotNull() & to_decimal(c, precision, scale).isNull()
