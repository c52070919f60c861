"""Date parsing and casting as built-in Spark expressions.

Everything here is safe under ANSI mode: invalid input yields NULL through the
``try_`` functions, except :func:`cast_iso_date_or_fail`, which must stop the
load on invalid text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# month/day/year with a 1-2 digit month and day and a 4 digit year, ASCII digits.
US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# The strict ISO form carried in messages.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c: Column | str) -> Column:
    """Month/day/year text to a DATE; blank, malformed or impossible dates give NULL.

    The shape check rejects what Spark's lenient parser would accept ('001/2/2021',
    two-digit years); rebuilding the ISO text lets the strict resolver reject
    impossible days such as 2/30, and year 0 is rejected explicitly.
    """
    s = strip_ws(_col(c))
    month = F.regexp_extract(s, US_DATE_PATTERN, 1)
    day = F.regexp_extract(s, US_DATE_PATTERN, 2)
    year = F.regexp_extract(s, US_DATE_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(s.rlike(US_DATE_PATTERN) & (year != F.lit("0000")),
                  F.try_to_date(iso, "yyyy-MM-dd"))


def iso_text(d: Column) -> Column:
    """A DATE as 'YYYY-MM-DD' text."""
    return F.date_format(d, "yyyy-MM-dd")


def yyyymmdd(d: Column) -> Column:
    """A DATE as the integer year*10000 + month*100 + day."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_valid_iso_date(c: Column | str) -> Column:
    c = _col(c)
    return c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull() & (
        F.substring(c, 1, 4) != F.lit("0000"))


def cast_iso_date_or_fail(c: Column | str, where: Column) -> Column:
    """ISO text to DATE; NULL stays NULL; invalid text fails the job.

    ``where`` is a text column naming the record (partition and offset) that
    the error message reports.
    """
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(is_valid_iso_date(c), F.try_to_date(c, "yyyy-MM-dd"))
            .otherwise(F.raise_error(F.concat(
                F.lit("invalid ISO date '"), c, F.lit("' at "), where)).cast("date")))


def weekday_name(d: Column) -> Column:
    """Full English weekday name with a capital initial ('Monday' ... 'Sunday')."""
    return F.date_format(d, "EEEE")
