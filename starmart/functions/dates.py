"""Date conversions used by the arrivals data.

SAS exports count days from 1960-01-01.  Text dates come as ``yyyyMMdd`` or ``ddMMyyyy`` digits,
sometimes stored as numbers that lost their leading zero.  Unreadable or impossible dates give
NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from starmart.functions.numbers import ColumnLike, _col, to_integer

# Day zero of SAS date numbers.
SAS_EPOCH = _dt.date(1960, 1, 1)

# Day offsets from the SAS epoch that keep the year within 0001..9999.
_MIN_DAYS = (_dt.date(1, 1, 1) - SAS_EPOCH).days
_MAX_DAYS = (_dt.date(9999, 12, 31) - SAS_EPOCH).days


def sas_days_to_date(c: ColumnLike) -> Column:
    """1960-01-01 plus the (truncated) number of days; NULL, junk and far-off values give NULL."""
    days = to_integer(c, "int")
    in_range = days.between(_MIN_DAYS, _MAX_DAYS)
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH), days))


def parse_date(c: ColumnLike, pattern: str, source_type: DataType | None = None) -> Column:
    """Read digits such as ``20160401`` with a Java date pattern; impossible dates give NULL.

    Numbers are taken through bigint first.  Digit strings shorter than the pattern are numbers
    that lost leading zeros, so they are left-padded with ``0`` to the pattern's width.
    """
    col = _col(c)
    if isinstance(source_type, NumericType) and not isinstance(source_type, IntegralType):
        text = to_integer(col, "bigint").cast("string")
    elif isinstance(source_type, IntegralType):
        text = col.cast("bigint").cast("string")
    else:
        text = col.cast("string")
    width = len(pattern)
    padded = F.when(text.rlike(f"^[0-9]{{1,{width - 1}}}$"), F.lpad(text, width, "0")).otherwise(text)
    return F.try_to_date(padded, pattern)


def date_text(d: Column, marker: str) -> Column:
    """A date as ``yyyy-MM-dd`` text, with ``marker`` where the date is NULL."""
    return F.coalesce(d.cast("string"), F.lit(marker))
