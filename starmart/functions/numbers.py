"""Lenient numeric conversion.

Raw arrivals hold numbers as doubles or as text such as ``'37.0'``.  A plain cast either raises
(ANSI mode) or silently rounds and clamps (legacy mode).  These helpers read the value as a double
and then narrow it, with ``try_cast`` at both steps, which behaves the same in both modes:
fractions truncate toward zero, while text that is not a number, NaN, infinities and values out
of the target range all become NULL.  Both steps are primitive casts inside generated code.  The
double step keeps integers exact up to 2**53, far beyond the 9 to 11 digit codes and admission
numbers of this data; ``exact=True`` goes through ``decimal(38,18)`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

_EXACT = "decimal(38,18)"
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plain(c: ColumnLike) -> Column:
    """The value, or NULL for text that is no decimal number, such as ``12d``, which a cast would read.

    The type is known when the query is planned, so columns of numbers are not tested at all.
    """
    col = _col(c)
    return F.when((F.typeof(col) != "string") | col.cast("string").rlike(PLAIN_NUMBER), col)


def to_integer(c: ColumnLike, type_name: str = "int", exact: bool = False) -> Column:
    """Truncate a number or numeric text toward zero into an integral type; junk gives NULL."""
    return _plain(c).try_cast(_EXACT if exact else "double").try_cast(type_name)


def to_int(c: ColumnLike) -> Column:
    """32-bit integer conversion, truncating toward zero."""
    return to_integer(c, "int")


def to_bigint(c: ColumnLike) -> Column:
    """64-bit integer conversion, truncating toward zero."""
    return to_integer(c, "bigint")


def to_float(c: ColumnLike) -> Column:
    """32-bit float conversion of a number or numeric text; junk gives NULL."""
    return _plain(c).try_cast("float")


def to_integer_text(c: ColumnLike) -> Column:
    """The integer part as decimal text, e.g. ``507.0`` gives ``'507'``."""
    return to_integer(c, "bigint").cast("string")
