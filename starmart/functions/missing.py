"""Missing-value rules: fills, text markers and placeholder collapsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from starmart.functions.numbers import ColumnLike, _col


# White space and control characters trimmed before a text is read as a number.
_EDGES = "".join(chr(i) for i in range(33))


def fill_null(c: ColumnLike, value, type_name: str) -> Column:
    """Replace NULL with ``value`` cast to the column's own type, so the type never changes."""
    return F.coalesce(_col(c), F.lit(value).cast(type_name))


def fill_null_as_text(c: ColumnLike, marker: str) -> Column:
    """Turn a column into text and put ``marker`` where it is NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit(marker))


def collapse_placeholders(c: ColumnLike, placeholders: Iterable[str], marker: str) -> Column:
    """Map NULL and each listed placeholder (case-sensitive) to one marker."""
    col = _col(c)
    values = list(placeholders)
    return F.when(col.isNull() | col.isin(values), F.lit(marker)).otherwise(col)


def is_missing(c: ColumnLike, data_type: DataType) -> Column:
    """NULL, or NaN in a float column, or text that reads as the number NaN (case ignored)."""
    col = _col(c)
    if isinstance(data_type, (FloatType, DoubleType)):
        return col.isNull() | F.isnan(col)
    if isinstance(data_type, StringType):
        # Text reads as the number NaN exactly when, edges trimmed, it is "nan" in any case;
        # comparing the text avoids parsing every value as a number.
        return col.isNull() | (F.upper(F.btrim(col, F.lit(_EDGES))) == "NAN")
    return col.isNull()
