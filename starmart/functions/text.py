"""Text clean-up and splitting for code lists, port labels and coordinates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.numbers import ColumnLike, _col

# Leading or trailing white space: spaces, tabs, line breaks, form and vertical feeds.
_EDGE_WHITESPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def strip_quotes(c: ColumnLike) -> Column:
    """Remove every single quote, apostrophes inside words included."""
    return F.translate(_col(c), "'", "")


def strip_whitespace(c: ColumnLike) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def _piece(c: Column, sep: str, i: int) -> Column:
    return F.get(F.split(c, re.escape(sep)), i)


def split_key_value(c: ColumnLike, sep: str = "=", trim: bool = False) -> tuple[Column, Column]:
    """Split a ``code = 'label'`` line into (code, label) with quotes removed.

    Only the first two pieces are kept; a line without the separator gives a NULL label.
    Nothing is trimmed unless ``trim`` is true.
    """
    col = _col(c)
    key, label = strip_quotes(_piece(col, sep, 0)), strip_quotes(_piece(col, sep, 1))
    if trim:
        key, label = strip_whitespace(key), strip_whitespace(label)
    return key, label


def split_coordinates(c: ColumnLike, trim: bool = False) -> tuple[Column, Column]:
    """Split ``'lon, lat'`` text into (lon, lat) text; a missing piece gives NULL."""
    col = _col(c)
    lon, lat = _piece(col, ",", 0), _piece(col, ",", 1)
    if trim:
        lon, lat = strip_whitespace(lon), strip_whitespace(lat)
    return lon, lat


def split_city_state(c: ColumnLike, missing_state: str = "XX") -> tuple[Column, Column]:
    """Split ``'CITY, ST'`` into city (untrimmed) and state (spaces trimmed).

    Pieces after the second are lost.  Without a second piece the state is ``missing_state``.
    """
    col = _col(c)
    city = _piece(col, ",", 0)
    state = F.coalesce(F.trim(_piece(col, ",", 1)), F.lit(missing_state))
    return city, state


def code_key(c: ColumnLike) -> Column:
    """A code as comparable text: numbers as their decimal digits, text with edges stripped."""
    return strip_whitespace(_col(c).cast("string"))
