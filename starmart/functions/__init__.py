"""Column expressions: lenient number conversion, dates, text splitting and missing-value rules.

All of them are built from Spark's own functions, so they run inside whole-stage code generation
and behave the same whether the session has ANSI mode on or off.
"""

from starmart.functions.dates import date_text, parse_date, sas_days_to_date
from starmart.functions.missing import collapse_placeholders, fill_null, fill_null_as_text, is_missing
from starmart.functions.numbers import to_bigint, to_float, to_int, to_integer_text
from starmart.functions.text import (
    code_key,
    split_city_state,
    split_coordinates,
    split_key_value,
    strip_quotes,
    strip_whitespace,
)

__all__ = [
    "code_key",
    "collapse_placeholders",
    "date_text",
    "fill_null",
    "fill_null_as_text",
    "is_missing",
    "parse_date",
    "sas_days_to_date",
    "split_city_state",
    "split_coordinates",
    "split_key_value",
    "strip_quotes",
    "strip_whitespace",
    "to_bigint",
    "to_float",
    "to_int",
    "to_integer_text",
]
