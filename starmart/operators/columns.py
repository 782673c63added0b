"""Column shaping: header clean-up, renames, drops, casts and the required-value filter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import to_integer


def normalize_headers(df: DataFrame) -> DataFrame:
    """Turn each space in a column name into ``_``; case and hyphens stay."""
    return df.toDF(*[name.replace(" ", "_") for name in df.columns])


def rename_and_reorder(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in bulk; renamed columns come first in mapping order, then the rest. Unknown names raise."""
    missing = [old for old in mapping if old not in df.columns]
    if missing:
        raise ValueError(f"cannot rename absent columns: {missing}")
    renamed = [F.col(old).alias(new) for old, new in mapping.items()]
    rest = [F.col(c) for c in df.columns if c not in mapping]
    return df.select(*renamed, *rest)


def rename_in_place(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename without moving columns; names that are absent are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name, ignoring case and absent names."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(c) for c in df.columns if c.lower() not in wanted])


def cast_columns(df: DataFrame, names: Iterable[str], type_name: str) -> DataFrame:
    """Cast columns to one type; integral targets truncate and junk becomes NULL."""
    integral = type_name in {"int", "integer", "bigint", "long", "smallint", "short", "tinyint", "byte"}

    def convert(c: str) -> Column:
        return to_integer(c, type_name) if integral else F.col(c).try_cast(type_name)

    return df.withColumns({c: convert(c) for c in names})


def filter_required(df: DataFrame, *required: Column | str) -> DataFrame:
    """Keep rows whose required columns are all non-NULL."""
    cond = F.lit(True)
    for c in required:
        cond = cond & (F.col(c) if isinstance(c, str) else c).isNotNull()
    return df.where(cond)


def row_digest(df: DataFrame) -> Column:
    """128 bits that tell rows apart, for comparing or counting rows without moving them whole; NULL equals NULL."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Nulls do not enter a hash, so their places do.
    nulls = F.concat_ws("", *[c.isNull().cast("int").cast("string") for c in columns])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_{seed}") for seed in (1, 2)])
