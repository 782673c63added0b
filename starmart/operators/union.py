"""Unions of raw batches whose schemas drift.

Batches are matched to a declared schema by position, because exports rename columns (for
example ``i94cit`` for ``i94city``).  Declared surplus columns are dropped first; any other width
is an error.  Types widen explicitly: a column is text when the declared schema or any batch has
it as text, else it takes the widest number.  Nothing is left to the implicit coercion of
``union``, which raises on values such as ``'LAND'`` under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# Numeric types from narrowest to widest, for widening across batches.
_NUMERIC_ORDER = [ByteType, ShortType, IntegerType, LongType, DecimalType, FloatType, DoubleType]


class SchemaMismatch(ValueError):
    """A batch cannot be aligned with the declared schema."""


def _rank(t: DataType) -> int:
    for i, cls in enumerate(_NUMERIC_ORDER):
        if isinstance(t, cls):
            return i
    return len(_NUMERIC_ORDER)


def widen(types: Iterable[DataType]) -> DataType:
    """The common type: string if any is string (or not numeric), else the widest number."""
    types = list(types)
    if any(not isinstance(t, NumericType) for t in types):
        return StringType()
    widest = max(types, key=_rank)
    if isinstance(widest, DecimalType) and any(isinstance(t, (FloatType, DoubleType)) for t in types):
        return DoubleType()
    return widest


def align_batch(batch: DataFrame, declared: StructType, surplus: Sequence[str] = ()) -> DataFrame:
    """Drop declared surplus columns, check the width, and name columns as declared (by position)."""
    surplus_set = set(surplus)
    kept = [c for c in batch.columns if c not in surplus_set]
    if len(kept) != len(declared.fields):
        raise SchemaMismatch(
            f"batch has {len(kept)} columns after dropping surplus, the declared schema {len(declared.fields)}"
        )
    return batch.select(*[F.col(f"`{old}`").alias(f.name) for old, f in zip(kept, declared.fields)])


def unified_schema(declared: StructType, batches: Sequence[DataFrame]) -> StructType:
    """Declared names with types widened over the declared schema and every aligned batch."""
    fields = []
    for i, f in enumerate(declared.fields):
        t = widen([f.dataType] + [b.schema.fields[i].dataType for b in batches])
        fields.append(StructField(f.name, t, True))
    return StructType(fields)


def cast_widened(col, source: DataType, target: DataType):
    """Cast a column from its batch type to the unified type (whole doubles become plain digits)."""
    if source == target:
        return col
    if isinstance(target, StringType) and isinstance(source, (FloatType, DoubleType)):
        # Whole numbers read back as plain digits, as text exports write them.
        return F.when(col == F.floor(col), col.try_cast("decimal(38,0)").cast("string")).otherwise(col.cast("string"))
    return col.cast(target)


def union_by_position(declared: StructType, batches: Sequence[DataFrame], surplus: Sequence[str] = ()) -> DataFrame:
    """Append batches by position under the declared names, widening types; duplicates stay."""
    if not batches:
        raise SchemaMismatch("no batches to union")
    aligned = [align_batch(b, declared, surplus) for b in batches]
    target = unified_schema(declared, aligned)
    typed = [
        b.select(*[cast_widened(F.col(f.name), b.schema[f.name].dataType, f.dataType).alias(f.name) for f in target.fields])
        for b in aligned
    ]
    out = typed[0]
    for b in typed[1:]:
        out = out.unionByName(b)
    return out
