"""Declared table schemas written as ``"name type, name type"`` text, built without a Spark session."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Spark SQL type names used in the declarations.
_TYPES: dict[str, type[DataType]] = {
    "int": IntegerType,
    "bigint": LongType,
    "double": DoubleType,
    "float": FloatType,
    "string": StringType,
    "date": DateType,
    "boolean": BooleanType,
}


def schema(columns: str) -> StructType:
    """A nullable ``StructType`` from ``"a int, b string"``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name](), True))
    return StructType(fields)
