import math
from collections import Counter


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def as_bag(rows, digits=9):
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def assert_same_rows(spark_df, sql_rows, digits=9):
    got = as_bag(spark_df.collect(), digits)
    want = as_bag(sql_rows, digits)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert got == want, f"rows only in SQL: {missing}; rows only in Spark: {extra}"
