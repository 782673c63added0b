"""Edge cases of the column functions and column operators, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    collapse_placeholders,
    date_text,
    fill_null,
    parse_date,
    sas_days_to_date,
    split_coordinates,
    split_key_value,
    strip_quotes,
    strip_whitespace,
    to_int,
)
from starmart.operators.columns import drop_columns, normalize_headers, rename_and_reorder, rename_in_place
from starmart.plans.dimensions import build_dim_port


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "`Median Age` int, `Foreign-born` int")
    assert normalize_headers(df).columns == ["Median_Age", "Foreign-born"]


def test_rename_and_reorder(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert rename_and_reorder(df, {"c": "z"}).columns == ["z", "a", "b"]
    with pytest.raises(ValueError):
        rename_and_reorder(df, {"nope": "x"})


def test_rename_in_place_ignores_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_in_place(df, {"b": "y", "nope": "x"}).columns == ["a", "y"]


def test_drop_ignores_case_and_absent(spark):
    df = spark.createDataFrame([(1, 2)], "Count int, b int")
    assert drop_columns(df, ["count", "zz"]).columns == ["b"]


def test_integer_conversion_truncates_and_rejects_junk(spark):
    df = spark.createDataFrame([("37.0",), ("37.9",), ("-2.9",), ("n/a",), ("NaN",), ("55425565633.0",)], "x string")
    assert [r[0] for r in df.select(to_int("x")).collect()] == [37, 37, -2, None, None, None]
    d = spark.createDataFrame([(37.9,), (float("nan"),), (5.5e10,)], "x double")
    assert [r[0] for r in d.select(to_int("x")).collect()] == [37, None, None]


def test_fill_keeps_type(spark):
    df = spark.createDataFrame([(2.5,), (None,)], "x float")
    out = df.select(fill_null("x", 0, "float").alias("x"))
    assert out.schema["x"].dataType.simpleString() == "float"
    assert [r[0] for r in out.collect()] == [2.5, 0.0]


def test_date_marker(spark):
    df = spark.createDataFrame([(dt.date(2016, 4, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(date_text(F.col("d"), "01-01-1901")).collect()] == ["2016-04-01", "01-01-1901"]


def test_gender_placeholders_case_sensitive(spark):
    df = spark.createDataFrame([(None,), ("U",), ("X",), ("u",), ("F",)], "g string")
    out = [r[0] for r in df.select(collapse_placeholders("g", ["U", "X"], "X")).collect()]
    assert out == ["X", "X", "X", "u", "F"]


def test_sas_days(spark):
    df = spark.createDataFrame([("0",), ("-1",), ("20545",), ("20573.0",), (None,)], "d string")
    out = [r[0] for r in df.select(sas_days_to_date("d")).collect()]
    assert out == [dt.date(1960, 1, 1), dt.date(1959, 12, 31), dt.date(2016, 4, 1), dt.date(2016, 4, 29), None]


def test_parse_day_first(spark):
    df = spark.createDataFrame([("06072016",), ("10282016",), ("31022016",), ("D/S",), ("6072016",)], "s string")
    out = [r[0] for r in df.select(parse_date("s", "ddMMyyyy")).collect()]
    assert out == [dt.date(2016, 7, 6), None, None, None, dt.date(2016, 7, 6)]
    n = spark.createDataFrame([(6072016,)], "s bigint")
    assert n.select(parse_date("s", "ddMMyyyy", n.schema["s"].dataType)).first()[0] == dt.date(2016, 7, 6)


def test_parse_filing_day_junk(spark):
    df = spark.createDataFrame([("20160101",), ("2016043",), ("0",), (None,)], "s string")
    out = [r[0] for r in df.select(parse_date("s", "yyyyMMdd")).collect()]
    assert out == [dt.date(2016, 1, 1), None, None, None]


def test_strip_quotes_inside_words(spark):
    df = spark.createDataFrame([("'O'HARE'",)], "s string")
    assert df.select(strip_quotes("s")).first()[0] == "OHARE"


def test_split_key_value(spark):
    df = spark.createDataFrame([("1 = 'Air'",), ("a=b=c",), ("plain",)], "value string")
    k, v = split_key_value("value")
    assert [tuple(r) for r in df.select(k, v).collect()] == [("1 ", " Air"), ("a", "b"), ("plain", None)]


def test_split_coordinates_untrimmed(spark):
    df = spark.createDataFrame([("-74.25, 40.5",), ("-70.1",), (None,)], "c string")
    lon, lat = split_coordinates("c")
    assert [tuple(r) for r in df.select(lon, lat).collect()] == [("-74.25", " 40.5"), ("-70.1", None), (None, None)]


def test_port_labels(spark):
    df = spark.createDataFrame(
        [("'P1'", "'ALCAN, AK  '"), ("'P2'", "'NOWHERE'"), ("'P3'", "'A, B, C'"), ("'P4'", "'A,'"), ("'P5'", None)],
        "port string, city_state string",
    )
    out = [tuple(r) for r in build_dim_port(df.withColumn("_c2", F.lit(None).cast("string"))).collect()]
    assert out == [("P1", "ALCAN", "AK"), ("P2", "NOWHERE", "XX"), ("P3", "A", "B"), ("P4", "A", ""), ("P5", None, "XX")]


def test_strip_whitespace_removes_tabs(spark):
    # Made-up codes with tabs and spaces around them.
    df = spark.createDataFrame([(" \t303\t ",), ("a b",)], "s string")
    assert [r[0] for r in df.select(strip_whitespace("s")).collect()] == ["303", "a b"]


def test_code_list_header_dropped_once_per_file_across_splits(spark, tmp_dir):
    from starmart.sources.readers import read_code_list

    # Made-up code lines; the file is large enough to be split into many blocks.
    lines = ["value"] + [f"  {i} =  'LABEL {i}'" if i % 50 else "" for i in range(1, 30001)]
    for name in ("a.txt", "b.txt"):
        with open(f"{tmp_dir}/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_code_list(spark, tmp_dir, header=True)
        assert df.rdd.getNumPartitions() > 4
        values = [r["value"] for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(values) == 2 * 30000
    assert "value" not in values and values.count("") == 2 * 600


def test_only_plain_decimal_text_is_a_number(spark):
    from starmart.functions.numbers import to_float, to_int

    texts = ["12", " -3.7 ", "1e3", "12d", "7f", "0x1p3", "NaN", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_int("t").alias("i"), to_float("t").alias("f")).collect()
    assert [r["i"] for r in rows] == [12, -3, 1000, None, None, None, None, None, None]
    assert [r["f"] is None for r in rows] == [False] * 3 + [True] * 6
    assert spark.range(1).select(to_int(F.lit(2.9)).alias("i")).first()["i"] == 2
