"""Releases of the whole mart, and tables delivered as text.  Awkward values are made up here."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from starmart.operators.quality import ContractViolation
from starmart.plans import delivery, jobs, releases
from starmart.sources.readers import read_csv_exact
from starmart.sources.sinks import write_csv_exact


def test_release_goes_live_whole_or_not_at_all(spark, sf_small, tmp_dir):
    sources, mart = jobs.RawSources.parquet_folder(sf_small), f"{tmp_dir}/mart"
    with pytest.raises(ValueError):
        releases.live_release(spark, mart)
    first = sorted(map(tuple, releases.release_mart_job(spark, sources, mart).collect()))
    live = releases.live_release(spark, mart)
    for name, n_rows, n_quarantined in first:
        staging, builder, *_ = jobs.MART_LAYOUT[name]
        assert n_rows + n_quarantined == builder(jobs.read_raw(spark, sources, staging)).count()
        held = releases.read_quarantine(spark, live, name).collect()
        assert len(held) == n_quarantined
        assert all(row["null_columns"] == [c for c in row.asDict() if row[c] is None] for row in held)
    assert sum(n for *_, n in first) > 0

    def stop(name):
        if name == "dim_port":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        releases.release_mart_job(spark, sources, mart, on_written=stop)
    assert releases.live_release(spark, mart) == live
    # A source without any row fails its check, and the mart stays as it was.
    for name in os.listdir(sf_small):
        table = spark.read.parquet(os.path.join(sf_small, name))
        (table.limit(0) if name == "visa_codes.parquet" else table.limit(50)).write.parquet(f"{tmp_dir}/raw/{name}")
    with pytest.raises(ContractViolation, match="dim_visa"):
        releases.release_mart_job(spark, jobs.RawSources.parquet_folder(f"{tmp_dir}/raw"), mart)
    assert releases.live_release(spark, mart) == live
    with pytest.raises(ValueError):
        releases.restore_previous_release(spark, mart)
    releases.release_mart_job(spark, sources, mart)
    assert releases.live_release(spark, mart) != live
    assert releases.restore_previous_release(spark, mart) == live
    assert sorted(map(tuple, releases.release_report(spark, mart).collect())) == first


AWKWARD = [None, "", "a,b", 'say "x"', '"', '""', "back\\", '\\"', "\\", "x\ny", "x\ry", "x\r\ny", "\n", "  both  ", "\t", "#c", "NULL", "\\N", "\x00", "é 東", "null", "'", "1"]


def test_delivered_text_reads_back_equal(spark, tmp_dir):
    day = dt.date(2016, 2, 29)
    rows = [(i, text, None if i % 3 else day, -0.1 * i, text, 1.5e30 * i) for i, text in enumerate(AWKWARD)] * 2
    table = spark.createDataFrame(rows, "`an id` int, s string, d date, x float, `t,\"u` string, y double")
    write_csv_exact(table, f"{tmp_dir}/t")
    back = read_csv_exact(spark, f"{tmp_dir}/t", table.schema)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    # Another reader of standard text finds the same fields.
    found = []
    for name in glob.glob(f"{tmp_dir}/t/*.csv"):
        with open(name, newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
            assert header == table.columns
            found += [line[1] for line in lines]
    assert sorted(found) == sorted(text or "" for text in AWKWARD * 2)
    with pytest.raises(ValueError):
        write_csv_exact(table.select("s"), f"{tmp_dir}/one")


def test_delivered_text_is_cut_into_files_of_bounded_size(spark, tmp_dir):
    table = spark.range(10).select("id", F.col("id").cast("string").alias("s")).coalesce(1)
    write_csv_exact(table, f"{tmp_dir}/t", rows_per_file=4)
    sizes = []
    for name in glob.glob(f"{tmp_dir}/t/*.csv"):
        with open(name, newline="") as file:
            sizes.append(len(list(csv.reader(file))) - 1)
    assert sorted(sizes) == [2, 4, 4]
    assert sorted(map(tuple, read_csv_exact(spark, f"{tmp_dir}/t", table.schema).collect())) == [(i, str(i)) for i in range(10)]


def test_delivery_report_and_check(spark, tmp_dir, monkeypatch):
    table = spark.createDataFrame([(1, "", "ab"), (2, None, "é"), (2, None, "é")], "n int, s string, t string")
    report = delivery.deliver_csv_job(spark, {"one": table, "none": table.limit(0)}, tmp_dir)
    assert sorted(map(tuple, report.collect())) == [("none", "s", 0, 0, 0, 0), ("none", "t", 0, 0, 0, 0), ("one", "s", 3, 2, 1, 0), ("one", "t", 3, 0, 0, 4)]
    monkeypatch.setattr(delivery, "write_csv_exact", lambda df, path: write_csv_exact(df.withColumn("s", F.coalesce("s", F.lit(""))), path))
    with pytest.raises(delivery.DeliveryMismatch, match="one"):
        delivery.deliver_csv_job(spark, {"one": table}, f"{tmp_dir}/again")
