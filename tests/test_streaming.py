"""Streaming staging and counts over small landing files built here, with a restart between waves."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.arrivals import RAW_ARRIVALS_SCHEMA, build_fact
from starmart.streaming import arrivals as streaming


def _rows(spark, n0, n):
    # Made-up arrival records: two repeats of each record number, the second filed a day later.
    rows = []
    for i in range(n0, n0 + n):
        base = {f.name: None for f in RAW_ARRIVALS_SCHEMA.fields}
        base.update(cicid=float(i), i94yr=2016.0, i94mon=1.0, i94res=100.0, i94port="AAA", arrdate=20454.0 + i % 3,
                    i94mode=1.0 if i % 5 else None, i94visa=2.0, visatype="B2", dtadfile="20160101",
                    gender="U" if i % 2 else None)
        later = dict(base, dtadfile="20160102", depdate=20460.0)
        rows += [tuple(base[f.name] for f in RAW_ARRIVALS_SCHEMA.fields), tuple(later[f.name] for f in RAW_ARRIVALS_SCHEMA.fields)]
    return spark.createDataFrame(rows, RAW_ARRIVALS_SCHEMA)


def test_stream_stage_fact_counts_and_dedupe_survive_restart(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    folders = [streaming.LandingFolder(f"{landing}/*", RAW_ARRIVALS_SCHEMA)]
    wave1, wave2 = _rows(spark, 0, 20), _rows(spark, 20, 15)
    wave1.write.parquet(f"{landing}/part_0")
    runs = {
        "stage": (streaming.stream_stage, f"{tmp_dir}/stage"),
        "fact": (streaming.stream_fact, f"{tmp_dir}/fact"),
        "days": (streaming.stream_port_daily_counts, f"{tmp_dir}/days"),
        "dedupe": (streaming.stream_dedupe, f"{tmp_dir}/dedupe"),
        "nulls": (streaming.stream_null_monitor, f"{tmp_dir}/nulls"),
    }
    for fn, out in runs.values():
        fn(spark, folders, out, f"{out}_ckpt")
    wave2.write.parquet(f"{landing}/part_1")
    for fn, out in runs.values():
        fn(spark, folders, out, f"{out}_ckpt")
        fn(spark, folders, out, f"{out}_ckpt")
    everything = wave1.unionByName(wave2)
    assert spark.read.parquet(runs["stage"][1]).exceptAll(everything).count() == 0
    assert spark.read.parquet(runs["stage"][1]).count() == everything.count()
    fact = spark.read.parquet(runs["fact"][1])
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, build_fact(everything).collect()))
    days = {(r["port"], r["arrival_date"]): r["arrivals"] for r in streaming.latest_updates(spark, runs["days"][1], ["port", "arrival_date"]).collect()}
    want = {(r["port"], r["arrival_date"]): r["count"] for r in build_fact(everything).groupBy("port", "arrival_date").count().collect()}
    assert days == want
    first = streaming.deduped_records(spark, runs["dedupe"][1])
    assert first.count() == 35 and first.where("dtadfile <> '20160101'").count() == 0
    nulls = {r["column_name"]: (r["n_rows"], r["n_null"]) for r in streaming.null_totals(spark, runs["nulls"][1]).collect()}
    assert nulls["cicid"] == (70, 0) and nulls["depdate"] == (70, 35) and nulls["occup"] == (70, 70)


def test_deduplication_keeps_its_state_on_disk(spark, tmp_dir):
    _rows(spark, 0, 4).write.parquet(f"{tmp_dir}/landing/part_0")
    before = spark.conf.get(streaming.STATE_PROVIDER)
    streaming.stream_dedupe(spark, [streaming.LandingFolder(f"{tmp_dir}/landing/*", RAW_ARRIVALS_SCHEMA)], f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    with open(f"{tmp_dir}/ckpt/offsets/0") as progress:
        assert streaming.ON_DISK in progress.read()
    assert spark.conf.get(streaming.STATE_PROVIDER) == before
    assert streaming.deduped_records(spark, f"{tmp_dir}/out").count() == 4
