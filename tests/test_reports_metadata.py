"""Queries answered from metadata or with undefined rows, checked against what they must hold."""

import os

from starmart.plans import audits, profiles
from starmart.plans.arrivals import RAW_ARRIVALS_SCHEMA, SURPLUS_ARRIVAL_COLUMNS


def test_schema_drift_report(spark, sf_small):
    rows = {(r["batch"], r["position"]): r for r in audits.schema_drift_report(spark, sf_small).collect()}
    drift = spark.read.parquet(os.path.join(sf_small, "arrival_records_drift.parquet")).schema
    records = [r for k, r in rows.items() if k[0] == "arrival_records"]
    assert len(records) == 28 and all(r["status"] == "same" for r in records)
    declared = iter(RAW_ARRIVALS_SCHEMA.fields)
    for i, f in enumerate(drift.fields, start=1):
        r = rows[("arrival_records_drift", i)]
        assert r["column_name"] == f.name and r["data_type"] == f.dataType.simpleString()
        if f.name in SURPLUS_ARRIVAL_COLUMNS:
            assert r["status"] == "surplus" and r["declared_name"] is None
            continue
        d = next(declared)
        renamed, retyped = f.name != d.name, f.dataType != d.dataType
        want = "renamed_retyped" if renamed and retyped else "renamed" if renamed else "retyped" if retyped else "same"
        assert (r["declared_name"], r["status"]) == (d.name, want)
    assert rows[("arrival_records_drift", 4)]["status"] == "renamed"


def test_preview_rows_come_from_the_input(spark, sf_small):
    from starmart.plans.arrivals import staged_from_sources

    preview = profiles.preview_rows(spark, sf_small)
    assert preview.count() == 10 and preview.columns == RAW_ARRIVALS_SCHEMA.fieldNames()
    assert preview.exceptAll(staged_from_sources(spark, sf_small)).count() == 0
