"""Jobs: a failing table keeps its published files, reruns change nothing, unknown names raise."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.sources.readers import read_parquet


def _copy_sources(spark, src, dst, bad_mode_line=False):
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        df = spark.read.parquet(os.path.join(src, name))
        if bad_mode_line and name == "mode_codes.parquet":
            # A made-up line without '=' gives a NULL label, which the contract rejects.
            df = df.unionByName(spark.createDataFrame([("7 Rail",)], "value string"))
        df.write.mode("overwrite").parquet(os.path.join(dst, name))


def _files(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                with open(os.path.join(root, f), "rb") as fh:
                    out[f] = fh.read()
    return out


def test_failed_table_keeps_previous_files(spark, sf_small, tmp_dir):
    good, bad, warehouse = f"{tmp_dir}/good", f"{tmp_dir}/bad", f"{tmp_dir}/warehouse"
    _copy_sources(spark, sf_small, good)
    _copy_sources(spark, sf_small, bad, bad_mode_line=True)
    first = {r["table_name"]: r for r in jobs.refresh_mart_job(spark, jobs.RawSources.parquet_folder(good), warehouse).collect()}
    assert first["dim_mode"]["status"] == "published"
    before = _files(f"{warehouse}/mart/dim_mode")
    second = {r["table_name"]: r for r in jobs.refresh_mart_job(spark, jobs.RawSources.parquet_folder(bad), warehouse).collect()}
    assert second["dim_mode"]["status"] == "failed" and "arrival_mode_desc" in second["dim_mode"]["error"]
    assert second["dim_mode"]["rows_published"] is None
    assert _files(f"{warehouse}/mart/dim_mode") == before
    assert second["dim_visa"]["status"] == "published"
    assert {k: v["status"] for k, v in first.items() if k != "dim_mode"} == {k: v["status"] for k, v in second.items() if k != "dim_mode"}


def test_rerun_gives_same_report(spark, sf_small, tmp_dir):
    sources = jobs.RawSources.parquet_folder(sf_small)
    a = sorted(map(tuple, jobs.refresh_mart_job(spark, sources, f"{tmp_dir}/w").collect()))
    b = sorted(map(tuple, jobs.refresh_mart_job(spark, sources, f"{tmp_dir}/w").collect()))
    assert a == b


def test_unknown_table_raises(spark, sf_small, tmp_dir):
    with pytest.raises(ValueError):
        jobs.refresh_mart_job(spark, jobs.RawSources.parquet_folder(sf_small), tmp_dir, tables=["dim_nowhere"])


def test_balanced_layout_spreads_a_hot_key(spark, tmp_dir):
    # Made-up rows: one key holds most of them.
    df = spark.range(20000).select(F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"), "id")
    from starmart.sources.sinks import write_clustered

    write_clustered(df, f"{tmp_dir}/b", "k", 8, balanced=True)
    back = read_parquet(spark, f"{tmp_dir}/b")
    assert back.count() == 20000
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) < 20000 * 0.5


def test_builder_queries_write_their_layout(spark, sf_small, tmp_dir):
    fact = jobs.build_table(spark, sf_small, "fact_arrivals", tmp_dir)
    files = [f for f in os.listdir(f"{tmp_dir}/fact_arrivals") if f.endswith(".parquet")]
    assert 1 <= len(files) <= 20
    located = fact.select("date_file_added", F.input_file_name().alias("f")).distinct()
    days_files = located.groupBy("date_file_added").agg(F.count(F.lit(1)).alias("n")).collect()
    assert all(r["n"] == 1 for r in days_files)
    jobs.build_table(spark, sf_small, "dim_visa", tmp_dir)
    assert len([f for f in os.listdir(f"{tmp_dir}/dim_visa") if f.endswith(".parquet")]) == 1


def test_staging_writes_profiles_and_previews(spark, sf_small, tmp_dir):
    jobs.stage_sources_job(spark, jobs.RawSources.parquet_folder(sf_small), tmp_dir, ["mode_staging", "arrivals_staging"])
    assert read_parquet(spark, f"{tmp_dir}/_previews/arrivals_staging").count() == 10
    report = read_parquet(spark, f"{tmp_dir}/_profiles/arrivals_staging")
    assert report.where("metric = 'n_rows'").first()["number_value"] == read_parquet(spark, f"{tmp_dir}/arrivals_staging").count()


def test_quarantine_accepted_rows_pass_no_nulls(spark, sf_small, tmp_dir):
    from starmart.operators import quality
    from starmart.plans import audits
    from starmart.plans.arrivals import staged_from_sources

    staged = staged_from_sources(spark, sf_small)
    quarantined = audits.quarantine_bad_arrivals_job(spark, staged, f"{tmp_dir}/fact", f"{tmp_dir}/q")
    accepted = read_parquet(spark, f"{tmp_dir}/fact")
    assert all(r["passed"] for r in quality.no_nulls_report(accepted).collect())
    assert accepted.count() + quarantined.count() == staged.count()


def test_audit_enforce_names_every_failure(spark, sf_small, tmp_dir):
    from starmart.operators.quality import ContractViolation

    jobs.stage_sources_job(spark, jobs.RawSources.parquet_folder(sf_small), f"{tmp_dir}/staging", profile=False)
    jobs.build_mart_job(spark, f"{tmp_dir}/staging", f"{tmp_dir}/mart")
    report = jobs.audit_mart_job(spark, f"{tmp_dir}/mart")
    failed = report.where("NOT passed").collect()
    with pytest.raises(ContractViolation) as err:
        jobs.audit_mart_job(spark, f"{tmp_dir}/mart", enforce=True)
    assert len(err.value.failures) == len(failed) > 0
    assert all(f"{r['table_name']}.{r['column_name'] or '*'}" in str(err.value) for r in failed)


def test_incremental_staging_rejects_a_text_batch_for_a_number_column(spark, sf_small, tmp_dir):
    from starmart.operators.union import SchemaMismatch

    raw = spark.read.parquet(os.path.join(sf_small, "arrival_records.parquet"))
    raw.write.parquet(f"{tmp_dir}/landing/batch_a")
    raw.withColumn("i94bir", F.col("i94bir").cast("string")).write.parquet(f"{tmp_dir}/landing/batch_b")
    with pytest.raises(SchemaMismatch):
        jobs.incremental_stage_job(spark, f"{tmp_dir}/landing/batch_", f"{tmp_dir}/staging", f"{tmp_dir}/progress", batches_per_job=1)
    staged = jobs.read_incremental_staging(spark, f"{tmp_dir}/staging")
    assert staged.count() == raw.count()


def test_rebuilding_a_day_that_lost_all_its_rows_empties_it(spark, sf_small, tmp_dir):
    import datetime as dt

    from starmart.plans.arrivals import build_fact, staged_arrivals

    raw = spark.read.parquet(os.path.join(sf_small, "arrival_records.parquet"))
    day = raw.where("dtadfile rlike '^2016[0-9]{4}$'").agg(F.min("dtadfile")).first()[0]
    gone = dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))
    # The batch names its filing day otherwise, as some exports do.
    raw.where(~F.col("dtadfile").eqNullSafe(F.lit(day))).withColumnRenamed("dtadfile", "filed").write.parquet(f"{tmp_dir}/batch")
    fact = build_fact(staged_arrivals(spark, [os.path.join(sf_small, "arrival_records.parquet")]))
    for job in ("refresh", "backfill"):
        table = f"{tmp_dir}/{job}"
        jobs.fill_day_partitioned_fact(fact, table)
        before = jobs.read_day_partitioned_fact(spark, table)
        others = before.where(F.col("date_file_added") != gone.isoformat()).count()
        assert others < before.count()
        if job == "refresh":
            jobs.refresh_fact_day_job(spark, [f"{tmp_dir}/batch"], gone, table)
        else:
            jobs.backfill_fact_days_job(spark, [f"{tmp_dir}/batch"], gone, gone + dt.timedelta(days=2), table, f"{tmp_dir}/progress")
        after = jobs.read_day_partitioned_fact(spark, table)
        assert after.where(F.col("date_file_added") == gone.isoformat()).count() == 0
        assert after.count() == others


def test_backfill_stopped_in_the_middle_resumes_at_the_first_unfinished_day(spark, sf_small, tmp_dir, monkeypatch):
    import datetime as dt

    from starmart.plans.arrivals import build_fact, staged_arrivals

    batch, table, progress = os.path.join(sf_small, "arrival_records.parquet"), f"{tmp_dir}/fact", f"{tmp_dir}/progress"
    fact = build_fact(staged_arrivals(spark, [batch]))
    filed = [r[0] for r in fact.where("date_file_added >= '2016'").groupBy("date_file_added").count().orderBy("date_file_added").limit(6).collect()]
    first, last = dt.date.fromisoformat(filed[0]), dt.date.fromisoformat(filed[-1])
    overwrite, written = jobs.overwrite_partitions, []

    def failing(rows, *args, **kwargs):
        if len(written) == 3:
            raise OSError("stopped for the test")
        overwrite(rows, *args, **kwargs)
        written.append(rows.first()["date_file_added"])

    monkeypatch.setattr(jobs, "overwrite_partitions", failing)
    with pytest.raises(OSError):
        jobs.backfill_fact_days_job(spark, [batch], first, last, table, progress, days_at_once=1)
    assert written == filed[:3]
    monkeypatch.setattr(jobs, "overwrite_partitions", lambda rows, *a, **k: (overwrite(rows, *a, **k), written.append(rows.first()["date_file_added"])))
    report = jobs.backfill_fact_days_job(spark, [batch], first, last, table, progress, days_at_once=1)
    assert written == filed and {r["status"] for r in report.collect()} == {"done"}
    want = fact.where(F.col("date_file_added").isin(filed))
    got = jobs.read_day_partitioned_fact(spark, table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_dir):
    from starmart.sources.sinks import overwrite_partitions

    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200000, 1, 8).select(F.lit("one").alias("day"), F.xxhash64("id").alias("v"))
        overwrite_partitions(rows, f"{tmp_dir}/p", ["day"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(f"{tmp_dir}/p/day=one") if f.endswith(".parquet")]) > 1
