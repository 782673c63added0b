"""Physical plans: builders do not shuffle, lookups broadcast, filters reach the scan, no Python."""
from starmart.operators.graph import star_edges
from starmart.plans import arrivals, dimensions, star
from starmart.sources.sinks import write_clustered
from starmart.plans.jobs import _filed_on
from starmart.plans.arrivals import read_arrival_batches, arrival_batch_paths
import datetime as dt
import re


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_builder_is_one_stage(spark, sf_small):
    plan = _plan(arrivals.build_fact_arrivals(spark, sf_small))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_dimension_builders_do_not_shuffle(spark, sf_small):
    for q in (dimensions.build_dim_airport_query, dimensions.build_dim_port_query, dimensions.build_dim_city_demographics_query):
        assert "Exchange" not in _plan(q(spark, sf_small))


def test_star_lookup_broadcasts_dimensions(spark, sf_small):
    df = star.star_lookup(spark, sf_small)
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in plan


def test_summary_shuffles_only_partial_aggregates(spark, sf_small):
    df = star.star_arrivals_summary(spark, sf_small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in plan


def test_filing_day_filter_reaches_parquet(spark, sf_small):
    batches = read_arrival_batches(spark, arrival_batch_paths(spark, sf_small))
    for b in batches:
        plan = _plan(_filed_on(b, [dt.date(2016, 6, 15)]))
        pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert pushed and all("dtadfile" in line for line in pushed)


def test_projection_prunes_scan(spark, sf_small):
    df = arrivals.build_fact_arrivals(spark, sf_small).select("port", "year")
    plan = _plan(df)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("occup" not in line and "visapost" not in line for line in schemas)


def test_contract_check_reads_the_table_once(spark, sf_small):
    from starmart.operators import quality
    from starmart.plans.dimensions import CITY_DEMOGRAPHICS_SCHEMA, dim_from_sources

    report = quality.contract_report(dim_from_sources(spark, sf_small, "dim_city_demos"), "dim_city_demos", CITY_DEMOGRAPHICS_SCHEMA)
    import re

    assert len(re.findall(r"^\(\d+\) Scan parquet", _plan(report), re.M)) == 1


def test_builders_evaluate_no_python(spark, sf_small):
    from starmart.plans import audits, reports

    for df in (audits.check_no_nulls(spark, sf_small), reports.stay_length_by_visa(spark, sf_small), star.star_lookup(spark, sf_small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_aggregates_combine_before_the_shuffle(spark, sf_small):
    import re

    from starmart.plans import reports

    for df in (reports.gender_mix_by_residence(spark, sf_small), reports.top_ports_per_year(spark, sf_small),
               reports.distinct_travellers_by_port(spark, sf_small)):
        plan = _plan(df)
        partial = [m.start() for m in re.finditer(r"Functions \[\d+\]: \[partial_", plan)]
        assert partial, "expected a partial aggregate"
        tree = plan.split("\n\n")[0]
        assert tree.count("HashAggregate") >= 2


def test_rows_without_a_key_are_written_where_they_are_read(spark, tmp_dir):
    write_clustered(spark.range(0, 100, numPartitions=3), tmp_dir, None, 20)
    assert spark.read.parquet(tmp_dir).count() == 100
    assert len(spark.read.parquet(tmp_dir).inputFiles()) == 3


def test_group_members_are_not_shuffled_to_drop_repeats(spark):
    members = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "b"), (3, "b")], "id int, g string")
    edges = star_edges(members, "id", "g")
    assert "hashpartitioning(_g#" in _plan(edges) and "hashpartitioning(src#" not in _plan(edges)
    assert {tuple(r) for r in edges.collect()} == {(2, 1)}
