"""Properties over generated inputs: fills are idempotent, unions keep row totals, lookups keep rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions import collapse_placeholders, fill_null
from starmart.operators.union import union_by_position
from starmart.plans.star import label_mode
from starmart.schemas import schema

texts = st.one_of(st.none(), st.text(alphabet="UXFMux '=\t", max_size=4))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, max_size=20))
def test_fills_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "g string")
    once = df.select(collapse_placeholders("g", ["U", "X"], "X").alias("g"), fill_null("g", "Z", "string").alias("h"))
    twice = once.select(collapse_placeholders("g", ["U", "X"], "X").alias("g"), fill_null("h", "Z", "string").alias("h"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=4))
def test_union_keeps_row_totals(spark, sizes):
    parts = [spark.range(n).selectExpr("CAST(id AS DOUBLE) AS x", "CAST(id AS STRING) AS y") for n in sizes]
    assert union_by_position(schema("x double, y string"), parts).count() == sum(sizes)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(modes=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=9)), max_size=25),
       labels=st.lists(st.tuples(st.sampled_from(["1", " 1", "2 ", "9", "x"]), st.text(max_size=3)), max_size=6))
def test_lookup_keeps_every_fact_row(spark, modes, labels):
    fact = spark.createDataFrame([(m,) for m in modes], "arrival_mode int")
    dim = spark.createDataFrame(labels, "arrival_mode string, arrival_mode_desc string")
    assert label_mode(fact, dim).count() == len(modes)
