"""Checks and audits of raw inputs and of the arrivals mart.

Each returns a report DataFrame.  Reports over the data read it in one pass where the question
allows: several NULL or code counts are computed by one aggregate over an unpivoted view rather
than by one job per column or dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import parse_date, sas_days_to_date, strip_whitespace
from starmart.operators import quality
from starmart.operators.lookup import broadcast_if_small
from starmart.plans.arrivals import (
    FACT_COLUMNS,
    MISSING_DATE,
    RAW_ARRIVALS_SCHEMA,
    SURPLUS_ARRIVAL_COLUMNS,
    arrival_batch_paths,
    fact_from_sources,
    converted_projection,
    treat_missing_arrivals,
    staged_from_sources,
)
from starmart.plans.dimensions import CITY_DEMOGRAPHICS_SCHEMA, dim_from_sources, read_source
from starmart.plans.star import mode_labels, port_labels, residence_labels, state_labels, visa_labels
from starmart.sources.readers import read_parquet

# Raw sources with the width their readers declare.
RAW_WIDTHS = {
    "arrival_records": len(RAW_ARRIVALS_SCHEMA.fields),
    "arrival_records_drift": len(RAW_ARRIVALS_SCHEMA.fields),
    "airport_codes": 12,
    "city_demographics": 12,
    "port_codes": 3,
}

RAW_SOURCES = (
    "arrival_records",
    "arrival_records_drift",
    "airport_codes",
    "city_demographics",
    "port_codes",
    "residence_codes",
    "state_codes",
    "mode_codes",
    "visa_codes",
)


def check_no_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count per fact column, flagging columns that hold any."""
    return quality.no_nulls_report(fact_from_sources(spark, source_dir))


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw source, failing empty ones."""
    return quality.not_empty_report(spark, {n: read_source(spark, source_dir, n) for n in RAW_SOURCES})


def check_column_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table's width against the width its reader declares; reads no rows."""
    tables = {n: (read_source(spark, source_dir, n).schema, w) for n, w in RAW_WIDTHS.items()}
    return quality.column_count_report(spark, tables)


def check_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drifted arrivals batch compared by name with the declared raw arrivals types."""
    drift = read_source(spark, source_dir, "arrival_records_drift").schema
    return quality.column_types_report(spark, drift, RAW_ARRIVALS_SCHEMA)


def check_table_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The built city demographics dimension against its declared contract."""
    dim = dim_from_sources(spark, source_dir, "dim_city_demos")
    return quality.contract_report(dim, "dim_city_demos", CITY_DEMOGRAPHICS_SCHEMA)


def fact_code_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``dimension, code, n_rows`` for fact codes with no key in their dimension (one pass over the fact)."""
    codes = F.array(
        F.struct(F.lit("dim_mode").alias("dimension"), F.col("arrival_mode").cast("string").alias("code")),
        F.struct(F.lit("dim_visa").alias("dimension"), F.col("visa_code").cast("string").alias("code")),
        F.struct(F.lit("dim_state").alias("dimension"), F.col("us_address_state").alias("code")),
        F.struct(F.lit("dim_port").alias("dimension"), F.col("port").alias("code")),
        F.struct(F.lit("dim_cit_res_city").alias("dimension"), F.col("city").alias("code")),
        F.struct(F.lit("dim_cit_res_res").alias("dimension"), F.col("res").cast("string").alias("code")),
    )
    counts = fact.select(F.inline(codes)).groupBy("dimension", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = (
        mode_labels(dims["dim_mode"]).select(F.lit("dim_mode").alias("dimension"), F.col("_mode_key").alias("key"))
        .unionByName(visa_labels(dims["dim_visa"]).select(F.lit("dim_visa").alias("dimension"), F.col("_visa_key").alias("key")))
        .unionByName(state_labels(dims["dim_state"]).select(F.lit("dim_state").alias("dimension"), F.col("_state_key").alias("key")))
        .unionByName(port_labels(dims["dim_port"]).select(F.lit("dim_port").alias("dimension"), F.col("_port_key").alias("key")))
    )
    res = residence_labels(dims["dim_cit_res"], "key", "_label").select("key")
    keys = keys.unionByName(res.select(F.lit("dim_cit_res_city").alias("dimension"), "key"))
    keys = keys.unionByName(res.select(F.lit("dim_cit_res_res").alias("dimension"), "key"))
    keys = broadcast_if_small(keys)
    cond = (counts["dimension"] == keys["dimension"]) & (counts["code"] == keys["key"])
    return counts.join(keys, cond, "left_anti")


def orphan_fact_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact code values without a row in their dimension, with how many fact rows carry each."""
    from starmart.plans.star import mart_dims

    return fact_code_orphans(fact_from_sources(spark, source_dir), mart_dims(spark, source_dir))


def key_duplicates(dim: DataFrame, dimension: str, key: str, labels: str | tuple[str, ...], strip: bool) -> DataFrame:
    """``dimension, key, n_rows, n_labels`` for keys on two or more rows; NULL keys are not reported.

    A label may span several columns (a port's city and state); a label with a NULL part is not counted.
    """
    parts = (labels,) if isinstance(labels, str) else labels
    k = strip_whitespace(key) if strip else F.col(key)
    vs = [(strip_whitespace(p) if strip else F.col(p)).alias(f"_l{i}") for i, p in enumerate(parts)]
    grouped = dim.select(k.alias("key"), *vs).where(F.col("key").isNotNull()).groupBy("key")
    out = grouped.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*[f"_l{i}" for i in range(len(parts))]).alias("n_labels"))
    return out.where(F.col("n_rows") >= 2).select(F.lit(dimension).alias("dimension"), "key", "n_rows", "n_labels")


def dimension_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys that occur on several rows, with their number of distinct labels."""
    specs = [
        ("dim_port", "port", ("city", "state"), True),
        ("dim_cit_res", "city_res", "city_res_desc", True),
        ("dim_state", "us_address_state", "state_desc", True),
        ("dim_mode", "arrival_mode", "arrival_mode_desc", True),
        ("dim_visa", "visa_code", "visa_desc", True),
        ("dim_airport_codes", "ident", "name", False),
    ]
    parts = [key_duplicates(dim_from_sources(spark, source_dir, d), d, k, l, s) for d, k, l, s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Fact columns that have no fill rule, so a NULL there keeps a record out of the fact.
REQUIRED_FACT_COLUMNS = ("ID", "year", "month", "res", "port", "arrival_date", "visa_code", "admission_number", "visa_type")


def with_quarantine_reasons(staged: DataFrame) -> DataFrame:
    """Staged rows with their converted fact columns (``_fact``) and ``reasons`` (sorted; empty when loadable)."""
    converted = staged.select(*[F.col(f"`{c}`") for c in staged.columns], F.struct(*converted_projection(staged)).alias("_fact"))
    checks = [F.when(F.col("_fact.arrival_mode").isNull(), F.lit("missing_mode"))]
    checks += [F.when(F.col(f"_fact.{c}").isNull(), F.lit(f"null_{c}")) for c in REQUIRED_FACT_COLUMNS]
    reasons = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return converted.withColumn("reasons", reasons)


def split_quarantine(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted fact rows, quarantined rows with reasons); together they cover every input row."""
    tagged = with_quarantine_reasons(staged)
    ok = F.size("reasons") == 0
    accepted = treat_missing_arrivals(tagged.where(ok).select("_fact.*"))
    quarantined = tagged.where(~ok).select("cicid", "i94port", "arrdate", "dtadfile", "admnum", "reasons")
    return accepted, quarantined


def quarantine_bad_arrivals_job(spark: SparkSession, staged: DataFrame, fact_path: str, quarantine_path: str) -> DataFrame:
    """Write loadable rows as the fact and the rest, with reasons, to a quarantine table."""
    accepted, quarantined = split_quarantine(staged)
    accepted.write.mode("overwrite").parquet(fact_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return read_parquet(spark, quarantine_path)


def quarantine_bad_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records that cannot enter the fact, with the reasons (the loadable rest becomes the fact)."""
    from starmart.session import new_run_dir

    run = new_run_dir(spark, "quarantine")
    return quarantine_bad_arrivals_job(spark, staged_from_sources(spark, source_dir), f"{run}/fact_arrivals", f"{run}/quarantine")


def date_parse_counts(staged: DataFrame) -> DataFrame:
    """``field, n_null, n_unreadable, n_ok`` for each converted date field, from one aggregate."""
    s = staged.schema
    fields = {
        "arrdate": sas_days_to_date("arrdate"),
        "depdate": sas_days_to_date("depdate"),
        "dtadfile": parse_date("dtadfile", "yyyyMMdd", s["dtadfile"].dataType),
        "dtaddto": parse_date("dtaddto", "ddMMyyyy", s["dtaddto"].dataType),
    }
    aggs = []
    for name, parsed in fields.items():
        raw = F.col(name)
        aggs += [
            F.count_if(raw.isNull()).alias(f"{name}_null"),
            F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"{name}_bad"),
            F.count_if(parsed.isNotNull()).alias(f"{name}_ok"),
        ]
    rows = [
        F.struct(
            F.lit(n).alias("field"),
            F.col(f"{n}_null").alias("n_null"),
            F.col(f"{n}_bad").alias("n_unreadable"),
            F.col(f"{n}_ok").alias("n_ok"),
        )
        for n in fields
    ]
    return staged.agg(*aggs).select(F.inline(F.array(*rows)))


def date_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unreadable values per converted date field of the staged arrivals."""
    return date_parse_counts(staged_from_sources(spark, source_dir))


def schema_drift_rows(batch: str, schema, declared=RAW_ARRIVALS_SCHEMA, surplus=SURPLUS_ARRIVAL_COLUMNS) -> list[tuple]:
    """One row per batch column: its declared counterpart by position, or ``surplus``."""
    out, j = [], 0
    for i, f in enumerate(schema.fields):
        t = f.dataType.simpleString()
        if f.name in surplus:
            out.append((batch, i + 1, f.name, t, None, None, "surplus"))
            continue
        d = declared.fields[j] if j < len(declared.fields) else None
        j += 1
        if d is None:
            out.append((batch, i + 1, f.name, t, None, None, "surplus"))
            continue
        renamed, retyped = f.name != d.name, f.dataType != d.dataType
        status = "renamed_retyped" if renamed and retyped else "renamed" if renamed else "retyped" if retyped else "same"
        out.append((batch, i + 1, f.name, t, d.name, d.dataType.simpleString(), status))
    return out


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each arrivals batch compared with the declared schema by position; reads metadata only."""
    rows = []
    for path in arrival_batch_paths(spark, source_dir):
        name = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
        rows += schema_drift_rows(name, read_parquet(spark, path).schema)
    schema = (
        "batch string, position int, column_name string, data_type string, "
        "declared_name string, declared_type string, status string"
    )
    return spark.createDataFrame(rows, schema)


def late_filing(fact: DataFrame, late_days: int = 30) -> DataFrame:
    """Per arrival (year, month): records with a real filing day, how many came late, and the longest delay."""
    filed = fact.where(F.col("date_file_added") != MISSING_DATE)
    delay = F.datediff(F.to_date("date_file_added"), F.col("arrival_date"))
    grouped = filed.groupBy(F.year("arrival_date").alias("year"), F.month("arrival_date").alias("month"))
    out = grouped.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(delay > late_days).alias("n_late"),
        F.max(delay).cast("int").alias("max_delay"),
    )
    return out.select(
        "year", "month", "n_records", "n_late", (F.col("n_late") / F.col("n_records")).alias("late_share"), "max_delay"
    )


def late_filed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival month, records filed more than 30 days after arrival, and the longest delay."""
    return late_filing(fact_from_sources(spark, source_dir))


def departure_contradictions(fact: DataFrame) -> DataFrame:
    """``kind, n_rows`` for the three kinds of contradiction, all present (0 when none)."""
    departed = F.col("departure_date") != MISSING_DATE
    matched = F.col("match_flag") == "M"
    before = departed & (F.to_date("departure_date") < F.col("arrival_date"))
    one = fact.agg(
        F.count_if(matched & ~departed).alias("a"),
        F.count_if(departed & ~matched).alias("b"),
        F.count_if(before).alias("c"),
    )
    rows = F.array(
        F.struct(F.lit("matched_without_departure").alias("kind"), F.col("a").alias("n_rows")),
        F.struct(F.lit("departure_without_match").alias("kind"), F.col("b").alias("n_rows")),
        F.struct(F.lit("departure_before_arrival").alias("kind"), F.col("c").alias("n_rows")),
    )
    return one.select(F.inline(rows))


def inconsistent_departure_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose departure date, match flag and arrival date contradict each other, by kind."""
    return departure_contradictions(fact_from_sources(spark, source_dir))


def repeated_record_numbers(staged: DataFrame) -> DataFrame:
    """Record numbers on two or more rows: rows, distinct versions, first and last filing text.

    Versions are counted by grouping whole rows first, so repeats collapse before the second
    grouping by record number and a record number with many rows never gathers them in one task.
    """
    cols = [F.col(f"`{c}`") for c in staged.columns]
    versions = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("cicid").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("dtadfile").alias("first_filed"),
        F.max("dtadfile").alias("last_filed"),
    )
    return per_id.where(F.col("n_rows") >= 2)


def duplicate_arrival_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record numbers held by several staged rows, with their numbers of rows and versions."""
    return repeated_record_numbers(staged_from_sources(spark, source_dir))


# Reference SQL (DuckDB) for the audits.
def _fact_with(extra: str = "") -> str:
    from starmart.plans.star import _label_ctes

    return f"WITH {_label_ctes()}{extra}\n"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NO_NULLS_SQL = _fact_with() + _union(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, "
     f"count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM fact" for c in FACT_COLUMNS]
)

CHECK_NOT_EMPTY_SQL = _union(
    [f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(*) > 0 AS passed FROM {t}" for t in RAW_SOURCES]
)

CHECK_COLUMN_COUNT_SQL = _union(
    [f"SELECT '{t}' AS table_name, {w} AS expected, CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS actual, "
     f"(SELECT count(*) FROM (DESCRIBE {t})) = {w} AS passed" for t, w in RAW_WIDTHS.items()]
)

_SPARK_TYPE_NAMES = (
    "CASE column_type WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' "
    "ELSE lower(column_type) END"
)

CHECK_COLUMN_TYPES_SQL = f"""
WITH expected AS (SELECT column_name, {_SPARK_TYPE_NAMES} AS t FROM (DESCRIBE arrival_records)),
     actual AS (SELECT column_name, {_SPARK_TYPE_NAMES} AS t FROM (DESCRIBE arrival_records_drift))
SELECT COALESCE(e.column_name, a.column_name) AS column_name,
       COALESCE(e.t, 'absent') AS expected, COALESCE(a.t, 'missing') AS actual,
       COALESCE(e.t = a.t, false) AS passed
FROM expected e FULL OUTER JOIN actual a ON e.column_name = a.column_name
"""


def _contract_sql(table: str, source_sql: str, columns: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'not_empty' AS check_name, NULL AS column_name, '>0' AS expected, "
        "CAST(count(*) AS VARCHAR) AS actual, count(*) > 0 AS passed FROM t",
        f"SELECT '{table}', 'column_count', NULL, '{len(columns)}', CAST(count(*) AS VARCHAR), count(*) = {len(columns)} FROM (DESCRIBE t)",
    ]
    for name, spark_type in columns:
        parts.append(
            f"SELECT '{table}', 'column_types', '{name}', '{spark_type}', COALESCE(max({_SPARK_TYPE_NAMES}), 'missing'), "
            f"COALESCE(max({_SPARK_TYPE_NAMES}) = '{spark_type}', false) FROM (DESCRIBE t) WHERE column_name = '{name}'"
        )
        parts.append(
            f"SELECT '{table}', 'no_nulls', '{name}', '0', CAST(count(*) FILTER (WHERE \"{name}\" IS NULL) AS VARCHAR), "
            f"count(*) FILTER (WHERE \"{name}\" IS NULL) = 0 FROM t"
        )
    return f"WITH t AS ({source_sql})\n" + _union(parts)


def _dim_sql(name: str) -> str:
    from starmart.plans import dimensions

    return getattr(dimensions, name)


CHECK_TABLE_CONTRACT_SQL = _contract_sql(
    "dim_city_demos",
    _dim_sql("DIM_CITY_DEMOGRAPHICS_SQL"),
    [("city", "string"), ("state", "string"), ("median_age", "float"), ("male_population", "int"),
     ("female_population", "int"), ("total_population", "int"), ("num_veterans", "int"), ("num_foreign_born", "int"),
     ("avg_hhd_size", "float"), ("state_code", "string"), ("race", "string")],
)

ORPHAN_FACT_CODES_SQL = _fact_with(
    ", codes AS ("
    "SELECT 'dim_mode' AS dimension, CAST(arrival_mode AS VARCHAR) AS code FROM fact UNION ALL "
    "SELECT 'dim_visa', CAST(visa_code AS VARCHAR) FROM fact UNION ALL "
    "SELECT 'dim_state', us_address_state FROM fact UNION ALL "
    "SELECT 'dim_port', port FROM fact UNION ALL "
    "SELECT 'dim_cit_res_city', city FROM fact UNION ALL "
    "SELECT 'dim_cit_res_res', CAST(res AS VARCHAR) FROM fact), "
    "keys AS (SELECT 'dim_mode' AS dimension, k FROM mode_l UNION ALL SELECT 'dim_visa', k FROM visa_l UNION ALL "
    "SELECT 'dim_state', k FROM state_l UNION ALL SELECT 'dim_port', _port_key FROM port_l UNION ALL "
    "SELECT 'dim_cit_res_city', k FROM res_l UNION ALL SELECT 'dim_cit_res_res', k FROM res_l)"
) + """
SELECT c.dimension, c.code, count(*) AS n_rows FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.dimension = c.dimension AND k.k = c.code)
GROUP BY ALL
"""


def _key_dup_sql(dimension: str, dim_sql: str, key: str, label: str, strip: bool, second: str | None = None) -> str:
    from starmart.plans.star import _strip

    k = _strip(key) if strip else key
    v = _strip(label) if strip else label
    if second is not None:
        v = f"({v}) || chr(0) || ({_strip(second) if strip else second})"
    return (
        f"SELECT '{dimension}' AS dimension, key, count(*) AS n_rows, count(DISTINCT label) AS n_labels "
        f"FROM (SELECT {k} AS key, {v} AS label FROM ({dim_sql})) WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2"
    )


DIMENSION_KEY_DUPLICATES_SQL = _union(
    [
        _key_dup_sql("dim_port", _dim_sql("DIM_PORT_SQL"), "port", "city", True, second="state"),
        _key_dup_sql("dim_cit_res", _dim_sql("DIM_CITY_RES_SQL"), "city_res", "city_res_desc", True),
        _key_dup_sql("dim_state", _dim_sql("DIM_STATE_SQL"), "us_address_state", "state_desc", True),
        _key_dup_sql("dim_mode", _dim_sql("DIM_MODE_SQL"), "arrival_mode", "arrival_mode_desc", True),
        _key_dup_sql("dim_visa", _dim_sql("DIM_VISA_SQL"), "visa_code", "visa_desc", True),
        _key_dup_sql("dim_airport_codes", _dim_sql("DIM_AIRPORT_SQL"), "ident", "name", False),
    ]
)


def _quarantine_sql() -> str:
    from starmart.plans.arrivals import CONVERTED_ARRIVALS_SQL

    reasons = ["CASE WHEN arrival_mode IS NULL THEN 'missing_mode' END"] + [
        f"CASE WHEN {c} IS NULL THEN 'null_{c}' END" for c in REQUIRED_FACT_COLUMNS
    ]
    return (
        f"SELECT cicid, i94port, arrdate, dtadfile, admnum, reasons FROM ("
        f"SELECT *, list_sort(list_filter([{', '.join(reasons)}], lambda x: x IS NOT NULL)) AS reasons "
        f"FROM ({CONVERTED_ARRIVALS_SQL})) WHERE len(reasons) > 0"
    )


QUARANTINE_BAD_ARRIVALS_SQL = _quarantine_sql()


def _date_parse_sql() -> str:
    from starmart.plans.arrivals import CONVERTED_ARRIVALS_SQL

    fields = {
        "arrdate": "arrival_date",
        "depdate": "CASE WHEN departure_date <> '01-01-1901' THEN departure_date END",
        "dtadfile": "CASE WHEN date_file_added <> '01-01-1901' THEN date_file_added END",
        "dtaddto": "CASE WHEN date_admitted_to <> '01-01-1901' THEN date_admitted_to END",
    }
    parts = [
        f"SELECT '{raw}' AS field, count(*) FILTER (WHERE {raw} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {raw} IS NOT NULL AND ({parsed}) IS NULL) AS n_unreadable, "
        f"count(*) FILTER (WHERE ({parsed}) IS NOT NULL) AS n_ok FROM c"
        for raw, parsed in fields.items()
    ]
    return f"WITH c AS ({CONVERTED_ARRIVALS_SQL})\n" + _union(parts)


DATE_PARSE_REPORT_SQL = _date_parse_sql()

LATE_FILED_RECORDS_SQL = _fact_with() + """
SELECT year(arrival_date) AS year, month(arrival_date) AS month, count(*) AS n_records,
       count(*) FILTER (WHERE delay > 30) AS n_late,
       count(*) FILTER (WHERE delay > 30) / count(*) AS late_share, CAST(max(delay) AS INTEGER) AS max_delay
FROM (SELECT *, datediff('day', arrival_date, CAST(date_file_added AS DATE)) AS delay FROM fact
      WHERE date_file_added <> '01-01-1901') GROUP BY 1, 2
"""

INCONSISTENT_DEPARTURE_FLAGS_SQL = _fact_with() + """
SELECT 'matched_without_departure' AS kind, count(*) FILTER (WHERE match_flag = 'M' AND departure_date = '01-01-1901') AS n_rows FROM fact
UNION ALL SELECT 'departure_without_match', count(*) FILTER (WHERE departure_date <> '01-01-1901' AND match_flag <> 'M') FROM fact
UNION ALL SELECT 'departure_before_arrival', count(*) FILTER (WHERE departure_date <> '01-01-1901'
   AND CAST(CASE WHEN departure_date <> '01-01-1901' THEN departure_date END AS DATE) < arrival_date) FROM fact
"""


def _staged_sql() -> str:
    from starmart.plans.arrivals import STAGED_ARRIVALS_SQL

    return STAGED_ARRIVALS_SQL


DUPLICATE_ARRIVAL_RECORDS_SQL = f"""
WITH s AS ({_staged_sql()})
SELECT cicid, count(*) AS n_rows, count(DISTINCT s) AS n_versions, min(dtadfile) AS first_filed, max(dtadfile) AS last_filed
FROM s GROUP BY cicid HAVING count(*) >= 2
"""


def _drift_sql() -> str:
    surplus = ", ".join(f"'{c}'" for c in SURPLUS_ARRIVAL_COLUMNS)
    batches = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS batch, CAST(row_number() OVER () AS INTEGER) AS position, column_name, {_SPARK_TYPE_NAMES} AS data_type "
        f"FROM (DESCRIBE {t})"
        for t in ("arrival_records", "arrival_records_drift")
    )
    return f"""
WITH declared AS (SELECT row_number() OVER () AS k, column_name AS declared_name, {_SPARK_TYPE_NAMES} AS declared_type
                  FROM (DESCRIBE arrival_records)),
b AS ({batches}),
m AS (SELECT *, column_name IN ({surplus}) AS is_surplus,
             row_number() OVER (PARTITION BY batch, column_name IN ({surplus}) ORDER BY position) AS k FROM b)
SELECT m.batch, m.position, m.column_name, m.data_type,
       CASE WHEN NOT is_surplus THEN d.declared_name END AS declared_name,
       CASE WHEN NOT is_surplus THEN d.declared_type END AS declared_type,
       CASE WHEN is_surplus OR d.declared_name IS NULL THEN 'surplus'
            WHEN m.column_name <> d.declared_name AND m.data_type <> d.declared_type THEN 'renamed_retyped'
            WHEN m.column_name <> d.declared_name THEN 'renamed'
            WHEN m.data_type <> d.declared_type THEN 'retyped' ELSE 'same' END AS status
FROM m LEFT JOIN declared d ON m.k = d.k AND NOT m.is_surplus
"""


SCHEMA_DRIFT_REPORT_SQL = _drift_sql()
