"""Traveller networks: travel parties, movement between ports, and port clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.operators.clustering import kmeans
from starmart.operators.graph import connected_components, pagerank, star_edges
from starmart.operators.lookup import join_hot_keys
from starmart.plans.arrivals import fact_from_sources
from starmart.plans.reports import AIR

# Flight numbers and carriers that do not identify a flight.
NON_FLIGHTS = ("00000", "LAND", "SEA")
NO_AIRLINE = "XX"


def travel_parties(fact: DataFrame) -> DataFrame:
    """``ID, component_id, component_size``: records linked by admission number or by flight.

    Records share a flight when they arrived by air on the same airline, flight number, day and
    port with the same residence and destination state.  Each group is linked through its
    smallest ID (one edge per member), then components are found by large-star/small-star rounds.
    """
    ids = fact.select(F.col("ID").alias("node")).where(F.col("node").isNotNull()).distinct()
    by_admission = star_edges(fact, "ID", "admission_number")
    flight_parts = ["airline", "flight_number", "arrival_date", "port", "res", "us_address_state"]
    # A missing part never makes two records equal, so such records join no flight group.
    complete = F.lit(True)
    for part in flight_parts:
        complete = complete & F.col(part).isNotNull()
    flight_key = F.when(
        complete
        & (F.col("arrival_mode") == AIR)
        & (F.col("airline") != NO_AIRLINE)
        & ~F.col("flight_number").isin(*NON_FLIGHTS),
        F.struct(*flight_parts),
    )
    flights = fact.select("ID", flight_key.alias("_flight"))
    by_flight = star_edges(flights, "ID", "_flight")
    labels = connected_components(ids, by_admission.unionByName(by_flight))
    sizes = labels.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    out = join_hot_keys(labels, "component", sizes, "_c")
    return out.select(F.col("node").alias("ID"), F.col("component").alias("component_id"), "component_size")


def traveller_link_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records grouped into connected travel parties."""
    return travel_parties(fact_from_sources(spark, source_dir))


def port_transitions(fact: DataFrame) -> DataFrame:
    """``src, dst, w``: moves between consecutive distinct (day, port) visits of each traveller.

    Visits are made distinct per traveller first, so a traveller's window holds at most one row
    per day and port.
    """
    visits = (
        fact.where(F.col("admission_number").isNotNull() & F.col("arrival_date").isNotNull() & F.col("port").isNotNull())
        .select("admission_number", "arrival_date", "port")
        .distinct()
    )
    w = Window.partitionBy("admission_number").orderBy("arrival_date", "port")
    moves = visits.select(F.lag("port").over(w).alias("src"), F.col("port").alias("dst")).where(F.col("src").isNotNull())
    return moves.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def port_rank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """``port, score``: PageRank over traveller movement; every port of the fact is a node."""
    nodes = fact.select(F.col("port").alias("node")).where(F.col("node").isNotNull()).distinct()
    scores = pagerank(nodes, port_transitions(fact), damping)
    return scores.select(F.col("node").alias("port"), "score")


def port_transition_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports ranked by a random-walk score over travellers' repeat visits."""
    return port_rank(fact_from_sources(spark, source_dir))


MIX_FEATURES = ("v1", "v2", "v3", "m1", "m2", "m3")


def port_mix(fact: DataFrame, min_rows: int = 100) -> DataFrame:
    """Per port with at least ``min_rows`` rows: shares of visa codes 1-3 and travel modes 1-3."""
    n = F.count(F.lit(1))
    shares = [F.count_if(F.col("visa_code") == i).alias(f"_v{i}") for i in (1, 2, 3)]
    shares += [F.count_if(F.col("arrival_mode") == i).alias(f"_m{i}") for i in (1, 2, 3)]
    per_port = fact.groupBy("port").agg(n.alias("n_rows"), *shares).where(F.col("n_rows") >= min_rows)
    return per_port.select(
        "port",
        "n_rows",
        *[(F.col(f"_{f}") / F.col("n_rows")).alias(f) for f in MIX_FEATURES],
    )


def cluster_ports(fact: DataFrame, k: int = 5) -> DataFrame:
    """``port, cluster, distance``: k-means on the mix vectors, started from the k busiest ports."""
    mix = port_mix(fact).checkpoint()
    seeds = mix.orderBy(F.col("n_rows").desc(), F.col("port").asc()).limit(k).collect()
    initial = [[row[f] for f in MIX_FEATURES] for row in seeds]
    if not initial:
        return mix.select("port", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    assigned, _ = kmeans(mix, MIX_FEATURES, initial)
    return assigned.select("port", F.col("cluster").cast("int"), F.col("distance").cast("double"))


def port_mix_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ports of entry clustered into five groups by their mix of visa categories and travel modes."""
    from starmart.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return cluster_ports(fact_from_sources(spark, source_dir))
