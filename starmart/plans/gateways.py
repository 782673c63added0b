"""Through which larger airport the visitors of a smaller one arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip_whitespace
from starmart.operators.nearest import EARTH_RADIUS_KM, nearest_on_sphere
from starmart.plans.dimensions import DIM_AIRPORT_SQL, build_dim_airport_query

GATEWAY_TYPES = ("large_airport", "medium_airport")
_PLAIN_DEGREES = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _degrees(col: str, most: int) -> Column:
    """A coordinate written as a plain decimal number of at most ``most`` degrees; otherwise NULL."""
    text = strip_whitespace(col)
    value = F.when(text.rlike(_PLAIN_DEGREES), text).try_cast("double")
    return F.when(F.abs(value) <= most, value)


def gateways_of_sites(airports: DataFrame) -> DataFrame:
    """For every site that is no medium or large airport, the nearest one that is, and how far it is.

    Both are NULL for a site whose coordinates cannot be read, and when there is no gateway.
    """
    sites = airports.select("ident", "type", _degrees("lon", 180).alias("_lon"), _degrees("lat", 90).alias("_lat"))
    sites = sites.withColumns({"lon": F.when(F.col("_lat").isNotNull(), F.col("_lon")), "lat": F.when(F.col("_lon").isNotNull(), F.col("_lat"))})
    is_gateway = F.coalesce(F.col("type").isin(*GATEWAY_TYPES), F.lit(False))
    located = sites.where(F.col("lon").isNotNull())
    nearest = nearest_on_sphere(
        located.where(~is_gateway), located.where(is_gateway).select("lon", "lat", F.col("ident").alias("target"))
    )
    found = nearest.select("lon", "lat", F.col("target").alias("gateway_ident"), "distance_km")
    return sites.where(~is_gateway).join(found, ["lon", "lat"], "left").select("ident", "gateway_ident", "distance_km")


def nearest_gateway_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest medium or large airport of every smaller airport or landing site."""
    return gateways_of_sites(build_dim_airport_query(spark, source_dir))


# Reference SQL (DuckDB): every site against every gateway, by the haversine formula.
NEAREST_GATEWAY_AIRPORT_SQL = f"""
WITH texts AS (
  SELECT ident, type, regexp_replace(lon, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS lon,
         regexp_replace(lat, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS lat FROM ({DIM_AIRPORT_SQL})),
degrees AS (
  SELECT ident, type, CASE WHEN regexp_full_match(lon, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(lon AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(lat, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(lat AS DOUBLE) END AS lat FROM texts),
located AS (SELECT * FROM degrees WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
pairs AS (
  SELECT s.ident, g.ident AS gateway_ident, 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(
           pow(sin(radians(g.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - s.lon) / 2), 2)))) AS distance_km
  FROM located s, located g WHERE g.type IN {GATEWAY_TYPES} AND s.type NOT IN {GATEWAY_TYPES}),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY ident ORDER BY round(distance_km, 9), gateway_ident) = 1)
SELECT degrees.ident, gateway_ident, distance_km FROM degrees LEFT JOIN nearest USING (ident) WHERE type NOT IN {GATEWAY_TYPES}
"""
