"""Nearest places on the sphere against brute force over places made here."""

import math
import random

from starmart.operators.nearest import nearest_on_sphere
from starmart.plans.gateways import gateways_of_sites


def plain_distance(a, b):
    (lon1, lat1), (lon2, lat2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def check(spark, places, targets):
    got = nearest_on_sphere(
        spark.createDataFrame(places, "lon double, lat double"), spark.createDataFrame([(*p, name) for name, p in targets.items()], "lon double, lat double, target string")
    ).collect()
    assert len(got) == len(set(places))
    for row in got:
        best = min(plain_distance((row["lon"], row["lat"]), p) for p in targets.values())
        assert abs(row["distance_km"] - best) < 1e-6
        assert abs(plain_distance((row["lon"], row["lat"]), targets[row["target"]]) - best) < 1e-6


def test_equals_brute_force_everywhere(spark):
    rng = random.Random(4)
    places = [(rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1)))) for _ in range(300)]
    places += [(180.0, 0.0), (-180.0, 0.0), (179.99, 10.0), (0.0, 90.0), (77.0, 90.0), (0.0, -90.0), (0.0, 0.0), (12.5, 41.0), (12.5, 41.0)]
    targets = {f"t{i}": (rng.uniform(-180, 180), rng.uniform(-89, 89)) for i in range(40)}
    targets |= {f"near{i}": (-179.9 + i / 1000, 10.0) for i in range(30)} | {"pole": (-100.0, 89.9)}
    check(spark, places, targets)


def test_one_target_is_found_from_the_other_side_of_the_world(spark):
    check(spark, [(10.0, 20.0), (-170.0, -20.0), (-169.0, -20.0), (10.0, 20.001)], {"only": (10.0, 20.0)})


def test_ties_and_sites_without_a_gateway(spark):
    airports = [
        ("b", "large_airport", "10", " 0"), ("a", "medium_airport", "-10", "0"), ("c", "large_airport", "-10.0", "0.0"),
        ("middle", "heliport", " 0", "0 "), ("unread", "heliport", "1e1", "0"), ("far", "closed", "190", "0"), ("half", "closed", "5", None),
        ("upper", "Large_airport", "9", "0"),
    ]
    table = spark.createDataFrame(airports, "ident string, type string, lon string, lat string")
    found = {r["ident"]: r["gateway_ident"] for r in gateways_of_sites(table).collect()}
    assert found == {"middle": "a", "unread": None, "far": None, "half": None, "upper": "b"}
    none = gateways_of_sites(table.where("ident > 'd'")).collect()
    assert len(none) == 5 and all(r["gateway_ident"] is None and r["distance_km"] is None for r in none)
    assert "Cartesian" not in gateways_of_sites(table)._jdf.queryExecution().toString()
