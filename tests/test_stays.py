"""Contacts of cases and labels as of a day, against plain versions over rows made up here."""

import datetime as dt
import random

import pytest

from starmart.operators.lookup import label_as_of
from starmart.plans.contacts import contacts_of_cases

DAY = dt.date(2016, 1, 1)


@pytest.mark.parametrize("bucket_stays", [20, 1_000_000])
def test_contacts_equal_brute_force(spark, bucket_stays):
    rng = random.Random(6)

    def stay(i):
        # Most stays are in one state and one week; some last a year.
        start = DAY + dt.timedelta(days=rng.choice([3, 4, 5, rng.randrange(400)]))
        return i, "CA" if rng.random() < 0.7 else "NY", start, start + dt.timedelta(days=rng.choice([0, 1, 6, 7, 8, 365]))

    visits = [stay(i) for i in range(400)]
    cases = rng.sample(visits, 25) + [(1000, "CA", DAY, DAY + dt.timedelta(days=4)), (1001, "TX", DAY, DAY)]
    want = set()
    for i, state, start, end in visits:
        common = [(max(start, a), min(end, b)) for j, place, a, b in cases if j != i and place == state and a <= end and start <= b]
        if common:
            want.add((i, state, len(common), min(a for a, _ in common), max((b - a).days + 1 for a, b in common)))
    columns = "ID int, us_address_state string, first_day date, last_day date"
    got = contacts_of_cases(spark.createDataFrame(visits, columns), spark.createDataFrame(cases, columns), bucket_stays)
    rows = list(map(tuple, got.collect()))
    assert set(rows) == want and len(rows) == len(want) > 200
    assert contacts_of_cases(spark.createDataFrame(visits, columns), spark.createDataFrame([], columns)).count() == 0


def test_labels_are_those_of_the_day(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    versions = [("A", "first", day(0)), ("A", "second", day(10)), ("A", None, day(20)), ("B", "other", day(5)), (None, "lost", day(0))]
    rows = [("A", day(-1)), ("A", day(0)), ("A", day(9)), ("A", day(10)), ("A", day(10)), ("A", day(25)), ("B", day(4)), ("B", day(99)), ("a", day(1)), (None, day(1)), ("A", None)]
    want = [None, "first", "first", "second", "second", None, None, "other", None, None, None]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "i int, code string, arrived date")
    for known in (versions, [*versions, ("A", "later", day(26))]):
        labelled = label_as_of(table, "code", "arrived", spark.createDataFrame(known, "key string, label string, valid_from date"), "name")
        assert labelled.columns == ["i", "code", "arrived", "name"]
        assert [r["name"] for r in labelled.orderBy("i").collect()] == want
