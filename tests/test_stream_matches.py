"""Arrivals matched with departures over landing files made up here, with a restart after each."""

import datetime as dt
import random

from starmart.streaming.departures import ARRIVALS, DEPARTURES, stream_matches

DAY = dt.date(2016, 1, 1)
END = DAY + dt.timedelta(days=4000)


def test_each_arrival_comes_out_once_and_in_time(spark, tmp_dir):
    rng = random.Random(9)
    day = lambda n: DAY + dt.timedelta(days=n)
    arrivals = [(i, day(a), day(a + rng.randrange(-1, 40))) for i in range(120) for a in [rng.randrange(60)]]
    departures = sorted({(rng.randrange(130), day(rng.randrange(90))) for _ in range(200)}, key=lambda d: d[1])
    want = {(i, a, t, min((d for j, d in departures if i == j and a <= d <= t), default=None)) for i, a, t in arrivals}
    waves = [0, 20, 45, 91]
    seen = []
    for wave, (start, end) in enumerate(zip(waves, waves[1:])):
        # The departures of a wave run ahead of its arrivals by some days.
        ahead = [0, 7, 3, 0]
        came = [a for a in arrivals if day(start) <= a[1] < day(end)]
        went = [d for d in departures if day(start + ahead[wave]) <= d[1] < day(end + ahead[wave + 1])]
        spark.createDataFrame(came, ARRIVALS).write.parquet(f"{tmp_dir}/came/wave={wave}")
        spark.createDataFrame(went, DEPARTURES).write.parquet(f"{tmp_dir}/went/wave={wave}")
        stream_matches(spark, f"{tmp_dir}/came", f"{tmp_dir}/went", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
        rows = list(map(tuple, spark.read.parquet(f"{tmp_dir}/out").collect())) if wave else []
        assert all(left is not None or admitted < day(end) for _, _, admitted, left in rows)
        seen.append(len(rows))
    # Closing both streams settles what is left.
    spark.createDataFrame([(None, END, END)], ARRIVALS).write.parquet(f"{tmp_dir}/came/wave=9")
    spark.createDataFrame([(None, END)], DEPARTURES).write.parquet(f"{tmp_dir}/went/wave=9")
    for _ in range(2):
        stream_matches(spark, f"{tmp_dir}/came", f"{tmp_dir}/went", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
    rows = list(map(tuple, spark.read.parquet(f"{tmp_dir}/out").select("ID", "arrival_date", "admitted_to", "departure_date").collect()))
    assert len(rows) == len(arrivals) and set(rows) == want
    assert 0 < seen[1] < seen[2] < len(arrivals)
