"""Arrivals matched with departures as both stream in.

Both streams come in order of their day.  The watermark is the last day that both have passed, so no
event of an earlier day can follow.  The state keeps arrivals whose visitor has not been seen leaving
and departures that an arrival may still precede.  An arrival comes out once: with its earliest departure
as soon as no earlier one can follow, or without one when its admitted-until day has passed.  With that
it leaves the state.  Records share their state in buckets, so that a task settles many at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.session import ship_by_value
from starmart.streaming.arrivals import _finish, _run

ship_by_value(__name__)

ARRIVALS = "ID int, arrival_date date, admitted_to date"
DEPARTURES = "ID int, departure_date date"
DAY_MS = 86_400_000
BUCKETS = 256


def settle(arrivals: pd.DataFrame, departures: pd.DataFrame, passed: int) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame, int | None]:
    """What is certain once all events up to the day ``passed`` are known.  Days are numbers.

    Returns the finished arrivals with their departure in ``left``, the arrivals and departures to keep,
    and the next day on which something becomes certain.
    """
    arrivals = arrivals.reset_index(drop=True)
    met = arrivals.reset_index().merge(departures, on="ID")
    met = met[(met["arrived"] <= met["left"]) & (met["left"] <= met["admitted"])]
    found = arrivals.assign(left=met.groupby("index")["left"].min())
    certain = found["left"].fillna(found["admitted"])
    waiting, kept = certain > passed, departures[departures["left"] > passed]
    due = pd.concat([certain[waiting], kept["left"]])
    return found[~waiting], arrivals[waiting], kept, None if due.empty else int(due.min())


def _frame(stored: bytes, columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(np.frombuffer(stored, np.int64).reshape(-1, len(columns)), columns=columns)


def _match(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    came, went = ["ID", "arrived", "admitted"], ["ID", "left"]
    arrivals, departures = [[_frame(stored, columns)] for stored, columns in zip(state.get if state.exists else (b"", b""), (came, went))]
    if not state.hasTimedOut:
        for batch in events:
            known = batch[batch["ID"].notna()]
            arrivals.append(known.loc[known["left"].isna(), came].astype("int64"))
            departures.append(known.loc[known["left"].notna(), went].astype("int64"))
    passed = state.getCurrentWatermarkMs() // DAY_MS
    done, waiting, kept, due = settle(pd.concat(arrivals), pd.concat(departures).drop_duplicates(), passed)
    if due is not None:
        state.update((waiting[came].to_numpy("int64").tobytes(), kept[went].to_numpy("int64").tobytes()))
        state.setTimeoutTimestamp(max(due * DAY_MS, state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()
    if len(done):
        yield done[[*came, "left"]].astype("Int64")


def match_departures(arrivals: DataFrame, departures: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Every arrival of a stream once, with its earliest matching departure or NULL.

    ``arrivals`` has ``ID, arrival_date, admitted_to``, ``departures`` has ``ID, departure_date``; a
    departure matches when it falls between the two days, both included.  Events without an ``ID`` only
    tell how far their stream has come.  An arrival admitted until a day before it arrived never matches.
    ``buckets`` stays the same for the life of a checkpoint; choose it so that the pending records of one
    fit a task easily.
    """
    number = lambda day: F.datediff(day, F.lit("1970-01-01").cast("date"))
    none = F.lit(None).cast("int")
    # Events of the latest day may still follow, hence a delay of one day.
    came = arrivals.select("ID", F.col("arrival_date").cast("timestamp").alias("at"), number("arrival_date").alias("arrived"), number("admitted_to").alias("admitted"), none.alias("left"))
    went = departures.select("ID", F.col("departure_date").cast("timestamp").alias("at"), none.alias("arrived"), none.alias("admitted"), number("departure_date").alias("left"))
    events = came.withWatermark("at", "1 day").union(went.withWatermark("at", "1 day"))
    bucketed = events.withColumn("bucket", F.pmod(F.hash("ID"), F.lit(buckets)))
    settled = bucketed.groupBy("bucket").applyInPandasWithState(
        _match, "ID int, arrived int, admitted int, left int", "arrivals binary, departures binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    day = lambda n: F.date_add(F.lit("1970-01-01").cast("date"), F.col(n))
    return settled.select("ID", day("arrived").alias("arrival_date"), day("admitted").alias("admitted_to"), day("left").alias("departure_date"))


def stream_matches(spark: SparkSession, arrivals_path: str, departures_path: str, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Match the arrivals and departures that land in two folders, and append each finished arrival once."""
    arrivals, departures = (spark.readStream.schema(schema).parquet(path) for schema, path in ((ARRIVALS, arrivals_path), (DEPARTURES, departures_path)))
    writer = match_departures(arrivals, departures).writeStream.format("parquet").outputMode("append")
    return _finish(_run(writer.option("checkpointLocation", checkpoint).option("path", output_path), available_now), available_now)
