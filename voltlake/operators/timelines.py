"""Joining rows by time, and finding stretches of time in them.

Time is divided into hours (or days), so that the rows of a very busy key are shared by many
tasks.  What one hour needs to know of earlier ones is a single row for each key and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.operators.cleanse import col, quote


def hour_number(time: Column) -> Column:
    """The hour that a timestamp is in, counted from 1970."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    time: str,
    event_time: str | None = None,
    prefer: Sequence[str] = (),
    name: str = "event",
) -> DataFrame:
    """``rows`` with the latest of ``events`` up to each row's ``time``, as the struct ``name``.

    Rows and events meet on equal ``on`` columns; an event at the very time of a row counts.  Of
    several events at one time the one with the greatest ``prefer`` columns, in order, is
    taken.  A row without such an event, key or time stays, with null.

    Each key's rows are sorted within hours.  The last event of every hour is carried over
    to the hours after it, so a key with a large part of all rows is no hot spot.
    """
    event_time = event_time or time
    keys = [f"_key{i}" for i in range(len(on))]
    ranks = [f"_rank{i}" for i in range(len(prefer))]

    def side(df: DataFrame, at: str, kind: int, whole: str) -> DataFrame:
        of_key = [col(c).alias(k) for c, k in zip(on, keys)]
        row = F.struct(*[col(c) for c in df.columns]).alias(whole)
        return df.select(*of_key, hour_number(col(at)).alias("_hour"), col(at).alias("_at"), F.lit(kind).alias("_kind"), row)

    usable = events.dropna(subset=[quote(c) for c in [*on, event_time]])
    told = side(usable, event_time, 0, "_event").select("*", *[F.col("_event")[c].alias(r) for c, r in zip(prefer, ranks)])
    asking = side(rows, time, 1, "_row")

    last = told.groupBy(*keys, "_hour").agg(F.max_by("_event", F.struct("_at", *ranks)).alias("_event"), F.lit(False).alias("_asked"))
    asked = asking.groupBy(*keys, "_hour").agg(F.lit(True).alias("_asked"))
    hours = last.unionByName(asked, allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy("_hour").rangeBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("_event", F.last("_event", ignorenulls=True).over(earlier)).where("_asked and _event is not null")

    # A carried event has no time of its own here, which puts it before all others of the hour.
    lines = told.unionByName(asking, allowMissingColumns=True).unionByName(carried.drop("_asked"), allowMissingColumns=True)
    upto = Window.partitionBy(*keys, "_hour").orderBy("_at", "_kind", *ranks).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = lines.withColumn("_found", F.last("_event", ignorenulls=True).over(upto))
    return found.where("_kind = 1").select("_row.*", F.col("_found").alias(name))


def join_intervals(rows: DataFrame, spans: DataFrame, on: Sequence[str], time: str, start: str, end: str) -> DataFrame:
    """``rows`` with each span of their key that holds their ``time``: from ``start`` on and before ``end``.

    A null ``end`` is open.  Other columns of ``spans`` must not share names with ``rows``.  Spans are
    listed by day, and both sides meet on key and day; so Spark broadcasts few spans and leaves
    the rows where they are.
    """
    latest = rows.agg(F.max(F.to_date(col(time)))).first()[0]
    until = F.least(F.coalesce(F.to_date(col(end)), F.lit(latest)), F.lit(latest))
    begun = spans.where(F.to_date(col(start)) <= F.lit(latest))
    listed = begun.select("*", F.explode(F.sequence(F.to_date(col(start)), until)).alias("_day"))
    met = rows.withColumn("_day", F.to_date(col(time))).join(listed, [*on, "_day"])
    within = (col(time) >= col(start)) & (col(end).isNull() | (col(time) < col(end)))
    return met.where(within).drop("_day")


def validity_periods(snapshots: DataFrame, key: str, date: str) -> DataFrame:
    """Periods in which the snapshots of a ``key`` agree in all columns but ``date``.

    Returns the key, ``valid_from``, ``valid_to`` (the day on which the next period starts; null for the
    current one), the other columns and ``snapshots``, the number in the period.  Null equals null.
    Values that return after a change start a new period.  Of several snapshots of one date the greatest
    by its columns counts, so repeats and the order of rows don't matter.

    A window holds one row for each date of a key.
    """
    others = [c for c in snapshots.columns if c not in (key, date)]
    daily = snapshots.groupBy(key, date).agg(F.max(F.struct(*[col(c) for c in others])).alias("_values"))
    dates = Window.partitionBy(key).orderBy(date)
    before = F.lag("_values").over(dates)
    starts = F.when(before.isNull() | ~before.eqNullSafe(F.col("_values")), 1).otherwise(0)
    runs = daily.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(dates))
    periods = runs.groupBy(key, "_run").agg(
        F.min(date).alias("valid_from"), F.first("_values").alias("_values"), F.count("*").alias("snapshots")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(key).orderBy("_run"))
    return periods.select(key, "valid_from", valid_to.alias("valid_to"), "_values.*", "snapshots")


def valid_on(periods: DataFrame, day: Column) -> DataFrame:
    """The periods that hold ``day``, one for each key that was known by then."""
    return periods.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
