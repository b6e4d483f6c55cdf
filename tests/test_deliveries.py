"""Stored tables kept up to date: repeats, late and failed deliveries never spoil them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import same_rows, scale_dir
from voltlake.operators import profile
from voltlake.plans.deliveries import add_readings, merge_latest, readings_not_held
from voltlake.sources.schemas import METER_READINGS
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_readings_are_added_once_and_only_their_dates_refreshed(spark):
    readings = load(spark, scale_dir("odd"), "meter_readings")
    wh = Warehouse.for_run(spark, "addreadings")
    early = F.col("received_at") < F.lit("2025-01-01").cast("timestamp_ntz")
    first = add_readings(wh, readings.where(early))
    assert first.new_rows == readings.where(early).distinct().count()
    second = add_readings(wh, readings)  # sends the first delivery again
    assert first.new_rows + second.new_rows == readings.distinct().count()
    assert second.refreshed_dates == readings.where(~early).select("reading_date").distinct().count()

    whole = readings.distinct().groupBy("substation_id", "reading_date").agg(F.sum("active_power_kwh"))
    gold = wh.read("gold", "daily_meter_energy").select("substation_id", "reading_date", "total_kwh")
    assert same_rows(_rows(gold), _rows(whole))
    silver = wh.read("silver", "meter_readings").select(*readings.columns)
    assert silver.exceptAll(readings.distinct()).isEmpty()
    assert add_readings(wh, readings) == (0, 0)
    assert spark.sql(f"SHOW TABLES IN {wh.database('silver')}").count() == 1


def test_delivered_and_held_readings_are_shuffled_once(spark, monkeypatch):
    # Made-up readings of three dates, one of them null, each reading delivered twice.
    day, at = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), None], dt.datetime(2025, 2, 3)
    reading = lambda i: (f"M{i % 9}", "S1", "A", "X", day[i % 3], float(i), 1.0, None, 0.5, None, 20.0, 0, at + dt.timedelta(hours=i))
    table = lambda ids: spark.createDataFrame([reading(i) for i in ids], METER_READINGS)
    delivered = table([*range(60), *range(60)])
    new = readings_not_held(delivered, table(range(40)), shares=3)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(reading_date") == 1 and "Join" not in plan
    assert same_rows(_rows(new), _rows(table(range(40, 60))))

    monkeypatch.setattr("voltlake.plans.deliveries.READINGS_PER_TASK", 10)
    wh = Warehouse.for_run(spark, "shares")
    assert [add_readings(wh, r) for r in (table(range(40)), delivered, table(range(5)), table([]))] == [(40, 3), (20, 3), (0, 0), (0, 0)]


def test_merge_keeps_the_latest_snapshot_of_every_key(spark):
    day = lambda n: dt.date(2025, 11, n)
    table = lambda *rows: spark.createDataFrame(rows, "meter_id string, reading_date date, protocol string")
    wh = Warehouse.for_run(spark, "merge")
    merge = lambda rows, n: merge_latest(wh, rows, "meters", "meter_id", "reading_date", n)
    merge(table(("a", day(5), "PLC"), ("b", day(5), None), ("b", day(4), "PLC")), 1)
    later = table(("a", day(9), "RF"), ("b", day(3), "RF"), ("c", day(1), "RF"), ("c", day(1), "RF"))
    merge(later, 2)
    expected = [("a", day(9), "RF", 2, 2), ("b", day(5), None, 1, 1), ("c", day(1), "RF", 2, 1)]
    assert sorted(_rows(wh.read("silver", "meters"))) == expected
    merge(later, 3)
    assert sorted(_rows(wh.read("silver", "meters"))) == expected


def test_failed_replacement_leaves_rows_and_schema(spark):
    wh = Warehouse.for_run(spark, "replacing")
    wh.replace(spark.range(5), "gold", "numbers")
    fails = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).otherwise("x").alias("text"))
    with pytest.raises(PySparkException):
        wh.replace(fails, "gold", "numbers")
    assert wh.read("gold", "numbers").columns == ["id"] and wh.read("gold", "numbers").count() == 5
    wh.replace(spark.range(2).select(F.lit("x").alias("text")), "gold", "numbers")
    assert _rows(wh.read("gold", "numbers")) == [("x",), ("x",)]


def test_large_groups_of_copies_are_rebuilt_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(profile, "COPIES_AT_ONCE", 10)
    rows = spark.createDataFrame([("a", None)] * 35 + [("b", 1.0)] * 10 + [("c", 2.0)], "k string, v double")
    copies = profile.expand_copies(profile.counted_rows(rows))
    numbers = copies.groupBy("k").agg(F.count("*"), F.countDistinct("copy"), F.min("copy"), F.max("copy"))
    assert sorted(_rows(numbers)) == [("a", 35, 35, 0, 34), ("b", 10, 10, 0, 9), ("c", 1, 1, 0, 0)]
    assert profile.duplicate_rows(rows).groupBy("copies").count().orderBy("copies").collect() == [(10, 10), (35, 35)]
