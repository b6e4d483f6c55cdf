"""Joins by time, histories, differences and series against plain versions, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from voltlake.operators.changes import apply_changes, row_changes
from voltlake.operators.timelines import as_of_join, join_intervals, valid_on, validity_periods
from voltlake.plans import shifts, usage, valuation
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse

START = dt.datetime(2024, 1, 1, 22)


def moments(rng, n):
    """Times within some days, of which many are equal and a few are missing."""
    return [None if rng.random() < 0.03 else START + dt.timedelta(minutes=rng.randrange(0, 6000, 20)) for _ in range(n)]


@pytest.mark.parametrize("n_events", [0, 3, 400])
def test_as_of_join_equals_a_plain_search(spark, n_events):
    rng = random.Random(n_events)
    key = lambda: rng.choice(["a", "a", "a", "b", "c", None])
    rows = [(key(), t, i) for i, t in enumerate(moments(rng, 500))]
    events = [(key(), t, rng.choice([None, 1, 2, 3]), i) for i, t in enumerate(moments(rng, n_events))]
    left = spark.createDataFrame(rows, "k string, t timestamp_ntz, _at int").repartition(3)
    right = spark.createDataFrame(events, "k string, at timestamp_ntz, rank int, i int")
    got = {r["_at"]: r.event for r in as_of_join(left, right, ["k"], "t", "at", prefer=["rank", "i"]).collect()}
    assert len(got) == len(rows)
    for k, t, i in rows:
        known = [e for e in events if k is not None and e[0] == k and t is not None and e[1] is not None and e[1] <= t]
        best = max(known, key=lambda e: (e[1], e[2] is not None, e[2] or 0, e[3]), default=None)
        assert (tuple(got[i]) if got[i] else None) == best


def test_intervals_equal_a_nested_loop_without_a_cross_join(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), t, i) for i, t in enumerate(moments(rng, 300))]
    spans = []
    for i in range(25):
        a, b = sorted(t for t in moments(rng, 40) if t)[:: rng.randint(9, 30)][:2]
        spans.append((rng.choice("ab"), a, None if i % 5 == 0 else b, i))
    spans.append(("a", START + dt.timedelta(days=900), None, 99))
    left = spark.createDataFrame(rows, "k string, t timestamp_ntz, i int")
    right = spark.createDataFrame(spans, "k string, begins timestamp_ntz, ends timestamp_ntz, span int")
    joined = join_intervals(left, right, ["k"], "t", "begins", "ends")
    expected = sorted((i, s) for k, t, i in rows for k2, a, b, s in spans if t and k == k2 and a <= t and (b is None or t < b))
    assert sorted((r.i, r.span) for r in joined.collect()) == expected
    plan = joined._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert join_intervals(left.limit(0), right, ["k"], "t", "begins", "ends").count() == 0


def test_outages_run_from_the_first_open_row_to_the_next_closed_one(spark):
    grid = load(spark, scale_dir("sf0.001"), "grid_readings").limit(1).drop("substation_id", "breaker_status", "received_at")
    at = lambda hours: START + dt.timedelta(hours=hours)
    # Made up: open twice, once by two rows at one instant, and open to the end at another substation.
    told = [("a", 0, "CLOSED"), ("a", 5, "OPEN"), ("a", 5, "CLOSED"), ("a", 30, "OPEN"), ("a", 31, "CLOSED"), ("a", 90, "OPEN"), ("a", 91, "CLOSED"),
            ("a", 92, "CLOSED"), ("b", 7, "OPEN"), ("b", 800, "OPEN"), ("c", 1, "CLOSED"), ("c", 2, "open")]
    rows = grid.crossJoin(spark.createDataFrame([(s, at(h), b) for s, h, b in told], "substation_id string, received_at timestamp_ntz, breaker_status string"))
    got = sorted(tuple(r) for r in valuation.outages(rows.unionByName(rows)).collect())
    assert got == [("a", at(5), at(31), 2), ("a", at(90), at(91), 1), ("b", at(7), None, 2)]


def test_history_gives_back_every_snapshot(spark):
    rng = random.Random(2)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = {(m, day(d)): (m, day(d), rng.choice(["x", "y", None]), rng.choice([1, None])) for m in "abc" for d in rng.sample(range(60), 20)}
    snapshots = spark.createDataFrame([*rows.values(), *list(rows.values())[:9]], "m string, d date, v string, w int").repartition(4)
    periods = validity_periods(snapshots, "m", "d").cache()
    assert periods.agg(F.sum("snapshots")).first()[0] == len(rows)
    for n in range(0, 62, 3):
        latest = {m: max((d, v, w) for (k, d), (_, _, v, w) in sorted(rows.items(), key=str) if k == m and d <= day(n) for v, w in [(str(v), str(w))])[1:]
                  for m in "abc" if any(k == m and d <= day(n) for k, d in rows)}
        assert {r.m: (str(r.v), str(r.w)) for r in valid_on(periods, F.lit(day(n))).collect()} == latest
    ends = periods.groupBy("m").agg(F.count_if(F.col("valid_to").isNull()).alias("open")).collect()
    assert all(r.open == 1 for r in ends)
    assert validity_periods(snapshots.limit(0), "m", "d").count() == 0


def test_changes_lead_from_one_version_to_the_next(spark):
    rng = random.Random(3)
    version = lambda: {i: (i, rng.choice(["x", "y", None]), rng.choice([1.5, float("nan"), None])) for i in rng.sample(range(50), 35)}
    old, new = version(), version()
    first, second = (spark.createDataFrame(list(v.values()), "id int, a string, b double") for v in (old, new))
    changes = row_changes(first, second, "id")
    same = lambda df, rows: sorted(map(str, df.collect())) == sorted(map(str, rows.collect()))
    assert same(apply_changes(first, changes, "id"), second)
    assert row_changes(first, first, "id").count() == row_changes(first.limit(0), first.limit(0), "id").count() == 0
    for r in changes.collect():
        assert r.change == ("ADDED" if r.id not in old else "REMOVED" if r.id not in new else "CHANGED")
        differ = [n for i, n in ((1, "a"), (2, "b")) if r.change == "CHANGED" and str(old[r.id][i]) != str(new[r.id][i])]
        assert r.changed_columns == differ and (r.change != "CHANGED" or differ)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_levels_equal_an_exhaustive_search():
    rng = np.random.default_rng(3)

    def plainly(values):
        n = len(values)
        penalty = (np.diff(values) ** 2).sum() / (n - 1) * np.log(n)
        best = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                starts = [0, *cuts]
                parts = [values[a:b] for a, b in zip(starts, [*cuts, n])]
                best.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + k * penalty, 9), k, starts))
        return min(best)[:2]

    for n in (2, 3, 7, 9):
        for _ in range(12):
            values = rng.normal(size=n) + 4 * (np.arange(n) >= rng.integers(n)) + 100
            starts = shifts.best_levels(values)
            parts = np.split(values, starts[1:])
            penalty = (np.diff(values) ** 2).sum() / (n - 1) * np.log(n)
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + (len(starts) - 1) * penalty
            assert (pytest.approx(cost, abs=1e-6), len(starts) - 1) == plainly(values)
    assert shifts.best_levels(np.full(40, 0.1)) == [0] == shifts.best_levels(np.array([5.0]))
    planted = np.concatenate([rng.normal(10, 1, 30), rng.normal(30, 1, 25), rng.normal(20, 1, 40)])
    assert shifts.best_levels(planted) == [0, 30, 55]


def test_load_shifts_cover_each_series(spark):
    grid = load(spark, scale_dir("odd"), "grid_readings")
    levels = shifts.load_levels(grid)
    known = grid.where("active_load_mw is not null and not isnan(active_load_mw)")
    dates = {r.substation_id: r.n for r in known.groupBy("substation_id").agg(F.count_distinct("reading_date").alias("n")).collect()}
    assert {r.substation_id: r.n for r in levels.groupBy("substation_id").agg(F.sum("cycles").alias("n")).collect()} == dates
    assert levels.where("(level = 1) != (shift_mw is null)").count() == 0
    assert shifts.load_levels(grid.limit(0)).count() == 0


def test_stored_summaries_answer_within_their_error(spark):
    readings = load(spark, scale_dir("sf0.01"), "meter_readings")
    wh = Warehouse.for_run(spark, "usagetest")
    early = F.col("reading_date") < "2025-01-01"
    usage.add_summaries(wh, readings.where(early))
    usage.add_summaries(wh, readings.where(~early))
    usage.add_summaries(wh, readings.where(~early))  # handing a date over again changes nothing
    stored = wh.read("gold", "daily_usage")
    assert stored.count() == readings.select("country", "reading_date").distinct().count()
    values = {}
    for r in readings.distinct().select("country", F.trunc("reading_date", "quarter").alias("quarter"), "meter_id", "active_power_kwh").collect():
        values.setdefault((r.country, r.quarter), []).append((r.meter_id, r.active_power_kwh))
    got = usage.usage_by_period(stored).collect()
    assert {(r.country, r.quarter) for r in got} == set(values)
    for r in got:
        rows = values[r.country, r.quarter]
        assert r.row_count == len(rows)
        assert r.approx_meters == pytest.approx(len({m for m, _ in rows}), rel=0.1)
        below = sum(k < r.approx_median_kwh for _, k in rows), sum(k <= r.approx_median_kwh for _, k in rows)
        slack = max(1, 0.03 * len(rows))
        assert below[0] - slack <= len(rows) / 2 <= below[1] + slack


def test_no_readings_give_no_series(spark):
    nothing = load(spark, scale_dir("odd"), "meter_readings").limit(0)
    assert usage.gapless_series(nothing).count() == 0 and usage.usage_by_period(usage.summarize_days(nothing)).count() == 0
    total = usage.subtotals(nothing).collect()
    assert total == []
