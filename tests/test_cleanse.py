"""Cleansing semantics on small hand-built tables."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from voltlake.operators import cleanse
from voltlake.operators.profile import duplicate_rows, duplicate_summary


def test_dedup_treats_null_and_nan_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, float("nan")), (1, None, float("nan")), (2, "a", 1.0)],
        "k int, s string, x double",
    )
    assert cleanse.dedup_exact(df).count() == 2
    assert duplicate_summary(df).collect()[0]["surplus_copies"] == 2
    assert duplicate_rows(df).count() == 3
    assert duplicate_rows(df).select(F.max("copies")).collect()[0][0] == 3


def test_dedup_by_key_without_keys_is_exact(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "k int, v string")
    assert cleanse.dedup_by_key(df, []).count() == 2
    assert cleanse.dedup_by_key(df, ["k"]).count() == 1


def test_latest_by_key_keeps_greatest_order_value(spark):
    df = spark.createDataFrame(
        [("m1", "2024-01-01", "old"), ("m1", "2024-03-01", "new"), ("m2", "2024-02-01", None)],
        "meter_id string, d string, v string",
    ).withColumn("d", F.to_date("d"))
    got = {r["meter_id"]: r["v"] for r in cleanse.latest_by_key(df, ["meter_id"], "d").collect()}
    assert got == {"m1": "new", "m2": None}


def test_mean_fill_keeps_integer_type(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    out = cleanse.impute_nulls(df, {"x": "mean"})
    assert dict(out.dtypes)["x"] == "int"
    assert sorted(r["x"] for r in out.collect()) == [1, 1, 2, 2]


def test_mean_fill_ignores_nan_and_fills_it(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (None,)], "x double")
    vals = sorted(r["x"] for r in cleanse.impute_nulls(df, {"x": "mean"}).collect())
    assert vals == [1.0, 1.5, 1.5, 2.0]


@pytest.mark.parametrize("mode", ["exact", "approx"])
def test_median_is_an_observed_lower_median(spark, mode):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    vals = [r["x"] for r in cleanse.impute_nulls(df, {"x": "median"}, median=mode).collect()]
    assert sorted(vals) == [1.0, 2.0, 2.0, 3.0, 4.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "x double, y int")
    out = cleanse.impute_nulls(df, {"x": "mean"}).collect()
    assert all(r["x"] is None for r in out)


def test_each_column_gets_its_own_constant(spark):
    df = spark.createDataFrame([(None, None, None)], "a string, b double, c int")
    out = cleanse.impute_nulls(df, {"a": "unknown", "b": "mean", "c": 0}).collect()[0]
    assert out["a"] == "unknown" and out["b"] is None and out["c"] == 0


def test_only_exact_statistic_names_pick_statistics(spark):
    df = spark.createDataFrame([("x",), (None,)], "s string")
    out = cleanse.impute_nulls(df, {"s": "Mean"}).collect()
    assert sorted(r["s"] for r in out) == ["Mean", "x"]


def test_unknown_strategy_column_raises(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        cleanse.impute_nulls(df, {"nope": 0})


def test_standardize_names_rule(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "` Area-Type ` int, errorCode int, `Generation (TWh)` int, `a.b` int")
    assert cleanse.standardize_column_names(df).columns == ["area_type", "errorcode", "generation_(twh)", "a.b"]
    twice = cleanse.standardize_column_names(cleanse.standardize_column_names(df))
    assert twice.columns == cleanse.standardize_column_names(df).columns


def test_standardize_names_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a-b` int")
    with pytest.raises(ValueError):
        cleanse.standardize_column_names(df)


def test_rename_swaps_without_duplicates(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    out = cleanse.rename_columns(df, {"a": "b", "B": "a"})
    assert out.columns == ["b", "a"] and out.collect()[0] == (1, 2)
    with pytest.raises(ValueError):
        cleanse.rename_columns(df, {"zzz": "y"}, strict=True)
    assert cleanse.rename_columns(df, {"zzz": "y"}).columns == ["a", "b"]


def test_drop_incomplete_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None)], "x double, s string")
    assert cleanse.drop_incomplete(df, ["x"]).count() == 2
    assert cleanse.drop_incomplete(df, ["x", "s"]).count() == 1


def test_missing_counts_nan_only_in_float_columns(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, None)], "x double, s string")
    row = df.select(F.count_if(cleanse.missing(df, "x")), F.count_if(cleanse.missing(df, "s"))).collect()[0]
    assert tuple(row) == (2, 1)
    assert math.isnan(df.collect()[0]["x"])


def test_measures_skip_deduplication_on_distinct_input(spark):
    from tests.conftest import scale_dir
    from voltlake.plans import telemetry
    from voltlake.sources.tables import load

    grid = load(spark, scale_dir("sf0.001"), "grid_readings")
    once = telemetry.substation_day_load(grid)
    silver = telemetry.substation_day_load(grid.distinct(), deduplicated=True)
    assert once.exceptAll(silver).count() == 0 and silver.exceptAll(once).count() == 0


def test_exact_median_over_several_tasks(spark):
    rng = random.Random(6)
    for coalesce in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        for n in (0, 1, 2, 301, 400):
            values = [rng.choice([5.0, rng.uniform(-9, 9)]) for _ in range(n)]
            df = spark.createDataFrame([(v,) for v in [*values, None, math.nan]], "v double")
            assert cleanse.exact_median(df, "v") == (statistics.median_low(values) if n else None)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_large_tables_are_deduplicated_by_more_tasks(spark, monkeypatch):
    from voltlake.operators import cleanse, profile

    nan = float("nan")
    # Made-up rows: copies that differ only in how zero and NaN are written, and nulls.
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("b", nan), ("b", -nan), (None, None), (None, None), ("c", 1.0)] * 10, "k string, v double")
    monkeypatch.setattr(cleanse, "ROWS_PER_TASK", 2)
    assert cleanse.dedup_exact(rows).rdd.getNumPartitions() == 35
    assert cleanse.dedup_exact(rows).count() == 4
    assert tuple(profile.duplicate_summary(rows).first()) == (70, 4, 66)


def test_reports_deal_large_tables_to_more_tasks(spark, monkeypatch):
    from tests.conftest import assert_matches_sql, duck, scale_dir
    from voltlake.operators import cleanse
    from voltlake.plans import telemetry, usage

    monkeypatch.setattr(cleanse, "ROWS_PER_TASK", 200)
    con = duck(scale_dir("odd"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job, sql in ((usage.energy_subtotals, usage.ENERGY_SUBTOTALS_SQL), (telemetry.tamper_alert_meters, telemetry.TAMPER_ALERT_METERS_SQL)):
            found = job(spark, scale_dir("odd"))
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "REPARTITION_BY_NUM" in plan and "SortMergeJoin" not in plan and "Expand" not in plan
            assert_matches_sql(found, con, sql)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
