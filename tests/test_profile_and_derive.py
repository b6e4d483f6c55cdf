"""Profiles, previews and derived column expressions on hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from voltlake.functions import derive
from voltlake.operators.profile import column_stats, preview, value_counts


def test_value_counts_with_and_without_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()] == [("a", 2, 1)]
    both = {r["value"]: r["count"] for r in value_counts(df, "v", dropna=False, rank=False).collect()}
    assert both == {"a": 2, None: 1}


def test_missing_percentage_of_empty_table_is_null(spark):
    df = spark.createDataFrame([], "x double, s string")
    rows = column_stats(df).collect()
    assert [r["missing_count"] for r in rows] == [0, 0]
    assert all(r["missing_pct"] is None for r in rows)


def test_column_stats_positions_and_counts(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "")], "x double, s string")
    got = {r["column_name"]: (r["position"], r["non_null_count"], r["missing_count"]) for r in column_stats(df).collect()}
    assert got == {"x": (1, 1, 2), "s": (2, 2, 1)}


def test_preview_is_ordered_and_ranked(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (None, "z"), (2, "b")], "k int, v string")
    rows = preview(df, 3, ["k", "v"]).collect()
    assert [(r["rank"], r["k"]) for r in rows] == [(1, None), (2, 1), (3, 2)]


def test_reactive_energy_and_peak_factor(spark):
    df = spark.createDataFrame([(100.0, 0.8), (100.0, 1.0), (100.0, 0.0), (100.0, None), (0.0, 0.9)], "kwh double, pf double")
    out = df.select(derive.reactive_energy(F.col("kwh"), F.col("pf")).alias("r"),
                    derive.peak_factor(F.lit(10.0), F.col("kwh")).alias("p")).collect()
    assert out[0]["r"] == pytest.approx(75.0)
    assert out[1]["r"] == 0.0
    assert out[2]["r"] is None and out[3]["r"] is None
    assert out[0]["p"] == pytest.approx(3.0) and out[4]["p"] is None


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.5,), (None,), (float("nan"),)], "x double")
    out = [r[0] for r in df.select(derive.round_half_even(F.col("x"), 2)).collect()]
    assert out[:2] == [0.12, 1.0]
    assert df.select(derive.round_half_even(F.col("x"), 0)).collect()[2][0] == 2.0
    assert out[3] is None and math.isnan(out[4])


def test_surrogate_key_never_truncates(spark):
    df = spark.createDataFrame([(7,), (12345,)], "n long")
    got = [r[0] for r in df.select(derive.surrogate_key("SD-", F.col("n"), 4)).collect()]
    assert got == ["SD-0007", "SD-12345"]


def test_derived_label_and_address(spark):
    df = spark.createDataFrame([("UP-0001", "DMS"), ("UP0002", "SCADA")], "p string, f string")
    got = [r[0] for r in df.select(derive.derived_label(F.col("p"), F.col("f"))).collect()]
    assert got == ["0001-Control-DMS", "-Control-SCADA"]
    # Made-up address with a quote and a non-ASCII town name.
    addr = '12 O"Neil St, Zürich, North Dakota 01234'
    a = spark.createDataFrame([(addr,)], "a string")
    parts = [derive.address_part(F.col("a"), i) for i in range(1, 6)]
    assert a.select(derive.compose_address(*parts)).collect()[0][0] == addr


def test_billing_and_date_helpers(spark):
    df = spark.createDataFrame([(0, 31), (2, 30)], "k int, days int")
    got = [str(r[0]) for r in df.select(derive.billing_cycle_date("2026-07-30", F.col("k"), F.col("days"))).collect()]
    assert got == ["2026-07-30", "2026-05-31"]
    u = spark.createDataFrame([(1e-12,), (0.999999999,)], "u double")
    dates = [str(r[0]) for r in u.select(derive.date_in_range(F.col("u"), "2015-01-01", "2023-12-31")).collect()]
    assert dates == ["2015-01-01", "2023-12-30"]


def test_keyed_uniform_is_repeatable_and_open(spark):
    df = spark.range(0, 20000, numPartitions=7)
    a = df.select("id", derive.keyed_uniform("s", F.col("id")).alias("u"))
    b = spark.range(0, 20000, numPartitions=3).select("id", derive.keyed_uniform("s", F.col("id")).alias("u"))
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).collect()[0]
    assert 0 < stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.01


def test_late_rule_and_delay(spark):
    df = spark.createDataFrame([("2024-01-01", "2024-01-08 00:00:00"), ("2024-01-01", "2024-01-08 00:00:01")],
                               "d string, r string").select(F.to_date("d").alias("d"), F.to_timestamp_ntz("r").alias("r"))
    out = df.select(derive.is_late(F.col("r"), F.col("d")), derive.late_delay_hours(F.col("r"), F.col("d"))).collect()
    assert [r[0] for r in out] == [False, True]
    assert out[0][1] == 168.0


def test_peak_demand_and_renewable_output(spark):
    df = spark.createDataFrame([(300.0, 1.5, 0.25)], "kwh double, f double, s double")
    row = df.select(derive.peak_demand(F.col("kwh"), F.col("f")), derive.renewable_output(F.col("kwh"), F.col("s"))).collect()[0]
    assert tuple(row) == (15.0, 75.0)
    back = df.select(derive.peak_factor(derive.peak_demand(F.col("kwh"), F.col("f")), F.col("kwh"))).collect()[0][0]
    assert back == pytest.approx(1.5)


def test_measure_by_category_medians(spark):
    from voltlake.operators.profile import measure_by_category

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), (None, 5.0), ("a", None)], "c string, v double")
    for mode in ("exact", "approx"):
        got = {r["c"]: (r["n_values"], r["min"], r["median"], r["max"]) for r in measure_by_category(df, "c", "v", mode).collect()}
        assert got == {"a": (4, 1.0, 2.0, 4.0), None: (1, 5.0, 5.0, 5.0)}
    with pytest.raises(ValueError):
        measure_by_category(df, "c", "v", "mean")


def test_voltage_deviation_on_made_up_rows(spark):
    from voltlake.plans.assets import voltage_deviation

    rows = [
        ("SS-1", "Distribution", 25.0, 25.5), ("SS-1", "Distribution", 25.0, 25.5),
        ("SS-2", "Transmission", 115.0, 100.0), ("SS-3", "Distribution", 12.0, float("nan")),
        ("SS-4", "Distribution", 0.0, 1.0), ("SS-5", "Distribution", 4.0, None),
    ]
    df = spark.createDataFrame(rows, "substation_id string, substation_type string, voltage_kv double, voltage double")
    got = {r["substation_id"]: (r["deviation_pct"], r["out_of_band"]) for r in voltage_deviation(df).collect()}
    assert set(got) == {"SS-1", "SS-2", "SS-4"}
    assert got["SS-1"][0] == pytest.approx(2.0) and got["SS-1"][1] is False
    assert got["SS-2"][0] == pytest.approx(-13.043478, rel=1e-6) and got["SS-2"][1] is True
    assert got["SS-4"] == (None, False)
