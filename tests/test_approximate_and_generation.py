"""Approximate aggregates within their stated error, and generation renames and metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from voltlake.plans import generation, telemetry
from voltlake.sources.schemas import GENERATION_YEARLY
from voltlake.sources.tables import load


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_meters_error(spark, scale):
    src = scale_dir(scale)
    got = {r["substation_id"]: (r["approx_meters"], r["row_count"])
           for r in telemetry.approx_distinct_meters_per_substation(spark, src).collect()}
    m = load(spark, src, "meter_readings")
    exact = {r["substation_id"]: (r["d"], r["n"]) for r in
             m.groupBy("substation_id").agg(F.countDistinct("meter_id").alias("d"), F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, (approx, rows) in got.items():
        d, n = exact[key]
        assert rows == n
        assert abs(approx - d) <= 0.10 * d
    total_a, total_d = sum(v[0] for v in got.values()), sum(v[0] for v in exact.values())
    assert abs(total_a - total_d) <= 0.03 * total_d


def test_tariff_percentiles_rank_error(spark):
    src = scale_dir("sf0.01")
    out = telemetry.tariff_consumption_percentiles(spark, src).collect()
    m = load(spark, src, "meter_readings").distinct().where(F.col("tariff_rate_code").isNotNull())
    for r in out:
        values = sorted(x[0] for x in m.where(F.col("tariff_rate_code") == r["tariff_rate_code"])
                        .select("active_power_kwh").collect())
        n = len(values)
        assert r["readings"] == n
        for p, got in ((0.5, r["p50_kwh"]), (0.9, r["p90_kwh"]), (0.99, r["p99_kwh"])):
            target = math.ceil(p * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert got in values
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.001 * n + 1


def test_silver_renames_published_headers(spark):
    published = list(generation.BUSINESS_NAMES)
    published.remove("Electricity source")
    row = tuple(range(len(published)))
    raw = spark.createDataFrame([row], ", ".join(f"`{h}` int" for h in published))
    silver = generation.to_silver(raw, strict=True)
    assert silver.columns == generation.SILVER_COLUMNS
    with pytest.raises(ValueError):
        generation.to_silver(raw.drop("Year"), strict=True)
    assert "year" not in generation.to_silver(raw.drop("Year")).columns


def test_gold_metrics_on_made_up_rows(spark):
    cols = generation.SILVER_COLUMNS
    base = dict.fromkeys(cols)

    def row(area, year, source, gen, area_type="Country", aggregated=False):
        r = dict(base, area=area, year=year, electricity_source=source, generation_twh=gen,
                 area_type=area_type, is_aggregated_source=aggregated, emissions_mtco2e=1.0)
        return tuple(r[c] for c in cols)

    schema = GENERATION_YEARLY
    rows = [
        row("Aland ", 2020, "Coal", 30.0), row("Aland", 2020, "Coal", 30.0), row("Aland", 2020, "Wind", 10.0),
        row("Aland", 2021, "Coal", 0.0), row("Aland", 2023, "Coal", 5.0),
        row("Aland", 2020, "Fossil", 30.0, aggregated=True), row("Europe", 2020, "Coal", 99.0, area_type="Region"),
    ]
    out = {(r["area"], r["year"], r["electricity_source"]): r
           for r in generation.gold_metrics(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {("Aland", 2020, "Coal"), ("Aland", 2020, "Wind"), ("Aland", 2021, "Coal"), ("Aland", 2023, "Coal")}
    assert out[("Aland", 2020, "Coal")]["total_generation_twh"] == 40.0
    assert out[("Aland", 2020, "Coal")]["share_pct"] == 75.0
    assert out[("Aland", 2021, "Coal")]["prev_generation_twh"] == 30.0
    assert out[("Aland", 2021, "Coal")]["yoy_change_pct"] == pytest.approx(-100.0)
    assert out[("Aland", 2021, "Coal")]["share_pct"] is None
    assert out[("Aland", 2023, "Coal")]["prev_generation_twh"] is None
