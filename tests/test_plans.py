"""Physical-plan properties: no Python evaluation, pushed filters, pruned columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import scale_dir
from voltlake.plans import assets, derived, telemetry

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


READ_ONLY_JOBS = [
    telemetry.daily_substation_load, telemetry.monthly_meter_consumption, telemetry.substation_meter_energy,
    telemetry.price_weighted_load, telemetry.negative_price_intervals, telemetry.breaker_open_events,
    telemetry.renewable_share, telemetry.grid_reading_tuples, telemetry.grid_frequency_anomalies,
    telemetry.price_load_regression, telemetry.tamper_alert_meters, telemetry.top_consuming_meters,
    telemetry.late_reading_report, telemetry.approx_distinct_meters_per_substation,
    telemetry.tariff_consumption_percentiles, telemetry.meter_reading_gaps, telemetry.meter_cycle_features,
    assets.meter_install_cohorts, assets.head_end_protocol_mix, assets.transformer_meter_load,
    assets.substation_capacity_summary, assets.provider_asset_summary, assets.resolve_substation_source,
    assets.orphan_check, assets.primary_key_check, assets.cardinality_check, assets.domain_check,
    assets.substation_voltage_deviation,
    derived.reactive_energy, derived.peak_demand_ratio, derived.round_measures, derived.derived_label,
    derived.compose_address, derived.pair_one_to_one,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_in_plan(spark, job):
    text = plan(job(spark, scale_dir("sf0.001")))
    assert not any(node in text for node in PY_NODES)


def test_row_filters_reach_the_scan(spark):
    text = plan(telemetry.breaker_open_events(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(breaker_status), EqualTo(breaker_status,OPEN)]" in text


def test_projection_is_pruned(spark):
    text = plan(derived.derived_label(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<system_id:string,provider_id:string,function:string>" in text


def test_command_line_runs_a_job(spark, tmp_path):
    from voltlake.__main__ import main, resolve

    assert resolve("telemetry.breaker_open_events") is telemetry.breaker_open_events
    out = str(tmp_path / "out")
    assert main(["derived.derived_label", scale_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
