"""Each job against the SQL statement of its expected result, run by DuckDB over the same tables.

Runs on the ``odd`` tables (nulls, repeated rows and keys) and on sf0.001.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, duck, scale_dir
from voltlake.plans import asset_model, assets, derived, generation, pipelines, profiling, refresh, telemetry, usage, valuation

JOBS = [
    (telemetry.daily_substation_load, telemetry.DAILY_SUBSTATION_LOAD_SQL),
    (telemetry.monthly_meter_consumption, telemetry.MONTHLY_METER_CONSUMPTION_SQL),
    (telemetry.substation_meter_energy, telemetry.SUBSTATION_METER_ENERGY_SQL),
    (telemetry.price_weighted_load, telemetry.PRICE_WEIGHTED_LOAD_SQL),
    (telemetry.negative_price_intervals, telemetry.NEGATIVE_PRICE_INTERVALS_SQL),
    (telemetry.breaker_open_events, telemetry.BREAKER_OPEN_EVENTS_SQL),
    (telemetry.renewable_share, telemetry.RENEWABLE_SHARE_SQL),
    (telemetry.grid_reading_tuples, telemetry.GRID_READING_TUPLES_SQL),
    (telemetry.grid_frequency_anomalies, telemetry.GRID_FREQUENCY_ANOMALIES_SQL),
    (telemetry.price_load_regression, telemetry.PRICE_LOAD_REGRESSION_SQL),
    (telemetry.tamper_alert_meters, telemetry.TAMPER_ALERT_METERS_SQL),
    (telemetry.top_consuming_meters, telemetry.TOP_CONSUMING_METERS_SQL),
    (telemetry.late_reading_report, telemetry.LATE_READING_REPORT_SQL),
    (telemetry.meter_reading_gaps, telemetry.METER_READING_GAPS_SQL),
    (telemetry.meter_cycle_features, telemetry.METER_CYCLE_FEATURES_SQL),
    (refresh.medallion_refresh, refresh.MEDALLION_REFRESH_SQL),
    (assets.latest_meter_snapshot, assets.LATEST_METER_SNAPSHOT_SQL),
    (assets.meter_install_cohorts, assets.METER_INSTALL_COHORTS_SQL),
    (assets.head_end_protocol_mix, assets.HEAD_END_PROTOCOL_MIX_SQL),
    (assets.transformer_meter_load, assets.TRANSFORMER_METER_LOAD_SQL),
    (assets.substation_capacity_summary, assets.SUBSTATION_CAPACITY_SUMMARY_SQL),
    (assets.provider_asset_summary, assets.PROVIDER_ASSET_SUMMARY_SQL),
    (assets.resolve_substation_source, assets.RESOLVE_SUBSTATION_SOURCE_SQL),
    (assets.meter_lineage, assets.METER_LINEAGE_SQL),
    (assets.orphan_check, assets.ORPHAN_CHECK_SQL),
    (assets.primary_key_check, assets.PRIMARY_KEY_CHECK_SQL),
    (assets.cardinality_check, assets.CARDINALITY_CHECK_SQL),
    (assets.domain_check, assets.DOMAIN_CHECK_SQL),
    (assets.substation_voltage_deviation, assets.SUBSTATION_VOLTAGE_DEVIATION_SQL),
    (assets.outage_impact, assets.OUTAGE_IMPACT_SQL),
    (pipelines.consumers_silver, pipelines.CONSUMERS_SILVER_SQL),
    (generation.generation_subtotal_check, generation.GENERATION_SUBTOTAL_CHECK_SQL),
    (profiling.table_shapes, profiling.TABLE_SHAPES_SQL),
    (profiling.duplicate_counts, profiling.DUPLICATE_COUNTS_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.value_counts_with_nulls, profiling.VALUE_COUNTS_WITH_NULLS_SQL),
    (profiling.duplicate_rows, profiling.DUPLICATE_ROWS_SQL),
    (profiling.preview_rows, profiling.PREVIEW_ROWS_SQL),
    (profiling.dedup_exact_meter_readings, profiling.DEDUP_EXACT_METER_READINGS_SQL),
    (derived.reactive_energy, derived.REACTIVE_ENERGY_SQL),
    (derived.peak_demand_ratio, derived.PEAK_DEMAND_RATIO_SQL),
    (derived.round_measures, derived.ROUND_MEASURES_SQL),
    (derived.surrogate_key, derived.SURROGATE_KEY_SQL),
    (derived.derived_label, derived.DERIVED_LABEL_SQL),
    (derived.compose_address, derived.COMPOSE_ADDRESS_SQL),
    (derived.cross_expand, derived.CROSS_EXPAND_SQL),
    (derived.pair_one_to_one, derived.PAIR_ONE_TO_ONE_SQL),
    (generation.standardize_column_names, generation.STANDARDIZE_COLUMN_NAMES_SQL),
    (generation.drop_incomplete_generation, generation.DROP_INCOMPLETE_GENERATION_SQL),
    (generation.generation_silver, generation.GENERATION_SILVER_SQL),
    (generation.generation_gold, generation.GENERATION_GOLD_SQL),
    (generation.generation_trend_fit, generation.GENERATION_TREND_FIT_SQL),
    (generation.generation_by_continent, generation.GENERATION_BY_CONTINENT_SQL),
    (pipelines.substation_silver, pipelines.SUBSTATION_SILVER_SQL),
    (pipelines.meter_readings_silver, pipelines.METER_READINGS_SILVER_SQL),
    (pipelines.consumer_account_summary, pipelines.CONSUMER_ACCOUNT_SUMMARY_SQL),
    (pipelines.csv_sink, pipelines.CSV_SINK_SQL),
    (valuation.reading_price_asof, valuation.READING_PRICE_ASOF_SQL),
    (valuation.breaker_open_energy, valuation.BREAKER_OPEN_ENERGY_SQL),
    (usage.energy_subtotals, usage.ENERGY_SUBTOTALS_SQL),
    (usage.meter_energy_vee, usage.METER_ENERGY_VEE_SQL),
    (asset_model.asset_model_silver, asset_model.ASSET_MODEL_SILVER_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def source(request):
    path = scale_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_expected_sql(spark, source, job, sql):
    path, con = source
    assert_matches_sql(job(spark, path), con, sql)


def test_profile_grid_readings(spark, source):
    path, con = source
    df = profiling.profile_grid_readings(spark, path, show_rows=0)
    assert_matches_sql(df, con, profiling.PROFILE_GRID_READINGS_SQL)
