"""Catalogued schemas of the utility entities.

Loaders bind landed files to these types by header name, so a file whose
columns are renamed or reordered fails instead of shifting values between
columns.  ``rated_kva`` is a double because ratings such as 37.5 kVA exist.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, DT, I, B, TS = StringType(), DoubleType(), DateType(), IntegerType(), BooleanType(), TimestampNTZType()

POWER_PLANTS = _schema(("plant_id", S), ("provider_id", S), ("type", S), ("capacity_mw", D))

SCADA_DMS = _schema(("system_id", S), ("provider_id", S), ("function", S), ("control_center", S))

AMI_HEAD_ENDS = _schema(
    ("hes_id", S), ("network_type", S), ("coverage_area", S), ("dms_system_id", S)
)

SUBSTATIONS = _schema(
    ("substation_id", S),
    ("substation_type", S),
    ("location", S),
    ("voltage_kv", D),
    ("source_type", S),
    ("source_id", S),
    ("scada_id", S),
    ("voltage", D),
    ("current_capacity", D),
    ("temperature", D),
    ("operator_status", S),
    ("errorCode", I),
)

POWER_TRANSFORMERS = _schema(("transformer_id", S), ("substation_id", S), ("capacity_mva", D))

DISTRIBUTION_NETWORKS = _schema(
    ("network_id", S), ("substation_id", S), ("feeder_type", S), ("scada_id", S)
)

DISTRIBUTION_TRANSFORMERS = _schema(("transformer_id", S), ("network_id", S), ("rated_kva", D))

CONSUMERS = _schema(("consumer_id", S), ("account_type", S), ("address", S))

SMART_METERS = _schema(
    ("meter_id", S),
    ("transformer_id", S),
    ("consumer_id", S),
    ("hes_id", S),
    ("install_date", DT),
    ("reading_date", DT),
    ("comm_protocol", S),
)

GRID_READINGS = _schema(
    ("substation_id", S),
    ("country", S),
    ("city", S),
    ("reading_date", DT),
    ("active_load_mw", D),
    ("renewable_generation_mw", D),
    ("bus_voltage_kv", D),
    ("grid_frequency_hz", D),
    ("thd_pct", D),
    ("locational_marginal_price_mwh", D),
    ("grid_stability_index", D),
    ("breaker_status", S),
    ("received_at", TS),
)

METER_READINGS = _schema(
    ("meter_id", S),
    ("substation_id", S),
    ("country", S),
    ("city", S),
    ("reading_date", DT),
    ("active_power_kwh", D),
    ("reactive_power_kvarh", D),
    ("power_factor", D),
    ("peak_demand_kw", D),
    ("tariff_rate_code", S),
    ("temperature_c", D),
    ("tamper_alert", I),
    ("received_at", TS),
)

GENERATION_YEARLY = _schema(
    ("area", S),
    ("iso_3_code", S),
    ("year", I),
    ("area_type", S),
    ("electricity_source", S),
    ("is_aggregated_source", B),
    ("generation_twh", D),
    ("generation_yoy_change_twh", D),
    ("generation_yoy_change_pct", D),
    ("share_of_generation_pct", D),
    ("emissions_mtco2e", D),
    ("emissions_yoy_change_mtco2e", D),
    ("share_of_emissions_pct", D),
    ("emissions_intensity_gco2e_per_kwh", D),
    ("continent", S),
    ("ember_region", S),
    ("eu_member", I),
    ("oecd_member", I),
    ("g20_member", I),
    ("g7_member", I),
    ("asean_member", I),
)

ENTITY_SCHEMAS: dict[str, StructType] = {
    "power_plants": POWER_PLANTS,
    "scada_dms": SCADA_DMS,
    "ami_head_ends": AMI_HEAD_ENDS,
    "substations": SUBSTATIONS,
    "power_transformers": POWER_TRANSFORMERS,
    "distribution_networks": DISTRIBUTION_NETWORKS,
    "distribution_transformers": DISTRIBUTION_TRANSFORMERS,
    "consumers": CONSUMERS,
    "smart_meters": SMART_METERS,
    "grid_readings": GRID_READINGS,
    "meter_readings": METER_READINGS,
    "generation_yearly": GENERATION_YEARLY,
}

# The landed tables every multi-table profile covers, in catalogue order.
LANDED_TABLES: tuple[str, ...] = (
    "substations",
    "power_transformers",
    "distribution_networks",
    "distribution_transformers",
    "consumers",
    "smart_meters",
    "scada_dms",
    "ami_head_ends",
    "power_plants",
    "grid_readings",
    "meter_readings",
    "generation_yearly",
)
