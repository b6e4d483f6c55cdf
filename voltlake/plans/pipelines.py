"""Medallion pipelines for the utility entities: raw loads into bronze, and the
cleansing jobs that turn bronze into silver.

A raw load copies a landed CSV file unchanged into its bronze table, typed by
the entity's catalogued schema with the header checked by name, and reads
the stored table back.  A cleansing job reads bronze, drops exact repeats,
fills gaps by per-column rules (statistics from the deduplicated rows, in
one aggregation), normalises column names last, and overwrites silver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_by_key, dedup_exact, impute_nulls, standardize_column_names
from voltlake.sources.csv import has_line_breaks, read_csv_inferred, read_csv_typed, spread_unsplittable, write_csv
from voltlake.sources.entities import ENTITIES, landed_file
from voltlake.sources.schemas import ENTITY_SCHEMAS
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse
from voltlake.session import run_dir


def ingest_entity(
    spark: SparkSession,
    landed_path: str,
    entity: str,
    warehouse: Warehouse,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Load landed CSV / CSV.gz file(s) of ``entity`` into bronze, unchanged.

    The catalogued schema binds columns by header name, so a renamed or
    reordered header fails the load.  The table is overwritten, so a rerun
    replaces it.  Without ``line_breaks`` in fields, tasks can share a plain file;
    unless told, a scan finds out.  Returns the stored table.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, landed_path)
    df = read_csv_typed(spark, landed_path, ENTITY_SCHEMAS[entity], line_breaks)
    warehouse.write(spread_unsplittable(df, landed_path), "bronze", entity, mode="overwrite")
    return warehouse.read("bronze", entity)


def ingest_landed(spark: SparkSession, landing_dir: str, entity: str, warehouse: Warehouse) -> DataFrame:
    """Find ``entity``'s landed file by its spec's names and load it into bronze."""
    return ingest_entity(spark, landed_file(spark, landing_dir, entity), entity, warehouse)


def cleanse(
    df: DataFrame,
    strategy: Mapping[str, object],
    median: str = "approx",
) -> DataFrame:
    """Drop exact repeats, fill gaps per ``strategy``, then normalise column names."""
    return standardize_column_names(impute_nulls(dedup_exact(df), strategy, median=median))


def bronze_to_silver(
    warehouse: Warehouse,
    entity: str,
    strategy: Mapping[str, object],
    median: str = "approx",
) -> DataFrame:
    """Cleanse bronze ``entity`` into silver ``entity``; returns the stored silver table.

    The deduplicated rows feed two actions, the fill statistics and the silver
    write, so they are stored for the duration and deduplicated once.
    """
    with warehouse.staged(dedup_exact(warehouse.read("bronze", entity))) as distinct:
        silver = standardize_column_names(impute_nulls(distinct, strategy, median=median))
        warehouse.write(silver, "silver", entity, mode="overwrite")
    return warehouse.read("silver", entity)


def raw_load(spark: SparkSession, source_dir: str, entity: str, warehouse: Warehouse) -> None:
    """Store a delivered Parquet table as the entity's bronze table."""
    warehouse.write(load(spark, source_dir, entity), "bronze", entity, mode="overwrite")


# Substation field telemetry: mean voltage and temperature, lower-median
# current capacity, 'unknown' operator status and error code 0.
SUBSTATION_STRATEGY = ENTITIES["substations"].strategy


def substation_silver(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw substations -> bronze -> deduplicated, filled, renamed silver ``substations``."""
    wh = warehouse or Warehouse.for_run(spark, "substations")
    raw_load(spark, source_dir, "substations", wh)
    return bronze_to_silver(wh, "substations", SUBSTATION_STRATEGY, median="exact")


SUBSTATION_SILVER_SQL = """
WITH d AS (SELECT DISTINCT * FROM substations),
s AS (SELECT avg(voltage) FILTER (WHERE NOT isnan(voltage)) AS v,
             quantile_disc(current_capacity, 0.5) FILTER (WHERE NOT isnan(current_capacity)) AS c,
             avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS t FROM d)
SELECT substation_id, substation_type, location, voltage_kv, source_type, source_id, scada_id,
       CASE WHEN voltage IS NULL OR isnan(voltage) THEN s.v ELSE voltage END AS voltage,
       CASE WHEN current_capacity IS NULL OR isnan(current_capacity) THEN s.c ELSE current_capacity END AS current_capacity,
       CASE WHEN temperature IS NULL OR isnan(temperature) THEN s.t ELSE temperature END AS temperature,
       coalesce(operator_status, 'unknown') AS operator_status,
       coalesce("errorCode", 0) AS errorcode
FROM d, s
"""

# Meter readings: mean temperature, approximate median power factor, 'unknown' tariff.
METER_READINGS_STRATEGY = ENTITIES["meter_readings"].strategy


def meter_readings_silver(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bronze meter readings -> deduplicated, filled silver ``meter_readings``."""
    wh = warehouse or Warehouse.for_run(spark, "meter_readings")
    raw_load(spark, source_dir, "meter_readings", wh)
    return bronze_to_silver(wh, "meter_readings", METER_READINGS_STRATEGY, median="approx")


METER_READINGS_SILVER_SQL = """
WITH d AS (SELECT DISTINCT * FROM meter_readings),
s AS (SELECT avg(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS t,
             quantile_disc(power_factor, 0.5) FILTER (WHERE NOT isnan(power_factor)) AS p FROM d)
SELECT meter_id, substation_id, country, city, reading_date, active_power_kwh, reactive_power_kvarh,
       CASE WHEN power_factor IS NULL OR isnan(power_factor) THEN s.p ELSE power_factor END AS power_factor,
       peak_demand_kw, coalesce(tariff_rate_code, 'unknown') AS tariff_rate_code,
       CASE WHEN temperature_c IS NULL OR isnan(temperature_c) THEN s.t ELSE temperature_c END AS temperature_c,
       tamper_alert, received_at
FROM d, s
"""


def account_type_counts(consumers: DataFrame) -> DataFrame:
    """Distinct consumers per account type value as stored."""
    return consumers.groupBy("account_type").agg(F.countDistinct("consumer_id").alias("consumer_count"))


def consumer_account_summary(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Consumers through bronze CSV and silver, then counted per account type.

    Lands consumers as headered CSV in the bronze layer's folder, reads it back
    with type inference, drops exact repeats, fills a missing account type
    with ``unknown``, normalises names, overwrites silver ``consumers`` and
    counts the stored rows.
    """
    wh = warehouse or Warehouse.for_run(spark, "consumers")
    landing = f"{wh.location('bronze')}/landing/consumers"
    write_csv(load(spark, source_dir, "consumers"), landing, mode="overwrite")
    bronze = read_csv_inferred(spark, landing)
    silver = cleanse(bronze, {"account_type": "unknown"})
    wh.write(silver, "silver", "consumers", mode="overwrite")
    return account_type_counts(wh.read("silver", "consumers"))


CONSUMER_ACCOUNT_SUMMARY_SQL = """
SELECT coalesce(account_type, 'unknown') AS account_type, count(DISTINCT consumer_id) AS consumer_count
FROM (SELECT DISTINCT * FROM consumers) GROUP BY 1
"""


ACCOUNT_TYPES = ("Residential", "Commercial", "Industrial")

# '<premise>, <town>, <two-letter state> <5-digit zip>'; the premise may hold commas, the town none.
_PREMISE_AND_TOWN = r"(?s)\A(.*), ([^,]+), ([A-Z]{2}) ([0-9]{5})\z"


def uniform_account_type(value: Column) -> Column:
    """The account type in its usual spelling; ``unknown`` if null or blank, any other value trimmed."""
    trimmed = F.trim(value)
    out = F.when(F.coalesce(trimmed, F.lit("")) == "", "unknown")
    for name in ACCOUNT_TYPES:
        out = out.when(F.lower(trimmed) == name.lower(), name)
    return out.otherwise(trimmed)


def clean_consumers(consumers: DataFrame) -> DataFrame:
    """One row per consumer with a uniform account type and the address in parts.

    An address that doesn't end in town, state and zip is all premise.
    """
    address = F.trim("address")
    whole = address.rlike(_PREMISE_AND_TOWN)
    part = lambda i: F.when(whole, F.regexp_extract(address, _PREMISE_AND_TOWN, i))
    return dedup_by_key(consumers, ["consumer_id"]).select(
        "consumer_id",
        uniform_account_type(F.col("account_type")).alias("account_type"),
        F.coalesce(part(1), address).alias("premise"),
        part(2).alias("town"),
        part(3).alias("state"),
        part(4).alias("zip"),
    )


def consumers_silver(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw consumers cleansed into silver ``consumers``."""
    wh = warehouse or Warehouse.for_run(spark, "consumers")
    wh.write(clean_consumers(load(spark, source_dir, "consumers")), "silver", "consumers")
    return wh.read("silver", "consumers")


CONSUMERS_SILVER_SQL = r"""
WITH c AS (SELECT DISTINCT consumer_id, trim(account_type, ' ') AS kind, trim(address, ' ') AS address FROM consumers),
p AS (SELECT *, regexp_extract(address, '(?s)^(.*), ([^,]+), ([A-Z]{2}) ([0-9]{5})$', ['premise', 'town', 'state', 'zip']) AS x FROM c)
SELECT consumer_id,
       CASE WHEN coalesce(kind, '') = '' THEN 'unknown'
            WHEN lower(kind) IN ('residential', 'commercial', 'industrial') THEN upper(kind[1]) || lower(kind[2:])
            ELSE kind END AS account_type,
       CASE WHEN x.zip <> '' THEN x.premise ELSE address END AS premise,
       nullif(x.town, '') AS town, nullif(x.state, '') AS state, nullif(x.zip, '') AS zip
FROM p
"""


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as headered CSV parts into ``folder`` and read them back with its schema."""
    write_csv(df, folder, mode=mode)
    return read_csv_typed(spark, folder, df.schema)


def csv_sink(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Consumers written as a folder of headered CSV parts and read back."""
    target = folder or f"{run_dir(spark, 'csv_sink')}/consumers"
    return csv_round_trip(spark, load(spark, source_dir, "consumers"), target, "overwrite")


CSV_SINK_SQL = "SELECT * FROM consumers"


def append_batches(warehouse: Warehouse, entity: str, batches: list[tuple[DataFrame, str]]) -> DataFrame:
    """Write ``batches`` in order to bronze ``entity``, each with its own mode.

    Modes ignore case; anything but overwrite or append raises ValueError and
    appending to a missing table raises before writing.  Returns the table.
    """
    for df, mode in batches:
        warehouse.write(df, "bronze", entity, mode=mode)
    return warehouse.read("bronze", entity)
