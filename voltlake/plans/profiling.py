"""First-look profiles of the landed tables: shapes, column structure, missing
values, duplicates, frequencies and previews.

Multi-table profiles read each table once for all of its columns and union
the small per-table results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_exact
from voltlake.operators.profile import (
    column_stats,
    duplicate_rows as duplicate_members,
    duplicate_summary,
    preview,
    table_shape,
    union_all,
    value_counts as frequency,
)
from voltlake.sources.schemas import LANDED_TABLES
from voltlake.sources.tables import load

def _landed(spark: SparkSession, source_dir: str) -> list[tuple[str, DataFrame]]:
    return [(t, load(spark, source_dir, t)) for t in LANDED_TABLES]


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of every landed table."""
    return union_all([table_shape(df, name) for name, df in _landed(spark, source_dir)])


def _shape_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) AS row_count, "
        f"CAST((SELECT count(*) FROM (DESCRIBE {table})) AS INTEGER) AS column_count FROM {table}"
    )


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(_shape_sql(t) for t in LANDED_TABLES)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, type and present-value count of every column of every landed table."""
    return union_all([
        column_stats(df, name).select("table_name", "column_name", "position", "data_type", "non_null_count")
        for name, df in _landed(spark, source_dir)
    ])


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing-value count and percentage of every column of every landed table."""
    return union_all([
        column_stats(df, name).select("table_name", "column_name", "missing_count", "missing_pct")
        for name, df in _landed(spark, source_dir)
    ])


def duplicate_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus identical rows in every landed table."""
    return union_all([duplicate_summary(df, name) for name, df in _landed(spark, source_dir)])


def _dup_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, "
        f"count(*) AS distinct_rows, (SELECT count(*) FROM {table}) - count(*) AS surplus_copies "
        f"FROM (SELECT DISTINCT * FROM {table})"
    )


DUPLICATE_COUNTS_SQL = "\nUNION ALL\n".join(_dup_sql(t) for t in LANDED_TABLES)


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each tariff code in meter readings, most frequent first."""
    return frequency(load(spark, source_dir, "meter_readings"), "tariff_rate_code")


VALUE_COUNTS_SQL = """
SELECT tariff_rate_code AS value, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, tariff_rate_code) AS INTEGER) AS rank
FROM meter_readings WHERE tariff_rate_code IS NOT NULL GROUP BY tariff_rate_code
"""


def value_counts_with_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each consumer account type, missing values as their own group."""
    return frequency(load(spark, source_dir, "consumers"), "account_type", dropna=False, rank=False)


VALUE_COUNTS_WITH_NULLS_SQL = """
SELECT account_type AS value, count(*) AS count FROM consumers GROUP BY account_type
"""


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member of each group of identical grid telemetry rows."""
    return duplicate_members(load(spark, source_dir, "grid_readings"))


DUPLICATE_ROWS_SQL = """
SELECT g.*, c.copies FROM grid_readings g
JOIN (SELECT *, count(*) AS copies FROM grid_readings GROUP BY ALL HAVING count(*) > 1) c
ON g.substation_id IS NOT DISTINCT FROM c.substation_id AND g.country IS NOT DISTINCT FROM c.country
AND g.city IS NOT DISTINCT FROM c.city AND g.reading_date IS NOT DISTINCT FROM c.reading_date
AND g.active_load_mw IS NOT DISTINCT FROM c.active_load_mw
AND g.renewable_generation_mw IS NOT DISTINCT FROM c.renewable_generation_mw
AND g.bus_voltage_kv IS NOT DISTINCT FROM c.bus_voltage_kv AND g.grid_frequency_hz IS NOT DISTINCT FROM c.grid_frequency_hz
AND g.thd_pct IS NOT DISTINCT FROM c.thd_pct
AND g.locational_marginal_price_mwh IS NOT DISTINCT FROM c.locational_marginal_price_mwh
AND g.grid_stability_index IS NOT DISTINCT FROM c.grid_stability_index
AND g.breaker_status IS NOT DISTINCT FROM c.breaker_status AND g.received_at IS NOT DISTINCT FROM c.received_at
"""


def grid_first_look(grid: DataFrame, show_rows: int = 5) -> DataFrame:
    """One row: rows, columns, distinct substations and the reading-date span.

    Also prints the schema and shows the first ``show_rows`` rows, the
    analyst's first look; ``show_rows=0`` skips the printing.
    """
    if show_rows:
        grid.printSchema()
        grid.show(show_rows, truncate=False)
    return grid.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(grid.columns)).cast("int").alias("column_count"),
        F.countDistinct("substation_id").alias("distinct_substations"),
        F.min("reading_date").alias("first_reading_date"),
        F.max("reading_date").alias("last_reading_date"),
    )


def profile_grid_readings(spark: SparkSession, source_dir: str, show_rows: int = 5) -> DataFrame:
    """Size, schema and first rows of the grid telemetry table."""
    return grid_first_look(load(spark, source_dir, "grid_readings"), show_rows)


PROFILE_GRID_READINGS_SQL = """
SELECT count(*) AS row_count, CAST(13 AS INTEGER) AS column_count,
       count(DISTINCT substation_id) AS distinct_substations,
       min(reading_date) AS first_reading_date, max(reading_date) AS last_reading_date
FROM grid_readings
"""


def preview_rows(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first 20 meter readings by arrival, then meter, then the other columns."""
    meters = load(spark, source_dir, "meter_readings")
    order = ["received_at", "meter_id"] + [c for c in meters.columns if c not in ("received_at", "meter_id")]
    return preview(meters, n, order)


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at NULLS FIRST, meter_id NULLS FIRST, substation_id NULLS FIRST,
       country NULLS FIRST, city NULLS FIRST, reading_date NULLS FIRST, active_power_kwh NULLS FIRST,
       reactive_power_kvarh NULLS FIRST, power_factor NULLS FIRST, peak_demand_kw NULLS FIRST,
       tariff_rate_code NULLS FIRST, temperature_c NULLS FIRST, tamper_alert NULLS FIRST) AS INTEGER) AS rank, *
FROM meter_readings QUALIFY rank <= 20
"""


def dedup_exact_meter_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each identical meter reading row."""
    return dedup_exact(load(spark, source_dir, "meter_readings"))


DEDUP_EXACT_METER_READINGS_SQL = "SELECT DISTINCT * FROM meter_readings"
