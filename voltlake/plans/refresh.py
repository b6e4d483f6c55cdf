"""The scheduled medallion refresh: bronze copies, silver tables deduplicated
once, and gold measures computed from silver.

Each gold measure on the reading tables needs distinct rows.  Computing them
one job at a time repeats a full shuffle of the reading table per measure;
this refresh pays that shuffle once, when writing silver, and every gold
measure then reads the stored distinct rows (``deduplicated=True``).  Silver
readings are partitioned by reading date, so date-bounded reads prune files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_exact
from voltlake.operators.profile import union_all
from voltlake.plans import assets, telemetry
from voltlake.sources.schemas import LANDED_TABLES
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse

READINGS = ("grid_readings", "meter_readings")


def _written(warehouse: Warehouse, layer: str, entity: str) -> DataFrame:
    return warehouse.read(layer, entity).groupBy().count().select(
        F.lit(layer).alias("layer"), F.lit(entity).alias("table_name"), F.col("count").alias("row_count")
    )


def medallion_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh bronze, silver and gold; returns (layer, table_name, row_count) per table written.

    * bronze: every delivered table, unchanged;
    * silver: distinct grid and meter readings (partitioned by reading date)
      and the latest snapshot of every smart meter;
    * gold: daily substation load, monthly meter consumption, meter cycle
      features (from silver readings) and meter lineage.
    """
    wh = warehouse or Warehouse.for_run(spark, "refresh")
    written = []
    for table in LANDED_TABLES:
        wh.write(load(spark, source_dir, table), "bronze", table)
        written.append(("bronze", table))
    for table in READINGS:
        wh.write(dedup_exact(wh.read("bronze", table)), "silver", table, partition_by=["reading_date"])
        written.append(("silver", table))
    wh.write(assets.latest_snapshots(wh.read("bronze", "smart_meters")), "silver", "smart_meters")
    written.append(("silver", "smart_meters"))

    grid, meters = wh.read("silver", "grid_readings"), wh.read("silver", "meter_readings")
    gold = {
        "daily_substation_load": telemetry.substation_day_load(grid, deduplicated=True),
        "monthly_meter_consumption": telemetry.meter_month_consumption(meters, deduplicated=True),
        "meter_cycle_features": telemetry.cycle_features(meters, deduplicated=True),
        "meter_lineage": assets.lineage(
            wh.read("silver", "smart_meters"), wh.read("bronze", "consumers"),
            wh.read("bronze", "distribution_transformers"), wh.read("bronze", "distribution_networks"),
            wh.read("bronze", "substations"), wh.read("bronze", "scada_dms"),
            wh.read("bronze", "ami_head_ends"), wh.read("bronze", "power_plants"),
        ),
    }
    for name, df in gold.items():
        wh.write(df, "gold", name)
        written.append(("gold", name))
    return union_all([_written(wh, layer, entity) for layer, entity in written])


MEDALLION_REFRESH_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in LANDED_TABLES]
    + [f"SELECT 'silver', '{t}', count(*) FROM (SELECT DISTINCT * FROM {t})" for t in READINGS]
    + ["SELECT 'silver', 'smart_meters', count(DISTINCT meter_id) FROM smart_meters"]
    + [
        "SELECT 'gold', 'daily_substation_load', count(*) FROM (SELECT DISTINCT substation_id, reading_date FROM grid_readings)",
        "SELECT 'gold', 'monthly_meter_consumption', count(*) FROM "
        "(SELECT DISTINCT meter_id, date_trunc('month', reading_date) FROM meter_readings)",
        "SELECT 'gold', 'meter_cycle_features', count(*) FROM (SELECT DISTINCT meter_id, reading_date FROM meter_readings)",
        "SELECT 'gold', 'meter_lineage', count(DISTINCT meter_id) FROM smart_meters",
    ]
)
