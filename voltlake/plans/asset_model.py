"""The asset tables in silver, with every reference intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_exact
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse

SOURCES = {"POWER_PLANT": "power_plants", "RENEWABLE_SOURCE": "renewable_sources", "ENERGY_STORAGE": "energy_storage"}
#: Each table after its parents, with the table that every reference names; source_id names one by source_type.
REFERENCES: dict[str, dict[str, str | dict[str, str]]] = {
    "utility_providers": {},
    "renewable_sources": {},
    "energy_storage": {},
    "consumers": {},
    "power_plants": {"provider_id": "utility_providers"},
    "data_mgmt_systems": {"provider_id": "utility_providers"},
    "scada_dms": {"provider_id": "utility_providers"},
    "ami_head_ends": {"dms_system_id": "data_mgmt_systems"},
    "substations": {"scada_id": "scada_dms", "source_id": SOURCES},
    "power_transformers": {"substation_id": "substations"},
    "distribution_networks": {"substation_id": "substations", "scada_id": "scada_dms"},
    "distribution_transformers": {"network_id": "distribution_networks"},
    "smart_meters": {"transformer_id": "distribution_transformers", "consumer_id": "consumers", "hes_id": "ami_head_ends"},
}


def delivered_keys(kept: DataFrame, set_aside: DataFrame | None = None) -> DataFrame:
    """``key`` and ``kept`` for every delivered row's first column: whether a row with it was kept."""
    keys = kept.select(F.col(kept.columns[0]).alias("key"), F.lit(True).alias("kept"))
    if set_aside is not None:
        keys = keys.unionByName(set_aside.select(F.col(kept.columns[0]).alias("key"), F.lit(False).alias("kept")))
    return keys.groupBy("key").agg(F.max("kept").alias("kept"))


def check_references(rows: DataFrame, references: dict[str, str | dict[str, str]], keys: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failures``: the ``column``, ``parent_key`` and ``parent_exists`` of each reference without a kept parent."""
    names = rows.columns
    failures = []
    for column, parent in references.items():
        if isinstance(parent, str):
            found = keys[parent].select(F.col("key").alias("_key"), F.col("kept").alias(f"_kept_{column}"))
            rows = rows.join(found, F.col(column) == F.col("_key"), "left").drop("_key")
        else:
            each = [keys[t].select(F.lit(kind).alias("_kind"), F.col("key").alias("_key"), F.col("kept").alias(f"_kept_{column}")) for kind, t in parent.items()]
            found = each[0].unionByName(each[1]).unionByName(each[2])
            same = (F.col(column) == F.col("_key")) & (F.col("source_type") == F.col("_kind"))
            rows = rows.join(found, same, "left").drop("_key", "_kind")
        kept = F.col(f"_kept_{column}")
        failure = F.struct(F.lit(column).alias("column"), F.col(column).alias("parent_key"), kept.isNotNull().alias("parent_exists"))
        failures.append(F.when(~F.coalesce(kept, F.lit(False)), failure))
    return rows.select(*names, F.array_compact(F.array(*failures)).alias("failures"))


def publish_assets(tables: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write each asset table to silver without rows that lack a parent, and return the references that failed.

    Such rows go whole to silver ``<table>_quarantine``, with their ``failures``.  Tables are
    published after their parents, so all that lies beneath a row set aside is set aside too.
    """
    keys: dict[str, DataFrame] = {}
    reports = []
    for table, references in REFERENCES.items():
        rows = dedup_exact(tables[table])
        if not references:
            warehouse.write(rows, "silver", table)
            keys[table] = delivered_keys(warehouse.read("silver", table))
            continue
        quarantine = f"{table}_quarantine"
        with warehouse.staged(check_references(rows, references, keys)) as checked:
            warehouse.write(checked.where("size(failures) = 0").drop("failures"), "silver", table)
            warehouse.write(checked.where("size(failures) > 0"), "silver", quarantine)
        set_aside = warehouse.read("silver", quarantine)
        keys[table] = delivered_keys(warehouse.read("silver", table), set_aside)
        failed = set_aside.select(F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("row_key"), F.explode("failures").alias("f"))
        reports.append(failed.select("table_name", "row_key", F.col("f.column").alias("column_name"), "f.parent_key", "f.parent_exists"))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report.distinct()


def asset_model_silver(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return publish_assets({t: load(spark, source_dir, t) for t in REFERENCES}, warehouse or Warehouse.for_run(spark, "assets"))


ASSET_MODEL_SILVER_SQL = """
        WITH pp AS (SELECT DISTINCT *, provider_id IN (SELECT provider_id FROM utility_providers) AS ok FROM power_plants),
        dm AS (SELECT DISTINCT *, provider_id IN (SELECT provider_id FROM utility_providers) AS ok FROM data_mgmt_systems),
        sd AS (SELECT DISTINCT *, provider_id IN (SELECT provider_id FROM utility_providers) AS ok FROM scada_dms),
        he AS (SELECT DISTINCT *, dms_system_id IN (SELECT system_id FROM dm WHERE ok) AS ok FROM ami_head_ends),
        ss AS (SELECT DISTINCT *, scada_id IN (SELECT system_id FROM sd WHERE ok) AS ok1,
                      CASE source_type WHEN 'POWER_PLANT' THEN source_id IN (SELECT plant_id FROM pp WHERE ok)
                                       WHEN 'RENEWABLE_SOURCE' THEN source_id IN (SELECT source_id FROM renewable_sources)
                                       WHEN 'ENERGY_STORAGE' THEN source_id IN (SELECT storage_id FROM energy_storage) ELSE false END AS ok2
               FROM substations),
        pt AS (SELECT DISTINCT *, substation_id IN (SELECT substation_id FROM ss WHERE ok1 AND ok2) AS ok FROM power_transformers),
        dn AS (SELECT DISTINCT *, substation_id IN (SELECT substation_id FROM ss WHERE ok1 AND ok2) AS ok1,
                      scada_id IN (SELECT system_id FROM sd WHERE ok) AS ok2 FROM distribution_networks),
        dt AS (SELECT DISTINCT *, network_id IN (SELECT network_id FROM dn WHERE ok1 AND ok2) AS ok FROM distribution_transformers),
        sm AS (SELECT DISTINCT *, transformer_id IN (SELECT transformer_id FROM dt WHERE ok) AS ok1,
                      consumer_id IN (SELECT consumer_id FROM consumers) AS ok2, hes_id IN (SELECT hes_id FROM he WHERE ok) AS ok3 FROM smart_meters)
        SELECT 'power_plants' AS table_name, plant_id AS row_key, 'provider_id' AS column_name, provider_id AS parent_key, false AS parent_exists FROM pp WHERE NOT ok
        UNION SELECT 'data_mgmt_systems', system_id, 'provider_id', provider_id, false FROM dm WHERE NOT ok
        UNION SELECT 'scada_dms', system_id, 'provider_id', provider_id, false FROM sd WHERE NOT ok
        UNION SELECT 'ami_head_ends', hes_id, 'dms_system_id', dms_system_id, dms_system_id IN (SELECT system_id FROM dm) FROM he WHERE NOT ok
        UNION SELECT 'substations', substation_id, 'scada_id', scada_id, scada_id IN (SELECT system_id FROM sd) FROM ss WHERE NOT ok1
        UNION SELECT 'substations', substation_id, 'source_id', source_id, source_type = 'POWER_PLANT' AND source_id IN (SELECT plant_id FROM pp) FROM ss WHERE NOT ok2
        UNION SELECT 'power_transformers', transformer_id, 'substation_id', substation_id, substation_id IN (SELECT substation_id FROM ss) FROM pt WHERE NOT ok
        UNION SELECT 'distribution_networks', network_id, 'substation_id', substation_id, substation_id IN (SELECT substation_id FROM ss) FROM dn WHERE NOT ok1
        UNION SELECT 'distribution_networks', network_id, 'scada_id', scada_id, scada_id IN (SELECT system_id FROM sd) FROM dn WHERE NOT ok2
        UNION SELECT 'distribution_transformers', transformer_id, 'network_id', network_id, network_id IN (SELECT network_id FROM dn) FROM dt WHERE NOT ok
        UNION SELECT 'smart_meters', meter_id, 'transformer_id', transformer_id, transformer_id IN (SELECT transformer_id FROM dt) FROM sm WHERE NOT ok1
        UNION SELECT 'smart_meters', meter_id, 'consumer_id', consumer_id, false FROM sm WHERE NOT ok2
        UNION SELECT 'smart_meters', meter_id, 'hes_id', hes_id, hes_id IN (SELECT hes_id FROM he) FROM sm WHERE NOT ok3"""
