"""The grid-asset hierarchy: meter snapshots, lineage, capacity and the star schema.

The hierarchy is a fixed-depth chain of many-to-one keys
(meter -> distribution transformer -> feeder -> substation -> control
system -> utility, plus consumer and head end), so every lookup is an
equi-join.  Children are aggregated to one row per parent before they meet
another child table, so counts and capacities are never multiplied.  The
three catalogue tables of fixed size (plants, control systems, head ends)
are broadcast after their row count is checked; joins between tables that
grow with the data are left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_exact, latest_by_key
from voltlake.operators.profile import union_all
from voltlake.operators.quality import Rule, cardinality_violations, key_violations, orphans, rule_violations
from voltlake.operators.relate import bounded_broadcast
from voltlake.sources.entities import ENTITIES
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse

# Largest row count of a catalogue dimension that is broadcast by hint.
DIMENSION_MAX_ROWS = 100_000


def small_dimension(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when its counted row count is within ``max_rows``."""
    return bounded_broadcast(df, df.count(), max_rows)


def latest_snapshots(smart_meters: DataFrame) -> DataFrame:
    """One row per meter_id: the snapshot with the greatest reading_date."""
    return latest_by_key(smart_meters, ["meter_id"], "reading_date")


# ------------------------------------------------------------------ snapshots

def latest_meter_snapshot(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the current meter table (silver ``smart_meters``) from the whole snapshot history.

    To merge single deliveries, see :func:`voltlake.plans.deliveries.merge_latest`.
    """
    wh = warehouse or Warehouse.for_run(spark, "meters")
    wh.write(latest_snapshots(load(spark, source_dir, "smart_meters")), "silver", "smart_meters")
    return wh.read("silver", "smart_meters")


LATEST_METER_SNAPSHOT_SQL = """
SELECT DISTINCT * FROM smart_meters
QUALIFY reading_date = max(reading_date) OVER (PARTITION BY meter_id)
"""


# ------------------------------------------------------------------- outages

def meters_beneath(
    smart_meters: DataFrame, consumers: DataFrame, transformers: DataFrame, feeders: DataFrame, substations: DataFrame
) -> DataFrame:
    """Per transformer, feeder, substation and source: the meters it supplies, by kind of consumer.

    Meters are counted per transformer first, so only those counts climb the
    hierarchy.  Where a parent has no row the chain ends.
    """
    kind = F.lower(F.trim("account_type")).alias("_kind")
    kinds = consumers.select(F.col("consumer_id").alias("_consumer"), kind).dropDuplicates(["_consumer"])
    current = latest_snapshots(smart_meters).select("transformer_id", "consumer_id")
    of = lambda name: F.count_if(F.col("_kind") == name).alias(name)
    counts = current.join(kinds, F.col("consumer_id") == F.col("_consumer"), "left").groupBy("transformer_id").agg(
        F.count(F.lit(1)).alias("meters"), of("residential"), of("commercial"), of("industrial")
    )
    chain = (
        counts.join(dedup_exact(transformers.select("transformer_id", F.col("network_id").alias("_feeder"))), "transformer_id")
        .join(dedup_exact(feeders.select("network_id", F.col("substation_id").alias("_substation"))),
              F.col("_feeder") == F.col("network_id"), "left")
        .join(dedup_exact(substations.select("substation_id", "source_id")), F.col("_substation") == F.col("substation_id"), "left")
    )
    levels = {"TRANSFORMER": "transformer_id", "FEEDER": "network_id", "SUBSTATION": "substation_id", "SOURCE": "source_id"}
    asset = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.col(v).alias("asset_id")) for k, v in levels.items()]))
    measures = ["meters", "residential", "commercial", "industrial"]
    return (
        chain.select(asset.alias("_asset"), *measures)
        .where("_asset.asset_id is not null")
        .groupBy("_asset.level", "_asset.asset_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def outage_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many meters lose supply if a source, substation, feeder or transformer fails."""
    tables = ("smart_meters", "consumers", "distribution_transformers", "distribution_networks", "substations")
    return meters_beneath(*[load(spark, source_dir, t) for t in tables])


OUTAGE_IMPACT_SQL = """
WITH m AS (SELECT DISTINCT meter_id, transformer_id, consumer_id FROM
             (SELECT * FROM smart_meters QUALIFY reading_date = max(reading_date) OVER (PARTITION BY meter_id))),
c AS (SELECT DISTINCT consumer_id, lower(trim(account_type)) AS kind FROM consumers),
t AS (SELECT DISTINCT transformer_id, network_id FROM distribution_transformers),
f AS (SELECT DISTINCT network_id, substation_id FROM distribution_networks),
s AS (SELECT DISTINCT substation_id, source_id FROM substations),
x AS (SELECT m.meter_id, c.kind, t.transformer_id, f.network_id, s.substation_id, s.source_id
      FROM m LEFT JOIN c USING (consumer_id) LEFT JOIN t ON t.transformer_id = m.transformer_id
      LEFT JOIN f ON f.network_id = t.network_id LEFT JOIN s ON s.substation_id = f.substation_id),
a AS (SELECT 'TRANSFORMER' AS level, transformer_id AS asset_id, meter_id, kind FROM x
      UNION ALL SELECT 'FEEDER', network_id, meter_id, kind FROM x
      UNION ALL SELECT 'SUBSTATION', substation_id, meter_id, kind FROM x
      UNION ALL SELECT 'SOURCE', source_id, meter_id, kind FROM x)
SELECT level, asset_id, count(DISTINCT meter_id) AS meters,
       count(DISTINCT meter_id) FILTER (WHERE kind = 'residential') AS residential,
       count(DISTINCT meter_id) FILTER (WHERE kind = 'commercial') AS commercial,
       count(DISTINCT meter_id) FILTER (WHERE kind = 'industrial') AS industrial
FROM a WHERE asset_id IS NOT NULL GROUP BY ALL
"""


# ----------------------------------------------------------- cohorts and mix

def install_cohorts(smart_meters: DataFrame) -> DataFrame:
    """Meters per (install year, comm protocol) over each meter's latest snapshot."""
    return (
        latest_snapshots(smart_meters)
        .groupBy(F.year("install_date").alias("install_year"), "comm_protocol")
        .agg(F.countDistinct("meter_id").alias("meters"))
    )


def meter_install_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of meters by install year and communication protocol."""
    return install_cohorts(load(spark, source_dir, "smart_meters"))


METER_INSTALL_COHORTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM smart_meters QUALIFY reading_date = max(reading_date) OVER (PARTITION BY meter_id))
SELECT CAST(year(install_date) AS INTEGER) AS install_year, comm_protocol, count(DISTINCT meter_id) AS meters
FROM s GROUP BY ALL
"""


def protocol_mix(smart_meters: DataFrame, head_ends: DataFrame) -> DataFrame:
    """Meters per (hes_id, comm_protocol) with the head end's network type."""
    mix = latest_snapshots(smart_meters).groupBy("hes_id", "comm_protocol").agg(
        F.countDistinct("meter_id").alias("meters")
    )
    he = small_dimension(dedup_exact(head_ends.select("hes_id", "network_type")))
    return mix.join(he, "hes_id", "left").select("hes_id", "comm_protocol", "meters", "network_type")


def head_end_protocol_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meters per head end and protocol, beside the head end's network type."""
    return protocol_mix(load(spark, source_dir, "smart_meters"), load(spark, source_dir, "ami_head_ends"))


HEAD_END_PROTOCOL_MIX_SQL = """
WITH s AS (SELECT DISTINCT * FROM smart_meters QUALIFY reading_date = max(reading_date) OVER (PARTITION BY meter_id)),
m AS (SELECT hes_id, comm_protocol, count(DISTINCT meter_id) AS meters FROM s GROUP BY ALL),
h AS (SELECT DISTINCT hes_id, network_type FROM ami_head_ends)
SELECT m.hes_id, m.comm_protocol, m.meters, h.network_type FROM m LEFT JOIN h USING (hes_id)
"""


def transformer_load(transformers: DataFrame, smart_meters: DataFrame) -> DataFrame:
    """Per distribution transformer: meters on it (latest snapshots) against its rating.  Repeated rows count once."""
    counts = latest_snapshots(smart_meters).groupBy("transformer_id").agg(
        F.countDistinct("meter_id").alias("_meters")
    )
    meter_count = F.coalesce("_meters", F.lit(0)).cast("bigint")
    return dedup_exact(transformers).select("transformer_id", "rated_kva").join(counts, "transformer_id", "left").select(
        "transformer_id",
        "rated_kva",
        meter_count.alias("meter_count"),
        F.try_divide(F.col("rated_kva"), F.col("_meters").cast("double")).alias("kva_per_meter"),
    )


def transformer_meter_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meters served by each distribution transformer against its rating."""
    return transformer_load(
        load(spark, source_dir, "distribution_transformers"), load(spark, source_dir, "smart_meters")
    )


TRANSFORMER_METER_LOAD_SQL = """
WITH s AS (SELECT DISTINCT * FROM smart_meters QUALIFY reading_date = max(reading_date) OVER (PARTITION BY meter_id)),
c AS (SELECT transformer_id, count(DISTINCT meter_id) AS n FROM s GROUP BY transformer_id)
SELECT d.transformer_id, d.rated_kva, coalesce(c.n, 0) AS meter_count,
       CASE WHEN coalesce(c.n, 0) = 0 THEN NULL ELSE d.rated_kva / c.n END AS kva_per_meter
FROM (SELECT DISTINCT * FROM distribution_transformers) d LEFT JOIN c USING (transformer_id)
"""


# ------------------------------------------------------------------- capacity

def capacity_by_substation(
    substations: DataFrame,
    power_transformers: DataFrame,
    feeders: DataFrame,
    transformers: DataFrame,
) -> DataFrame:
    """Per substation: power transformers and capacity, feeders, and distribution
    transformers and rating beneath those feeders; each child table is
    aggregated to one row per substation before the joins."""
    subs = dedup_exact(substations.select("substation_id")).where(F.col("substation_id").isNotNull())
    pt = dedup_exact(power_transformers).groupBy("substation_id").agg(
        F.countDistinct("transformer_id").alias("power_transformer_count"),
        F.sum("capacity_mva").alias("total_capacity_mva"),
    )
    fd = dedup_exact(feeders)
    fc = fd.groupBy("substation_id").agg(F.countDistinct("network_id").alias("feeder_count"))
    feeder_of = fd.select("network_id", "substation_id").distinct()
    dt = (
        dedup_exact(transformers)
        .join(feeder_of, "network_id")
        .groupBy("substation_id")
        .agg(
            F.countDistinct("transformer_id").alias("distribution_transformer_count"),
            F.sum("rated_kva").alias("total_rated_kva"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        subs.join(pt, "substation_id", "left")
        .join(fc, "substation_id", "left")
        .join(dt, "substation_id", "left")
        .select(
            "substation_id",
            F.coalesce("power_transformer_count", zero).alias("power_transformer_count"),
            "total_capacity_mva",
            F.coalesce("feeder_count", zero).alias("feeder_count"),
            F.coalesce("distribution_transformer_count", zero).alias("distribution_transformer_count"),
            "total_rated_kva",
        )
    )


def substation_capacity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transformer capacity, feeders and distribution transformers per substation."""
    return capacity_by_substation(
        load(spark, source_dir, "substations"),
        load(spark, source_dir, "power_transformers"),
        load(spark, source_dir, "distribution_networks"),
        load(spark, source_dir, "distribution_transformers"),
    )


SUBSTATION_CAPACITY_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT substation_id FROM substations WHERE substation_id IS NOT NULL),
pt AS (SELECT substation_id, count(DISTINCT transformer_id) AS n, sum(capacity_mva) AS cap
       FROM (SELECT DISTINCT * FROM power_transformers) GROUP BY substation_id),
f AS (SELECT DISTINCT * FROM distribution_networks),
fc AS (SELECT substation_id, count(DISTINCT network_id) AS n FROM f GROUP BY substation_id),
dt AS (SELECT f2.substation_id, count(DISTINCT d.transformer_id) AS n, sum(d.rated_kva) AS kva
       FROM (SELECT DISTINCT * FROM distribution_transformers) d
       JOIN (SELECT DISTINCT network_id, substation_id FROM f) f2 USING (network_id)
       GROUP BY f2.substation_id)
SELECT s.substation_id, coalesce(pt.n, 0) AS power_transformer_count, pt.cap AS total_capacity_mva,
       coalesce(fc.n, 0) AS feeder_count, coalesce(dt.n, 0) AS distribution_transformer_count,
       dt.kva AS total_rated_kva
FROM s LEFT JOIN pt USING (substation_id) LEFT JOIN fc USING (substation_id) LEFT JOIN dt USING (substation_id)
"""


def assets_by_provider(
    scada: DataFrame, substations: DataFrame, feeders: DataFrame, plants: DataFrame
) -> DataFrame:
    """Per utility provider: control systems, substations and feeders they
    control, plants and plant capacity (each counted once)."""
    systems = small_dimension(dedup_exact(scada.select("system_id", "provider_id")))
    providers = (
        scada.select("provider_id").unionByName(plants.select("provider_id"))
        .where(F.col("provider_id").isNotNull())
        .distinct()
    )
    cs = systems.groupBy("provider_id").agg(F.countDistinct("system_id").alias("control_systems"))
    subs = (
        substations.select("substation_id", F.col("scada_id").alias("system_id"))
        .join(systems, "system_id")
        .groupBy("provider_id")
        .agg(F.countDistinct("substation_id").alias("substations"))
    )
    fds = (
        feeders.select("network_id", F.col("scada_id").alias("system_id"))
        .join(systems, "system_id")
        .groupBy("provider_id")
        .agg(F.countDistinct("network_id").alias("feeders"))
    )
    pl = dedup_exact(plants.select("plant_id", "provider_id", "capacity_mw")).groupBy("provider_id").agg(
        F.countDistinct("plant_id").alias("plants"), F.sum("capacity_mw").alias("plant_capacity_mw")
    )
    zero = F.lit(0).cast("bigint")
    return (
        providers.join(cs, "provider_id", "left")
        .join(subs, "provider_id", "left")
        .join(fds, "provider_id", "left")
        .join(pl, "provider_id", "left")
        .select(
            "provider_id",
            F.coalesce("control_systems", zero).alias("control_systems"),
            F.coalesce("substations", zero).alias("substations"),
            F.coalesce("feeders", zero).alias("feeders"),
            F.coalesce("plants", zero).alias("plants"),
            "plant_capacity_mw",
        )
    )


def provider_asset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control systems, substations, feeders and plants per utility provider."""
    return assets_by_provider(
        load(spark, source_dir, "scada_dms"),
        load(spark, source_dir, "substations"),
        load(spark, source_dir, "distribution_networks"),
        load(spark, source_dir, "power_plants"),
    )


PROVIDER_ASSET_SUMMARY_SQL = """
WITH sys AS (SELECT DISTINCT system_id, provider_id FROM scada_dms),
p AS (SELECT provider_id FROM scada_dms UNION SELECT provider_id FROM power_plants),
cs AS (SELECT provider_id, count(DISTINCT system_id) AS n FROM sys GROUP BY provider_id),
ss AS (SELECT sys.provider_id, count(DISTINCT s.substation_id) AS n FROM substations s JOIN sys ON s.scada_id = sys.system_id GROUP BY sys.provider_id),
fd AS (SELECT sys.provider_id, count(DISTINCT d.network_id) AS n FROM distribution_networks d JOIN sys ON d.scada_id = sys.system_id GROUP BY sys.provider_id),
pl AS (SELECT provider_id, count(DISTINCT plant_id) AS n, sum(capacity_mw) AS cap
       FROM (SELECT DISTINCT plant_id, provider_id, capacity_mw FROM power_plants) GROUP BY provider_id)
SELECT p.provider_id, coalesce(cs.n, 0) AS control_systems, coalesce(ss.n, 0) AS substations,
       coalesce(fd.n, 0) AS feeders, coalesce(pl.n, 0) AS plants, pl.cap AS plant_capacity_mw
FROM p LEFT JOIN cs USING (provider_id) LEFT JOIN ss USING (provider_id)
       LEFT JOIN fd USING (provider_id) LEFT JOIN pl USING (provider_id)
WHERE p.provider_id IS NOT NULL
"""


# -------------------------------------------------------------------- sources

def resolve_sources(substations: DataFrame, plants: DataFrame) -> DataFrame:
    """Each substation with the power plant feeding it, when its source type is
    POWER_PLANT and its source id names an existing plant."""
    subs = dedup_exact(substations.select("substation_id", "source_type", "source_id"))
    pl = small_dimension(
        dedup_exact(plants.select("plant_id", F.col("type").alias("plant_type"), "capacity_mw", "provider_id"))
    )
    cond = (subs["source_type"] == F.lit("POWER_PLANT")) & (subs["source_id"] == pl["plant_id"])
    return subs.join(pl, cond, "left").select(
        "substation_id",
        "source_type",
        "source_id",
        F.col("plant_id").isNotNull().alias("resolved"),
        "plant_type",
        "capacity_mw",
        "provider_id",
    )


def resolve_substation_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The generation asset feeding each substation."""
    return resolve_sources(load(spark, source_dir, "substations"), load(spark, source_dir, "power_plants"))


RESOLVE_SUBSTATION_SOURCE_SQL = """
WITH s AS (SELECT DISTINCT substation_id, source_type, source_id FROM substations),
p AS (SELECT DISTINCT plant_id, type AS plant_type, capacity_mw, provider_id FROM power_plants)
SELECT s.substation_id, s.source_type, s.source_id, p.plant_id IS NOT NULL AS resolved,
       p.plant_type, p.capacity_mw, p.provider_id
FROM s LEFT JOIN p ON s.source_type = 'POWER_PLANT' AND s.source_id = p.plant_id
"""


# -------------------------------------------------------------------- lineage

def grid_path(
    transformers: DataFrame,
    feeders: DataFrame,
    substations: DataFrame,
    scada: DataFrame,
    plants: DataFrame,
) -> DataFrame:
    """Per distribution transformer: its feeder, substation and the utilities
    reached through the feeder's control system, the substation's control
    system and the substation's plant.  A missing parent nulls everything
    reached through it."""
    systems = small_dimension(
        dedup_exact(scada.select(F.col("system_id"), F.col("provider_id")))
    )
    owners = small_dimension(
        dedup_exact(plants.select(F.col("plant_id"), F.col("provider_id").alias("plant_provider_id")))
    )
    feeder_dim = (
        dedup_exact(feeders.select("network_id", "feeder_type", "substation_id", "scada_id"))
        .join(systems.withColumnRenamed("provider_id", "feeder_provider_id"),
              F.col("scada_id") == F.col("system_id"), "left")
        .select("network_id", "feeder_type", "substation_id", "feeder_provider_id")
    )
    subs = dedup_exact(substations.select("substation_id", "substation_type", "scada_id", "source_type", "source_id"))
    sub_dim = (
        subs.join(systems.withColumnRenamed("provider_id", "substation_provider_id"),
                  F.col("scada_id") == F.col("system_id"), "left")
        .join(owners, (F.col("source_type") == F.lit("POWER_PLANT")) & (F.col("source_id") == F.col("plant_id")), "left")
        .select("substation_id", "substation_type", "substation_provider_id", "plant_provider_id")
    )
    return (
        dedup_exact(transformers.select("transformer_id", "rated_kva", "network_id"))
        .join(feeder_dim, "network_id", "left")
        .join(sub_dim, "substation_id", "left")
    )


def lineage(
    smart_meters: DataFrame,
    consumers: DataFrame,
    transformers: DataFrame,
    feeders: DataFrame,
    substations: DataFrame,
    scada: DataFrame,
    head_ends: DataFrame,
    plants: DataFrame,
) -> DataFrame:
    """One row per meter (latest snapshot) with consumer, transformer, feeder,
    substation, head end and the three provider paths, never reconciled."""
    meters = latest_snapshots(smart_meters).select("meter_id", "consumer_id", "transformer_id", "hes_id")
    cons = dedup_exact(consumers.select("consumer_id", "account_type"))
    he = small_dimension(dedup_exact(head_ends.select("hes_id", "network_type", "dms_system_id")))
    path = grid_path(transformers, feeders, substations, scada, plants)
    return (
        meters.join(cons, "consumer_id", "left")
        .join(path, "transformer_id", "left")
        .join(he, "hes_id", "left")
        .select(
            "meter_id", "consumer_id", "account_type", "transformer_id", "rated_kva", "network_id",
            "feeder_type", "substation_id", "substation_type", "hes_id", "network_type", "dms_system_id",
            "feeder_provider_id", "substation_provider_id", "plant_provider_id",
        )
    )


def _asset_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    names = ["smart_meters", "consumers", "distribution_transformers", "distribution_networks",
             "substations", "scada_dms", "ami_head_ends", "power_plants", "power_transformers"]
    return {n: load(spark, source_dir, n) for n in names}


def meter_lineage(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write and return the gold ``meter_lineage`` table: one row per meter."""
    t = _asset_tables(spark, source_dir)
    df = lineage(t["smart_meters"], t["consumers"], t["distribution_transformers"], t["distribution_networks"],
                 t["substations"], t["scada_dms"], t["ami_head_ends"], t["power_plants"])
    wh = warehouse or Warehouse.for_run(spark, "lineage")
    wh.write(df, "gold", "meter_lineage")
    return wh.read("gold", "meter_lineage")


METER_LINEAGE_SQL = """
WITH m AS (SELECT DISTINCT meter_id, consumer_id, transformer_id, hes_id FROM smart_meters
           QUALIFY reading_date = max(reading_date) OVER (PARTITION BY meter_id)),
c AS (SELECT DISTINCT consumer_id, account_type FROM consumers),
sys AS (SELECT DISTINCT system_id, provider_id FROM scada_dms),
pl AS (SELECT DISTINCT plant_id, provider_id FROM power_plants),
f AS (SELECT d.network_id, d.feeder_type, d.substation_id, sys.provider_id AS feeder_provider_id
      FROM (SELECT DISTINCT network_id, feeder_type, substation_id, scada_id FROM distribution_networks) d
      LEFT JOIN sys ON d.scada_id = sys.system_id),
s AS (SELECT s.substation_id, s.substation_type, sys.provider_id AS substation_provider_id, pl.provider_id AS plant_provider_id
      FROM (SELECT DISTINCT substation_id, substation_type, scada_id, source_type, source_id FROM substations) s
      LEFT JOIN sys ON s.scada_id = sys.system_id
      LEFT JOIN pl ON s.source_type = 'POWER_PLANT' AND s.source_id = pl.plant_id),
t AS (SELECT DISTINCT transformer_id, rated_kva, network_id FROM distribution_transformers),
h AS (SELECT DISTINCT hes_id, network_type, dms_system_id FROM ami_head_ends)
SELECT m.meter_id, m.consumer_id, c.account_type, m.transformer_id, t.rated_kva, t.network_id,
       f.feeder_type, f.substation_id, s.substation_type, m.hes_id, h.network_type, h.dms_system_id,
       f.feeder_provider_id, s.substation_provider_id, s.plant_provider_id
FROM m LEFT JOIN c USING (consumer_id)
       LEFT JOIN t USING (transformer_id)
       LEFT JOIN f ON t.network_id = f.network_id
       LEFT JOIN s ON f.substation_id = s.substation_id
       LEFT JOIN h ON m.hes_id = h.hes_id
"""


def build_star_schema(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Fact and dimension tables for analysis.

    * ``fact_meter_snapshot``: one row per distinct meter snapshot with its
      date key, consumer, transformer and head-end keys, and meter age.
    * ``dim_consumer``, ``dim_head_end``: the deduplicated parents.
    * ``dim_grid_asset``: one row per distribution transformer, flattened
      with its feeder, substation, the substation's power-transformer
      capacity (aggregated first) and the provider paths.
    * ``dim_date``: calendar attributes of every snapshot date.
    """
    snapshots = dedup_exact(t["smart_meters"])
    date_key = F.date_format("reading_date", "yyyyMMdd").cast("int")
    fact = snapshots.select(
        "meter_id",
        date_key.alias("date_key"),
        "reading_date",
        "consumer_id",
        "transformer_id",
        "hes_id",
        "comm_protocol",
        "install_date",
        F.datediff("reading_date", "install_date").alias("meter_age_days"),
    )
    dim_consumer = dedup_exact(t["consumers"])
    dim_head_end = dedup_exact(t["ami_head_ends"])
    capacity = dedup_exact(t["power_transformers"]).groupBy("substation_id").agg(
        F.countDistinct("transformer_id").alias("power_transformer_count"),
        F.sum("capacity_mva").alias("power_transformer_mva"),
    )
    subs = dedup_exact(
        t["substations"].select("substation_id", "location", "voltage_kv", "source_type", "source_id")
    )
    dim_asset = (
        grid_path(t["distribution_transformers"], t["distribution_networks"], t["substations"],
                  t["scada_dms"], t["power_plants"])
        .join(subs, "substation_id", "left")
        .join(capacity, "substation_id", "left")
    )
    dim_date = snapshots.select("reading_date").distinct().select(
        date_key.alias("date_key"),
        F.col("reading_date").alias("date"),
        F.year("reading_date").alias("year"),
        F.quarter("reading_date").alias("quarter"),
        F.month("reading_date").alias("month"),
        F.dayofmonth("reading_date").alias("day"),
        F.dayofweek("reading_date").alias("day_of_week"),
    )
    return {
        "fact_meter_snapshot": fact,
        "dim_consumer": dim_consumer,
        "dim_grid_asset": dim_asset,
        "dim_head_end": dim_head_end,
        "dim_date": dim_date,
    }


def star_schema(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the gold star schema; returns the fact table read back from gold."""
    wh = warehouse or Warehouse.for_run(spark, "star")
    for name, df in build_star_schema(_asset_tables(spark, source_dir)).items():
        wh.write(df, "gold", name)
    return wh.read("gold", "fact_meter_snapshot")


# -------------------------------------------------------------------- quality

# child table, foreign key, parent table, parent key, child-row condition
RELATIONS = (
    ("substations", "scada_id", "scada_dms", "system_id", None),
    ("substations", "source_id", "power_plants", "plant_id", "POWER_PLANT"),
    ("power_transformers", "substation_id", "substations", "substation_id", None),
    ("distribution_networks", "substation_id", "substations", "substation_id", None),
    ("distribution_networks", "scada_id", "scada_dms", "system_id", None),
    ("distribution_transformers", "network_id", "distribution_networks", "network_id", None),
    ("smart_meters", "transformer_id", "distribution_transformers", "transformer_id", None),
    ("smart_meters", "consumer_id", "consumers", "consumer_id", None),
    ("smart_meters", "hes_id", "ami_head_ends", "hes_id", None),
)


def orphan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values in the asset tables that have no parent row."""
    parts = []
    for child, fk, parent, pk, source_type in RELATIONS:
        where = (F.col("source_type") == F.lit(source_type)) if source_type else None
        parts.append(orphans(load(spark, source_dir, child), f"{child}.{fk}", fk,
                             load(spark, source_dir, parent), pk, where))
    return union_all(parts)


KEYED_TABLES = (
    "substations", "power_transformers", "distribution_networks", "distribution_transformers",
    "consumers", "smart_meters", "scada_dms", "ami_head_ends", "power_plants",
)


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated primary keys (first column) in each asset table."""
    return union_all([key_violations(load(spark, source_dir, t), t, ENTITIES[t].key) for t in KEYED_TABLES])


_FIRST_COLUMN = {t: ENTITIES[t].key for t in KEYED_TABLES}


def _orphan_sql(child: str, fk: str, parent: str, pk: str, source_type: str | None) -> str:
    extra = f"AND c.source_type = '{source_type}'" if source_type else ""
    return f"""SELECT DISTINCT '{child}.{fk}' AS relation, c.{_FIRST_COLUMN[child]} AS child_key, c.{fk} AS fk_value
    FROM {child} c WHERE c.{fk} IS NOT NULL {extra}
    AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})"""


ORPHAN_CHECK_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in RELATIONS)


def _key_sql(table: str) -> str:
    key = _FIRST_COLUMN[table]
    return f"""SELECT '{table}' AS table_name, CAST(a.k AS VARCHAR) AS key_value, a.row_count, b.distinct_rows
    FROM (SELECT {key} AS k, count(*) AS row_count FROM {table} GROUP BY 1) a
    JOIN (SELECT {key} AS k, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) b
      ON a.k IS NOT DISTINCT FROM b.k
    WHERE a.k IS NULL OR a.row_count > 1"""


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(_key_sql(t) for t in KEYED_TABLES)


def cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue cardinalities that do not hold: meters per consumer, consumers
    per meter, control systems per utility."""
    consumers = load(spark, source_dir, "consumers")
    meters = load(spark, source_dir, "smart_meters")
    scada = load(spark, source_dir, "scada_dms")
    return union_all([
        cardinality_violations("meters_per_consumer", consumers, "consumer_id", meters, "consumer_id", "meter_id", 1),
        cardinality_violations("consumers_per_meter", meters, "meter_id", meters, "meter_id", "consumer_id", 1),
        cardinality_violations("control_systems_per_provider", scada, "provider_id", scada, "provider_id", "system_id", 2),
    ])


CARDINALITY_CHECK_SQL = """
WITH a AS (SELECT 'meters_per_consumer' AS rule, p.consumer_id AS parent_key, count(DISTINCT m.meter_id) AS child_count, 1 AS expected
           FROM (SELECT DISTINCT consumer_id FROM consumers WHERE consumer_id IS NOT NULL) p
           LEFT JOIN smart_meters m ON m.consumer_id = p.consumer_id GROUP BY p.consumer_id),
b AS (SELECT 'consumers_per_meter' AS rule, meter_id AS parent_key, count(DISTINCT consumer_id) AS child_count, 1 AS expected
      FROM smart_meters WHERE meter_id IS NOT NULL GROUP BY meter_id),
c AS (SELECT 'control_systems_per_provider' AS rule, provider_id AS parent_key, count(DISTINCT system_id) AS child_count, 2 AS expected
      FROM scada_dms WHERE provider_id IS NOT NULL GROUP BY provider_id)
SELECT rule, parent_key, child_count, CAST(expected AS BIGINT) AS expected FROM (
  SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c) WHERE child_count <> expected
"""

# Allowed values of the asset catalogue: voltage classes in kV by substation
# type, source-id prefixes by source type, meter protocols, tariff codes and
# breaker states.
TRANSMISSION_KV = (115.0, 230.0, 345.0, 500.0)
DISTRIBUTION_KV = (4.0, 12.0, 25.0, 34.5)
SOURCE_PREFIXES = (("POWER_PLANT", "PP-"), ("RENEWABLE_SOURCE", "RS-"), ("ENERGY_STORAGE", "ES-"))
COMM_PROTOCOLS = ("RF_MESH", "CELLULAR", "PLC")
TARIFF_CODES = ("TOU-PRIME", "RES-STANDARD", "COMM-DEMAND")
BREAKER_STATES = ("CLOSED", "OPEN")


def _in(c: str, values) -> F.Column:
    return F.col(c).isin(*values)


def domain_rules() -> dict[str, list[Rule]]:
    """The catalogue's value rules per table; each rule marks violating rows."""
    st, sid = F.col("source_type"), F.col("source_id")
    voltage_ok = ((F.col("substation_type") == "Transmission") & _in("voltage_kv", TRANSMISSION_KV)) | (
        (F.col("substation_type") == "Distribution") & _in("voltage_kv", DISTRIBUTION_KV)
    )
    source_ok = F.lit(False)
    for kind, prefix in SOURCE_PREFIXES:
        source_ok = source_ok | ((st == kind) & sid.startswith(prefix))
    pf = F.col("power_factor")
    return {
        "substations": [
            Rule("substation_voltage_class", ~voltage_ok),
            Rule("substation_source_type", ~source_ok),
        ],
        "smart_meters": [
            Rule("meter_install_date", (F.col("install_date") < F.lit("2015-01-01").cast("date"))
                 | (F.col("install_date") > F.lit("2023-12-31").cast("date"))),
            Rule("meter_comm_protocol", ~_in("comm_protocol", COMM_PROTOCOLS)),
        ],
        "meter_readings": [
            Rule("reading_power_factor", F.isnan(pf) | (pf <= 0) | (pf > 1)),
            Rule("reading_tariff_code", ~_in("tariff_rate_code", TARIFF_CODES)),
        ],
        "grid_readings": [Rule("grid_breaker_status", ~_in("breaker_status", BREAKER_STATES))],
    }


def domain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking allowed values, ranges and voltage classes, per rule."""
    return union_all([
        rule_violations(load(spark, source_dir, table), table, rules)
        for table, rules in domain_rules().items()
    ])


DOMAIN_CHECK_SQL = """
SELECT 'substation_voltage_class' AS rule, 'substations' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE NOT ((substation_type = 'Transmission' AND voltage_kv IN (115, 230, 345, 500))
                                OR (substation_type = 'Distribution' AND voltage_kv IN (4, 12, 25, 34.5)))) AS violations
FROM substations
UNION ALL
SELECT 'substation_source_type', 'substations', count(*),
       count(*) FILTER (WHERE NOT ((source_type = 'POWER_PLANT' AND starts_with(source_id, 'PP-'))
                                OR (source_type = 'RENEWABLE_SOURCE' AND starts_with(source_id, 'RS-'))
                                OR (source_type = 'ENERGY_STORAGE' AND starts_with(source_id, 'ES-'))))
FROM substations
UNION ALL
SELECT 'meter_install_date', 'smart_meters', count(*),
       count(*) FILTER (WHERE install_date < DATE '2015-01-01' OR install_date > DATE '2023-12-31')
FROM smart_meters
UNION ALL
SELECT 'meter_comm_protocol', 'smart_meters', count(*),
       count(*) FILTER (WHERE comm_protocol NOT IN ('RF_MESH', 'CELLULAR', 'PLC'))
FROM smart_meters
UNION ALL
SELECT 'reading_power_factor', 'meter_readings', count(*),
       count(*) FILTER (WHERE isnan(power_factor) OR power_factor <= 0 OR power_factor > 1)
FROM meter_readings
UNION ALL
SELECT 'reading_tariff_code', 'meter_readings', count(*),
       count(*) FILTER (WHERE tariff_rate_code NOT IN ('TOU-PRIME', 'RES-STANDARD', 'COMM-DEMAND'))
FROM meter_readings
UNION ALL
SELECT 'grid_breaker_status', 'grid_readings', count(*),
       count(*) FILTER (WHERE breaker_status NOT IN ('CLOSED', 'OPEN'))
FROM grid_readings
"""


def voltage_deviation(substations: DataFrame, tolerance_pct: float = 5.0) -> DataFrame:
    """Per distinct substation row with a measured field voltage: its deviation
    from the nominal class voltage in percent, and whether it lies outside
    ``tolerance_pct``.  Rows without a measurement (null or NaN) are left out."""
    rows = dedup_exact(substations.select("substation_id", "substation_type", "voltage_kv", "voltage")).where(
        F.col("voltage").isNotNull() & ~F.isnan("voltage")
    )
    deviation = F.try_divide(F.lit(100.0) * (F.col("voltage") - F.col("voltage_kv")), F.col("voltage_kv"))
    return rows.select(
        "substation_id", "substation_type", "voltage_kv", "voltage",
        deviation.alias("deviation_pct"),
        F.coalesce(F.abs(deviation) > F.lit(tolerance_pct), F.lit(False)).alias("out_of_band"),
    )


def substation_voltage_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field voltage of each substation against its nominal class voltage."""
    return voltage_deviation(load(spark, source_dir, "substations"))


SUBSTATION_VOLTAGE_DEVIATION_SQL = """
SELECT substation_id, substation_type, voltage_kv, voltage,
       CASE WHEN voltage_kv = 0 THEN NULL ELSE 100.0 * (voltage - voltage_kv) / voltage_kv END AS deviation_pct,
       coalesce(abs(CASE WHEN voltage_kv = 0 THEN NULL ELSE 100.0 * (voltage - voltage_kv) / voltage_kv END) > 5.0, false)
           AS out_of_band
FROM (SELECT DISTINCT substation_id, substation_type, voltage_kv, voltage FROM substations)
WHERE voltage IS NOT NULL AND NOT isnan(voltage)
"""
