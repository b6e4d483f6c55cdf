"""Derived columns over the delivered tables: electrical measures, rounding,
keys and labels.  Each is a projection with built-in expressions, evaluated
row by row inside generated code with no shuffle, except the dense key
numbering, which ranges rows across tasks (see ``dense_index``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import derive
from voltlake.operators.relate import dense_index, expand_variants
from voltlake.sources.tables import load


def reactive_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reactive energy from active energy and power factor, per meter reading."""
    m = load(spark, source_dir, "meter_readings")
    return m.select(
        "meter_id",
        "reading_date",
        "active_power_kwh",
        "power_factor",
        derive.reactive_energy(F.col("active_power_kwh"), F.col("power_factor")).alias("reactive_calc_kvarh"),
    )


REACTIVE_ENERGY_SQL = """
SELECT meter_id, reading_date, active_power_kwh, power_factor,
       CASE WHEN power_factor > 0 AND power_factor <= 1 AND NOT isnan(power_factor)
            THEN active_power_kwh * tan(acos(power_factor)) END AS reactive_calc_kvarh
FROM meter_readings
"""


def peak_demand_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reading's peak demand over its average daily energy."""
    m = load(spark, source_dir, "meter_readings")
    return m.select(
        "meter_id",
        "reading_date",
        "active_power_kwh",
        "peak_demand_kw",
        derive.peak_factor(F.col("peak_demand_kw"), F.col("active_power_kwh")).alias("peak_factor"),
    )


PEAK_DEMAND_RATIO_SQL = """
SELECT meter_id, reading_date, active_power_kwh, peak_demand_kw,
       CASE WHEN active_power_kwh = 0 THEN NULL ELSE peak_demand_kw / (active_power_kwh / 30.0) END AS peak_factor
FROM meter_readings
"""


def round_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meter measures rounded half-to-even: energy and peak to 1 decimal, temperature to 0."""
    m = load(spark, source_dir, "meter_readings")
    return m.select(
        "meter_id",
        "reading_date",
        derive.round_half_even(F.col("active_power_kwh"), 1).alias("kwh_1dp"),
        derive.round_half_even(F.col("peak_demand_kw"), 1).alias("peak_1dp"),
        derive.round_half_even(F.col("temperature_c"), 0).alias("temp_0dp"),
    )


ROUND_MEASURES_SQL = """
SELECT meter_id, reading_date,
       round_even(active_power_kwh * 10, 0) / 10 AS kwh_1dp,
       round_even(peak_demand_kw * 10, 0) / 10 AS peak_1dp,
       round_even(temperature_c, 0) AS temp_0dp
FROM meter_readings
"""


def meter_surrogate_keys(meters: DataFrame, prefix: str = "MR-", width: int = 8) -> DataFrame:
    """Each distinct meter_id with its dense 1-based position in binary string
    order (``seq``) and ``prefix`` + seq zero-padded to ``width``."""
    ids = meters.select("meter_id").where(F.col("meter_id").isNotNull()).distinct()
    numbered = dense_index(ids, ["meter_id"], "seq", 1)
    return numbered.select("meter_id", "seq", derive.surrogate_key(prefix, F.col("seq"), width).alias("surrogate"))


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense sequence numbers and surrogate keys for telemetry meter ids."""
    return meter_surrogate_keys(load(spark, source_dir, "meter_readings"))


SURROGATE_KEY_SQL = """
SELECT meter_id, row_number() OVER (ORDER BY meter_id) AS seq,
       printf('MR-%08d', row_number() OVER (ORDER BY meter_id)) AS surrogate
FROM (SELECT DISTINCT meter_id FROM meter_readings WHERE meter_id IS NOT NULL)
"""


def derived_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control-centre labels from provider key and system function."""
    s = load(spark, source_dir, "scada_dms")
    return s.select("system_id", derive.derived_label(F.col("provider_id"), F.col("function")).alias("label"))


DERIVED_LABEL_SQL = """
SELECT system_id, split_part(provider_id, '-', 2) || '-Control-' || function AS label FROM scada_dms
"""


def composed_addresses(consumers: DataFrame) -> DataFrame:
    """Addresses rebuilt from their parts, for consumers whose trimmed address parses.

    The parts (number, street with suffix, town, state, zip) are split out of
    the trimmed address and composed again, so the result equals the trimmed
    original.  Addresses that do not parse are left out.
    """
    rows = consumers.select("consumer_id", F.trim("address").alias("_a")).distinct()
    parsable = rows.where(F.col("_a").rlike(derive.ADDRESS_PATTERN))
    parts = [derive.address_part(F.col("_a"), i) for i in range(1, 6)]
    return parsable.select("consumer_id", derive.compose_address(*parts).alias("address"))


def compose_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal addresses composed from their parts."""
    return composed_addresses(load(spark, source_dir, "consumers"))


COMPOSE_ADDRESS_SQL = r"""
SELECT DISTINCT consumer_id, trim(address) AS address FROM consumers
WHERE regexp_full_match(trim(address), '^(\d+) ([^,]+), ([^,]+), ([^,]+) (\d{5})$')
"""

FUNCTIONS = ("SCADA", "DMS")


def control_systems(plants: DataFrame) -> DataFrame:
    """Two control systems (SCADA then DMS) per distinct provider, numbered
    SD-0001... by provider then function, labelled like the catalogue."""
    providers = plants.select("provider_id").where(F.col("provider_id").isNotNull()).distinct()
    numbered = dense_index(providers, ["provider_id"], "_p", 0)
    expanded = expand_variants(numbered, FUNCTIONS, "function")
    seq = F.col("_p") * F.lit(len(FUNCTIONS)) + F.col("_pos") + F.lit(1)
    return expanded.select(
        "provider_id",
        "function",
        derive.surrogate_key("SD-", seq, 4).alias("system_id"),
        F.concat(derive.text_after_first_hyphen(F.col("provider_id")), F.lit("-Control-"), F.col("function")).alias(
            "control_center"
        ),
    )


def cross_expand(spark: SparkSession, source_dir: str) -> DataFrame:
    """One SCADA and one DMS control system per utility provider."""
    return control_systems(load(spark, source_dir, "power_plants"))


CROSS_EXPAND_SQL = """
WITH p AS (SELECT provider_id, row_number() OVER (ORDER BY provider_id) - 1 AS i
           FROM (SELECT DISTINCT provider_id FROM power_plants WHERE provider_id IS NOT NULL)),
v AS (SELECT * FROM (VALUES ('SCADA', 0), ('DMS', 1)) t(function, pos))
SELECT p.provider_id, v.function, printf('SD-%04d', p.i * 2 + v.pos + 1) AS system_id,
       substr(p.provider_id, instr(p.provider_id, '-') + 1) || '-Control-' || v.function AS control_center
FROM p, v
"""


def meters_for_consumers(consumers: DataFrame) -> DataFrame:
    """Exactly one meter per distinct consumer: SM- plus the consumer's number."""
    ids = consumers.select("consumer_id").where(F.col("consumer_id").isNotNull()).distinct()
    return ids.select(
        "consumer_id", F.concat(F.lit("SM-"), derive.text_after_first_hyphen(F.col("consumer_id"))).alias("meter_id")
    )


def pair_one_to_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """One meter per consumer, numbered after the consumer."""
    return meters_for_consumers(load(spark, source_dir, "consumers"))


PAIR_ONE_TO_ONE_SQL = """
SELECT DISTINCT consumer_id, 'SM-' || substr(consumer_id, instr(consumer_id, '-') + 1) AS meter_id
FROM consumers WHERE consumer_id IS NOT NULL
"""
