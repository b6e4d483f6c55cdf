"""Meter readings beside what their substation reported at the time: its price, and its breaker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_exact
from voltlake.operators.timelines import as_of_join, join_intervals
from voltlake.plans.telemetry import OPEN
from voltlake.sources.tables import load

PRICE = "locational_marginal_price_mwh"


def value_at_known_price(meters: DataFrame, grid: DataFrame) -> DataFrame:
    """Each distinct reading with the marginal price its substation had reported when it arrived.

    A price is known from its own arrival on, so one that arrives later never changes the value of an
    earlier reading.  Of prices that arrived together, that of the latest reading date counts, then
    the highest.  Readings without a known price stay.
    """
    prices = grid.where(F.col(PRICE).isNotNull() & ~F.isnan(PRICE)).select("substation_id", "received_at", "reading_date", PRICE)
    known = as_of_join(dedup_exact(meters), prices, ["substation_id"], "received_at", prefer=["reading_date", PRICE], name="price")
    return known.select(
        "meter_id", "substation_id", "reading_date", "received_at", "active_power_kwh",
        F.col(f"price.{PRICE}").alias("price_mwh"),
        F.col("price.received_at").alias("priced_at"),
        (F.col("active_power_kwh") / 1000 * F.col(f"price.{PRICE}")).alias("energy_value"),
    )


def reading_price_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_at_known_price(load(spark, source_dir, "meter_readings"), load(spark, source_dir, "grid_readings"))


READING_PRICE_ASOF_SQL = """
        WITH prices AS (
            SELECT substation_id, received_at, max({'day': reading_date, 'price': locational_marginal_price_mwh}) AS best
            FROM grid_readings WHERE NOT isnan(locational_marginal_price_mwh) GROUP BY ALL)
        SELECT meter_id, m.substation_id, reading_date, m.received_at, active_power_kwh, best.price AS price_mwh,
               p.received_at AS priced_at, active_power_kwh / 1000 * best.price AS energy_value
        FROM (SELECT DISTINCT * FROM meter_readings) m
        ASOF LEFT JOIN prices p ON m.substation_id = p.substation_id AND m.received_at >= p.received_at"""


def outages(grid: DataFrame) -> DataFrame:
    """``substation_id``, ``open_from``, ``open_until`` and ``open_rows`` for each unbroken open stretch of a breaker.

    Rows tell the state from their arrival on.  The breaker counts as open if any of several rows at one
    instant says so.  ``open_until`` is null while no later row says otherwise.
    """
    opened = F.coalesce(F.col("breaker_status") == OPEN, F.lit(False))
    states = dedup_exact(grid).groupBy("substation_id", "received_at").agg(F.count_if(opened).alias("open_rows"))
    closed, open_ = states.where("open_rows = 0").drop("open_rows"), states.where("open_rows > 0")
    # Open rows with the same closed one before them are one outage, and the first closed row after any of them ends it.
    placed = as_of_join(open_, closed, ["substation_id"], "received_at", name="closed")
    placed = placed.select("substation_id", "received_at", "open_rows", F.col("closed.received_at").alias("after"))
    found = placed.groupBy("substation_id", "after").agg(F.min("received_at").alias("open_from"), F.sum("open_rows").alias("open_rows"))
    later = as_of_join(closed, placed, ["substation_id"], "received_at", name="open").where("open is not null")
    ends = later.groupBy(F.col("substation_id").alias("_id"), F.col("open.after").alias("_after")).agg(F.min("received_at").alias("open_until"))
    same = (F.col("substation_id") == F.col("_id")) & F.col("after").eqNullSafe(F.col("_after"))
    return found.join(ends, same, "left").select("substation_id", "open_from", "open_until", "open_rows")


def energy_while_open(grid: DataFrame, meters: DataFrame) -> DataFrame:
    """What meters reported during each outage of their substation: rows that arrived while its breaker was open."""
    found = outages(grid)
    # Only readings within an outage need to be compared with each other.
    during = dedup_exact(join_intervals(meters, found.drop("open_rows"), ["substation_id"], "received_at", "open_from", "open_until"))
    energy = during.groupBy("substation_id", "open_from").agg(F.count("*").alias("meter_rows"), F.sum("active_power_kwh").alias("total_kwh"))
    return found.join(energy, ["substation_id", "open_from"], "left").select(
        "substation_id", "open_from", "open_until", "open_rows", F.coalesce("meter_rows", F.lit(0)).cast("long").alias("meter_rows"), "total_kwh"
    )


def breaker_open_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    return energy_while_open(load(spark, source_dir, "grid_readings"), load(spark, source_dir, "meter_readings"))


BREAKER_OPEN_ENERGY_SQL = """
        WITH states AS (
            SELECT substation_id, received_at, count(*) FILTER (breaker_status = 'OPEN') AS n
            FROM (SELECT DISTINCT * FROM grid_readings) GROUP BY ALL),
        marked AS (
            SELECT *, count(*) FILTER (n = 0) OVER (PARTITION BY substation_id ORDER BY received_at) AS stretch,
                   min(received_at) FILTER (n = 0) OVER (
                       PARTITION BY substation_id ORDER BY received_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closing
            FROM states),
        outages AS (
            SELECT substation_id, min(received_at) AS open_from, any_value(closing) AS open_until, CAST(sum(n) AS BIGINT) AS open_rows
            FROM marked WHERE n > 0 GROUP BY substation_id, stretch)
        SELECT o.substation_id, open_from, open_until, open_rows, count(meter_id) AS meter_rows, sum(active_power_kwh) AS total_kwh
        FROM outages o LEFT JOIN (SELECT DISTINCT * FROM meter_readings) m
          ON m.substation_id = o.substation_id AND received_at >= open_from AND (open_until IS NULL OR received_at < open_until)
        GROUP BY ALL"""
