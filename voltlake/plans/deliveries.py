"""Keeping stored tables up to date delivery by delivery.

Deliveries may repeat rows of earlier ones and arrive in any order.  Handing one
over twice changes nothing, so a failed run is simply repeated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.timelines import validity_periods
from voltlake.sources.warehouse import Warehouse


#: Readings of one date that a task compares, and so about how many a silver file gets from one delivery.
READINGS_PER_TASK = 250_000


class Added(NamedTuple):
    """What a delivery brought: rows that were new, and the reading dates they fall on."""

    new_rows: int
    refreshed_dates: int


def add_readings(warehouse: Warehouse, delivered: DataFrame) -> Added:
    """Add new meter readings to silver ``meter_readings`` and refresh gold ``daily_meter_energy``.

    Silver holds every distinct row once, partitioned by reading date, so a delivery
    is compared only with the dates it has rows for, and energy is summed again only
    for dates with new rows.  Gold is written first: if the run fails before silver
    has the rows, the next run finds them new again and repeats both steps.
    """
    if not warehouse.exists("silver", "meter_readings"):
        warehouse.write(delivered.where("false"), "silver", "meter_readings", partition_by=["reading_date"])
    on = lambda days: F.col("reading_date").isin(days) | F.col("reading_date").isNull()
    ends = [f("received_at").cast("string") for f in (F.min, F.max)]
    dates = delivered.groupBy("reading_date").agg(F.count("*").alias("n"), F.struct(*ends).alias("ends")).collect()
    held = warehouse.read("silver", "meter_readings").where(on([r.reading_date for r in dates])).select(*delivered.columns)
    # Equal rows arrived at the same time, so no others need to be compared.
    at, times = F.col("received_at"), [t for r in dates for t in r.ends if t is not None]
    instant = lambda text: F.lit(text).cast(delivered.schema["received_at"].dataType)
    same_time = at.isNull() | at.between(instant(min(times)), instant(max(times))) if times else at.isNull()
    shares = -(-max((r.n for r in dates), default=1) // READINGS_PER_TASK)
    with warehouse.staged(readings_not_held(delivered, held.where(same_time), shares, len(dates) * shares)) as new:
        found = {r.reading_date: r["count"] for r in new.groupBy("reading_date").count().collect()}
        if found:
            energy = held.unionByName(new).where(on(list(found))).groupBy("substation_id", "reading_date")
            total = energy.agg(F.sum("active_power_kwh").alias("total_kwh"))
            warehouse.replace_partitions(total, "gold", "daily_meter_energy", ["reading_date"])
            warehouse.write(new, "silver", "meter_readings", mode="append", partition_by=["reading_date"], gathered=True)
    return Added(sum(found.values()), len(found))


def readings_not_held(delivered: DataFrame, held: DataFrame, shares: int = 1, tasks: int = 1) -> DataFrame:
    """The distinct rows of ``delivered`` that ``held`` lacks.

    Both are shuffled once, together.  The readings of a date meet in ``shares`` groups, which
    are dealt to ``tasks`` tasks at least, so the result can be written by date as it lies.
    """
    tasks = max(tasks, int(delivered.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = delivered.withColumn("_held", F.lit(False)).unionByName(held.withColumn("_held", F.lit(True)))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64("meter_id", "received_at"), F.lit(shares))).repartition(tasks, "reading_date", "_share")
    compared = dealt.groupBy("_share", *delivered.columns).agg(F.max("_held").alias("_held"))
    return compared.where(~F.col("_held")).select(*delivered.columns)


def merge_latest(warehouse: Warehouse, delivered: DataFrame, entity: str, key: str, order: str, delivery: int) -> DataFrame:
    """Merge a delivery of snapshots into silver ``entity``, the current row of every key.

    A known row is replaced only by one with a later ``order``; keys that the delivery
    lacks stay.  The table has two more columns: the ``delivery`` that supplied the
    row, and ``changes``, how many deliveries added or replaced it.  Readers see the
    table before or after the merge, never in between.
    """
    zero = F.lit(0).cast("bigint")
    rows = delivered.select("*", F.lit(delivery).alias("delivery"), zero.alias("changes"), F.lit(False).alias("_held"))
    if warehouse.exists("silver", entity):
        rows = rows.unionByName(warehouse.read("silver", entity).withColumn("_held", F.lit(True)))
    # On equal order the stored row is the greater one, so repeats change nothing.
    best = F.max(F.struct(F.col(order).alias("_order"), "_held", *delivered.columns, "delivery")).alias("best")
    merged = rows.groupBy(F.col(key).alias("_key")).agg(best, F.max("changes").alias("before"))
    changes = F.col("before") + F.when(F.col("best._held"), 0).otherwise(1)
    warehouse.replace(
        merged.select(*[F.col(f"best.{c}") for c in [*delivered.columns, "delivery"]], changes.alias("changes")), "silver", entity
    )
    return warehouse.read("silver", entity)


def keep_history(warehouse: Warehouse, snapshots: DataFrame, entity: str, key: str, date: str) -> DataFrame:
    """Store in silver ``<entity>_history`` the periods in which each key's snapshots agree, and return them.

    The table is replaced in one step, since a snapshot that arrives late may change earlier periods.
    """
    warehouse.replace(validity_periods(snapshots, key, date), "silver", f"{entity}_history")
    return warehouse.read("silver", f"{entity}_history")
