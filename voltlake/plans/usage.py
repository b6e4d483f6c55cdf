"""Metered energy for reports and billing: subtotals, small stored summaries, and a gapless series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_exact, tasks_for
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse

PLACE = ["country", "city", "substation_id"]
LEVELS = ("ALL", "COUNTRY", "CITY", "SUBSTATION")


def subtotals(meters: DataFrame) -> DataFrame:
    """Energy of distinct readings per country, city, substation and month, with subtotals over each of them.

    ``level`` says which columns of the place a row is for; the others are null.  ``month`` is null over all
    months.  ``meters`` is exact at every level.

    The readings are scanned once and summed by place, month and meter.  Then a meter's sums
    meet in one task, which adds them up for each level, and only those are added up over the
    meters.  So no task ever holds the meters of a group.
    """
    tasks, by = tasks_for(meters), [*PLACE, "month", "meter_id"]
    monthly = meters.withColumn("month", F.trunc("reading_date", "month")).repartition(tasks, *by)
    by_meter = monthly.dropDuplicates().groupBy(*by).agg(
        F.count("*").alias("reading_rows"), F.sum("active_power_kwh").alias("total_kwh")
    )
    none = F.lit(None)
    groups = [
        F.struct(
            F.lit(n).alias("used"), F.lit(int(all_months)).alias("all_months"),
            *[(F.col(c) if i < n else none.cast("string")).alias(c) for i, c in enumerate(PLACE)],
            (none.cast("date") if all_months else F.col("month")).alias("month"),
        )
        for n in range(len(LEVELS)) for all_months in (True, False)
    ]
    counted = by_meter.repartition(tasks, "meter_id").select("meter_id", "reading_rows", "total_kwh", F.explode(F.array(*groups)).alias("in"))
    each = counted.select("meter_id", "reading_rows", "total_kwh", "in.*").groupBy("meter_id", "used", "all_months", *PLACE, "month").agg(
        F.sum("reading_rows").alias("reading_rows"), F.sum("total_kwh").alias("total_kwh")
    )
    total = each.groupBy("used", "all_months", *PLACE, "month").agg(
        F.sum("reading_rows").alias("reading_rows"), F.count("*").alias("meters"), F.sum("total_kwh").alias("total_kwh")
    )
    level = F.get(F.array(*[F.lit(x) for x in LEVELS]), F.col("used")).alias("level")
    return total.select(level, *PLACE, "month", "reading_rows", "meters", "total_kwh")


def energy_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return subtotals(load(spark, source_dir, "meter_readings"))


ENERGY_SUBTOTALS_SQL = """
        SELECT CASE WHEN grouping(country) = 1 THEN 'ALL' WHEN grouping(city) = 1 THEN 'COUNTRY'
                    WHEN grouping(substation_id) = 1 THEN 'CITY' ELSE 'SUBSTATION' END AS level,
               country, city, substation_id, month, count(*) AS reading_rows, count(DISTINCT meter_id) AS meters, sum(active_power_kwh) AS total_kwh
        FROM (SELECT DISTINCT *, CAST(date_trunc('month', reading_date) AS DATE) AS month FROM meter_readings)
        GROUP BY GROUPING SETS ((), (month), (country), (country, month), (country, city), (country, city, month),
                                (country, city, substation_id), (country, city, substation_id, month))"""


#: Size of the stored sketches: distinct counts are then within 5% in all but rare cases, and ranks within 1.5%.
HLL_BITS, KLL_SIZE = 12, 400


def summarize_days(meters: DataFrame) -> DataFrame:
    """One summary for each country and reading date: distinct rows, and sketches of the meters and of their energy.

    A summary has a bounded size, however many readings it covers.
    """
    return dedup_exact(meters).groupBy("country", "reading_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("meter_id", F.lit(HLL_BITS)).alias("meters"),
        F.kll_sketch_agg_double("active_power_kwh", F.lit(KLL_SIZE)).alias("kwh"),
    )


def add_summaries(warehouse: Warehouse, meters: DataFrame) -> None:
    """Store the summaries of the dates in ``meters`` in gold ``daily_usage``, in place of earlier ones of those dates.

    Summaries of other dates stay as they are, and their readings aren't needed again.
    """
    warehouse.replace_partitions(summarize_days(meters), "gold", "daily_usage", ["reading_date"])


def usage_by_period(summaries: DataFrame, period: str = "quarter") -> DataFrame:
    """Rows, distinct meters and median energy for each country and ``period`` (year, quarter, month or week), from summaries alone."""
    start = F.trunc("reading_date", period).alias(period)
    merged = summaries.groupBy("country", start).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("meters").alias("meters"), F.kll_merge_agg_double("kwh").alias("kwh")
    )
    return merged.select(
        "country", period, "row_count",
        F.hll_sketch_estimate("meters").alias("approx_meters"),
        F.kll_sketch_get_quantile_double("kwh", F.lit(0.5)).alias("approx_median_kwh"),
    )


def stored_usage_summaries(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Summarize all readings in a table, and answer from it how many meters reported in each quarter."""
    wh = warehouse or Warehouse.for_run(spark, "usage")
    add_summaries(wh, load(spark, source_dir, "meter_readings"))
    return usage_by_period(wh.read("gold", "daily_usage"))


def is_valid() -> F.Column:
    """Whether a reading can be billed: not tampered with, and a finite energy of zero or more."""
    kwh = F.col("active_power_kwh")
    usable = kwh.isNotNull() & ~F.isnan(kwh) & (kwh >= 0) & (kwh < float("inf"))
    return usable & ~F.coalesce(F.col("tamper_alert") == 1, F.lit(False))


def gapless_series(readings: DataFrame) -> DataFrame:
    """Energy of each meter for every cycle from its first to its last valid reading, from distinct ``readings``.

    A cycle is any reading date in the table.  With valid readings it is MEASURED.  Without, it is
    ESTIMATED on the straight line, by days, between the measured cycles before and after it.

    A window holds one row for each of a meter's cycles, however many readings it sends.
    """
    cycles = sorted(r.day for r in readings.select(F.col("reading_date").alias("day")).dropna().distinct().collect())  # the calendar
    valid = is_valid()
    daily = readings.groupBy("meter_id", "reading_date").agg(
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("invalid_rows"),
        F.sum(F.when(valid, F.col("active_power_kwh"))).alias("kwh"),
    )
    meter = Window.partitionBy("meter_id").orderBy("reading_date")
    measured = F.when(F.col("valid_rows") > 0, F.struct("reading_date", "kwh"))
    placed = daily.select(
        "*",
        F.last(measured, ignorenulls=True).over(meter.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("before"),
        F.first(measured, ignorenulls=True).over(meter.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("after"),
        F.first(measured, ignorenulls=True).over(meter.rowsBetween(1, Window.unboundedFollowing)).alias("next"),
        F.lead("reading_date").over(meter).alias("following"),
    ).where("before is not null and after is not null")

    # Each row brings along the cycles up to the next one, of which there are no readings at all.
    skipped = F.filter(F.lit(cycles), lambda c: (c > F.col("reading_date")) & (c < F.col("following")))
    none = F.lit(0).cast("long")
    own = F.struct(F.col("reading_date").alias("cycle"), "valid_rows", "invalid_rows", F.col("after").alias("end"))
    missing = F.transform(skipped, lambda c: F.struct(c.alias("cycle"), none.alias("valid_rows"), none.alias("invalid_rows"), F.col("next").alias("end")))
    rows = F.when(F.col("next").isNull(), F.array(own)).otherwise(F.concat(F.array(own), missing))
    series = placed.select("meter_id", "before", F.explode(rows).alias("row")).select("meter_id", "before", "row.*")

    days = F.datediff("end.reading_date", "before.reading_date")
    part = F.datediff("cycle", "before.reading_date") / days
    drawn = F.col("before.kwh") + (F.col("end.kwh") - F.col("before.kwh")) * part
    # Rounding must not carry an estimate beyond the values it lies between.
    drawn = F.greatest(F.least(drawn, F.greatest("before.kwh", "end.kwh")), F.least("before.kwh", "end.kwh"))
    is_measured = F.col("valid_rows") > 0
    return series.select(
        "meter_id", F.col("cycle").alias("reading_date"),
        F.when(is_measured, "MEASURED").otherwise("ESTIMATED").alias("status"),
        F.when(is_measured, F.col("before.kwh")).otherwise(drawn).alias("kwh"),
        "valid_rows", "invalid_rows",
    )


def meter_energy_vee(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Validate, estimate and edit metered energy: silver ``meter_energy``, and invalid readings in ``meter_readings_invalid``."""
    wh = warehouse or Warehouse.for_run(spark, "vee")
    with wh.staged(dedup_exact(load(spark, source_dir, "meter_readings"))) as readings:
        wh.write(readings.where(~is_valid()), "silver", "meter_readings_invalid")
        wh.write(gapless_series(readings), "silver", "meter_energy")
    return wh.read("silver", "meter_energy")


METER_ENERGY_VEE_SQL = """
        WITH r AS (SELECT *, tamper_alert IS DISTINCT FROM 1 AND active_power_kwh >= 0 AND isfinite(active_power_kwh) AS valid
                   FROM (SELECT DISTINCT * FROM meter_readings)),
        d AS (SELECT meter_id, reading_date, count(*) FILTER (valid) AS valid_rows, count(*) FILTER (NOT valid) AS invalid_rows,
                     sum(active_power_kwh) FILTER (valid) AS kwh FROM r GROUP BY ALL),
        m AS (SELECT meter_id, min(reading_date) AS a, max(reading_date) AS b FROM d WHERE valid_rows > 0 GROUP BY ALL),
        s AS (SELECT m.meter_id, c.reading_date, coalesce(valid_rows, 0) AS valid_rows, coalesce(invalid_rows, 0) AS invalid_rows, kwh,
                     CASE WHEN valid_rows > 0 THEN {'t': c.reading_date, 'k': kwh} END AS x
              FROM m JOIN (SELECT DISTINCT reading_date FROM r) c ON c.reading_date BETWEEN a AND b
              LEFT JOIN d ON d.meter_id = m.meter_id AND d.reading_date = c.reading_date),
        n AS (SELECT *, last_value(x IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY reading_date) AS p,
                     first_value(x IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY reading_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q FROM s)
        SELECT meter_id, reading_date, CASE WHEN valid_rows > 0 THEN 'MEASURED' ELSE 'ESTIMATED' END AS status,
               CASE WHEN valid_rows > 0 THEN kwh ELSE p.k + (q.k - p.k) * (reading_date - p.t) / (q.t - p.t) END AS kwh, valid_rows, invalid_rows
        FROM n"""
