"""Analysis of substation (grid) and meter telemetry readings.

The reading tables have no key and carry exact repeat rows, so every
measure here first drops exact repeats, then groups.  Row filters that do
not depend on other rows (open breakers, negative prices, tamper flags) are
applied before deduplication: filtering commutes with it, and the filter
then reaches the Parquet scan so far fewer rows are shuffled.  Every
grouped measure is algebraic (count, sum, min, max, mean, co-moments,
sketches), so Spark aggregates partially in each task before the shuffle and
a hot meter or substation never lands whole in one task.

Each measure takes ``deduplicated=True`` when its input is already a table of
distinct rows (a silver table deduplicated once), skipping the repeat shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions.derive import is_late, late_delay_hours, peak_factor
from voltlake.operators.cleanse import distinct_projection, distinct_rows, present
from voltlake.operators.relate import bounded_broadcast
from voltlake.sources.tables import load

OPEN = "OPEN"


def _both_known(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


# ---------------------------------------------------------------- substations

def substation_day_load(grid: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (substation_id, reading_date): load level and peak, renewable share,
    weakest stability and breaker openings, over distinct rows."""
    g = distinct_rows(grid, deduplicated)
    both = _both_known("active_load_mw", "renewable_generation_mw")
    return g.groupBy("substation_id", "reading_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("active_load_mw").alias("avg_load_mw"),
        F.max("active_load_mw").alias("max_load_mw"),
        F.try_divide(
            F.sum(F.when(both, F.col("renewable_generation_mw"))),
            F.sum(F.when(both, F.col("active_load_mw"))),
        ).alias("renewable_share"),
        F.min("grid_stability_index").alias("min_stability"),
        F.count_if(F.col("breaker_status") == OPEN).alias("open_count"),
    )


def daily_substation_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load profile of each telemetry substation."""
    return substation_day_load(load(spark, source_dir, "grid_readings"))


DAILY_SUBSTATION_LOAD_SQL = """
WITH g AS (SELECT DISTINCT * FROM grid_readings)
SELECT substation_id, reading_date,
       count(*) AS row_count,
       avg(active_load_mw) AS avg_load_mw,
       max(active_load_mw) AS max_load_mw,
       CASE WHEN sum(active_load_mw) FILTER (WHERE active_load_mw IS NOT NULL AND renewable_generation_mw IS NOT NULL) = 0 THEN NULL
            ELSE sum(renewable_generation_mw) FILTER (WHERE active_load_mw IS NOT NULL AND renewable_generation_mw IS NOT NULL)
               / sum(active_load_mw) FILTER (WHERE active_load_mw IS NOT NULL AND renewable_generation_mw IS NOT NULL) END AS renewable_share,
       min(grid_stability_index) AS min_stability,
       count(*) FILTER (WHERE breaker_status = 'OPEN') AS open_count
FROM g GROUP BY substation_id, reading_date
"""


def country_day_prices(grid: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (country, reading_date): total load, load-weighted and plain mean price."""
    g = distinct_rows(grid, deduplicated)
    has_load = F.col("active_load_mw").isNotNull()
    price = F.col("locational_marginal_price_mwh")
    return g.groupBy("country", "reading_date").agg(
        F.sum("active_load_mw").alias("total_load_mw"),
        F.try_divide(
            F.sum(F.when(has_load, F.col("active_load_mw") * price)),
            F.sum("active_load_mw"),
        ).alias("weighted_price"),
        F.avg(price).alias("avg_price"),
    )


def price_weighted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load-weighted marginal price per country and day."""
    return country_day_prices(load(spark, source_dir, "grid_readings"))


PRICE_WEIGHTED_LOAD_SQL = """
WITH g AS (SELECT DISTINCT * FROM grid_readings)
SELECT country, reading_date,
       sum(active_load_mw) AS total_load_mw,
       CASE WHEN sum(active_load_mw) = 0 THEN NULL
            ELSE sum(active_load_mw * locational_marginal_price_mwh) FILTER (WHERE active_load_mw IS NOT NULL) / sum(active_load_mw) END AS weighted_price,
       avg(locational_marginal_price_mwh) AS avg_price
FROM g GROUP BY country, reading_date
"""


def negative_prices(grid: DataFrame, deduplicated: bool = False) -> DataFrame:
    """(country, reading_date) groups with negative prices: rows, lowest price, substations."""
    neg = distinct_rows(grid.where(F.col("locational_marginal_price_mwh") < 0), deduplicated)
    return neg.groupBy("country", "reading_date").agg(
        F.count(F.lit(1)).alias("negative_rows"),
        F.min("locational_marginal_price_mwh").alias("min_price"),
        F.countDistinct("substation_id").alias("substations"),
    )


def negative_price_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-days that saw negative marginal prices."""
    return negative_prices(load(spark, source_dir, "grid_readings"))


NEGATIVE_PRICE_INTERVALS_SQL = """
WITH g AS (SELECT DISTINCT * FROM grid_readings WHERE locational_marginal_price_mwh < 0)
SELECT country, reading_date, count(*) AS negative_rows,
       min(locational_marginal_price_mwh) AS min_price,
       count(DISTINCT substation_id) AS substations
FROM g GROUP BY country, reading_date
"""


def breaker_openings(grid: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per substation with an open-breaker report: how many, first and last date."""
    opened = distinct_rows(grid.where(F.col("breaker_status") == OPEN), deduplicated)
    return opened.groupBy("substation_id").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.min("reading_date").alias("first_open_date"),
        F.max("reading_date").alias("last_open_date"),
    )


def breaker_open_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Substations that reported an open breaker."""
    return breaker_openings(load(spark, source_dir, "grid_readings"))


BREAKER_OPEN_EVENTS_SQL = """
WITH g AS (SELECT DISTINCT * FROM grid_readings WHERE breaker_status = 'OPEN')
SELECT substation_id, count(*) AS open_rows,
       min(reading_date) AS first_open_date, max(reading_date) AS last_open_date
FROM g GROUP BY substation_id
"""


def country_day_renewables(grid: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (country, reading_date): renewable share of load over rows with both known."""
    g = distinct_rows(grid, deduplicated)
    both = _both_known("active_load_mw", "renewable_generation_mw")
    load_mw = F.sum(F.when(both, F.col("active_load_mw")))
    renew_mw = F.sum(F.when(both, F.col("renewable_generation_mw")))
    return g.groupBy("country", "reading_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        load_mw.alias("load_mw"),
        renew_mw.alias("renewable_mw"),
        F.try_divide(renew_mw, load_mw).alias("renewable_share"),
    )


def renewable_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of load met by renewables, per country and day."""
    return country_day_renewables(load(spark, source_dir, "grid_readings"))


RENEWABLE_SHARE_SQL = """
WITH g AS (SELECT DISTINCT * FROM grid_readings),
b AS (SELECT *, active_load_mw IS NOT NULL AND renewable_generation_mw IS NOT NULL AS both_known FROM g)
SELECT country, reading_date, count(*) AS row_count,
       sum(active_load_mw) FILTER (WHERE both_known) AS load_mw,
       sum(renewable_generation_mw) FILTER (WHERE both_known) AS renewable_mw,
       CASE WHEN sum(active_load_mw) FILTER (WHERE both_known) = 0 THEN NULL
            ELSE sum(renewable_generation_mw) FILTER (WHERE both_known) / sum(active_load_mw) FILTER (WHERE both_known) END AS renewable_share
FROM b GROUP BY country, reading_date
"""


def grid_reading_tuples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (substation, country, city, reading date) combinations in grid telemetry."""
    grid = load(spark, source_dir, "grid_readings")
    return distinct_projection(grid, ["substation_id", "country", "city", "reading_date"])


GRID_READING_TUPLES_SQL = """
SELECT DISTINCT substation_id, country, city, reading_date FROM grid_readings
"""


def frequency_anomalies(grid: DataFrame, threshold: float = 4.0, deduplicated: bool = False) -> DataFrame:
    """Distinct rows whose frequency lies more than ``threshold`` sample standard
    deviations from their substation's mean.

    Per-substation statistics are a partial aggregation.  Substations are counted
    first, so that the statistics, one small row each, can be broadcast and the
    rows of a busy substation stay where they are.  Both sides
    read the same deduplicated rows (the outlier test is null-tolerant, so no
    extra filter is inferred below the deduplication), which lets Spark reuse
    that shuffle instead of repeating it.
    """
    g = distinct_rows(grid, deduplicated).select("substation_id", "reading_date", "received_at", "grid_frequency_hz")
    stats = g.groupBy("substation_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("grid_frequency_hz").alias("_mean"),
        F.stddev_samp("grid_frequency_hz").alias("_sd"),
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    z = (F.col("grid_frequency_hz") - F.col("_mean")) / F.col("_sd")
    return (
        g.join(bounded_broadcast(stats, grid.select("substation_id").distinct().count()), "substation_id")
        .select("substation_id", "reading_date", "received_at", "grid_frequency_hz", z.alias("z"))
        .where(F.coalesce(F.abs(F.col("z")), F.lit(0.0)) > threshold)
    )


def grid_frequency_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid rows whose frequency is a 4-sigma outlier for their substation."""
    return frequency_anomalies(load(spark, source_dir, "grid_readings"))


GRID_FREQUENCY_ANOMALIES_SQL = """
WITH g AS (SELECT DISTINCT * FROM grid_readings),
s AS (SELECT substation_id, count(*) AS n, avg(grid_frequency_hz) AS mu, stddev_samp(grid_frequency_hz) AS sd
      FROM g GROUP BY substation_id HAVING count(*) >= 2 AND stddev_samp(grid_frequency_hz) > 0),
z AS (SELECT g.substation_id, g.reading_date, g.received_at, g.grid_frequency_hz,
             (g.grid_frequency_hz - s.mu) / s.sd AS z
      FROM g JOIN s USING (substation_id))
SELECT * FROM z WHERE abs(z) > 4
"""


def price_load_fit(grid: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per country: ordinary least-squares line price = intercept + slope * load."""
    g = distinct_rows(grid, deduplicated).where(F.col("active_load_mw").isNotNull())
    x, y = F.col("active_load_mw"), F.col("locational_marginal_price_mwh")
    fit = g.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("_vx"),
        F.covar_pop(x, y).alias("_cxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.corr(x, y).alias("_r"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.col("_cxy") / F.col("_vx")
    return fit.select(
        "country",
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok, F.col("_r") * F.col("_r")).alias("r2"),
    )


def price_load_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares relation of marginal price to load, per country."""
    return price_load_fit(load(spark, source_dir, "grid_readings"))


PRICE_LOAD_REGRESSION_SQL = """
WITH g AS (SELECT DISTINCT * FROM grid_readings WHERE active_load_mw IS NOT NULL),
f AS (SELECT country, count(*) AS n, var_pop(active_load_mw) AS vx,
             covar_pop(active_load_mw, locational_marginal_price_mwh) AS cxy,
             avg(active_load_mw) AS mx, avg(locational_marginal_price_mwh) AS my,
             corr(active_load_mw, locational_marginal_price_mwh) AS r
      FROM g GROUP BY country)
SELECT country, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN r * r END AS r2
FROM f
"""


# --------------------------------------------------------------------- meters

def meter_month_consumption(meters: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (meter_id, calendar month): distinct readings, energy, peak, mean power factor."""
    m = distinct_rows(meters, deduplicated)
    return m.groupBy("meter_id", F.trunc("reading_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("active_power_kwh").alias("total_kwh"),
        F.max("peak_demand_kw").alias("max_peak_kw"),
        F.avg(present(m, "power_factor")).alias("avg_power_factor"),
    )


def monthly_meter_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly energy, peak and power factor of each telemetry meter."""
    return meter_month_consumption(load(spark, source_dir, "meter_readings"))


MONTHLY_METER_CONSUMPTION_SQL = """
WITH m AS (SELECT DISTINCT * FROM meter_readings)
SELECT meter_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
       count(*) AS readings, sum(active_power_kwh) AS total_kwh,
       max(peak_demand_kw) AS max_peak_kw,
       avg(power_factor) FILTER (WHERE NOT isnan(power_factor)) AS avg_power_factor
FROM m GROUP BY ALL
"""

TUPLE = ["substation_id", "country", "city", "reading_date"]


def metered_vs_substation(grid: DataFrame, meters: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Each distinct grid (substation, country, city, date): substation load beside
    metered energy with the same four values.

    Both sides are aggregated to one row per tuple before the join, so the
    join is one-to-one and neither side's count multiplies the other.
    """
    g = distinct_rows(grid, deduplicated).groupBy(*TUPLE).agg(
        F.count(F.lit(1)).alias("grid_rows"),
        F.avg("active_load_mw").alias("grid_avg_load_mw"),
    )
    m = distinct_rows(meters, deduplicated).groupBy(*TUPLE).agg(
        F.count(F.lit(1)).alias("meter_rows"),
        F.sum("active_power_kwh").alias("meter_total_kwh"),
    )
    return g.join(m, TUPLE, "left").select(
        *TUPLE,
        "grid_rows",
        "grid_avg_load_mw",
        F.coalesce("meter_rows", F.lit(0)).alias("meter_rows"),
        "meter_total_kwh",
    )


def substation_meter_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metered energy beside substation load per substation, place and date."""
    return metered_vs_substation(
        load(spark, source_dir, "grid_readings"), load(spark, source_dir, "meter_readings")
    )


SUBSTATION_METER_ENERGY_SQL = """
WITH g AS (SELECT substation_id, country, city, reading_date, count(*) AS grid_rows,
                  avg(active_load_mw) AS grid_avg_load_mw
           FROM (SELECT DISTINCT * FROM grid_readings) GROUP BY ALL),
m AS (SELECT substation_id, country, city, reading_date, count(*) AS meter_rows,
             sum(active_power_kwh) AS meter_total_kwh
      FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY ALL)
SELECT g.substation_id, g.country, g.city, g.reading_date, g.grid_rows, g.grid_avg_load_mw,
       coalesce(m.meter_rows, 0) AS meter_rows, m.meter_total_kwh
FROM g LEFT JOIN m USING (substation_id, country, city, reading_date)
"""


def tamper_summary(meters: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per meter with a tamper alert: alert rows, first and last alert date,
    energy on alert rows, and all distinct rows of the meter.

    Distinct rows are summed by meter, and meters without an alert left out then, so
    the readings are shuffled once and never joined.
    """
    alert = F.col("tamper_alert") == 1
    m = distinct_rows(meters, deduplicated)
    return (
        m.groupBy("meter_id")
        .agg(
            F.count_if(alert).alias("alert_rows"),
            F.min(F.when(alert, F.col("reading_date"))).alias("first_alert_date"),
            F.max(F.when(alert, F.col("reading_date"))).alias("last_alert_date"),
            F.sum(F.when(alert, F.col("active_power_kwh"))).alias("alert_kwh"),
            F.count(F.lit(1)).alias("all_rows"),
        )
        .where(F.col("alert_rows") > 0)
    )


def tamper_alert_meters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Meters that raised tamper alerts, with counts, dates and energy."""
    return tamper_summary(load(spark, source_dir, "meter_readings"))


TAMPER_ALERT_METERS_SQL = """
WITH m AS (SELECT DISTINCT * FROM meter_readings)
SELECT meter_id,
       count(*) FILTER (WHERE tamper_alert = 1) AS alert_rows,
       min(reading_date) FILTER (WHERE tamper_alert = 1) AS first_alert_date,
       max(reading_date) FILTER (WHERE tamper_alert = 1) AS last_alert_date,
       sum(active_power_kwh) FILTER (WHERE tamper_alert = 1) AS alert_kwh,
       count(*) AS all_rows
FROM m GROUP BY meter_id HAVING count(*) FILTER (WHERE tamper_alert = 1) > 0
"""


def top_meters(meters: DataFrame, n: int = 100, deduplicated: bool = False) -> DataFrame:
    """The ``n`` meters with the most energy (ties by meter_id), ranked from 1.

    The per-meter sums are a partial aggregation; the top ``n`` is a
    distributed take-ordered, and the rank window runs over ``n`` rows only.
    """
    totals = distinct_rows(meters, deduplicated).groupBy("meter_id").agg(F.sum("active_power_kwh").alias("total_kwh"))
    order = [F.col("total_kwh").desc_nulls_last(), F.col("meter_id").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        "meter_id", "total_kwh", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def top_consuming_meters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 meters with the most recorded energy."""
    return top_meters(load(spark, source_dir, "meter_readings"))


TOP_CONSUMING_METERS_SQL = """
WITH t AS (SELECT meter_id, sum(active_power_kwh) AS total_kwh
           FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY meter_id)
SELECT meter_id, total_kwh, CAST(row_number() OVER (ORDER BY total_kwh DESC NULLS LAST, meter_id) AS INTEGER) AS rank
FROM t QUALIFY rank <= 100
"""


def late_readings_by_date(meters: DataFrame, grace_days: int = 7, deduplicated: bool = False) -> DataFrame:
    """Per reading_date: distinct rows, late rows, late share and greatest delay in hours."""
    m = distinct_rows(meters, deduplicated)
    late = is_late(F.col("received_at"), F.col("reading_date"), grace_days)
    rows = F.count(F.lit(1))
    late_rows = F.count_if(late)
    return m.groupBy("reading_date").agg(
        rows.alias("row_count"),
        late_rows.alias("late_rows"),
        (late_rows / rows).alias("late_share"),
        F.max(late_delay_hours(F.col("received_at"), F.col("reading_date"))).alias("max_delay_hours"),
    )


def late_reading_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reading date, meter readings that arrived more than seven days late."""
    return late_readings_by_date(load(spark, source_dir, "meter_readings"))


LATE_READING_REPORT_SQL = """
WITH m AS (SELECT DISTINCT * FROM meter_readings),
d AS (SELECT reading_date,
             received_at > CAST(reading_date AS TIMESTAMP) + INTERVAL 7 DAY AS late,
             epoch_us(received_at - CAST(reading_date AS TIMESTAMP)) / 3.6e9 AS delay_h
      FROM m)
SELECT reading_date, count(*) AS row_count, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE late) / count(*) AS late_share, max(delay_h) AS max_delay_hours
FROM d GROUP BY reading_date
"""


def distinct_meters_per_substation(meters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per substation: a HyperLogLog++ estimate of distinct meters and the exact row count.

    Each task keeps one fixed-size sketch per substation, so memory does not
    grow with the number of meters.
    """
    return meters.groupBy("substation_id").agg(
        F.approx_count_distinct("meter_id", rsd).alias("approx_meters"),
        F.count(F.lit(1)).alias("row_count"),
    )


def approx_distinct_meters_per_substation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct meters under each telemetry substation."""
    return distinct_meters_per_substation(load(spark, source_dir, "meter_readings"))


def tariff_percentiles(meters: DataFrame, accuracy: int = 10000, deduplicated: bool = False) -> DataFrame:
    """Per non-null tariff code: distinct readings and approximate p50, p90, p99 of energy.

    ``percentile_approx`` keeps a bounded quantile summary per group, with rank
    error at most n / accuracy.
    """
    m = distinct_rows(meters.where(F.col("tariff_rate_code").isNotNull()), deduplicated)
    q = F.percentile_approx(present(m, "active_power_kwh"), [0.5, 0.9, 0.99], accuracy)
    return m.groupBy("tariff_rate_code").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "tariff_rate_code",
        "readings",
        F.col("_q")[0].alias("p50_kwh"),
        F.col("_q")[1].alias("p90_kwh"),
        F.col("_q")[2].alias("p99_kwh"),
    )


def tariff_consumption_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate energy percentiles per tariff code."""
    return tariff_percentiles(load(spark, source_dir, "meter_readings"))


def reading_gaps(meters: DataFrame) -> DataFrame:
    """Per meter: first and last reading date, billing cycles reported, cycles
    expected between them on the table's own cycle calendar, and the missing
    cycles.

    The calendar is the distinct reading dates, one row per cycle (at most one
    per calendar day, so numbering them in one ordered window is cheap), and
    is broadcast after counting; each meter's distinct dates join it and are
    aggregated, so a hot meter is reduced before any shuffle.
    """
    dated = meters.where(F.col("reading_date").isNotNull() & F.col("meter_id").isNotNull())
    dates = dated.select("reading_date").distinct()
    calendar = dates.select(
        "reading_date", F.row_number().over(Window.orderBy("reading_date")).cast("bigint").alias("_cycle")
    )
    cycles = calendar.count()
    pairs = dated.select("meter_id", "reading_date").distinct()
    per_meter = pairs.join(bounded_broadcast(calendar, cycles), "reading_date").groupBy("meter_id").agg(
        F.min("reading_date").alias("first_reading_date"),
        F.max("reading_date").alias("last_reading_date"),
        F.count(F.lit(1)).alias("cycles_reported"),
        (F.max("_cycle") - F.min("_cycle") + 1).alias("cycles_expected"),
    )
    return per_meter.withColumn("missing_cycles", F.col("cycles_expected") - F.col("cycles_reported"))


def meter_reading_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing cycles each telemetry meter skipped between its first and last reading."""
    return reading_gaps(load(spark, source_dir, "meter_readings"))


METER_READING_GAPS_SQL = """
WITH dated AS (SELECT * FROM meter_readings WHERE reading_date IS NOT NULL AND meter_id IS NOT NULL),
cal AS (SELECT reading_date, row_number() OVER (ORDER BY reading_date) AS idx
        FROM (SELECT DISTINCT reading_date FROM dated)),
md AS (SELECT DISTINCT meter_id, reading_date FROM dated)
SELECT meter_id, min(reading_date) AS first_reading_date, max(reading_date) AS last_reading_date,
       count(*) AS cycles_reported, max(idx) - min(idx) + 1 AS cycles_expected,
       max(idx) - min(idx) + 1 - count(*) AS missing_cycles
FROM md JOIN cal USING (reading_date) GROUP BY meter_id
"""


def cycle_features(meters: DataFrame, grace_days: int = 7, deduplicated: bool = False) -> DataFrame:
    """One feature row per (meter_id, reading_date) over distinct readings.

    Energy and reactive energy totals, mean power factor (NaN ignored), the
    highest peak demand, mean peak factor, mean temperature, the tariff code
    normalised for case and spaces (the smallest when a cycle has several),
    and counts of late and tamper-flagged readings.  All partial aggregates.
    """
    m = distinct_rows(meters, deduplicated)
    late = is_late(F.col("received_at"), F.col("reading_date"), grace_days)
    return m.groupBy("meter_id", "reading_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("active_power_kwh").alias("total_kwh"),
        F.sum("reactive_power_kvarh").alias("total_kvarh"),
        F.avg(present(m, "power_factor")).alias("avg_power_factor"),
        F.max("peak_demand_kw").alias("max_peak_kw"),
        F.avg(peak_factor(F.col("peak_demand_kw"), F.col("active_power_kwh"))).alias("avg_peak_factor"),
        F.avg(present(m, "temperature_c")).alias("avg_temperature_c"),
        F.min(F.upper(F.trim("tariff_rate_code"))).alias("tariff_code"),
        F.count_if(late).alias("late_readings"),
        F.count_if(F.col("tamper_alert") == 1).alias("tamper_readings"),
    )


def meter_cycle_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-meter, per-billing-cycle feature table for analysis and model training."""
    return cycle_features(load(spark, source_dir, "meter_readings"))


METER_CYCLE_FEATURES_SQL = """
WITH m AS (SELECT DISTINCT * FROM meter_readings)
SELECT meter_id, reading_date, count(*) AS readings,
       sum(active_power_kwh) AS total_kwh, sum(reactive_power_kvarh) AS total_kvarh,
       avg(power_factor) FILTER (WHERE NOT isnan(power_factor)) AS avg_power_factor,
       max(peak_demand_kw) AS max_peak_kw,
       avg(CASE WHEN active_power_kwh = 0 THEN NULL ELSE peak_demand_kw / (active_power_kwh / 30.0) END) AS avg_peak_factor,
       avg(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS avg_temperature_c,
       min(upper(trim(tariff_rate_code))) AS tariff_code,
       count(*) FILTER (WHERE received_at > CAST(reading_date AS TIMESTAMP) + INTERVAL 7 DAY) AS late_readings,
       count(*) FILTER (WHERE tamper_alert = 1) AS tamper_readings
FROM m GROUP BY meter_id, reading_date
"""
