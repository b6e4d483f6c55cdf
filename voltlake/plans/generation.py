"""Yearly electricity generation: raw bronze table, business-named silver table,
gold metrics, trend fits and profiles.

The published file carries display headers such as ``Generation (TWh)``;
bronze keeps them, silver renames them to business names in one projection.
Countries' rows are the base data: regions and ``World`` are subtotals of
countries, and aggregated sources (Fossil, Clean, Total Generation, ...) are
subtotals of base sources, so gold metrics use only country rows of base
sources and never add subtotals twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.operators.cleanse import dedup_exact, drop_incomplete, impute_nulls, rename_columns
from voltlake.operators.cleanse import standardize_column_names as normalise_names
from voltlake.operators.profile import column_stats, duplicate_rows, duplicate_summary, measure_by_category, table_shape, value_counts
from voltlake.sources.csv import read_csv_inferred
from voltlake.sources.tables import load
from voltlake.sources.warehouse import Warehouse

ENTITY = "generation_yearly"

# Published generation headers and their business column names, in file order.
BUSINESS_NAMES = {
    "Area": "area",
    "ISO 3 code": "iso_3_code",
    "Year": "year",
    "Area type": "area_type",
    "Electricity_source": "electricity_source",
    "Electricity source": "electricity_source",
    "Is Aggregated source": "is_aggregated_source",
    "Generation (TWh)": "generation_twh",
    "Generation YoY change (TWh)": "generation_yoy_change_twh",
    "Generation YoY change (%)": "generation_yoy_change_pct",
    "Share of generation (%)": "share_of_generation_pct",
    "Emissions (MtCO2e)": "emissions_mtco2e",
    "Emissions YoY change (MtCO2e)": "emissions_yoy_change_mtco2e",
    "Share of emissions (%)": "share_of_emissions_pct",
    "Emissions intensity (gCO2e/kWh)": "emissions_intensity_gco2e_per_kwh",
    "Continent": "continent",
    "Ember region": "ember_region",
    "EU member": "eu_member",
    "OECD member": "oecd_member",
    "G20 member": "g20_member",
    "G7 member": "g7_member",
    "ASEAN member": "asean_member",
}

SILVER_COLUMNS = list(dict.fromkeys(BUSINESS_NAMES.values()))

REQUIRED = ("area", "year", "electricity_source", "generation_twh")

TABLE_PROPERTIES = {"format-version": "2"}


def generation_bronze_load(spark: SparkSession, landed_csv: str, warehouse: Warehouse, show_rows: int = 5) -> DataFrame:
    """Land the published generation CSV as raw ``generation_yearly``, headers kept.

    Types are inferred (years and flags int, measures double, the rest text);
    the table is created or replaced with its properties, read back, and its
    first ``show_rows`` rows shown.
    """
    raw = read_csv_inferred(spark, landed_csv)
    warehouse.write(raw, "bronze", ENTITY, mode="overwrite", properties=TABLE_PROPERTIES)
    stored = warehouse.read("bronze", ENTITY)
    if show_rows:
        stored.show(show_rows, truncate=False)
    return stored


def to_silver(
    raw: DataFrame,
    strict: bool = False,
    fill: dict[str, object] | None = None,
    drop_missing: bool = False,
    deduplicate: bool = False,
) -> DataFrame:
    """Rename published headers to business names; optional cleansing steps.

    ``strict`` fails when a business column is still missing afterwards.  The
    optional fill, required-value drop and deduplication are off by default.
    """
    renamed = rename_columns(raw, BUSINESS_NAMES)
    if strict:
        absent = [c for c in SILVER_COLUMNS if c not in renamed.columns]
        if absent:
            raise ValueError(f"generation silver: business columns missing {absent}")
    if fill:
        renamed = impute_nulls(renamed, fill)
    if drop_missing:
        renamed = drop_incomplete(renamed, REQUIRED)
    if deduplicate:
        renamed = dedup_exact(renamed)
    return renamed


def generation_silver_load(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Raw generation -> business names -> silver ``generation_yearly`` (stored table)."""
    silver = to_silver(warehouse.read("bronze", ENTITY), strict=strict)
    warehouse.write(silver, "silver", ENTITY, mode="overwrite", properties=TABLE_PROPERTIES)
    return warehouse.read("silver", ENTITY)


def generation_silver(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Delivered generation table stored raw, then renamed into silver."""
    wh = warehouse or Warehouse.for_run(spark, "generation")
    wh.write(load(spark, source_dir, ENTITY), "bronze", ENTITY, mode="overwrite", properties=TABLE_PROPERTIES)
    return generation_silver_load(wh)


GENERATION_SILVER_SQL = "SELECT * FROM generation_yearly"


def base_country_rows(silver: DataFrame) -> DataFrame:
    """Country rows of base sources, area trimmed, rows identical after trimming once."""
    rows = silver.where((F.col("area_type") == "Country") & (F.col("is_aggregated_source") == F.lit(False)))
    return dedup_exact(rows.withColumn("area", F.trim("area")))


def gold_metrics(silver: DataFrame) -> DataFrame:
    """Per (area, year, base source): generation, emissions, share of the area's
    yearly total, previous year's generation and the change from it.

    Totals and the previous year come from windows over one area-year
    (a handful of sources) and one area-source (one row per year).
    """
    base = base_country_rows(silver)
    gen = F.col("generation_twh")
    total = F.sum(gen).over(Window.partitionBy("area", "year"))
    prev = F.first(gen).over(
        Window.partitionBy("area", "electricity_source").orderBy("year").rangeBetween(-1, -1)
    )
    metrics = base.select(
        "area", "year", "electricity_source", "generation_twh", "emissions_mtco2e",
        total.alias("total_generation_twh"),
        prev.alias("prev_generation_twh"),
    )
    change = F.col("generation_twh") - F.col("prev_generation_twh")
    return metrics.select(
        "area", "year", "electricity_source", "generation_twh", "emissions_mtco2e", "total_generation_twh",
        F.try_divide(F.lit(100.0) * F.col("generation_twh"), F.col("total_generation_twh")).alias("share_pct"),
        "prev_generation_twh",
        change.alias("yoy_change_twh"),
        F.try_divide(F.lit(100.0) * change, F.col("prev_generation_twh")).alias("yoy_change_pct"),
    )


def generation_gold(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Bronze -> silver -> gold ``generation_metrics``; returns the stored gold table."""
    wh = warehouse or Warehouse.for_run(spark, "generation")
    silver = generation_silver(spark, source_dir, wh)
    wh.write(gold_metrics(silver), "gold", "generation_metrics", mode="overwrite")
    return wh.read("gold", "generation_metrics")


_BASE_ROWS_SQL = """
SELECT DISTINCT trim(area) AS area, iso_3_code, year, area_type, electricity_source, is_aggregated_source,
       generation_twh, generation_yoy_change_twh, generation_yoy_change_pct, share_of_generation_pct,
       emissions_mtco2e, emissions_yoy_change_mtco2e, share_of_emissions_pct, emissions_intensity_gco2e_per_kwh,
       continent, ember_region, eu_member, oecd_member, g20_member, g7_member, asean_member
FROM generation_yearly WHERE area_type = 'Country' AND NOT is_aggregated_source
"""

GENERATION_GOLD_SQL = f"""
WITH b AS ({_BASE_ROWS_SQL}),
m AS (SELECT b.area, b.year, b.electricity_source, b.generation_twh, b.emissions_mtco2e,
             sum(b.generation_twh) OVER (PARTITION BY b.area, b.year) AS total_generation_twh,
             p.generation_twh AS prev_generation_twh
      FROM b LEFT JOIN b p ON p.area = b.area AND p.electricity_source = b.electricity_source AND p.year = b.year - 1)
SELECT area, year, electricity_source, generation_twh, emissions_mtco2e, total_generation_twh,
       CASE WHEN total_generation_twh = 0 THEN NULL ELSE 100.0 * generation_twh / total_generation_twh END AS share_pct,
       prev_generation_twh,
       generation_twh - prev_generation_twh AS yoy_change_twh,
       CASE WHEN prev_generation_twh = 0 THEN NULL
            ELSE 100.0 * (generation_twh - prev_generation_twh) / prev_generation_twh END AS yoy_change_pct
FROM m
"""


def subtotal_differences(silver: DataFrame) -> DataFrame:
    """Each region's published generation beside the sum of its countries.

    Countries count towards ``World`` and towards their own region.  Those that
    reported nothing are counted in ``missing_countries`` and not estimated.
    """
    rows = dedup_exact(silver.withColumn("area", F.trim("area")).withColumn("ember_region", F.trim("ember_region")))
    keys = ["area", "year", "electricity_source"]
    above = F.explode(F.array_distinct(F.array_compact(F.array(F.lit("World"), "ember_region")))).alias("area")
    countries = rows.where("area_type = 'Country'").select(above, "year", "electricity_source", "generation_twh")
    sums = countries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("countries"),
        F.count_if(F.col("generation_twh").isNull()).alias("missing_countries"),
        F.sum("generation_twh").alias("countries_twh"),
    )
    regions = rows.where("area_type = 'Region'").select(*keys, F.col("generation_twh").alias("reported_twh"))
    none = F.lit(0).cast("bigint")
    return regions.join(sums, keys, "left").select(
        *keys,
        "reported_twh",
        F.coalesce("countries", none).alias("countries"),
        F.coalesce("missing_countries", none).alias("missing_countries"),
        "countries_twh",
        F.round(F.col("reported_twh") - F.col("countries_twh"), 6).alias("difference_twh"),
    )


def generation_subtotal_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional and world generation against the sum of their countries."""
    return subtotal_differences(load(spark, source_dir, ENTITY))


GENERATION_SUBTOTAL_CHECK_SQL = """
WITH g AS (SELECT DISTINCT * REPLACE (trim(area) AS area, trim(ember_region) AS ember_region) FROM generation_yearly)
SELECT r.area, r.year, r.electricity_source, any_value(r.generation_twh) AS reported_twh,
       count(c.area) AS countries, count(c.area) - count(c.generation_twh) AS missing_countries,
       sum(c.generation_twh) AS countries_twh,
       round(any_value(r.generation_twh) - sum(c.generation_twh), 6) AS difference_twh
FROM g r LEFT JOIN g c ON c.area_type = 'Country' AND c.year = r.year AND c.electricity_source = r.electricity_source
     AND (r.area = 'World' OR c.ember_region = r.area)
WHERE r.area_type = 'Region' GROUP BY r.area, r.year, r.electricity_source
"""


def trend_fits(silver: DataFrame, min_years: int = 3) -> DataFrame:
    """Per (area, base source): years with generation, mean and least-squares
    slope of generation on year (null below ``min_years`` or with one year)."""
    base = base_country_rows(silver).where(F.col("generation_twh").isNotNull() & ~F.isnan("generation_twh"))
    x, y = F.col("year").cast("double"), F.col("generation_twh")
    fit = base.groupBy("area", "electricity_source").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.avg(y).alias("mean_twh"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
    )
    ok = (F.col("n_years") >= min_years) & (F.col("_vx") > 0)
    return fit.select(
        "area", "electricity_source", "n_years", "mean_twh",
        F.when(ok, F.col("_cxy") / F.col("_vx")).alias("slope_twh_per_year"),
    )


def generation_trend_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares yearly generation trend per country and base source."""
    return trend_fits(load(spark, source_dir, ENTITY))


GENERATION_TREND_FIT_SQL = f"""
WITH b AS ({_BASE_ROWS_SQL}),
f AS (SELECT area, electricity_source, count(*) AS n_years, avg(generation_twh) AS mean_twh,
             covar_pop(year, generation_twh) AS cxy, var_pop(year) AS vx
      FROM b WHERE generation_twh IS NOT NULL AND NOT isnan(generation_twh) GROUP BY ALL)
SELECT area, electricity_source, n_years, mean_twh,
       CASE WHEN n_years >= 3 AND vx > 0 THEN cxy / vx END AS slope_twh_per_year
FROM f
"""


def generation_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of yearly generation values within each continent."""
    spread = measure_by_category(load(spark, source_dir, ENTITY), "continent", "generation_twh")
    return spread.select(
        "continent", "n_values",
        F.col("min").alias("min_twh"), F.col("median").alias("median_twh"), F.col("max").alias("max_twh"),
    )


GENERATION_BY_CONTINENT_SQL = """
SELECT continent, count(*) AS n_values, min(generation_twh) AS min_twh,
       quantile_disc(generation_twh, 0.5) AS median_twh, max(generation_twh) AS max_twh
FROM generation_yearly WHERE generation_twh IS NOT NULL AND NOT isnan(generation_twh)
GROUP BY continent
"""


def drop_incomplete_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation rows with every required value present."""
    return drop_incomplete(load(spark, source_dir, ENTITY), REQUIRED)


DROP_INCOMPLETE_GENERATION_SQL = """
SELECT * FROM generation_yearly
WHERE area IS NOT NULL AND year IS NOT NULL AND electricity_source IS NOT NULL
  AND generation_twh IS NOT NULL AND NOT isnan(generation_twh)
"""


def standardize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The generation table with every column name normalised."""
    return normalise_names(load(spark, source_dir, ENTITY))


STANDARDIZE_COLUMN_NAMES_SQL = "SELECT * FROM generation_yearly"


def generation_report(raw: DataFrame) -> dict[str, DataFrame]:
    """The profile of a raw generation table, as DataFrames.

    ``shape`` (rows, columns), ``columns`` (per-column type and missing
    values), ``duplicates`` (surplus copies) and ``duplicate_rows`` (every
    member of each duplicate group), ``sources`` and ``sources_with_nulls``
    (electricity_source frequencies) and ``by_continent`` (generation spread).
    """
    return {
        "shape": table_shape(raw),
        "columns": column_stats(raw),
        "duplicates": duplicate_summary(raw),
        "duplicate_rows": duplicate_rows(raw),
        "sources": value_counts(raw, "electricity_source"),
        "sources_with_nulls": value_counts(raw, "electricity_source", dropna=False, rank=False),
        "by_continent": measure_by_category(raw, "continent", "generation_twh"),
    }


def profile_generation(spark: SparkSession, source_dir: str, show: bool = True) -> DataFrame:
    """Profile the raw generation table; shows the side reports and returns the
    per-column profile."""
    report = generation_report(load(spark, source_dir, ENTITY))
    if show:
        for name in ("shape", "duplicates", "duplicate_rows", "sources", "sources_with_nulls", "by_continent"):
            print(f"-- {name}")
            report[name].show(max(1, report[name].count()), truncate=False)
    return report["columns"]
