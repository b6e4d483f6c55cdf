"""Profiling: shape, per-column structure, missing values, duplicates, frequencies.

Each profile is one aggregation over the table (every column's counts in the
same pass) followed by an unpivot of the single result row, so a wide table
is scanned once, not once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.operators.cleanse import col, dealt_by_value, missing, present, quote
from voltlake.operators.relate import dense_index


def table_shape(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row: row_count (repeats included) and column_count."""
    out = df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def column_stats(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column: position, column_name, data_type, non_null_count,
    missing_count and missing_pct (100 * missing / rows, null for an empty table).

    Missing means null, or NaN in a float column; empty text is present.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(missing(df, name)).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            F.col(f"_m{i}").alias("missing_count"),
        )
        for i, name in enumerate(df.columns)
    ]
    long = wide.select("_rows", F.inline(F.array(*entries)))
    out = long.select(
        "position",
        "column_name",
        "data_type",
        (F.col("_rows") - F.col("missing_count")).alias("non_null_count"),
        "missing_count",
        F.try_divide(F.col("missing_count") * F.lit(100.0), F.col("_rows")).alias("missing_pct"),
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def duplicate_summary(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row: row_count, distinct_rows and surplus_copies (three equal rows add two).

    Rows are grouped on every column, so rows holding nulls are counted like any
    other.  Large tables are dealt to as many tasks as their rows need.
    """
    groups = dealt_by_value(df).groupBy(*[col(c) for c in df.columns]).count()
    out = groups.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("surplus_copies", F.col("row_count") - F.col("distinct_rows"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def counted_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row of ``df`` once, with the number of its copies."""
    return dealt_by_value(df).groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(name))


#: Copies of one row that a task makes in one go.
COPIES_AT_ONCE = 10_000


def expand_copies(counted: DataFrame, count: str = "copies", number: str = "copy") -> DataFrame:
    """Each row ``count`` times, numbered from 0 in ``number``.

    Identical rows are interchangeable, so a table can be rebuilt from its counts.
    Very large groups are cut into chunks that are dealt out to all tasks.
    """
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), (F.col(count) - 1), F.lit(COPIES_AT_ONCE).cast("bigint")))
    last = F.least(F.col("_from") + (COPIES_AT_ONCE - 1), F.col(count) - 1)
    few = counted.where(F.col(count) <= COPIES_AT_ONCE).withColumn("_from", F.lit(0).cast("bigint"))
    many = counted.where(F.col(count) > COPIES_AT_ONCE).withColumn("_from", chunk).repartition(tasks)
    return few.unionByName(many).withColumn(number, F.explode(F.sequence("_from", last))).drop("_from")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every row that has at least one identical twin, with ``copies``, its group size.

    Groups are counted in one partially aggregated pass, and their members are
    made from the counts; the table isn't read or joined again.
    """
    return expand_copies(counted_rows(df).where("copies > 1")).drop("copy")


def value_counts(df: DataFrame, column: str, dropna: bool = True, rank: bool = True) -> DataFrame:
    """Frequency of each value of ``column``: value, count[, rank].

    Values compare exactly.  With ``dropna`` missing values are left out;
    otherwise they form one null group (NaN folded into null).  ``rank`` orders
    by count descending then value ascending, from 1, numbering the grouped
    result with :func:`dense_index`, so a column with very many distinct values
    is never ranked in a single task.
    """
    value = present(df, column).alias("value")
    base = df.select(value)
    if dropna:
        base = base.where(F.col("value").isNotNull())
    counts = base.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    if rank:
        ranked = dense_index(counts, [F.col("count").desc(), F.col("value").asc_nulls_first()], "rank", 1)
        counts = ranked.withColumn("rank", F.col("rank").cast("int"))
    return counts


def measure_by_category(
    df: DataFrame, category: str, measure: str, median: str = "exact", accuracy: int = 10000
) -> DataFrame:
    """Spread of ``measure`` within each ``category`` (null category is its own group).

    Rows with a missing measure are skipped.  Returns n_values, min, the lower
    median (smallest value with at least half the group at or below it) and
    max.  ``median="exact"`` keeps each group's value counts until the final
    aggregation, which suits bounded tables such as yearly statistics;
    ``median="approx"`` uses a fixed-size quantile sketch per group (rank
    error below n / accuracy) for tables that grow without bound.
    """
    vals = df.select(col(category).alias("_cat"), present(df, measure).alias("_v")).where(
        F.col("_v").isNotNull()
    )
    if median == "exact":
        mid = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _v)")
    elif median == "approx":
        mid = F.percentile_approx("_v", 0.5, accuracy)
    else:
        raise ValueError(f"median must be 'exact' or 'approx', got {median!r}")
    return vals.groupBy("_cat").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("_v").alias("min"),
        mid.alias("median"),
        F.max("_v").alias("max"),
    ).withColumnRenamed("_cat", category)


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a repeatable order, with a 1-based ``rank``.

    Uses a distributed top-n (each task keeps its n best rows); the ranking
    window then runs over at most n rows.
    """
    order = [F.col(quote(c)).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *[col(c) for c in df.columns])


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
