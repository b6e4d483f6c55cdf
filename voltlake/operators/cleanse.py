"""Cleansing: deduplication, gap filling, column naming and required values.

Semantics shared by every operator here:

* Two rows are duplicates when every column is equal, null equal to null and
  NaN equal to NaN; text is compared exactly.
* A value is *missing* when it is null, or NaN in a float or double column.
* Gap-filling statistics are computed once, over the unfilled input, and ignore
  missing values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from voltlake.session import ensure_checkpoint_dir

STATISTICS = ("mean", "median")


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def is_float(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is null, or NaN when the column is floating point."""
    c = col(name)
    if is_float(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """The column's value, with NaN turned into null for floating-point columns."""
    c = col(name)
    if is_float(df.schema[name].dataType):
        return F.when(~F.isnan(c), c)
    return c


#: Rows that one task groups by all of their columns; larger tables are dealt to more tasks than the session's default.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks should share the rows of ``df``, which are counted: at least the session's default."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def dealt_by_value(df: DataFrame) -> DataFrame:
    """``df`` with identical rows in one task, so that grouping by all columns needs no other shuffle.

    The number of tasks grows with the rows, so that none holds more than a bounded number of
    them.  Where the session's default is enough, ``df`` stays as it is.
    """
    tasks = tasks_for(df)
    few = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if few else df.repartition(tasks, *[col(c) for c in df.columns])


def dedup_exact(df: DataFrame) -> DataFrame:
    """Keep one copy of each identical row (hash-aggregated on all columns)."""
    return dealt_by_value(df).dropDuplicates()


def distinct_rows(df: DataFrame, already_distinct: bool = False) -> DataFrame:
    """``df`` with exact repeats dropped, unless the caller states its rows are
    already distinct (a silver table deduplicated once), which saves a shuffle."""
    return df if already_distinct else dedup_exact(df)


def dedup_by_key(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one arbitrary row per key; no keys means exact deduplication."""
    if not keys:
        return dedup_exact(df)
    return df.dropDuplicates(list(keys))


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Done as a grouped ``max`` over a struct led by ``order_col``, so Spark
    aggregates partially before the shuffle and a key with many versions never
    needs its rows gathered in one place.  Ties on ``order_col`` are broken
    by the remaining columns, which makes the choice repeatable.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(col(order_col), *[col(c) for c in rest])).alias("_best")
    return df.groupBy(*[col(k) for k in keys]).agg(best).select(
        *keys, *[F.col("_best").getField(c).alias(c) for c in df.columns if c not in keys]
    ).select(*[quote(c) for c in df.columns])


def exact_median(df: DataFrame, name: str) -> object:
    """The lower median of the values present in a column; None if there are none.

    Values are counted and the counts sorted over many tasks.  The tasks' totals
    tell which of them holds the median, so no task ever needs all values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.select(present(df, name).alias("value")).where("value is not null").groupBy("value").count()
    parts = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = parts.groupBy("part").agg(F.sum("count").alias("n")).orderBy("part").collect()
    wanted = (sum(r.n for r in totals) + 1) // 2
    for part, n in totals:
        if wanted <= n:
            upto = F.sum("count").over(Window.partitionBy("part").orderBy("value"))
            reached = parts.where(F.col("part") == part).withColumn("upto", upto).where(F.col("upto") >= wanted)
            return reached.agg(F.min("value")).first()[0]
        wanted -= n
    return None


def impute_nulls(
    df: DataFrame,
    strategy: Mapping[str, object],
    median: str = "approx",
    accuracy: int = 20000,
) -> DataFrame:
    """Fill missing values column by column.

    ``strategy`` maps a column to ``"mean"``, ``"median"`` or a constant.  Only
    those two exact strings pick a statistic; any other value, including 0, is
    a constant.  Constants are cast to the column's type (1.67 fills an int
    column with 1).  Statistics come from the unfilled rows; a column with no
    present value stays null under a statistical rule.  ``median="approx"``
    uses ``percentile_approx`` (an observed value, rank error below
    1/accuracy); ``median="exact"`` is :func:`exact_median`, with jobs of its own for
    each column.  All other statistics take one aggregation and are inlined as literals.
    """
    unknown = [c for c in strategy if c not in df.columns]
    if unknown:
        raise ValueError(f"impute_nulls: unknown columns {unknown}")
    stats = []
    inputs = []
    exact = {}
    for i, (name, rule) in enumerate(strategy.items()):
        if not (isinstance(rule, str) and rule in STATISTICS):
            continue
        if rule == "median" and median == "exact":
            exact[name] = exact_median(df, name)
            continue
        tmp = f"_stat{i}"
        inputs.append(present(df, name).alias(tmp))
        if rule == "mean":
            stats.append(F.avg(tmp).alias(name))
        else:
            stats.append(F.percentile_approx(tmp, 0.5, accuracy).alias(name))
    fills: dict[str, object] = {
        n: r for n, r in strategy.items() if not (isinstance(r, str) and r in STATISTICS)
    }
    fills.update(exact)
    if stats:
        fills.update(df.select(*inputs).agg(*stats).collect()[0].asDict())
    out = []
    for name in df.columns:
        if name in fills and fills[name] is not None:
            dtype = df.schema[name].dataType
            filler = F.lit(fills[name]).cast(dtype)
            out.append(F.when(missing(df, name), filler).otherwise(col(name)).alias(name))
        else:
            out.append(col(name))
    return df.select(*out)


def normalized_name(name: str) -> str:
    """Trim, lower-case, and turn each space or hyphen into one underscore."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalized_name`; fail if two names collide."""
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"column names {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Rename columns by ``mapping`` in one projection; other columns pass through.

    Source names match case-insensitively.  Unknown source names are skipped,
    or raise when ``strict``.  All renames apply at once, so swapping two
    names swaps them.
    """
    lower = {k.lower(): v for k, v in mapping.items()}
    if strict:
        have = {c.lower() for c in df.columns}
        absent = [k for k in mapping if k.lower() not in have]
        if absent:
            raise ValueError(f"rename_columns: columns not found {absent}")
    names = [lower.get(c.lower(), c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"rename_columns: renaming gives duplicate names {names}")
    return df.toDF(*names)


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any ``required`` column is missing (null, or NaN)."""
    cond = F.lit(True)
    for name in required:
        cond = cond & ~missing(df, name)
    return df.where(cond)


def distinct_projection(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``columns`` over the whole table."""
    return df.select(*[col(c) for c in columns]).distinct()
