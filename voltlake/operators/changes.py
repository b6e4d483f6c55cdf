"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.cleanse import col

ADDED, REMOVED, CHANGED = "ADDED", "REMOVED", "CHANGED"


def row_changes(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` that differs between two versions with the same columns.

    ``change`` is ADDED, REMOVED or CHANGED, and ``changed_columns`` names the columns that differ in a
    changed row; null equals null.  The other columns hold the second version's values,
    null if removed.  A version has one row for each key; of more, the greatest counts.

    Both versions are shuffled once, by key, and rows that agree leave nothing behind.
    """
    others = [c for c in second.columns if c != key]
    row = F.struct(*[col(c) for c in others])
    sides = first.select(col(key), row.alias("_old")).unionByName(second.select(col(key), row.alias("_new")), allowMissingColumns=True)
    both = sides.groupBy(col(key)).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), ADDED).when(F.col("_new").isNull(), REMOVED).when(~F.col("_old").eqNullSafe(F.col("_new")), CHANGED)
    )
    differ = F.array_compact(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), c) for c in others]))
    found = both.withColumn("change", change).where("change is not null")
    names = F.when(F.col("change") == CHANGED, differ).otherwise(F.array().cast("array<string>"))
    return found.select(key, "change", names.alias("changed_columns"), *[F.col("_new")[c].alias(c) for c in others])


def apply_changes(first: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The second version, from the first one and what :func:`row_changes` found."""
    kept = first.join(changes.select(key), key, "left_anti").select(*first.columns)
    return kept.unionByName(changes.where(F.col("change") != REMOVED).select(*first.columns))
