"""Integrity checks the asset catalogue states: foreign keys, primary keys,
cardinalities and allowed values.

Each check returns the violations as a DataFrame, so it can be stored,
joined or counted like any other table.  All are joins against distinct
parent keys or grouped counts, aggregated partially before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.cleanse import col


def orphans(
    child: DataFrame,
    relation: str,
    fk: str,
    parent: DataFrame,
    parent_key: str,
    where: Column | None = None,
) -> DataFrame:
    """Distinct (relation, child_key, fk_value) whose non-null ``fk`` has no parent.

    ``child_key`` is the child's first column.  Matching is exact; a null
    foreign key is not an orphan.  The distinct foreign-key values are
    anti-joined with the distinct parent keys first (partial aggregation
    collapses a foreign key shared by many children), and only then are the
    children holding an orphan value fetched by a semi join.  The orphan
    values are materialised before that join, so adaptive execution sees
    their real size and broadcasts them when small; otherwise the join is
    shuffled, with any skewed child partition split.
    """
    rows = child.where(col(fk).isNotNull())
    if where is not None:
        rows = rows.where(where)
    rows = rows.select(col(child.columns[0]).alias("child_key"), col(fk).alias("fk_value"))
    keys = parent.select(col(parent_key).alias("fk_value")).distinct()
    missing = rows.select("fk_value").distinct().join(keys, "fk_value", "left_anti")
    return (
        rows.join(missing, "fk_value", "left_semi")
        .distinct()
        .select(F.lit(relation).alias("relation"), "child_key", "fk_value")
    )


def key_violations(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Keys that are null or held by more than one row.

    Returns table_name, key_value, row_count and distinct_rows, the number of
    distinct rows sharing the key: 1 means only exact repeats, more means
    conflicting versions.  Rows are first grouped on all columns, then on the
    key, both with partial aggregation.
    """
    key = key or df.columns[0]
    per_row = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(col(key).alias("key_value")).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col("key_value").cast("string").alias("key_value"),
        "row_count",
        "distinct_rows",
    )


def child_counts(
    parents: DataFrame,
    parent_key: str,
    children: DataFrame,
    child_fk: str,
    child_id: str,
) -> DataFrame:
    """(parent_key, child_count): distinct ``child_id`` per distinct parent key.

    Parents without children count 0.  Children are reduced to distinct
    (fk, id) pairs and counted per fk before the join, so the join is
    one-to-one.
    """
    keys = parents.select(col(parent_key).alias("parent_key")).where(
        F.col("parent_key").isNotNull()
    ).distinct()
    counted = (
        children.select(col(child_fk).alias("_fk"), col(child_id).alias("_id"))
        .where(F.col("_fk").isNotNull() & F.col("_id").isNotNull())
        .distinct()
        .groupBy("_fk")
        .agg(F.count(F.lit(1)).alias("child_count"))
    )
    return keys.join(counted, F.col("parent_key") == F.col("_fk"), "left").select(
        "parent_key", F.coalesce("child_count", F.lit(0)).cast("bigint").alias("child_count")
    )


def cardinality_violations(
    rule: str,
    parents: DataFrame,
    parent_key: str,
    children: DataFrame,
    child_fk: str,
    child_id: str,
    expected: int,
) -> DataFrame:
    """Parents whose distinct child count differs from ``expected`` (zero included)."""
    return (
        child_counts(parents, parent_key, children, child_fk, child_id)
        .where(F.col("child_count") != expected)
        .select(
            F.lit(rule).alias("rule"),
            "parent_key",
            "child_count",
            F.lit(expected).cast("bigint").alias("expected"),
        )
    )


@dataclass(frozen=True)
class Rule:
    """A named row-level rule: ``violation`` is true on a breaking row."""

    name: str
    violation: Column


def rule_violations(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, table_name, checked_rows and violations.

    All rules of a table are counted in one aggregation; a violating row
    counts every time it appears.  A rule whose expression is null on a row
    does not count that row.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"_v{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(r.name).alias("rule"), F.col(f"_v{i}").alias("violations"))
        for i, r in enumerate(rules)
    ]
    return wide.select(
        F.inline(F.array(*entries)),
        F.lit(table_name).alias("table_name"),
        F.col("_rows").alias("checked_rows"),
    ).select("rule", "table_name", "checked_rows", "violations")
