"""Relating rows: dense numbering, keyed parent assignment, sampling, pairing.

Numbering rows globally in Spark usually means a window with no partition,
which pulls every row into one task.  :func:`dense_index` instead
range-partitions by the order columns, numbers rows inside each partition,
and adds each partition's offset from a table with one row per partition.
Parents are then looked up by number with equi-joins, so assigning parents
is a join, never a per-row Python call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions.derive import keyed_uniform, weighted_choice
from voltlake.operators.cleanse import col
from voltlake.session import ensure_checkpoint_dir

# Largest row count a lookup side may have for an explicit broadcast hint.
BROADCAST_MAX_ROWS = 1_000_000

_PARTITION_BITS = 33


def bounded_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose row count ``rows`` is known and small.

    Beyond the bound the hint is left off and the planner (with adaptive
    execution and its runtime size statistics) picks a shuffled join.
    """
    return F.broadcast(df) if rows <= max_rows else df


def _ordering(order_by: Sequence[str | Column]) -> list[Column]:
    return [col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def dense_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "seq",
    start: int = 1,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: each row's position in ``order_by`` order, from ``start``, no gaps.

    ``keep`` names the columns to return, by default all; only they are stored.

    Ties on the order columns are broken by a hash of the whole row, so their
    numbering does not depend on partitioning, and identical rows by their
    input position; with these tie-breakers the range partitioning can split
    even a group of identical rows holding a large share of the table across
    tasks.  Steps: range-partition and sort; tag rows with
    ``monotonically_increasing_id`` (partition id in the high bits, position in
    the low bits); checkpoint, so the tags never change on recomputation;
    count rows per partition; prefix-sum those counts over the tiny
    per-partition table (one row per partition, so its size is bounded by the
    partition count) and broadcast it back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("__tie", F.xxhash64(*[col(c) for c in df.columns])).withColumn(
        "__pos", F.monotonically_increasing_id()
    )
    order = _ordering(order_by) + [F.col("__tie"), F.col("__pos")]
    kept = [col(c) for c in (df.columns if keep is None else keep)]
    tagged = (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*kept, F.monotonically_increasing_id().alias("__tag"))
        .checkpoint(eager=True)
    )
    part = F.shiftright("__tag", _PARTITION_BITS)
    local = F.col("__tag") - F.shiftleft(part, _PARTITION_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    joined = tagged.join(F.broadcast(offsets), part == F.col("__part"))
    return joined.select(
        *kept,
        (F.col("__offset") + local + F.lit(start)).cast("bigint").alias(name),
    )


def indexed_keys(keys: DataFrame, key: str, name: str = "_idx") -> tuple[DataFrame, int]:
    """Distinct non-null keys numbered 0..m-1 in ascending order, and m."""
    distinct = keys.select(col(key).alias(key)).where(col(key).isNotNull()).distinct()
    indexed = dense_index(distinct, [key], name=name, start=0)
    return indexed, indexed.count()


def pick_index(u: Column, m: int) -> Column:
    """A uniform index in [0, m) from a uniform ``u`` in (0, 1)."""
    return F.least(F.floor(u * F.lit(m)), F.lit(m - 1)).cast("bigint")


def assign_foreign_key(
    children: DataFrame,
    child_key: str,
    parents: DataFrame,
    parent_key: str,
    out_col: str,
    salt: str,
) -> DataFrame:
    """Give each child a parent key drawn uniformly from the existing parents.

    The draw is keyed on the child key, so it repeats for the same input.
    Parents are numbered densely and joined by number; the parent side is
    broadcast only when its counted size is under the bound.
    """
    indexed, m = indexed_keys(parents, parent_key)
    if m == 0:
        raise ValueError("assign_foreign_key: no parent keys")
    pick = children.withColumn("_idx", pick_index(keyed_uniform(salt, col(child_key)), m))
    lookup = indexed.select(F.col("_idx"), col(parent_key).alias(out_col))
    return pick.join(bounded_broadcast(lookup, m), "_idx").drop("_idx")


def assign_polymorphic_key(
    children: DataFrame,
    child_key: str,
    pools: Sequence[tuple[str, float, DataFrame, str]],
    type_col: str,
    out_col: str,
    salt: str,
) -> DataFrame:
    """Pick a parent type by weight, then a key uniformly from that type's pool.

    ``pools`` holds (type, weight, parent table, key column).  Each pool is
    numbered densely; children join the union of pools on (type, number).
    """
    numbered = []
    sizes: dict[str, int] = {}
    for type_name, _, parent, key in pools:
        indexed, m = indexed_keys(parent, key)
        if m == 0:
            raise ValueError(f"assign_polymorphic_key: pool {type_name!r} is empty")
        sizes[type_name] = m
        numbered.append(
            indexed.select(
                F.lit(type_name).alias("_type"), F.col("_idx"), col(key).alias(out_col)
            )
        )
    lookup = numbered[0]
    for part in numbered[1:]:
        lookup = lookup.unionByName(part)
    u_type = keyed_uniform(salt + ":type", col(child_key))
    u_key = keyed_uniform(salt + ":key", col(child_key))
    chosen = weighted_choice(u_type, [(t, w) for t, w, _, _ in pools])
    size = F.lit(None).cast("bigint")
    for type_name, m in sizes.items():
        size = F.when(F.col(type_col) == F.lit(type_name), F.lit(m)).otherwise(size)
    pick = children.withColumn(type_col, chosen).withColumn(
        "_idx", F.least(F.floor(u_key * size), size - 1).cast("bigint")
    )
    total = sum(sizes.values())
    return (
        pick.join(
            bounded_broadcast(lookup, total),
            (F.col(type_col) == F.col("_type")) & (pick["_idx"] == lookup["_idx"]),
        )
        .drop("_type", "_idx")
    )


def expand_variants(
    parents: DataFrame, variants: Sequence[str], variant_col: str, position_col: str = "_pos"
) -> DataFrame:
    """One row per parent and variant, in variant order, by exploding a literal array.

    Each parent row is multiplied by the fixed, short variant list inside its
    own task; nothing is joined or shuffled.
    """
    arr = F.array(*[F.lit(v) for v in variants])
    return parents.select("*", F.posexplode(arr).alias(position_col, variant_col))


def sample_with_replacement(
    population: DataFrame,
    n: int,
    columns: Sequence[str],
    salt: str,
    index_col: str = "j",
) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly, with replacement, from ``population``.

    Every population row (repeats included) is numbered 0..N-1; draw j picks
    number floor(u_j * N) and carries that row's ``columns`` together.  The
    draws are keyed on j and the numbering is by all columns, so the sample
    repeats for the same input.
    """
    spark: SparkSession = population.sparkSession
    indexed = dense_index(population.select(*[col(c) for c in columns]), list(columns), "_idx", 0)
    total = indexed.count()
    if total == 0:
        raise ValueError("sample_with_replacement: empty population")
    draws = spark.range(n).select(
        F.col("id").alias(index_col),
        pick_index(keyed_uniform(salt, F.col("id")), total).alias("_idx"),
    )
    # A small population is broadcast (its size was counted); a large one is
    # joined by number, where each number is drawn only about n / N times.
    return draws.join(bounded_broadcast(indexed, total), "_idx").select(index_col, *[col(c) for c in columns])
