"""How filters of a corpus act together, whatever the order in which they run.

What a filter removes depends on the filters before it.  Only the set of those
matters, though, not their order: n filters have n! orders, but only 2 ** n sets.  These
form a lattice, whose edges each add one filter to a set.  So documents are counted
once, by the set of filters they fail, and those counts tell what each edge removes.

Counting the orders that reach each set from below, and those that leave it upwards,
says how many orders use an edge.  Weighted by that, the edges of a filter add up to
its part over all orders (its Shapley value times n!), and the steps of each single
order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import stored

#: All orders are listed, so there can't be many filters.
MOST_FILTERS = 8


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For each set of n filters, as bits: the orders in which it can be reached, and those in which the rest can follow."""
    every = 1 << n
    reaching, leaving = [1] + [0] * (every - 1), [0] * (every - 1) + [1]
    for state in range(every):
        for bit in (1 << i for i in range(n)):
            if state & bit:
                reaching[state] += reaching[state ^ bit]
    for state in reversed(range(every)):
        for bit in (1 << i for i in range(n)):
            if not state & bit:
                leaving[state] += leaving[state | bit]
    return reaching, leaving


def fails_of(failures: Sequence[Column]) -> Column:
    """The filters that a row fails, as bits; a condition that is null doesn't fail."""
    total = F.lit(0)
    for i, failure in enumerate(failures):
        total = total + F.when(failure, 1 << i).otherwise(0)
    return total


def mark_copies(rows: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` in ``fails`` where a smaller ``doc_id`` has the same ``digest``.

    ``rows`` holds distinct combinations.  They are joined by digest and id together, so a
    text with very many copies is spread over all tasks.  Rows without an id have no smaller one.
    """
    first = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("_first"))
    same = (F.col("digest") == F.col("_digest")) & (F.col("doc_id") == F.col("_first"))
    copy = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, same, "left").withColumn("fails", F.col("fails") + F.when(copy, bit).otherwise(0)).drop("_digest", "_first")


def count_fails(
    docs: DataFrame,
    failures: Sequence[Column],
    labels: DataFrame,
    tags: Mapping[str, Column],
    part: Column,
    copies: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``part``, ``fails``, ``docs`` and a count for each of ``tags``: how many rows fail exactly which filters.

    ``failures`` are conditions over ``docs``; with ``copies``, one more filter fails a row
    whose text a smaller id has, anywhere in the table.  ``tags`` are conditions over
    ``labels``, which name documents by ``id_col``; of several labels for one document any counts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(
        F.col(id_col).alias("doc_id"), part.alias("part"), fails_of(failures).alias("fails"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    )
    rows = own.groupBy("doc_id", "part", "fails", "digest").agg(F.count("*").alias("docs"))
    if copies:
        rows = stored(rows)
        rows = mark_copies(rows, 1 << len(failures))
    rows = stored(rows.select("doc_id", "part", "fails", "docs"))

    holds = [F.max(F.coalesce(c, F.lit(False))).alias(name) for name, c in tags.items()]
    known = labels.groupBy(F.col(id_col).alias("doc_id")).agg(*holds)
    tagged = rows.join(known, "doc_id").select("part", "fails", F.lit(0).alias("docs"), *[F.when(F.col(t), F.col("docs")).otherwise(0).alias(t) for t in tags])
    every = rows.select("part", "fails", "docs", *[F.lit(0).alias(t) for t in tags]).unionByName(tagged)
    return every.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("docs", *tags)])


def audit_orders(counts: DataFrame, filters: Sequence[str], tags: Sequence[str] = ()) -> DataFrame:
    """What every filter does at each step of every order, for each ``part`` of ``counts``.

    ``counts`` comes from :func:`count_fails`; ``filters`` names the bits of ``fails``.
    Returns ``part``, ``filter_order`` (names joined), ``step`` from 1, and for the filter of
    that step: ``kept`` (rows after it), ``removed``, ``redundant`` (failing it, but removed
    earlier), ``unique_fails`` (failing no other), ``<tag>_lost`` for each of ``tags``, and
    ``shapley``, its ``removed`` summed over all orders.  No rows give no parts.
    """
    n = len(filters)
    if not 0 < n <= MOST_FILTERS:
        raise ValueError(f"needs 1 to {MOST_FILTERS} filters, not {n}")
    reaching, leaving = path_counts(n)
    states = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))).alias("state"))
    bit = F.expr("shiftleft(1, number)")
    edges = states.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("number")).where(F.col("state").bitwiseAND(bit) == 0)

    fails = F.col("fails")
    there, failing = fails.bitwiseAND(F.col("state")) == 0, fails.bitwiseAND(bit) != 0
    total = lambda condition, value="docs": F.sum(F.when(condition, F.col(value)).otherwise(0))
    removals = edges.groupBy("part", "state", "number").agg(
        total(there & ~failing).alias("kept"),
        total(there & failing).alias("removed"),
        total(~there & failing).alias("redundant"),
        total(fails == bit).alias("unique_fails"),
        *[total(there & failing, tag).alias(f"{tag}_lost") for tag in tags],
    )
    of = lambda values, index: F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)
    uses = of(reaching, F.col("state")) * of(leaving, F.col("state") + bit)
    shares = removals.groupBy(F.col("part").alias("_part"), F.col("number").alias("_number")).agg(F.sum(uses * F.col("removed")).alias("shapley"))

    steps = [
        ("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
        for order in permutations(range(n))
        for step in range(n)
    ]
    listed = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, number int")
    same = (F.col("part") == F.col("_part")) & (F.col("number") == F.col("_number"))
    return removals.join(shares, same).join(F.broadcast(listed), ["state", "number"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{t}_lost" for t in tags], "shapley"
    )
