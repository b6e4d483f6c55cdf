"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equal length in words.  Slot t takes the
fractional part of t times the golden ratio and looks it up in the sources'
cumulative shares, so that any stretch of the mix holds each source close to its
share.  Every source is shuffled and cut into blocks as long as a slot, and its
r-th slot takes its r-th block, starting again when the blocks are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.common import as_row, stored, word_count

GOLDEN = 0.6180339887498949
#: The fractional part of 2 ** 20 times the golden ratio, for slots beyond the precision of one product.
_GOLDEN_MILLION = 0.607787409740347


def targets(sources: Sequence[tuple[str | None, int]], weights: Sequence[int], share: float, most: float) -> list[float]:
    """Words to take from each of ``sources`` (name, size), by the weights in turn.

    Together they come to ``share`` of all sizes.  No source gives more than
    ``most`` times its size; what it can't give is shared out among the others by
    weight, again and again until it fits.  If all are at their limit, less is taken.
    """
    total = share * sum(size for _, size in sources)
    weight = [weights[i % len(weights)] for i in range(len(sources))]
    limit = [most * size for _, size in sources]
    fixed: set[int] = set()
    while True:
        open_ = [i for i in range(len(sources)) if i not in fixed]
        rest = max(0.0, total - sum(limit[i] for i in fixed))
        each = rest / sum(weight[i] for i in open_) if open_ else 0.0
        above = {i for i in open_ if each * weight[i] > limit[i]}
        if not above:
            return [limit[i] if i in fixed else each * weight[i] for i in range(len(sources))]
        fixed |= above


def _running(df: DataFrame, key: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``key``.

    Rows are summed within parts first, then the parts in order, so that no task
    holds all rows of a large key.
    """
    parts = df.groupBy(key, part).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(key, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return own.join(starts, [key, part]).withColumn(name, F.col("_start") + F.col("_own")).drop("_start", "_own")


def _half_bits(rows: int) -> int:
    """So many bits that 2 ** bits is about the square root of ``rows``."""
    return max(1, rows).bit_length() // 2


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and a ``row`` number, computed once for each row."""
    return stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def plan_sources(rows: DataFrame, weights: Sequence[int], share: float = 1.0, most: float = 2.0) -> DataFrame:
    """One row for each source, in code-point order with the missing one last, and its ``target`` words.

    The list of sources is all that reaches Spark's driver.
    """
    found = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    wanted = targets([(r.source, r.source_size) for r in found], weights, share, most)
    listed = [(i, r.source, r.source_size, r.n, t, int(t)) for i, (r, t) in enumerate(zip(found, wanted))]
    schema = "number int, source string, source_size long, source_rows long, target double, wanted long"
    return rows.sparkSession.createDataFrame(listed, schema)


def _blocks(rows: DataFrame, sources: DataFrame, slot_words: int, seed: int) -> DataFrame:
    """Each source's texts in shuffled order, laid end to end as often as needed and cut into blocks."""
    largest = sources.agg(F.max("source_rows")).first()[0] or 0
    place = F.xxhash64("doc_id", F.lit(seed))
    named = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).where("size > 0")
    dealt = named.select(
        "number", "doc_id", "row", "size", "source_size", "wanted", place.alias("place"),
        F.shiftrightunsigned(place, 63 - _half_bits(largest)).alias("part"),
    )
    # An unsigned shift keeps order within each sign, which is all a shuffle needs.
    line = _running(dealt, "number", "part", ["place", "size", "row"], "size", "start")
    times = F.explode(F.expr("sequence(0L, (wanted - 1) div source_size)"))
    laid = line.where("wanted > 0").withColumn("epoch", times).selectExpr(
        "number", "doc_id", "row", "epoch",
        "epoch * source_size + start as first",
        "least(wanted, epoch * source_size + start + size) as last",
    )
    cut = laid.where("first < last").selectExpr(
        "*", f"explode(sequence(first div {slot_words}, (last - 1) div {slot_words})) as block"
    )
    return cut.selectExpr(
        "number", "block", "doc_id", "row", "epoch",
        f"greatest(first - block * {slot_words}, 0L) as slot_word",
        f"greatest(first, block * {slot_words}) - first as first_word",
        f"least(last, (block + 1) * {slot_words}) - greatest(first, block * {slot_words}) as words",
    )


def _slots(sources: DataFrame, slot_words: int) -> DataFrame:
    """``number`` and ``block`` for every ``slot``: which source it reads, and its how-manieth slot that is."""
    plan = sources.orderBy("number").collect()
    spark, total = sources.sparkSession, sum(r.wanted for r in plan)
    needed = [-(-r.wanted // slot_words) for r in plan]
    count = sum(needed)
    bounds = [sum(r.wanted for r in plan[: i + 1]) / max(1, total) for i in range(len(plan))]
    point = F.expr(f"(id div 1048576) * {_GOLDEN_MILLION}D + (id % 1048576) * {GOLDEN}D")
    drawn = spark.range(count).select(
        F.col("id").alias("slot"), F.lit(1).alias("one"),
        F.shiftright("id", _half_bits(count)).alias("part"),
        F.size(F.filter(F.array(*[F.lit(b) for b in bounds[:-1]]).cast("array<double>"), lambda b: b <= point - F.floor(point))).alias("number"),
    )
    ranked = stored(_running(drawn, "number", "part", ["slot"], "one", "block").select("number", "block", "slot"))
    # A source whose share of so many points is a few slots short gets them at the end.
    have = {r.number: r.n for r in ranked.groupBy("number").agg(F.count("*").alias("n")).collect()}
    limits = [(i, n, have.get(i, 0)) for i, n in enumerate(needed)]
    limit = F.broadcast(spark.createDataFrame(limits, "number int, needed long, have long"))
    kept = ranked.join(limit, "number").where("block < needed").select("number", "block", "slot")
    late = limit.where("have < needed").selectExpr("number", "explode(sequence(have, needed - 1)) as block")
    return kept.unionByName(late.selectExpr("number", "block", f"{count}L + block as slot"))


def schedule(rows: DataFrame, sources: DataFrame, slot_words: int = 512, seed: int = 7) -> DataFrame:
    """What the mix reads, in the order of ``slot`` and ``slot_word``.

    ``rows`` and ``sources`` come from :func:`measure` and :func:`plan_sources`.
    Returns ``slot``, ``slot_word`` (where in the slot the text begins), ``row``,
    ``doc_id``, ``epoch`` (0 when the source is read for the first time), ``first_word``
    and ``words``: the part of the text that is read.
    """
    blocks = _blocks(rows, sources, slot_words, seed)
    return blocks.join(_slots(sources, slot_words), ["number", "block"]).drop("number", "block")


def mixed_words(docs: DataFrame, weights: Sequence[int], share: float = 1.0, most: float = 2.0, **columns: str) -> DataFrame:
    """How many words the mix takes of each text, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``first_slot``, the slot
    of the mix that reads the text first (null if none does), one row for each row of
    ``docs``; other columns are left out.  A source gives its
    target to the word.  Texts without words give none, and a missing text is one.
    Rows without a source form the last source.  Runs over the same rows agree.
    """
    rows = measure(docs, **columns)
    sources = plan_sources(rows, weights, share, most)
    taken = schedule(rows, sources).groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    named = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"]))
    return named.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mix(docs: DataFrame, weights: Sequence[int], share: float = 1.0, most: float = 2.0, **columns: str) -> DataFrame:
    """``docs`` in the order in which the mix reads them: each row as often as it is read, rounded to whole texts.

    A text stands where its reading begins, so sources take turns over partitions
    and within them.  Of each source one text at most is read in part.  A text
    without words adds nothing to the mix and isn't in it.  Rows that share an id
    are read alike.
    """
    measured = measure(docs, **columns)
    plan = schedule(measured, plan_sources(measured, weights, share, most))
    readings = plan.groupBy("row", "doc_id", "epoch").agg(
        F.sum("words").alias("words"), F.min(F.struct("slot", "slot_word")).alias("begin")
    )
    whole = readings.join(measured.select("row", "size"), "row").where("2 * words >= size")
    begins = whole.groupBy(F.col("doc_id").alias("_read"), "epoch").agg(F.min("begin").alias("_begin"))
    places = begins.groupBy("_read").agg(F.collect_list("_begin").alias("_begins"))
    rows = docs.select(as_row(docs), F.col(columns.get("id_col", "doc_id")).alias("_id"))
    read = rows.join(places, F.col("_id").eqNullSafe(F.col("_read"))).select("_row", F.explode("_begins").alias("_begin"))
    order = ["_begin.slot", "_begin.slot_word"]
    return read.repartitionByRange(*order).sortWithinPartitions(*order).select("_row.*")
