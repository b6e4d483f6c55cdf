"""Exact search for the largest inner products, by buckets of similar length.

Vectors are grouped by length.  For a query and a bucket, the k-th best score so
far and the bucket's greatest length say how close in direction a vector must be
to still matter: the local cosine threshold.

* Above 1, the bucket can't hold a result and is skipped.
* Near 1, *coordinate pruning*: a close vector must nearly agree with the query in
  the query's largest coordinates, so vectors outside those ranges are dropped.
* Else, *length pruning*: vectors are sorted by length, and those too short drop out.

What is left is verified with whole inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.common import stored

#: Vectors in one block and queries in one group, at most about.
BLOCK = 8192
QUERIES = 1024
LENGTH_BUCKETS = 8
#: From this local threshold on, coordinates prune better than length.
COORDINATE_FROM = 0.6
#: Coordinates that are compared, and vectors scored to have a threshold to begin with.
FOCUS = 3
_FIRST = 512
#: Sums of products below these are exact as doubles and as 64-bit integers.
_EXACT_DOUBLE, _EXACT_LONG = 2.0**53, 2.0**62


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, floors: np.ndarray | None = None) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """The k best vectors of one block for each query: (query, ids, scores), ties to smaller ids.

    ``floors`` are scores below which a query has no use for a vector.
    All parts are whole numbers.  Products are summed as doubles while those are exact, else as
    64-bit integers; beyond these is an error.
    """
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    largest = lengths[0] * np.sqrt((queries * queries).sum(axis=1).max())
    if largest >= _EXACT_LONG:
        raise ValueError("inner products don't fit in 64-bit integers")
    number = np.float64 if largest < _EXACT_DOUBLE else np.int64
    asked, held = queries.astype(number), vectors.astype(number)
    first = held[:_FIRST] @ asked.T
    rest = vectors[_FIRST:]
    rest_lengths = lengths[_FIRST:]
    directions = np.divide(rest, rest_lengths[:, None], out=np.zeros_like(rest), where=rest_lengths[:, None] > 0)
    columns = np.ascontiguousarray(directions.T)
    found = []
    floors = np.full(len(queries), -np.inf) if floors is None else floors
    for n, (query, query_id) in enumerate(zip(queries, query_ids)):
        scores, of = first[:, n], ids[: len(first)]
        others = of != query_id
        scores, of = scores[others], of[others]
        if len(rest):
            least = float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf
            near = _candidates(query, max(least, floors[n]), columns, rest_lengths)
            near = near[ids[_FIRST:][near] != query_id]
            scores = np.concatenate([scores, held[_FIRST:][near] @ asked[n]])
            of = np.concatenate([of, ids[_FIRST:][near]])
        best = np.lexsort((of, -scores))[:k]
        best = best[scores[best] >= floors[n]]
        found.append((int(query_id), of[best], scores[best]))
    return found


def _candidates(query: np.ndarray, least: float, columns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of vectors, sorted by falling length, that may score ``least`` or more."""
    size = float(np.sqrt(query @ query))
    if least <= 0 or size == 0:
        return np.arange(len(lengths))
    slack = 1e-9
    if least > size * lengths[0] * (1 + slack):
        return np.zeros(0, dtype=np.int64)
    threshold = min(1.0, least / (size * lengths[0]))
    long_enough = int(np.searchsorted(-lengths, -least / size * (1 - slack), side="right"))
    if threshold < COORDINATE_FROM:
        return np.arange(long_enough)
    unit = query / size
    left = np.arange(long_enough)
    for f in np.argsort(-np.abs(unit))[:FOCUS]:
        spread = np.sqrt(max(0.0, 1 - threshold**2) * max(0.0, 1 - unit[f] ** 2)) + slack
        # Two directions at most acos(threshold) apart: how low and how high can the coordinate be?
        low = threshold * unit[f] - spread if unit[f] > -threshold else -1.0
        high = threshold * unit[f] + spread if unit[f] < threshold else 1.0
        value = columns[f][left]
        left = left[(value >= low - slack) & (value <= high + slack)]
    return left


def _matrix(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block."""
    ids, vectors = block.values.field("vec_id"), block.values.field("vector")
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)


def within_reach(queries: DataFrame, buckets: list[tuple[int, int, float]]) -> DataFrame:
    """``queries`` with each ``bucket`` that may hold a result for them, by its greatest length.

    ``buckets`` are (first block, number of blocks, greatest squared length).  ``floor`` is the k-th best score of
    a query so far.  No vector scores more than the product of both lengths.
    """
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("first"), F.lit(n).alias("blocks"), F.lit(x).alias("reach")) for a, n, x in buckets]))
    most = F.sqrt("length") * F.sqrt("bucket.reach") * (1 + 1e-9)
    return queries.select("*", each.alias("bucket")).where((F.col("floor") <= most) | (F.col("floor") <= 0))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the largest inner products for each query row.

    ``vectors`` holds whole numbers; only vectors of the same size are compared.  A
    row without id or vector, or with a null or empty part, takes no part.
    ``is_query``, over ``vec_id``, marks the queries; each is compared with every row
    but those of its own id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Repeated rows are found each; of query rows
    that share an id, one asks.

    Queries and vectors meet in blocks of bounded size, each pair of blocks on its
    own, so neither side needs to fit anywhere.  The longest vectors are searched first.  With its
    k-th best score among those, a query skips buckets that can't reach it.
    """
    own = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    whole = own.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(whole.select("vec_id", "vector", F.size("vector").alias("dims"), squared.alias("length")))

    cuts = sorted(set(rows.approxQuantile("length", [i / LENGTH_BUCKETS for i in range(1, LENGTH_BUCKETS)], 0.01)))
    bucket = F.lit(0)
    for cut in cuts:
        bucket = bucket + F.when(F.col("length") > cut, 1).otherwise(0)
    found = {r.bucket: r for r in rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"), F.max("length").alias("reach")).collect()}
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # A bucket over the size, as when very many lengths are equal, is dealt into several blocks.
    parts = [-(-found[i].n // BLOCK) if i in found else 1 for i in range(len(cuts) + 1)]
    starts = [sum(parts[:i]) for i in range(len(parts))]
    of = lambda numbers: F.element_at(F.array(*[F.lit(x) for x in numbers]), bucket + 1)
    block = of(starts) + F.pmod(F.xxhash64("vec_id", "vector"), of(parts))
    blocks = rows.groupBy("dims", block.cast("int").alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("vectors"))
    buckets = [(starts[i], parts[i], found[i].reach) for i in sorted(found)]

    asking = rows.where(is_query).groupBy("vec_id", "dims").agg(F.min(F.struct("vector", "length")).alias("own")).select("vec_id", "dims", "own.*")
    groups = -(-asking.count() // QUERIES) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(*batch.columns):
                query_ids, wanted = _matrix(asked)
                ids, data = _matrix(held)
                best = search_block(wanted, query_ids, data, ids, k, asked.values.field("floor").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([f[0] for f in best], [len(f[1]) for f in best]).astype(np.int64)),
                        pa.array(np.concatenate([f[1] for f in best])),
                        pa.array(np.concatenate([f[2] for f in best]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    def search(queries: DataFrame, among: list[tuple[int, int, float]]) -> DataFrame:
        """The best of each block that a query has to look at."""
        group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")
        sent = within_reach(queries, among).groupBy("dims", "bucket", group).agg(F.collect_list(F.struct("vec_id", "vector", "floor")).alias("queries"))
        each = F.explode(F.sequence(F.col("bucket.first"), F.col("bucket.first") + F.col("bucket.blocks") - 1))
        met = sent.select("dims", "queries", each.alias("block")).join(blocks, ["dims", "block"])
        return met.select("queries", "vectors").mapInArrow(run, "query_id long, vec_id long, score long")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    top = lambda scored: scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    best = top(search(asking.withColumn("floor", F.lit(float("-inf"))), buckets[-1:]))
    if len(buckets) > 1:
        best = stored(best)
        floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
        informed = asking.join(floors, "vec_id", "left").fillna(float("-inf"), "floor")
        best = top(best.drop("rank").unionByName(search(informed, buckets[:-1])))
    return best


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Each part times ``scale``, rounded down; null if a part is missing or not finite."""
    double = vector.cast("array<double>")
    finite = ~F.exists(double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(double, lambda x: F.floor(x * scale)))
