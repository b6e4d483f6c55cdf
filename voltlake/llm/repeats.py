"""Removing every passage that occurs more than once, by refining buckets of suffixes.

Sorting all suffixes of a corpus would find repeated passages, but a shuffle of
every suffix costs many times the corpus.  This operator sorts far fewer:

1. Each string of ``length`` bytes contains one *anchor*, the short gram in it
   with the smallest hash.  Equal strings have the same anchor at the same place,
   so only strings with equal anchors need comparing, and neighbouring strings
   mostly share theirs.  A *run* is all neighbours that do.
2. Runs are put into buckets by their anchors.  Buckets of one are settled, and so
   are runs whose whole content is in the bucket twice.
3. What is left, mostly the edges of repeated passages, is refined: its strings
   are named one by one, and those with the same name are repeated.

Names are made as in bucket-pointer refinement: the name of 2n bytes comes from the
names of its halves, so that every round reuses the names of the round before at a
later offset.  They are 64-bit hashes rather than ranks, which lets every task name
its strings alone; equal strings get equal names wherever they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import join_groups, stored
from voltlake.llm.repeat_filter import mark_suspects

#: Bytes of an anchor.
ANCHOR = 64
#: Runs in one bucket that a task refines in memory; larger buckets are spread by string.
REFINED_TOGETHER = 4096
#: Runs whose strings are named at once, if their buckets allow; a string takes some 100 bytes meanwhile.
_RUNS_AT_ONCE = 1024
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64((1 << 24) - 1)
#: Texts are worked on in pieces, which overlap so that no string is lost.
_PIECE = 1 << 22


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names for pairs of names."""
    return _mixed(left * _ODD[0] + right)


def _mixed(name: np.ndarray) -> np.ndarray:
    """Names spread over all 64 bits.  No two become one: each step can be undone."""
    name = name ^ (name >> np.uint64(29))
    name *= _ODD[1]
    name ^= name >> np.uint64(32)
    return name


def string_names(data: bytes, *lengths: int) -> list[np.ndarray]:
    """For each of ``lengths`` (8 at least), the names of all strings of so many bytes in ``data``."""
    size = 8
    names = np.ndarray((max(0, len(data) - 7),), dtype="<u8", buffer=data, strides=(1,)) if len(data) > 7 else np.zeros(0, np.uint64)
    names = _mixed(names * _ODD[0])
    found = {}
    while True:
        for n in lengths:
            if size <= n < 2 * size:  # two overlapping strings cover it
                found[n] = _joined(names[: max(0, len(data) - n + 1)], names[n - size :]) if n > size else names
        if 2 * size > max(lengths):
            return [found[n] for n in lengths]
        names = _joined(names[:-size], names[size:])
        size *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def find_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Of each run in ``text``: the names of its anchor and of its content, its first string's start, and its strings' number."""
    parts = []
    for begin in range(0, max(1, len(text) - length + 1), _PIECE):
        piece = text[begin : begin + _PIECE + length - 1]
        strings = len(piece) - length + 1
        if strings < 1:
            break
        whole, anchors = string_names(piece, length, ANCHOR)
        ranked = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
        place = (_least(ranked, length - ANCHOR + 1) & _PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        last = np.append(first[1:], strings) - 1
        content = _joined(_joined(whole[first], whole[last]), (last - first).astype(np.uint64))
        parts.append((anchors[place[first]], content, first + begin, last - first + 1))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """``bucket``, ``content``, ``doc_id``, ``tag``, ``start`` and ``strings`` for each run of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_runs(t.as_py(), length) for t in batch.column(2)]
            row = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            if len(row):
                bucket, content, start, strings = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        batch.column(0).take(pa.array(row)),
                        batch.column(1).take(pa.array(row)),
                        pa.array(start.astype(np.int32)),
                        pa.array(strings.astype(np.int32)),
                    ],
                    ["bucket", "content", "doc_id", "tag", "start", "strings"],
                )

    long_enough = texts.where(F.octet_length("text") >= length)
    return long_enough.mapInArrow(run, "bucket long, content long, doc_id long, tag long, start int, strings int")


def _pack(texts: DataFrame) -> DataFrame:
    """``texts`` with compressed text, which a shuffle moves at less than half the size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            packed = pa.array([codec.compress(t.as_py(), asbytes=True) for t in batch.column(2)], pa.binary())
            size = pa.array([len(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), size, packed], ["doc_id", "tag", "n_bytes", "packed"])

    return texts.mapInArrow(run, "doc_id long, tag long, n_bytes long, packed binary")


def _slices(packed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` runs with their bytes, fetched from the texts."""
    asked = wanted.groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).agg(
        F.collect_list(F.struct("bucket", "start", "strings", "open", "crowd")).alias("runs")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            ids, tags, sizes, texts, lists = (c.to_pylist() for c in batch.columns)
            rows = []
            for doc_id, tag, size, text, runs in zip(ids, tags, sizes, texts, lists):
                data = codec.decompress(text, size, asbytes=True)
                rows += [
                    {"doc_id": doc_id, "tag": tag, "slice": data[r["start"] : r["start"] + r["strings"] + length - 1], **r}
                    for r in runs
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("bucket", pa.int64()), ("doc_id", pa.int64()), ("tag", pa.int64()), ("start", pa.int32()),
        ("strings", pa.int32()), ("open", pa.bool_()), ("crowd", pa.int64()), ("slice", pa.binary()),
    ])
    same = packed["doc_id"].eqNullSafe(asked["_id"]) & (packed["tag"] == asked["_tag"])
    return packed.join(asked, same).select("doc_id", "tag", "n_bytes", "packed", "runs").mapInArrow(
        run, "bucket long, doc_id long, tag long, start int, strings int, open boolean, crowd long, slice binary"
    )


def _refine_together(runs: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated strings of open runs, where ``runs`` holds whole buckets."""
    strings = runs["strings"].to_numpy()
    slices = runs["slice"].combine_chunks()
    begin = np.concatenate([[0], np.cumsum(strings + length - 1)])[:-1]
    names = string_names(b"".join(slices.to_pylist()), length)[0]
    owner = np.repeat(np.arange(len(strings)), strings)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    _, name, count = np.unique(names[begin[owner] + nth], return_inverse=True, return_counts=True)
    hit = (count[name] > 1) & runs["open"].to_numpy()[owner]
    owner, nth = owner[hit], nth[hit]
    # Neighbouring strings are put together again.
    new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(nth) != 1)]) if len(owner) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(owner)))
    of = pa.array(owner[first])
    return pa.RecordBatch.from_arrays(
        [
            runs["doc_id"].combine_chunks().take(of),
            runs["tag"].combine_chunks().take(of),
            pa.array((runs["start"].to_numpy()[owner[first]] + nth[first]).astype(np.int32)),
            pa.array(sizes.astype(np.int32)),
        ],
        ["doc_id", "tag", "start", "strings"],
    )


def whole_buckets(buckets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Stretches of sorted ``buckets`` that cut none of them, and hold ``most`` rows or a single bucket at most."""
    ends = np.append(np.flatnonzero(np.diff(buckets)) + 1, len(buckets))
    start = 0
    while start < len(buckets):
        last = int(np.searchsorted(ends, start + most, side="right")) - 1
        stop = int(ends[last]) if last >= 0 and ends[last] > start else int(ends[last + 1])
        yield start, stop
        start = stop


def _refined(runs: DataFrame, length: int) -> DataFrame:
    """Repeated strings of the open runs in ``runs``."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch])
            buckets = table["bucket"].to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
            for start, stop in whole_buckets(buckets[:whole], _RUNS_AT_ONCE):
                yield _refine_together(table.slice(start, stop - start), length)
            held = table.slice(whole).to_batches()
        if held:
            yield _refine_together(pa.Table.from_batches(held), length)

    small = runs.where(F.col("crowd") <= REFINED_TOGETHER).repartition("bucket").sortWithinPartitions("bucket")
    found = small.mapInArrow(together, "doc_id long, tag long, start int, strings int")

    nth = F.explode(F.sequence(F.lit(0), F.col("strings") - 1)).alias("nth")
    large = runs.where(F.col("crowd") > REFINED_TOGETHER).select("*", nth)
    name = F.xxhash64(F.substring("slice", F.col("nth") + 1, F.lit(length))).alias("name")
    named = large.select("bucket", name, "doc_id", "tag", (F.col("start") + F.col("nth")).alias("start"), "open")
    often = named.groupBy("bucket", "name").agg(F.count("*").alias("times")).where("times > 1")
    spread = named.where("open").join(often, ["bucket", "name"]).select("doc_id", "tag", "start", F.lit(1).alias("strings"))
    return found.unionByName(spread)


def repeated_spans(texts: DataFrame, packed: DataFrame, length: int, n_bytes: int) -> DataFrame:
    """``doc_id``, ``tag``, ``start`` and ``strings``: neighbouring strings that also start elsewhere."""
    runs = _runs(texts, length)
    bucketed = stored(mark_suspects(runs, "bucket", n_bytes // ANCHOR, hashes=1).where("suspect").drop("suspect"))
    n_runs = bucketed.count()
    contents = bucketed.groupBy("bucket", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "tag", "start", "strings")).alias("at")
    )
    often = contents.where("times > 1").select("bucket", "content", "times")
    whole = join_groups(bucketed, often, ["bucket", "content"], "times", n_runs)

    alone = F.col("times") == 1
    mixed = contents.groupBy("bucket").agg(F.count("*").alias("crowd"), F.max(alone).alias("any")).where("crowd > 1 and any")
    wanted = contents.join(mixed, "bucket").select("bucket", "at.*", alone.alias("open"), "crowd")
    refined = _refined(_slices(packed, wanted, length), length)
    return whole.select("doc_id", "tag", "start", "strings").unionByName(refined)


def _cut(data: bytes, starts: list[int], ends: list[int]) -> tuple[list[dict], bytes]:
    """Overlapping and touching spans as one each, and what they leave of ``data``."""
    spans: list[dict] = []
    for start, end in sorted(zip(starts, ends)):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
    return spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are bytes in UTF-8, a missing one is empty, and no string crosses texts.
    Another start in the same text counts, overlapping or not, and all texts are
    judged as they came: of copies none stays.  Returns ``doc_id``, ``n_bytes``,
    ``spans`` (array of ``start`` and ``end``, maximal and in order) and ``kept``, the
    remaining bytes, one row for each row of ``docs``; other columns are left out.
    Rows that share an id are told apart by their texts.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.crc32(text).alias("tag"), text.alias("text"))
    packed = _pack(texts)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = repeated_spans(texts, packed, length, n_bytes)
    spans = found.groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")).agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("strings") + (length - 1)).alias("ends")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            sizes, texts, starts, ends = (batch.column(i).to_pylist() for i in range(1, 5))
            done = [_cut(codec.decompress(t, n, asbytes=True), a or [], b or []) for n, t, a, b in zip(sizes, texts, starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x[0] for x in done], spans_type), pa.array([x[1] for x in done], pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    same = packed["doc_id"].eqNullSafe(spans["_id"]) & (packed["tag"] == spans["_tag"])
    return packed.join(spans, same, "left").select("doc_id", "n_bytes", "packed", "starts", "ends").mapInArrow(
        run, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    )
