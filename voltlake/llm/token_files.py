"""Counting tokens in flat token files that have no index.

Such a file is one long run of token ids of fixed width, with an end-of-document
id after each document.  Files are cut into blocks.  Each block is searched for
separators with vector operations, and its documents' lengths follow from the
gaps between them.  A document that goes on over a block's edge is stitched
together by running sums over the blocks' few numbers; no token is looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.llm.common import stored

#: Tokens in a block.
BLOCK = 1 << 20
#: Bytes that one task reads, about.
TASK_BYTES = 1 << 25
#: Addresses that Arrow can open, so that many tasks can share a file.
SHARED = r"^(file|hdfs|s3|gs|gcs|abfss?):"

_SCANNED = "path string, block long, start long, ended long, lengths array<long>, rest long"
_SCHEMA = pa.schema([
    ("path", pa.string()), ("block", pa.int64()), ("start", pa.int64()), ("ended", pa.int64()),
    ("lengths", pa.list_(pa.int64())), ("rest", pa.int64()),
])


def _scan_block(path: str, number: int, start: int, ids: np.ndarray, separator: int) -> pa.RecordBatch:
    """Tokens before a block's first separator, gaps between separators, tokens after its last."""
    at = np.flatnonzero(ids == separator)
    lengths, rest = np.diff(at, prepend=-1) - 1, len(ids) - (int(at[-1]) + 1 if len(at) else 0)
    row = {"path": path, "block": number, "start": start, "ended": len(at), "lengths": lengths.tolist(), "rest": rest}
    return pa.RecordBatch.from_pylist([row], _SCHEMA)


def _scan_whole(files: DataFrame, separator: int, width: int, block: int) -> DataFrame:
    """The blocks of files that only Spark can open, each read by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                ids = np.frombuffer(content.as_buffer(), dtype=f"<u{width}")
                for number, start in enumerate(range(0, len(ids), block)):
                    yield _scan_block(path.as_py(), number, start, ids[start : start + block], separator)

    return files.select("path", "content").mapInArrow(run, _SCANNED)


def _scan_ranges(files: DataFrame, separator: int, width: int, block: int) -> DataFrame:
    """The blocks of files, each read on its own by whichever task it falls to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(block * width, number * block * width), dtype=f"<u{width}")
                yield _scan_block(path, number, number * block, ids, separator)

    last = F.floor((F.col("length") - 1) / (block * width))
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("number"))
    total = files.agg(F.sum("length")).first()[0] or 0
    return ranges.repartition(1 + (total or 0) // TASK_BYTES, "path", "number").mapInArrow(run, _SCANNED)


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """The length of every document in the token files of ``folder``.

    Ids are unsigned, little-endian and ``width`` bytes (2, 4 or 8) wide.  Returns
    ``path``, ``position`` (from 0 within the file), ``first_token`` (its place in the
    file) and ``n_tokens`` without the separator.  An empty document has 0 tokens.
    Tokens after a file's last separator are a document too; an empty file has none.
    A file that isn't a whole number of tokens long is an error.

    Files on a mounted folder, ``hdfs:``, ``s3:``, ``gs:`` or ``abfs:`` may be of any size, and many tasks
    share one.  Those at other addresses are read whole by Spark, which takes up to 2 GB each.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).where("length > 0")
    broken = files.where(F.col("length") % width != 0).select("path", "length").first()
    if broken:
        raise ValueError(f"{broken.path}: {broken.length} bytes are no whole number of tokens")
    shared = F.col("path").rlike(SHARED)
    blocks = _scan_ranges(files.where(shared).select("path", "length"), separator, width, block).unionByName(
        _scan_whole(files.where(~shared), separator, width, block)
    )

    # A file's windows hold a few numbers for each block; the lengths stay out of them.
    blocks = stored(blocks)
    size = F.col("rest") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x + 1)
    edges = blocks.select("path", "block", "start", "ended", "rest", size.alias("size"))
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Blocks without a separator carry on what is open; a later separator closes it.
    stretch = F.coalesce(F.sum(F.when(F.col("ended") > 0, 1).otherwise(0)).over(before), F.lit(0))
    marked = edges.withColumn("stretch", stretch).withColumn("position", F.coalesce(F.sum("ended").over(before), F.lit(0)))
    rests = marked.withColumn("carried", F.coalesce(F.lag("rest").over(order), F.lit(0)))
    within = Window.partitionBy("path", "stretch").orderBy("block")
    open_ = rests.withColumn("open", F.sum("carried").over(within))
    last = F.lead("block").over(order).isNull()
    ends = open_.withColumn("last", last)

    found = blocks.where("ended > 0").select("path", "block", "lengths")
    closed = found.join(ends.select("path", "block", "start", "position", "open"), ["path", "block"]).select(
        "path", "start", "position", "open", F.posexplode("lengths").alias("nth", "length")
    )
    # A document starts after the separators and documents before it.
    gaps = F.sum(F.col("length") + 1).over(
        Window.partitionBy("path", "start").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.when(F.col("nth") == 0, F.col("start") - F.col("open")).otherwise(F.col("start") + gaps)
    documents = closed.select(
        "path",
        (F.col("position") + F.col("nth")).alias("position"),
        first.alias("first_token"),
        (F.col("length") + F.when(F.col("nth") == 0, F.col("open")).otherwise(0)).alias("n_tokens"),
    )
    left = F.col("rest") + F.when(F.col("ended") == 0, F.col("open")).otherwise(0)
    unended = ends.where(F.col("last") & (left > 0)).select(
        "path", (F.col("position") + F.col("ended")).alias("position"), (F.col("start") + F.col("size") - left).alias("first_token"), left.alias("n_tokens")
    )
    return documents.unionByName(unended)
