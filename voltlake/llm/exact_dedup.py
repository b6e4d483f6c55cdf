"""Exact deduplication of texts, with a Bloom filter that spares unique rows the shuffle.

The first pass hashes the texts and finds which hashes may be repeated; only rows
that have one are shuffled and grouped, and the rest pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import as_row, ascii_lower, join_groups, stored
from voltlake.llm.repeat_filter import mark_suspects


def _digest(text_col: str) -> Column:
    """What equal texts share: the SHA-256 of the text with A-Z lower-cased."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).cast("binary"), 256))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays of each group of equal texts.

    Texts are equal when identical after lower-casing A-Z; a missing text counts
    as empty.  Of equal texts the row with the largest id stays (of rows that
    share it, one); a null id is smaller than any other.  Returns one row for each
    row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``; other columns are left out.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            _digest(text_col).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    n_rows = rows.count()
    marked = mark_suspects(rows, "digest", n_rows)
    suspects = marked.where("suspect")
    groups = suspects.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    grouped = join_groups(suspects, groups, ["digest"], "group_size", n_rows).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keep.row") == F.col("row")).alias("kept"),
        "digest",
    )
    one, yes = F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    unique = marked.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), one, yes, "digest")
    return unique.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text, the one that :func:`duplicate_groups` keeps.

    Of rows that share both id and text one stays, whatever their other columns hold.
    Rows whose text is surely unique pass straight through.  Only the others are
    shuffled, after each task has dropped all but one of its own equal texts.
    """
    keys = stored(docs.select(_digest(text_col).alias("_digest")))
    rows = docs.select(as_row(docs), F.struct(F.col(id_col)).alias("_id"), _digest(text_col).alias("_digest"))
    marked = mark_suspects(rows, "_digest", keys.count(), keys=keys)
    repeated = marked.where("suspect").groupBy("_digest").agg(F.max_by("_row", "_id").alias("_row"))
    return marked.where("not suspect").select("_row.*").unionByName(repeated.select("_row.*"))
