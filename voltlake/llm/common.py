"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.session import ensure_checkpoint_dir

#: White space as ASCII text has it: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"

#: A group is large if it holds more than one in so many rows.
_LARGE_GROUPS = 1000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder.

    Later uses read them from there, also after an executor was lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone.

    Plain ASCII text takes the fast built-in ``lower``, which does the same there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a missing text."""
    words = F.size(F.split(F.regexp_replace(text, f"^[{SPACE}]+|[{SPACE}]+$", ""), f"[{SPACE}]+"))
    blank = ~F.coalesce(text, F.lit("")).rlike(f"[^{SPACE}]")
    return F.when(blank, 0).otherwise(words).cast("long")


def as_row(df: DataFrame, name: str = "_row") -> Column:
    """All columns of ``df`` as one struct, out of the way of an operator's own names."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(name)


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str, n_rows: int) -> DataFrame:
    """``rows`` with what ``groups`` says of their group, where one group may hold much of all rows.

    ``size`` is the number of rows in a group, of ``n_rows`` in all.  Fewer than
    ``_LARGE_GROUPS`` groups can hold more than that part of them.  These are broadcast, so
    that their rows stay where they are; only rows of smaller groups are shuffled.
    """
    large = F.col(size) * _LARGE_GROUPS > n_rows
    few = stored(groups.where(large))
    rest = rows.join(F.broadcast(few.select(*on)), on, "left_anti").join(groups.where(~large), on)
    return rows.join(F.broadcast(few), on).unionByName(rest)
