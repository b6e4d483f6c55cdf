"""A bounded Bloom filter of the keys that may occur more than once.

Most rows of a large table are unique, and a job that looks for repeats would
rather not shuffle them.  One pass over the keys notes which filter positions are
hit by two rows or more.  A row whose positions aren't all among them is surely
unique; the rest may or may not be, and go on to an exact test.

The filter is broadcast and never outgrows ``MAX_BITS``.  Where there are so many
keys that it fills up, more rows go on to the exact test; nothing is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import stored

#: Filter positions for each row, and the most in all: 2 ** 28 bits are 32 MB.
BITS_PER_ROW = 16
MAX_BITS = 1 << 28
#: Bits in one value of Spark's bitmap functions.
_BITMAP = 32768


def _position(key: str, k: int, bits: int) -> Column:
    """The k-th filter position of a key, from 1 to ``bits``."""
    return F.pmod(F.xxhash64(key, F.lit(k)), F.lit(bits)) + 1


def _is_set(bitmap: Column, position: Column) -> Column:
    """Whether ``position`` is set in the bitmap of its bucket; false without a bitmap."""
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def mark_suspects(rows: DataFrame, key: str, n_rows: int, hashes: int = 2, keys: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``suspect``: whether another row may have the same ``key``.

    It is true for every key that occurs twice, and for few others.  ``n_rows``, the
    approximate number of rows, sets the size of the filter.  ``keys`` may give the
    key column in a cheaper way than ``rows``.
    """
    bits = min(MAX_BITS, 1 << max(_BITMAP, BITS_PER_ROW * n_rows).bit_length())
    hits = (keys or rows).select(F.explode(F.array(*[_position(key, k, bits) for k in range(hashes)])).alias("position"))
    repeated = hits.groupBy("position").agg(F.count("*").alias("hits")).where("hits > 1")
    bitmaps = F.broadcast(stored(
        repeated.groupBy(F.bitmap_bucket_number("position").alias("_bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("_bitmap")
        )
    ))
    suspect = F.lit(True)
    for k in range(hashes):
        found = bitmaps.select(F.col("_bucket").alias(f"_bucket{k}"), F.col("_bitmap").alias(f"_bitmap{k}"))
        position = _position(key, k, bits)
        rows = rows.join(found, F.bitmap_bucket_number(position) == F.col(f"_bucket{k}"), "left")
        suspect = suspect & _is_set(F.col(f"_bitmap{k}"), position)
    made = [f"_{part}{k}" for part in ("bucket", "bitmap") for k in range(hashes)]
    return rows.withColumn("suspect", suspect).drop(*made)
