"""SimHash near-duplicates, found by covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint: the majority vote, bit by bit, over the
hashes of its word shingles.  Texts whose fingerprints differ in few bits are
linked.

To find all such pairs without comparing all, each fingerprint is masked in
``2 ** (distance + 1) - 1`` ways.  Every bit carries a non-zero vector of
``distance + 1`` bits, and mask number v keeps the bits whose vector has an odd
overlap with v.  For any ``distance`` bits there is a v that drops them all, so
two fingerprints within the distance are equal under some mask: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.common import as_row, stored
from voltlake.llm.components import connected_components

BITS = 64
#: Fingerprints equal under one mask that are compared pair by pair; larger sets meet at shared neighbours.
COMPARED = 32
#: Ids with a hash that are broadcast at most, about 40 MB in each executor; more are joined by a shuffle.
HELD = 500_000
_HASHES_AT_ONCE = 1 << 16
_ROWS_AT_ONCE = 512


def covering_masks(distance: int) -> list[int]:
    """Masks of 64 bits such that any ``distance`` positions are all dropped by one of them."""
    vectors = 2 ** (distance + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if (i % vectors + 1 & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def text_fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of one text in UTF-8; 0 if it has no words.

    A-Z count as a-z; words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle.  Repeated shingles vote each time.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    votes = np.zeros(BITS, dtype=np.int64)
    for done in range(0, n, _HASHES_AT_ONCE):
        some = np.fromiter(hashes, dtype="<u8", count=min(n - done, _HASHES_AT_ONCE))
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a long) and ``text_hash``, one row for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(start, _ROWS_AT_ONCE)
                prints = np.array([text_fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
                columns = [batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "text_hash"])

    own = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), F.xxhash64(text_col).alias("text_hash")
    )
    return own.mapInArrow(run, "doc_id long, fingerprint long, text_hash long")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``a`` and ``b``: enough links between ``node`` ids to join all fingerprints within ``distance`` bits.

    ``prints`` holds distinct ``fingerprint`` values with a ``node`` id each.
    Fingerprints equal under a mask are compared pair by pair if they are few.
    In a large set each of them instead visits every fingerprint within half the
    distance that is equal under the mask; two of them meet at one exactly if
    they are within the distance, and all that meet are linked to the smallest.
    So the links stay in proportion to the fingerprints, however many are alike.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    masks = covering_masks(distance)
    keys = prints.select(
        "node",
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "key"),
    )
    sizes = keys.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    alike = stored(keys.join(sizes, ["mask", "key"]))

    few = alike.where(F.col("size") <= COMPARED).drop("size")
    other = few.select("mask", "key", F.col("node").alias("other"), F.col("fingerprint").alias("other_print"))
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_print")))
    compared = few.join(other, ["mask", "key"]).where((F.col("node") < F.col("other")) & (differing <= distance))

    flips = []
    for m in masks:
        free = [1 << i for i in range(BITS) if not m >> i & 1]
        some = [sum(c) for k in range(distance // 2 + 1) for c in combinations(free, k)]
        flips.append(F.array(*[F.lit(_signed(x)) for x in some]))
    visit = F.explode(F.element_at(F.array(*flips), F.col("mask") + 1)).alias("flip")
    visits = alike.where(F.col("size") > COMPARED).select("mask", "node", "fingerprint", visit)
    place = F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place")
    met = visits.groupBy("mask", place).agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    gathered = met.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a != b")
    return compared.select(F.col("node").alias("a"), F.col("other").alias("b")).unionByName(gathered)


def _first_rows(prints: DataFrame, distance: int) -> DataFrame:
    """The first row of the group that each ``fingerprint`` is in: ``first``, a struct of ``doc_id`` and ``text_hash``.

    Fingerprints are linked, not ids, so different texts that share an id stay apart.
    The row with the smallest id is first; rows without an id come last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("least")))
    found = connected_components(near_links(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    groups = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = groups.groupBy("component").agg(F.min("least").alias("first"))
    return groups.join(firsts, "component").select("fingerprint", "first")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``distance`` bits, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    id of the group, one row for each row of ``docs``; other columns are left out.
    Missing texts count as empty; all texts without words have fingerprint 0 and
    are linked like others.  Rows with a null id are linked too; a group that has no
    other rows has a null ``component_id``.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle))
    return prints.join(_first_rows(prints, distance), "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """``docs`` with one row, the first by id, of each group that :func:`near_duplicates` finds.

    Rows are told apart by id and text, so ids may repeat.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle))
    firsts = _first_rows(prints, distance).select(
        F.col("first.doc_id").alias("_first"), F.col("first.text_hash").alias("_first_hash")
    ).distinct()
    first = F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("text_hash") == F.col("_first_hash"))
    texts = prints.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).join(firsts, first, "left")
    stays = F.col("_first_hash").isNotNull()
    touched = stored(texts.select("doc_id", "text_hash", stays.alias("stays")).where(~stays | (F.col("n") > 1)))
    rows = docs.select(as_row(docs), F.col(id_col).cast("long").alias("_id"), F.xxhash64(text_col).alias("_hash"))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))
    # While few rows go, each task can hold them all, and no text is shuffled.
    few = touched.count() <= HELD
    left = rows.join(F.broadcast(touched) if few else touched, same, "left_anti")
    repeated = touched.where("stays")
    if not repeated.isEmpty():
        left = left.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["_id", "_hash"]))
    return left.select("_row.*")


def fingerprint_text(fingerprint: str = "fingerprint"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
