"""Fill-in-middle: moving the middle of a text to its end, for models that complete gaps.

A text is cut at two places into prefix, middle and suffix, which are written in
another order behind marks.  That is a pure displacement: every byte of a piece
moves equally far.  So a batch of texts is one array of bytes.  Its cuts are found
by one scan, a difference array holds by how much the displacement changes at each
piece, its cumulative sum tells every byte where to go, and one scatter builds all
outputs.  Restoring finds the marks, makes the same displacements and gathers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = FORMS = ("plain", "psm", "spm")
#: Bytes of text that are worked on together, about, and bytes displaced at once.
_BATCH = 1 << 22
_BLOCK = 1 << 20


def displacements(edges: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """How far each of ``size`` bytes moves, block by block, where ``shifts[i]`` holds from ``edges[i]`` on.

    ``edges`` never fall.  Where several are equal, the last counts.
    """
    changes = np.diff(shifts, prepend=0)
    carried = 0
    for start in range(0, size, _BLOCK):
        block = np.zeros(min(_BLOCK, size - start), dtype=np.int64)
        low, high = np.searchsorted(edges, (start, start + len(block)))
        np.add.at(block, edges[low:high] - start, changes[low:high])
        block[0] += carried
        np.cumsum(block, out=block)
        carried = block[-1]
        yield start, block


def _layout(form: np.ndarray, start: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where the output of each text has its prefix, middle and suffix, given their lengths."""
    mark = np.where(form == 0, 0, len(PREFIX))
    spm = form == 2
    at_prefix = start + mark + np.where(spm, mark + suffix, 0)
    at_suffix = np.where(form == 0, start + prefix + middle, start + mark + np.where(spm, 0, mark + prefix))
    at_middle = start + 3 * mark + prefix + np.where(form == 0, 0, suffix)
    return at_prefix, at_middle, at_suffix


def _spans(sizes: np.ndarray) -> np.ndarray:
    """Where texts of these sizes begin and end when laid end to end."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def unit_ends(data: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Ends of all units of all texts: a word with the white space before it, or white space that ends a text."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.append(space[1:], True) & ~space
    ends[spans[1:][np.diff(spans) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def rearrange(data: np.ndarray, spans: np.ndarray, form: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut and rearrange texts laid end to end in ``data``.

    ``form`` is 0 (plain), 1 (psm) or 2 (spm).  A text of n units is cut after the
    smaller and the larger of ``first`` and ``second`` modulo n + 1.  Returns the output
    bytes, their spans, the number of units, and both cuts.
    """
    ends = unit_ends(data, spans)
    offset = np.searchsorted(ends, spans[:-1], side="right")
    n = np.searchsorted(ends, spans[1:], side="right") - offset
    ends = np.append(ends, 0)
    cuts = [np.where(k == 0, spans[:-1], ends[offset + k - 1]) for k in (first % (n + 1), second % (n + 1))]
    low, high = np.minimum(*cuts), np.maximum(*cuts)

    marked = form > 0
    out_spans = _spans(np.diff(spans) + np.where(marked, 3 * len(PREFIX), 0))
    places = _layout(form, out_spans[:-1], low - spans[:-1], high - low, spans[1:] - high)
    pieces = np.stack([spans[:-1], low, high], axis=1)
    shifts = np.stack(places, axis=1) - pieces
    out = np.empty(out_spans[-1], dtype=np.uint8)
    for start, shift in displacements(pieces.ravel(), shifts.ravel(), len(data)):
        stop = start + len(shift)
        out[np.arange(start, stop) + shift] = data[start:stop]
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), places):
        for i, character in enumerate(mark.encode()):
            out[place[marked] - len(mark) + i] = character
    return out, out_spans, n, low, high


def restore(data: np.ndarray, spans: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that :func:`rearrange` made ``data`` from, and their spans."""
    width = len(PREFIX)
    sizes = np.diff(spans)
    place = {}
    for mark in MARKS:
        hit = np.ones(max(0, len(data) - width + 1), dtype=bool)
        for i, character in enumerate(mark.encode()):
            hit &= data[i : i + len(hit)] == character
        found = np.append(np.flatnonzero(hit), len(data))
        # Each mark stands once in a marked output, so the first one is it.
        place[mark] = found[np.searchsorted(found, spans[:-1])] + width
    spm = form == 2
    ends = place[MIDDLE] - width
    prefix = np.where(spm, ends, place[SUFFIX] - width) - place[PREFIX]
    suffix = np.where(spm, place[PREFIX] - width, ends) - place[SUFFIX]
    middle = spans[1:] - place[MIDDLE]
    plain = form == 0
    prefix, suffix, middle = (np.where(plain, p, x) for p, x in ((sizes, prefix), (0, suffix), (0, middle)))

    text_spans = _spans(prefix + middle + suffix)
    pieces = np.stack([text_spans[:-1], text_spans[:-1] + prefix, text_spans[:-1] + prefix + middle], axis=1)
    places = np.stack(_layout(form, spans[:-1], prefix, middle, suffix), axis=1)
    text = np.empty(text_spans[-1], dtype=np.uint8)
    for start, shift in displacements(pieces.ravel(), (places - pieces).ravel(), len(text)):
        stop = start + len(shift)
        text[start:stop] = data[np.arange(start, stop) + shift]
    return text, text_spans


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut to a bounded number of bytes (or one text), with the bytes of all texts in a column and their spans."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        _, offsets, values = texts.buffers()
        spans = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values, dtype=np.uint8) if values and values.size else np.zeros(0, dtype=np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(spans, spans[start] + _BATCH, side="right")) - 1)
            yield batch.slice(start, stop - start), data[spans[start] : spans[stop]], spans[start : stop + 1] - spans[start]
            start = stop


def _binary(data: np.ndarray, spans: np.ndarray) -> pa.Array:
    """Texts laid end to end as an Arrow column."""
    buffers = [None, pa.py_buffer(spans.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(spans) - 1, buffers).cast(pa.binary())


def _points(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Code points in each stretch of UTF-8."""
    first = (data & 0xC0) != 0x80
    return np.array([np.count_nonzero(first[a:b]) for a, b in zip(start, stop)], dtype=np.int64)


def fill_in_middle(
    docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange ``percent`` of all texts, of these ``spm_percent`` with the suffix first.

    Returns ``doc_id``, ``n`` (units of the text: a word with the white space before it, or
    white space at the end), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, one row
    for each row of ``docs``; other columns are left out.  Forms are

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle,
    * ``plain``: the text as it is, without lengths of pieces.  Missing texts count as
      empty; empty ones and those that hold a mark are always plain.

    All choices are drawn from a hash of ``seed`` and the id, so runs agree, and rows
    that share an id are cut alike.  A missing id counts as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), digest.alias("digest"))
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    holds_mark = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when((F.col("text") == "") | holds_mark | (draw(2) % 100 >= percent), 0)
    form = form.when(draw(3) % 100 < spm_percent, 2).otherwise(1)
    drawn = own.select("doc_id", F.col("text").cast("binary"), form.alias("form"), draw(0).alias("first"), draw(1).alias("second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, spans in _texts(batches, 1):
            form, first, second = (batch.column(i).to_numpy() for i in (2, 3, 4))
            out, out_spans, n, low, high = rearrange(data, spans, form, first, second)
            plain = form == 0
            columns = [
                batch.column(0),
                pa.array(n.astype(np.int64)),
                pa.array(np.array(FORMS)[form]),
                pa.array(_points(data, spans[:-1], low), mask=plain),
                pa.array(_points(data, low, high), mask=plain),
                _binary(out, out_spans),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    made = drawn.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restored(outputs: DataFrame) -> DataFrame:
    """``outputs`` of :func:`fill_in_middle` with ``restored``, the text rebuilt from ``output`` and ``form`` alone."""
    names = outputs.columns
    place = F.array_position(F.array(*[F.lit(f) for f in FORMS]), F.col("form")) - 1
    asked = outputs.select(*names, F.col("output").cast("binary").alias("_bytes"), place.cast("int").alias("_form"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, spans in _texts(batches, len(names)):
            text = _binary(*restore(data, spans, batch.column(len(names) + 1).to_numpy()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], text], [*names, "restored"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in outputs.schema)
    return asked.mapInArrow(run, f"{schema}, restored binary").withColumn("restored", F.col("restored").cast("string"))
