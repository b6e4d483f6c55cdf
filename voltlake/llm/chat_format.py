r"""Formatting conversations as training text, and reading them back.

A conversation becomes a row of messages::

    <|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi!<|im_end|>

Neighbouring turns of one role share a message, with another ``<|im_sep|>`` between
their texts.  Control strings inside texts get a backslash after their first character
(one more, if they have some), so that they never act as marks: ``</s>`` becomes
``<\/s>``.  Taking one backslash away gives back the text.  All work is done by Spark
expressions over arrays.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that act as marks here or in other common templates.  Only their first characters are < or [.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    """``text`` without control strings that act."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_RESTS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_RESTS})", "$1$2$3")


def _segment(text: Column | str, learned: bool | Column = False) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.struct(text.alias("text"), (F.lit(learned) if isinstance(learned, bool) else learned).alias("learned"))


def _merged(turns: str) -> Column:
    """Messages of ``role`` and ``texts`` from sorted turns: neighbours of one role become one."""
    role = lambda i: F.get(turns, i)["role"]
    begins = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    ends = F.concat(F.slice(begins, 2, F.size(turns)), F.array(F.size(turns)))
    return F.transform(
        F.arrays_zip(begins.alias("begin"), ends.alias("end")),
        lambda m: F.struct(
            role(m["begin"]).alias("role"),
            F.transform(F.slice(turns, m["begin"] + 1, m["end"] - m["begin"]), lambda t: t["text"]).alias("texts"),
        ),
    )


def format_conversations(
    turns: DataFrame,
    learn_from: str = "assistant",
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``conv_id`` and ``segments`` for each conversation in ``turns``, which holds a row for each turn.

    ``segments`` is an array of ``text`` and ``learned``: joined, the texts are the formatted
    conversation (:func:`formatted`), and ``learned`` is the loss mask.  It is true for
    texts of the role ``learn_from``, not for marks.

    Turns go by number, a missing number first; turns of one number go by role and
    text, and repeated ones all count.  A missing role or text is empty.  A row without a
    conversation id is a conversation of its own.  Other columns are left out.
    """
    one = F.struct(
        F.col(turn_col).alias("turn"),
        escape(F.coalesce(F.col(role_col), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
    )
    alone = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    rows = turns.select(F.col(id_col).alias("conv_id"), alone.alias("alone"), one.alias("turn"))
    sorted_ = rows.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    messages = sorted_.select("conv_id", _merged("turns").alias("messages"))

    def segments(message: Column) -> Column:
        learned = message["role"] == escape(F.lit(learn_from))
        texts = F.transform(message["texts"], lambda t: F.array(_segment(SEPARATOR), _segment(t, learned)))
        return F.concat(F.array(_segment(START), _segment(message["role"])), F.flatten(texts), F.array(_segment(END)))

    return messages.select("conv_id", F.flatten(F.transform("messages", segments)).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (``role`` and ``text``) in a formatted conversation."""
    quoted = lambda mark: re.escape(mark)
    messages = F.transform(F.split(text, quoted(END)), lambda m: F.split(F.substring(m, len(START) + 1, F.length(m)), quoted(SEPARATOR)))
    turns = F.transform(
        F.slice(messages, 1, F.size(messages) - 1),  # nothing follows the last end mark
        lambda m: F.transform(
            F.slice(m, 2, F.size(m)), lambda t: F.struct(unescape(F.get(m, F.lit(0))).alias("role"), unescape(t).alias("text"))
        ),
    )
    return F.flatten(turns)
