"""Chat logs: fold message events into final messages, render them for training, read them back.

An event belongs to a message of a conversation.  ``start``, ``regenerate``
and ``edit`` set the message's text, ``delta`` appends to it, ``delete`` drops
the message; events count in the order of ``seq``.  A message renders as

    <|role|>
    text<|end|>

with a line break after it.  Backslashes and bars inside roles and texts get a
backslash, so a text can't form a marker and reads back unchanged.  The loss
mask covers the texts of assistant messages.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MESSAGE = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n((?:[^\\|]|\\.)*)<\|end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id``, ``turn``, ``message``, ``role``, ``text`` of an event log.

    ``events`` has ``conv_id``, ``turn``, ``message`` (unique within the turn),
    ``seq``, ``kind``, ``role`` and ``text``.  Messages fold on their own, so a
    conversation of any length is spread over tasks.  Null texts are empty; the
    last non-null role counts; equal ``seq`` values fold in order of their text.
    """
    message = Window.partitionBy("conv_id", "turn", "message")
    reset = F.when(F.col("kind") != "delta", F.col("seq"))
    live = (events.withColumn("__from", F.max(reset).over(message))
            .withColumn("__role", F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))
                        .over(message)["role"])
            .where(F.coalesce(F.col("seq") >= F.col("__from"), F.lit(True))))
    parts = F.sort_array(F.collect_list(F.struct(
        "seq", (F.col("kind") == "delta").alias("later"), F.coalesce("text", F.lit("")).alias("text"))))
    return (live.groupBy("conv_id", "turn", "message")
            .agg(F.max("__role").alias("role"), F.max(F.col("kind") == "delete").alias("__gone"),
                 F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))
            .where("not __gone").drop("__gone"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\|])", r"\\$1")


def render_messages(messages: DataFrame) -> DataFrame:
    """Add ``formatted``, and the bounds of its part under the loss mask (code points, or null).

    A conversation is its messages' ``formatted`` in order of turn and message.
    """
    body, head = _escape(F.col("text")), F.concat(F.lit("<|"), _escape(F.col("role")), F.lit("|>\n"))
    learned = F.col("role") == "assistant"
    return (messages.withColumn("formatted", F.concat(head, body, F.lit("<|end|>\n")))
            .withColumn("loss_start", F.when(learned, F.length(head)))
            .withColumn("loss_end", F.when(learned, F.length(head) + F.length(body)))
            .drop("role", "text"))


def read_message(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    role, text = _MESSAGE.fullmatch(formatted).groups()
    return _ESCAPED.sub(r"\1", role), _ESCAPED.sub(r"\1", text)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Read rendered conversations back and sum each up in one row.

    Rows stream through sorted, and digests grow message by message, so a
    conversation is never held as a whole.  Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` of role, line break, text and line break per turn,
    ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, and
    ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        current, done = None, []
        for batch in batches:
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv:
                    if current is not None:
                        done.append(current)
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, body = read_message(text)
                current[1] += 1
                current[2].update(f"{role}\n{body}\n".encode())
                current[5] += len(text)
                if start is not None:
                    learned = _ESCAPED.sub(r"\1", text[start:end])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
            if len(done) >= 1000:
                yield rows(done)
                done = []
        yield rows(done + ([current] if current else []))

    def rows(found):
        columns = list(zip(*[(c, n, a.hexdigest(), m, b.hexdigest(), f) for c, n, a, m, b, f in found]))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns or [[]] * 6, types)], names=names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return (rendered.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "message")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))
