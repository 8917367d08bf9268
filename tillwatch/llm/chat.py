"""Chat transcripts from event logs, rendered for training with a loss mask.

A chat service logs what happens: a message begins, its text streams in by deltas, a
user edits it, an assistant's answer is generated anew. The final messages are rebuilt
from the log in order of its sequence numbers and rendered with a template that marks
turns. Control strings inside texts are escaped, so that a rendered conversation can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is BEGIN role MIDDLE text END.
BEGIN, MIDDLE, END = "<s>", "<m>", "</s>"
#: Control strings start with one of these characters; in a text, each is followed by a backslash.
SPECIAL = r"([\\<\[])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, SPECIAL + r"\\", "$1")


def final_messages(log: DataFrame) -> DataFrame:
    """Messages as they stand at the end of a log: conv_id, position, role, text.

    ``log`` has conv_id, seq, message (its id in the conversation), event, role and text. The
    events ``begin``, ``edit`` and ``regenerate`` set the text, which drops what the message said
    before; ``delta`` appends to it. ``position`` is the seq at which a message first appears. Null
    texts are empty. The role is that of the message's first event that has one, else empty.
    Events of the same seq are taken in order of their names and texts.
    """
    events = F.array_sort(F.collect_list(F.struct("seq", "event", "text", "role")))
    back_to_set = F.array_position(F.reverse(F.transform("events", lambda e: e["event"] != "delta")), True).cast("int")
    rest = F.when(back_to_set > 0, F.slice("events", F.size("events") - back_to_set + 1, back_to_set)).otherwise(F.col("events"))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda role: role.isNotNull())
    return log.select("conv_id", "seq", "message", "event", "role", "text").groupBy("conv_id", "message").agg(events.alias("events")).select(
        "conv_id", "message", F.get("events", F.lit(0))["seq"].alias("position"), F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
        F.array_join(F.transform(rest, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """A row for each conversation: conv_id, ``formatted`` and ``mask``.

    Messages stand in order of their position. ``mask`` has three entries a turn, for its head,
    its text and its end: how many characters these have in ``formatted``, and whether the loss
    counts there, as it does in texts of the role ``learned``. A conversation is one text, so its
    turns meet in one row.
    """
    head, body = F.concat(F.lit(BEGIN), escape(F.col("role")), F.lit(MIDDLE)), escape(F.col("text"))
    part = lambda chars, loss: F.struct(chars.cast("int").alias("chars"), loss.alias("loss"))
    turns = messages.select("conv_id", "position", "message", head.alias("head"), body.alias("body"), (F.col("role") == learned).alias("learned")).select(
        "conv_id", F.struct("position", "message", F.concat("head", "body", F.lit(END)).alias("turn"), F.array(
            part(F.length("head"), F.lit(False)), part(F.length("body"), F.col("learned")), part(F.lit(len(END)), F.lit(False))).alias("mask")).alias("t"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        "conv_id", F.array_join(F.transform("t", lambda t: t["turn"]), "").alias("formatted"), F.flatten(F.transform("t", lambda t: t["mask"])).alias("mask"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Adds ``turns`` (role and text of each) and ``learned`` (the texts under the loss mask)."""
    pieces = F.split("formatted", END)
    # The last piece is what follows the last turn: nothing.
    parsed = F.transform(F.slice("pieces", 1, F.size("pieces") - 1), lambda piece: F.struct(
        unescape(F.substring_index(F.substring(piece, len(BEGIN) + 1, 2**31 - 1), MIDDLE, 1)).alias("role"), unescape(F.substring_index(piece, MIDDLE, -1)).alias("text")))
    under = F.transform(F.slice("pieces", 1, F.size("pieces") - 1), lambda piece, i: F.when(
        F.get("mask", 3 * i + 1)["loss"], unescape(F.substring(piece, F.get("mask", 3 * i)["chars"] + 1, F.get("mask", 3 * i + 1)["chars"]))))
    return rendered.withColumn("pieces", pieces).withColumn("turns", parsed).withColumn("learned", F.filter(under, lambda text: text.isNotNull())).drop("pieces")
