"""Chat conversations as training text, with a loss mask and attachments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Stands for a line break inside a role's name.
BREAK = "<|break|>"


def escaped(text: Column) -> Column:
    """``text`` without any control string: each ``<|`` gets a backslash inside.

    Backslashes that already stand there are kept beside it, so ``unescaped``
    gives back every text exactly.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


# What a content part of another type than text leaves in the text.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}


def _placeholder(part: Column) -> Column:
    seen = F.raise_error(F.concat(F.lit("unknown type of content part: "), F.coalesce(part["type"], F.lit("null"))))
    for kind, text in PLACEHOLDERS.items():
        seen = F.when(part["type"] == kind, F.lit(text)).otherwise(seen)
    return seen


def _flattened(parts: Column) -> Column:
    """The parts as one text.

    Neighbouring text parts are joined before they are escaped, so a control
    string cannot be put together from pieces.
    """
    state = lambda done, plain: F.struct(done.alias("done"), plain.alias("plain"))

    def visit(seen: Column, part: Column) -> Column:
        more = F.concat(seen["plain"], F.coalesce(part["text"], F.lit("")))
        closed = F.concat(seen["done"], escaped(seen["plain"]))
        return (F.when(part["type"] == "text", state(seen["done"], more))
                .otherwise(state(F.concat(closed, _placeholder(part)), F.lit(""))))

    return F.aggregate(parts, state(F.lit(""), F.lit("")), visit, lambda seen: F.concat(seen["done"], escaped(seen["plain"])))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, segments, attachments, expanded_tokens.

    ``messages`` has conv_id, turn, role and parts, an array of (type, text,
    ref, tokens).  Parts are flattened in order: text is escaped, an image,
    audio or document part becomes a placeholder.  attachments lists each
    placeholder's turn, type, ref and the tokens it expands to;
    expanded_tokens is their sum.

    segments are stretches of (text, loss); joined they are the formatted
    conversation, and loss marks what the model learns from, the content of
    ``trained_role``.  Turns are ordered by turn, then role and content; null
    turns come first, a null role or text is empty, a null part or list of
    parts says nothing, and a repeated row is a turn of its own.  A part of an
    unknown type is an error.  Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.filter(F.coalesce("parts", F.array()), lambda p: p.isNotNull())
    other = F.filter(parts, lambda p: p["type"] != "text")
    turns = messages.select(
        "conv_id", "turn",
        F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n")).alias("head"),
        _flattened(parts).alias("content"),
        (role == trained_role).alias("loss"),
        F.transform(other, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                              p["tokens"].cast("long").alias("tokens"))).alias("attached"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "head", "content", "loss", "attached"))).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: F.transform(t["attached"], lambda a: F.struct(
        t["turn"].alias("turn"), a["type"].alias("type"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return ordered.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(
            segment(t["head"], F.lit(False)), segment(t["content"], t["loss"]),
            segment(F.lit(END + "\n"), F.lit(False))))).alias("segments"),
        attachments.alias("attachments")
    ).withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"),
                                                lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed(text: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    turns = F.filter(F.split(text, START.replace("|", r"\|")), lambda t: t != "")
    role = lambda t: F.substring_index(t, "\n", 1)
    body = lambda t: F.substring(t, F.length(role(t)) + 2,
                                 F.length(t) - F.length(role(t)) - 1 - F.lit(len(END) + 1))
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.replace(role(t), F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(body(t)).alias("text")))
