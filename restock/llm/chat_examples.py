"""Training examples from conversations: one per assistant turn, with all turns before it as context.

A turn is written ``<|role|>text<|>``.  Inside roles and texts ``\\`` becomes
``\\b`` and ``|`` becomes ``\\p``; inside roles, which touch both marks, also
``<`` becomes ``\\l`` and ``>`` becomes ``\\g``.  So nothing in them can look
like a mark, and the change can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
_OPEN, _CLOSE, _END = "<|", "|>", "<|>"
_ESCAPES = {"|": "\\p", "<": "\\l", ">": "\\g"}


def escape(text: Column, marks: str = "|") -> Column:
    """The text with backslashes and the given marks escaped."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(_ESCAPES[mark]))
    return text


def unescape(text: Column) -> Column:
    for mark, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(escaped), F.lit(mark))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns(conv_id, turn, role string, text string)``.

    Returns conv_id, example (0-based), text (the conversation up to and with
    the reply), loss_start and loss_chars (0-based position and length of the
    reply in it, in characters; the only part to train on).  Turns after the
    last reply, or a conversation without one, give one more example with
    nothing to train on, so no turn is lost.  Null roles and texts are empty.
    Turns with equal numbers are ordered by role, then text.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    talks = turns.select("conv_id", F.struct("turn", filled("role"), filled("text")).alias("said")) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    head = F.transform("said", lambda s: F.concat(F.lit(_OPEN), escape(s["role"], "|<>"), F.lit(_CLOSE)))
    body = F.transform("said", lambda s: escape(s["text"]))
    trained = F.transform("said", lambda s: s["role"] == TRAINED_ROLE)
    talks = talks.select("conv_id", head.alias("head"), body.alias("body"), trained.alias("trained"))
    last = F.size("trained") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("trained", i) | (i == last))
    written = F.zip_with("head", "body", lambda h, b: F.concat(h, b, F.lit(_END)))
    each = talks.select("conv_id", "head", "body", "trained", written.alias("written"),
                        F.posexplode(ends).alias("example", "end"))
    text = F.array_join(F.slice("written", F.lit(1), F.col("end") + 1), "")
    reply = F.char_length(F.get("body", F.col("end")))
    is_reply = F.get("trained", F.col("end"))
    return each.select("conv_id", F.col("example").cast("long").alias("example"), text.alias("text"), is_reply.alias("r"),
                       reply.alias("n")) \
        .select("conv_id", "example", "text",
                F.when(F.col("r"), F.char_length("text") - F.col("n") - len(_END)).otherwise(0).cast("long").alias("loss_start"),
                F.when(F.col("r"), F.col("n")).otherwise(0).cast("long").alias("loss_chars"))


def read_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their text.

    Returns conv_id, turns (array of role and text), trained_text (the text
    under the loss mask of all examples, in order) and formatted_chars.
    """
    span = F.substring(F.col("text"), (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.char_length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("example", unescape(span).alias("reply")))).alias("replies"))
    written = F.filter(F.split("text", r"<\|>", -1), lambda t: t != "")
    turns = F.transform(written, lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, _CLOSE, 1), len(_OPEN) + 1, 1 << 30)).alias("role"),
        unescape(F.substring_index(t, _CLOSE, -1)).alias("text")))
    return whole.select("conv_id", turns.alias("turns"), F.array_join(F.col("replies")["reply"], "").alias("trained_text"),
                        "formatted_chars")
