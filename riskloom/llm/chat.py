r"""Format conversations as supervised examples by prefix-target expansion.

Every assistant turn becomes one example: all turns before it are context, and only the
reply itself is trainable.  A turn is written as ``<turn:role>text</turn>`` and a line
feed.  A text may itself hold such marks: after the ``<`` of ``<turn`` or ``</turn`` one
backslash is added, which ``unescaped`` takes away again, so every text survives a round
trip and no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def chat_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (position of the last turn in it), text, and the trainable
    part as loss_start (1-based) and loss_length, in characters.  A conversation that
    does not end with an assistant turn gives one more example of its whole course with
    nothing to train on, so no turn is lost.  Null roles and texts count as empty; turns
    that tie are ordered by role and text; rows without conv_id form one conversation.
    A conversation is one training text, so its turns are brought together in one row.
    """
    piece = F.concat(F.lit("<turn:"), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">"))
    body = escaped(F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), piece.alias("head"), body.alias("body")).alias("said"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    ends = F.filter(F.sequence(F.lit(1), F.size("said")), lambda i: (
        (F.element_at("said", i)["role"] == "assistant") | (i == F.size("said"))))
    context = F.array_join(F.transform(F.slice("said", 1, F.col("example") - 1), lambda t: F.concat(
        t["head"], t["body"], F.lit(TURN_END))), "")
    target = F.element_at("said", F.col("example"))
    return (grouped.withColumn("example", F.explode(ends))
            .select("conv_id", "example", context.alias("context"), target.alias("target"))
            .select("conv_id", "example",
                    F.concat("context", "target.head", "target.body", F.lit(TURN_END)).alias("text"),
                    (F.length("context") + F.length("target.head") + 1).alias("loss_start"),
                    F.when(F.col("target.role") == "assistant", F.length("target.body")).otherwise(0)
                    .alias("loss_length"),
                    (F.col("target.role") == "assistant").alias("trainable")))


def read_back(examples: DataFrame) -> DataFrame:
    """Digest each conversation from its formatted examples alone.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (over all trainable text in order, unescaped) and
    formatted_chars (length of all examples together).
    """
    loss = unescaped(F.expr("substring(text, loss_start, loss_length)"))
    whole = (examples.withColumn("loss", loss).groupBy("conv_id")
             .agg(F.max_by("text", "example").alias("text"),
                  F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))),
                                           lambda e: e["loss"]), "").alias("loss"),
                  F.sum(F.length("text")).alias("formatted_chars")))
    turns = F.transform(
        F.filter(F.split("text", TURN_END), lambda t: t != ""),
        lambda t: F.concat(F.url_decode(F.regexp_extract(t, r"^<turn:([^>]*)>", 1)), F.lit("\n"),
                           unescaped(F.regexp_replace(t, r"^<turn:[^>]*>", "")), F.lit("\n")))
    return (whole.withColumn("turns", turns)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss"), 256).alias("loss_sha256"),
                    F.col("formatted_chars").cast("long")))
