r"""Conversations as training examples: one for each assistant turn.

An example holds all turns up to one reply, and only that reply is trainable.
Each turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  A text can't forge these marks: every ``<|``
in it gets a backslash in between, and those that look so already get one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role stands on a line of its own, so its line feeds are percent-encoded."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_examples(turns: DataFrame) -> DataFrame:
    """Format all conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row per example: ``conv_id``, ``position`` (of its last turn, from
    1), ``text``, ``loss_start`` and ``loss_chars`` (the trainable characters)
    and ``whole``, true where it ends with the conversation.  A conversation
    that doesn't end with an assistant turn has one more row, for all its turns,
    with nothing to train, so that its last turns aren't lost.

    Null roles and texts count as empty.  Equal turn numbers are ordered by role
    and text, null ones come first, and repeated rows are turns of their own.
    Turns without a ``conv_id`` form one conversation.  Other columns are ignored.
    """
    empty = F.lit("")
    turn = F.struct(turns["turn"], F.coalesce(turns["role"], empty).alias("role"), F.coalesce(turns["text"], empty).alias("text"))
    talks = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    parts = F.transform("turns", lambda t: F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END)))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | (F.element_at("turns", i)["role"] == "assistant"))
    last = F.element_at("turns", F.col("position"))
    return (
        talks.select("conv_id", "turns", parts.alias("parts"), F.explode(ends).alias("position"))
        .select(
            "conv_id", "position", F.array_join(F.slice("parts", F.lit(1), F.col("position")), "").alias("text"),
            F.when(last["role"] == "assistant", F.length(escape(last["text"]))).otherwise(0).alias("loss_chars"),
            (F.col("position") == n).alias("whole"),
        )
        .withColumn("loss_start", F.length("text") - len(END) - F.col("loss_chars"))
    )


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text holds, unescaped."""
    body = F.substring(text, F.lit(len(START) + 1), F.length(text) - len(START) - len(END))
    found = F.split(body, r"<\|im_end\|>\n<\|im_start\|>")
    return F.transform(found, lambda t: F.struct(
        unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.locate("\n", t) + 1, F.length(t))).alias("text"),
    ))


def trainable(examples: DataFrame) -> Column:
    """The unescaped text under the loss mask of each example."""
    return unescape(F.substring(examples["text"], examples["loss_start"] + 1, examples["loss_chars"]))


def example_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, and say what reads back from the examples of each.

    The digests cover all turns (role, line feed, text, line feed) and all
    trainable text, in order.
    """
    examples = format_examples(turns)
    read = examples.select(
        "conv_id", F.struct("position", trainable(examples).alias("text")).alias("loss"), F.length("text").cast("long").alias("chars"),
        F.when(F.col("whole"), read_turns(F.col("text"))).alias("turns"),
    )
    talks = read.groupBy("conv_id").agg(
        F.max("turns").alias("turns"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["text"]), "").alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
