"""Conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all preceding turns are its
context, and only the text of that reply is trainable. Turns that follow the last
assistant turn form a final example without a trainable part, so no turn is lost.

A turn is written as ``<|start|>role<|text|>text<|end|>``. Control strings of
common chat templates inside roles and texts are escaped by a backslash after
their first character, one more than they already have, so the escaping can be
undone exactly.

Rows are ordered by turn, then role and text; NULL turns come first, and NULL
roles and texts count as empty. A repeated row is a turn of its own. Rows with a
NULL conversation id form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.text import whole

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"

# What follows the first character of <|, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def training_examples(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per example: ``conv_id, example, last, formatted, loss_start, loss_chars``.

    ``formatted`` holds the context and the reply. The trainable part starts
    after ``loss_start`` characters and is ``loss_chars`` long. ``last`` marks the
    example that holds the whole conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), whole(F.col(role_col)).alias("role"), whole(F.col(text_col)).alias("text")
    )
    turns = conversations.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = turns.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"),
                F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT)).alias("head"),
                escape(t["text"]).alias("text"),
            ),
        ).alias("turns"),
    )
    size = F.size("turns")
    replies = F.filter(F.sequence(F.lit(1), size), lambda i: F.get("turns", i - 1)["reply"])
    ends = F.array_distinct(F.concat(replies, F.array(size)))
    examples = written.select("conv_id", "turns", F.posexplode(ends).alias("example", "upto"))
    target = F.get("turns", F.col("upto") - 1)
    context = F.transform(
        F.slice("turns", 1, F.col("upto") - 1), lambda t: F.concat(t["head"], t["text"], F.lit(END))
    )
    parts = examples.select(
        "conv_id", "example", (F.col("upto") == size).alias("last"),
        F.concat(F.array_join(context, ""), target["head"]).alias("before"),
        target["text"].alias("target"), target["reply"].alias("reply"),
    )
    return parts.select(
        "conv_id", "example", "last",
        F.concat("before", "target", F.lit(END)).alias("formatted"),
        F.length("before").alias("loss_start"),
        F.when(F.col("reply"), F.length("target")).otherwise(0).alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    pieces = F.filter(F.split(formatted, r"<\|start\|>"), lambda _, i: i > 0)

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|text\|>", 2)
        text = F.get(halves, F.lit(1))
        return F.struct(
            unescape(F.get(halves, F.lit(0))).alias("role"),
            unescape(F.left(text, F.length(text) - len(END))).alias("text"),
        )

    return F.transform(pieces, turn)


def trainable_text(formatted: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The unescaped text under the loss mask of one example."""
    return unescape(F.substring(formatted, loss_start + 1, loss_chars))


def summary(examples: DataFrame) -> DataFrame:
    """What the examples hold, read back from their formatted texts, per conversation.

    ``turns_sha256`` digests role, line feed, text and line feed of each turn;
    ``loss_sha256`` digests all trainable text in order. ``formatted_chars``
    counts the characters of all examples of the conversation.
    """
    spoken = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        "conv_id", "example", F.length("formatted").alias("chars"),
        trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("learned"),
        F.when(F.col("last"), spoken).alias("spoken"),
    )
    read = read.select(
        "conv_id", "example", "chars", "learned", F.size("spoken").alias("n_turns"),
        F.sha2(F.array_join("spoken", ""), 256).alias("turns_sha256"),
    )
    whole_loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "learned"))), lambda x: x["learned"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max(F.when(F.col("turns_sha256").isNotNull(), F.col("n_turns"))).cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            whole_loss.alias("learned"),
            F.sum("chars").cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
        )
    )
