"""Training examples from conversations: one for each reply.

Every assistant turn becomes an example of its own. Its text holds all turns up to the reply, and only the reply is
trained on. Turns after the last reply follow in an example without a trainable part, so that a conversation can be
read back whole.

A turn is written ``<|im_start|>role``, a line break, the text and ``<|im_end|>``, a line break. Inside roles and
texts a backslash is put into everything that looks like the start of a mark, ``<|`` or one that has backslashes
already; taking one out restores the text. In roles, line breaks and percent signs are percent-encoded.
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
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Rows of ``(conv_id, example, n_turns, text, loss_start, loss_end)``, examples of a conversation from 0.

    ``loss_start`` and ``loss_end`` bound the trainable characters of ``text``; they are null in an example without a
    reply. Turns are ordered by ``turn``, nulls first, then by role and text. Null roles and texts count as empty.
    Repeated rows are turns of their own.
    """
    clean = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    blocks = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(START), escape_role(t.role), F.lit("\n"), escape(t.text), F.lit(END))).alias("blocks"),
        F.transform("turns", lambda t: F.when(t.role == "assistant", F.char_length(escape(t.text)))).alias("reply_chars"),
    )
    numbered = F.transform("reply_chars", lambda n, i: F.struct((i + 1).alias("n_turns"), n.alias("chars")))
    targets = blocks.select(
        "conv_id",
        "blocks",
        F.posexplode(F.filter(numbered, lambda t: t.chars.isNotNull() | (t.n_turns == F.size("reply_chars")))).alias("example", "target"),
    )
    written = targets.select(
        "conv_id",
        "example",
        F.col("target.n_turns").alias("n_turns"),
        F.array_join(F.slice("blocks", F.lit(1), F.col("target.n_turns")), "").alias("text"),
        F.col("target.chars").alias("chars"),
    )
    end = F.char_length("text") - len(END)
    return written.select(
        "conv_id", "example", "n_turns", "text", F.when(F.col("chars").isNotNull(), end - F.col("chars")).alias("loss_start"), F.when(F.col("chars").isNotNull(), end).alias("loss_end")
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    blocks = F.split(F.regexp_replace(text, r"<\|im_end\|>\n\z", ""), r"<\|im_end\|>\n", -1)
    split = F.transform(blocks, lambda b: F.split(F.substr(b, F.lit(len(START) + 1)), "\n", 2))
    return F.transform(split, lambda b: F.struct(unescape_role(b[0]).alias("role"), unescape(b[1]).alias("text")))


def trainable_text(text: Column, start: Column, end: Column) -> Column:
    """The text under the loss mask with escapes undone; empty without a mask."""
    return F.coalesce(unescape(F.substr(text, start + 1, end - start)), F.lit(""))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read every conversation back from its examples: turns, trainable text and formatted size.

    The last example holds all turns, and the replies of all examples in order are the trainable text.
    """
    read = examples.select(
        "conv_id",
        "example",
        "text",
        F.char_length("text").cast("long").alias("chars"),
        trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("reply"),
    )
    gathered = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    per = gathered.select(
        "conv_id", read_turns(F.col("whole")).alias("turns"), F.array_join(F.transform("replies", lambda r: r.reply), "").alias("loss"), "formatted_chars"
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return per.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )

