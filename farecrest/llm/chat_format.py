"""Turn conversations into training strings with a loss mask, and read them back.

A conversation becomes one string. Adjacent turns of one role share a block:

    <|role|>user<|text|>first<|next|>second<|end|><|role|>assistant<|text|>...<|end|>

Control strings of this and other common chat templates inside roles and texts
are escaped, so no text can end its turn or start another one, and reading back
restores it exactly. Only the texts of the assistant count for the loss.

Turns are ordered by turn number, NULL first, then by role and text, so repeated
rows and ties give the same string on every run. A NULL role or text counts as
empty. Everything is array work on the sorted turns of one conversation, in time
linear in its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farecrest.llm.columns import let

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Replace the first character of each control string, and ``&``, by an entity."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.regexp_replace(text, r"<(?=\||/?s>|<SYS>>|</SYS>>)", "&lt;")
    return F.regexp_replace(text, r"\[(?=/?INST\])", "&#91;")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    text = F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&#91;"), F.lit("["))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the string ``formatted`` and its ``mask``.

    ``mask`` lists consecutive pieces of the string as (``piece``, ``loss``);
    the pieces joined are the string.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def pieces(ordered: Column) -> Column:
        def of_turn(t: Column, i: Column) -> Column:
            opening = F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT))
            before = F.when(i == 0, opening) \
                .when(F.get(ordered, i - 1)["role"] == t["role"], F.lit(NEXT)) \
                .otherwise(F.concat(F.lit(END), opening))
            return F.array(F.struct(before.alias("piece"), F.lit(False).alias("loss")),
                           F.struct(escape(t["text"]).alias("piece"), (t["role"] == TRAINED_ROLE).alias("loss")))

        return F.concat(F.flatten(F.transform(ordered, of_turn)),
                        F.array(F.struct(F.lit(END).alias("piece"), F.lit(False).alias("loss"))))

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("ordered"))
            .select("conv_id", let(F.col("ordered"), pieces).alias("mask"))
            .select("conv_id", F.array_join(F.transform("mask", lambda m: m["piece"]), "").alias("formatted"), "mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string as structs (role, text)."""
    def of_block(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        texts = F.split(F.substring(block, F.char_length(role) + 1 + len(TEXT), F.char_length(block)),
                        r"<\|next\|>", -1)
        return F.transform(texts, lambda t: F.struct(
            unescape(F.substring(role, len(ROLE) + 1, F.char_length(role))).alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), of_block))


def trained_text(mask: Column) -> Column:
    """The text that counts for the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(mask, lambda m: m["loss"]), lambda m: unescape(m["piece"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the strings back and digest what came out, one row per conversation."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("mask")).alias("trained"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
