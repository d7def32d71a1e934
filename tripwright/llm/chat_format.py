"""Write conversations as single texts for training, with marked turns and a loss mask.

A turn is ``<|turn|>role<|text|>text<|end|>``.  Turns of one role in a row become one turn
whose texts are parted by ``<|next|>``.  Within roles and texts a backslash is put into every
control string, those of other common templates included, so that no text can open or close
a turn; reading takes the same backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped ones included."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Exact inverse of ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id and ``segments``, an array of (text, loss).

    The texts of all segments, put together, are the formatted conversation.  Those with loss
    are the texts of the trained role.  Turns with equal numbers are ordered by role and text,
    repeated rows are all kept, and a null number comes first.  A null role or text is an
    empty one, and rows with a null id form one conversation.  Other columns are not read.
    """
    filled = turns.select(
        F.col(conversation).alias("id"),
        F.struct(F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("turn"),
    )
    sorted_turns = filled.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    def written(turn: Column, k: Column) -> Column:
        first = (k == 0) | (F.get("turns", k - 1)["role"] != turn["role"])
        last = (k == F.size("turns") - 1) | (F.get("turns", k + 1)["role"] != turn["role"])
        opening = F.when(first, F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT))
        return F.array(segment(opening), segment(escape(turn["text"]), turn["role"] == trained_role), segment(F.when(last, F.lit(END)).otherwise(F.lit(""))))

    return sorted_turns.select(F.col("id").alias(conversation), F.flatten(F.transform("turns", written)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_texts(segments: Column) -> Column:
    """Array of the original texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"]))


def read_turns(formatted: Column) -> Column:
    """Array of the original turns (role, text) of a formatted conversation."""
    def texts(block: Column) -> Column:
        role = F.substring_index(block, TEXT, 1)
        body = F.substring(block, F.length(role) + len(TEXT) + 1, F.length(block))
        return F.transform(F.split(body, r"<\|next\|>"), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|end\|>(<\|turn\|>)?|^<\|turn\|>"), lambda b: b != "")
    return F.flatten(F.transform(blocks, texts))
