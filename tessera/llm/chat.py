"""Format conversations as training texts, one example for each assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only the reply's text is trained on.  Turns are marked by
control strings.  Where a text holds such a string, or the character that
starts an escape, it is escaped, so that no text can end its own turn and every
turn can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|turn|>"
TURN_END = "<|end|>\n"
#: Replacements inside texts, in the order in which they are made.
ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
#: The role stands on a line of its own.
ROLE_ESCAPES = (*ESCAPES, ("\n", "&#10;"))


def escape(text: Column, escapes=ESCAPES) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, escapes=ESCAPES) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per example: the conversation, ``example``, ``text``, ``loss_start``, ``loss_length``, ``last``.

    ``example`` is the 1-based place of the example's last turn in its
    conversation.  The trained characters are the ``loss_length`` ones of
    ``text`` after the first ``loss_start``.  A conversation that goes on
    after its last reply, or has none, also gives a row without trained
    characters for the whole of it, so nothing is lost; ``last`` marks the row
    that holds the whole conversation.

    Turns are ordered by number, null last; turns with one number by role and
    text.  A null role or text counts as empty.  Repeated rows are repeated
    turns.
    """
    start = F.concat(F.lit(TURN_START), escape(F.col("role"), ROLE_ESCAPES), F.lit("\n"))
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = rows.select("conversation", "turn", "role", "text",
                         F.concat(start, escape(F.col("text")), F.lit(TURN_END)).alias("marked"),
                         F.char_length(escape(F.col("text"))).alias("reply_length"))
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    in_order = Window.partitionBy("conversation").orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = marked.select(
        "conversation", F.row_number().over(in_order).alias("example"), "reply_length",
        (F.col("role") == trained_role).alias("trained"),
        F.lead(F.lit(False), 1, True).over(in_order).alias("last"),
        F.collect_list("marked").over(so_far).alias("turns"))
    examples = placed.filter("trained or last").select(
        "conversation", "example", F.concat_ws("", "turns").alias("text"),
        F.when(F.col("trained"), F.col("reply_length")).otherwise(0).alias("loss_length"), "last")
    return examples.select(
        F.col("conversation").alias(conversation), "example", "text",
        (F.char_length("text") - F.lit(len(TURN_END)) - F.col("loss_length")).alias("loss_start"),
        "loss_length", "last")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of structs of ``role`` and ``text``."""
    marked = F.split(text, F.lit(r"\Q" + TURN_END + r"\E"))
    return F.transform(
        F.slice(marked, 1, F.size(marked) - 1),
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, F.lit(len(TURN_START) + 1), F.char_length(t)), "\n", 1),
                     ROLE_ESCAPES).alias("role"),
            unescape(F.substring(t, F.instr(t, "\n") + 1, F.char_length(t))).alias("text")))


def format_digests(turns: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from their texts.

    ``turns_sha256`` covers the role and text of every turn, ``loss_sha256``
    the trained texts in order; ``formatted_chars`` is the length of all
    examples together.
    """
    examples = reply_examples(turns)
    whole = read_turns(F.col("text"))
    written = F.concat_ws("", F.transform(whole, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    read = examples.select(
        "conv_id", "example", F.char_length("text").alias("chars"),
        F.when(F.col("last"), F.size(whole)).alias("turns"),
        F.when(F.col("last"), F.sha2(written, 256)).alias("turns_sha256"),
        unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length"))).alias("reply"))
    grouped = read.groupBy("conv_id").agg(
        F.max("turns").cast("bigint").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum("chars").alias("formatted_chars"))
    loss = F.concat_ws("", F.col("replies.reply"))
    return grouped.select("conv_id", "n_turns", "turns_sha256", F.char_length(loss).cast("bigint").alias("loss_chars"),
                          F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
