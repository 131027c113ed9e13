"""Rebuild conversations from an event log and format them for training.

The log holds one row per event of a message: streamed pieces (``delta``), an ``edit``
that replaces what the message said, and a ``regenerate`` that starts it anew. Events
are folded per message first; a conversation is put together from final messages only.

A turn is written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` with
a line feed. Inside a text, a backslash goes before the bar of every ``<|``, also where
backslashes already stand between the two, so that no text can contain a control
string and removing one backslash restores it. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape_text(text) -> F.Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text) -> F.Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role) -> F.Column:
    """The role on one line without control strings: ``%``, line feeds and ``<`` as hex codes."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role) -> F.Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text`` from ``conv_id, seq, message, kind, role, text``.

    The pieces since the last edit or regeneration, in the order of ``seq``, make the
    text; a null piece is empty. The role is the first one that an event names.
    """
    resets = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    said = F.when(F.col("kind").isin("delta", "edit"), F.col("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        resets.alias("reset"),
        F.array_sort(F.collect_list(F.struct("seq", F.coalesce(said, F.lit("")).alias("text")))).alias("log"))
    last = F.filter("log", lambda e: F.col("reset").isNull() | (e["seq"] >= F.col("reset")))
    return folded.select("conv_id", "message", "role",
                         F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` text and ``turns``.

    ``messages`` has ``conv_id, message, role, text``; messages follow in ascending order,
    null roles and texts count as empty. ``turns`` tells per turn its first character and
    the part under the loss mask: the assistant's text, of length 0 for other roles.
    """
    role = escape_role(F.coalesce("role", F.lit("")))
    text = escape_text(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = messages.select(
        "conv_id", "message", F.concat(head, text, F.lit(END + "\n")).alias("turn"),
        F.length(head).cast("long").alias("head"),
        F.when(F.col("role") == LEARNED_ROLE, F.length(text)).otherwise(0).cast("long").alias("loss_chars"))
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)))
    rows = F.array_sort(F.collect_list(F.struct("message", "turn", "start", "head", "loss_chars")))
    return turns.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.array_join(F.col("rows.turn"), "").alias("formatted"),
        F.transform("rows", lambda r: F.struct(
            r["start"].alias("start"), (r["start"] + r["head"]).alias("loss_start"),
            r["loss_chars"].alias("loss_chars"))).alias("turns"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, formatted`` and the ``turns`` parsed from it: role, text and the text under
    the loss mask."""
    pieces = F.filter(F.split("formatted", r"(?=<\|im_start\|>)"), lambda p: p != "")

    def turn(piece, mask):
        end = F.instr(piece, F.lit("\n"))
        text = F.substr(piece, end + 1, F.length(piece) - end - len(END) - 1)
        loss = F.substr(piece, (mask["loss_start"] - mask["start"] + 1).cast("int"), mask["loss_chars"].cast("int"))
        return F.struct(unescape_role(F.substr(piece, F.lit(len(START) + 1), end - len(START) - 1)).alias("role"),
                        unescape_text(text).alias("text"), unescape_text(loss).alias("loss_text"))

    return formatted.select("conv_id", "formatted", F.zip_with(pieces, "turns", turn).alias("turns"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what the formatted conversations say when read back."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(formatted).select(
        "conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.array_join(F.col("turns.loss_text"), "").alias("loss")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
