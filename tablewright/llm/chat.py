"""Rebuild conversations from their event logs and render them for training.

A chat log records what happened, not what was finally said: texts arrive in pieces,
are edited, and answers are generated anew. ``fold_events`` replays each log,
``format_chats`` renders what remains, and ``read_turns`` reads it back.

A turn is rendered as ``<|turn|>role<|text|>text<|end|>``. Control strings of this and
of common other templates get a backslash after their first character where they
occur inside roles and texts, so that no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: those here, and <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _REST, "$1$2")


def turns_as_events(rows: DataFrame) -> DataFrame:
    """Read finished turns ``(conv_id, turn, role, text)`` as a log in which each row is a message.

    Rows of one turn stand in the order of role and text; repeated rows are turns of their own.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return rows.select("conv_id", "turn", "role", "text", place.alias("sequence")).select(
        "conv_id", "sequence", F.col("sequence").alias("message"), F.lit("message").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Replay event logs: ``(conv_id, message, role, text)``, a row for each message that remains.

    Events have ``conv_id``, ``sequence`` (their order in the conversation), ``message``
    (the place of the message they concern), ``kind``, ``role`` and ``text``:

    - ``message`` and ``delta`` add text to the message;
    - ``edit`` replaces all its text so far;
    - ``regenerate`` discards its text so far and every later message, then adds text.

    Null texts are empty, and the last role given counts. Events of one sequence number
    count in the order of their texts. Rows without a conversation form one of their own.
    """
    later_or_same = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("conv_id", "message")
    restart = F.greatest(F.max(F.when(F.col("kind") == "regenerate", F.col("sequence"))).over(later_or_same),
                         F.max(F.when(F.col("kind") == "edit", F.col("sequence"))).over(same))
    speaker = F.max(F.when(F.col("role").isNotNull(), F.struct("sequence", "role"))).over(same)["role"]
    live = events.withColumns({"_restart": restart, "_speaker": speaker}).where("_restart is null or sequence >= _restart")
    pieces = F.array_sort(F.collect_list(F.struct("sequence", F.coalesce("text", F.lit("")).alias("text"))))
    return live.groupBy("conv_id", "message").agg(
        F.max("_speaker").alias("role"),
        F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))


def format_chats(messages: DataFrame, trained: str = "assistant") -> DataFrame:
    """Render each conversation: ``(conv_id, formatted, loss_mask)``.

    ``messages`` has ``conv_id``, ``message`` (the order), ``role`` and ``text``. The mask
    has an entry per turn: where in the turn's rendering, from its first character on,
    the text to train on begins, and how long it is; only texts of ``trained`` have a
    length above 0. A conversation is one value, so it must fit into a task.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    shown = messages.select("conv_id", "message", role.alias("role"), text.alias("text"), F.coalesce(F.col("role") == trained, F.lit(False)).alias("trains"))
    start = F.length("role") + len(TURN + TEXT)
    mask = F.struct(start.alias("start"), F.when(F.col("trains"), F.length("text")).otherwise(0).alias("length"))
    turn = F.struct("message", F.concat(F.lit(TURN), "role", F.lit(TEXT), "text", F.lit(END)).alias("shown"), mask.alias("mask"))
    return shown.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.array_join("turns.shown", "").alias("formatted"), F.col("turns.mask").alias("loss_mask"))


def read_turns(chats: DataFrame) -> DataFrame:
    """Read rendered conversations back: adds ``turns`` (role, text) and ``trained_text``, what the mask covers."""
    blocks = F.split("formatted", r"(?=<\|turn\|>)")
    inside = F.transform(blocks, lambda b: F.split(F.regexp_replace(b, r"^<\|turn\|>|<\|end\|>$", ""), r"<\|text\|>", 2))
    turns = F.transform(inside, lambda t: F.struct(unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))
    covered = F.zip_with(blocks, "loss_mask", lambda b, m: F.substring(b, m["start"] + 1, m["length"]))
    return chats.withColumns({"turns": turns, "trained_text": F.array_join(F.transform(covered, unescape), "")})


def chat_digests(messages: DataFrame) -> DataFrame:
    """Render conversations, read them back, and return counts and digests of what was read."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_turns(format_chats(messages)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"), F.sha2(F.col("trained_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
