"""Chats rebuilt from event logs and rendered as training text with a loss mask.

A log holds what happened to each message: its first version, streamed deltas, edits and
regenerations.  Sorted by sequence and folded, they give the final messages, which are
rendered between control strings that mark each turn's role.  A control string inside a
message is escaped, so a message can never open or close a turn, and the original text
can be read back.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The control strings before and after a turn of each role.
MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Any other role is named in its mark, percent-encoded: [ROLE=tool]...[/ROLE].
OTHER_OPEN, OTHER_CLOSE = "[ROLE=", "[/ROLE]"
LOSS_ROLE = "assistant"

# What follows the first character of a control string.
_REST = r"(?:s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\]|ROLE=|/ROLE\])"
_TURN = (
    r"(?s)<<SYS>>.*?<</SYS>>|\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE=[^\]]*\].*?\[/ROLE\]"
)


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string in ``text``.
    One that has backslashes there already gets one more, which keeps this reversible."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*{_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{_REST})", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into messages: conv_id, position, role and text.

    ``events`` has conv_id, seq, message (its id within the conversation), kind, role and
    text.  Kind ``delta`` adds text to the message; ``message``, ``edit`` and
    ``regenerate`` start its text anew, so only what follows the last of them counts.
    A message stands where it first appeared and has the last role it was given.  A null
    text adds nothing.  Other columns are ignored.
    """
    message = Window.partitionBy("conv_id", "message")
    restart = F.max(F.when(F.col("kind") != "delta", F.col("seq"))).over(message)
    events = events.select(
        "conv_id", "message", "seq", "role", F.coalesce("text", F.lit("")).alias("text"),
        F.min("seq").over(message).alias("position"), restart.alias("restart"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(message).alias("last_role"),
    )
    events = events.where(F.col("restart").isNull() | (F.col("seq") >= F.col("restart")))
    parts = F.array_sort(F.collect_list(F.struct("seq", "text")))["text"]
    return events.groupBy("conv_id", "message").agg(
        F.min("position").alias("position"), F.first("last_role").alias("role"), F.array_join(parts, "").alias("text")
    ).drop("message")


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``loss_spans``, the start
    (from 1) and length in code points of what the loss is taken on: the text of each
    assistant turn.  A null role counts as an empty name."""
    role = F.coalesce("role", F.lit(""))
    opening = F.concat(F.lit(OTHER_OPEN), F.url_encode(role), F.lit("]"))
    closing = F.lit(OTHER_CLOSE)
    for name, (before, after) in MARKS.items():
        opening = F.when(role == name, F.lit(before)).otherwise(opening)
        closing = F.when(role == name, F.lit(after)).otherwise(closing)
    turns = messages.select(
        "conv_id", "position", opening.alias("opening"), escape(F.col("text")).alias("body"), closing.alias("closing"),
        (role == LOSS_ROLE).alias("loss"),
    )
    turn = F.struct("position", "opening", "body", "closing", "loss")
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["body"], t["closing"])), "")

    def place(done: Column, t: Column) -> Column:
        start = done["next"] + F.char_length(t["opening"])
        length = F.char_length(t["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + F.char_length(t["closing"])).alias("next"),
            F.when(t["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(1).alias("next"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    return chats.select("conv_id", text.alias("formatted"), F.aggregate("turns", nothing, place)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as structs of role and text."""

    def parse(turn: Column) -> Column:
        name_end = F.instr(turn, "]")
        name = F.url_decode(F.substring(turn, F.lit(len(OTHER_OPEN) + 1), name_end - len(OTHER_OPEN) - 1))
        body = F.substring(turn, name_end + 1, F.char_length(turn) - name_end - len(OTHER_CLOSE))
        for role, (before, after) in MARKS.items():
            own = turn.startswith(before)
            inner = F.substring(turn, F.lit(len(before) + 1), F.char_length(turn) - len(before) - len(after))
            name = F.when(own, F.lit(role)).otherwise(name)
            body = F.when(own, inner).otherwise(body)
        return F.struct(name.alias("role"), unescape(body).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), parse)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All original text that the loss is taken on, in order, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), ""
    )


def message_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as a log with one event per
    row.  Rows of the same turn are put in order of role and text, each a message of its
    own; rows without a turn come last."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    seq = F.row_number().over(order)
    return conversations.select("conv_id", seq.alias("seq"), "role", "text").select(
        "*", F.col("seq").alias("message"), F.lit("message").alias("kind")
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render conversations and report what can be read back from the rendered text: the
    number and digest of turns, and the length and digest of what the loss is taken on."""
    chats = render(final_messages(message_events(conversations)))
    chats = chats.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.char_length("formatted").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], newline, t["text"], newline)), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
