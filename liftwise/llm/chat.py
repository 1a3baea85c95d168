"""Chat logs to training text: fold message events, render conversations, read them back.

A log holds events in sequence: pieces of a streamed message, edits that
replace a message, and regenerations that discard a message and everything that
followed it in the conversation. The final messages are rendered between control
marks; the same marks inside a text are escaped so that rendering can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

START, END = "<|im_start|>", "<|im_end|>"
ROLE_BREAK = "<|break|>"


def escape(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|``, so that no control mark is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: conv_id, message, role, text.

    ``events`` has conv_id, message (any sortable value that places the message
    in its conversation), seq (the event's place in the log), kind, role and
    text. Kind ``delta`` adds text to its message, ``edit`` replaces it, and
    ``regenerate`` replaces it and removes all messages after it that were
    logged before; any other or null kind counts as ``delta``. A null text is
    empty. Of a message's roles the last one that is not null holds. Events of
    equal seq are taken in the order of their text.
    """
    replaces = F.col("kind").isin("edit", "regenerate")
    message = events.groupBy("conv_id", "message").agg(
        F.max(F.when(replaces, F.col("seq"))).alias("restart"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("cut"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("last_role"),
        F.sort_array(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"))
    earlier = W.Window.partitionBy("conv_id").orderBy("message").rowsBetween(W.Window.unboundedPreceding, -1)
    live = message.withColumn("since", F.greatest("restart", F.max("cut").over(earlier)))
    kept = F.filter("parts", lambda part: F.col("since").isNull() | (part.seq >= F.col("since")))
    return (live.withColumn("parts", kept).where(F.size("parts") > 0)
            .select("conv_id", "message", F.col("last_role.role").alias("role"),
                    F.array_join(F.col("parts.text"), "").alias("text")))


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans over the texts to learn from.

    Each message becomes start mark, role, line break, text, end mark, line
    break, in the order of ``message``. A span has the turn (from 1), and start
    and length in characters of the text within that turn's part of
    ``formatted``, which begins after the start mark. A null role is empty and a
    line break in a role is escaped.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    turns = F.sort_array(F.collect_list(F.struct(
        F.col("message"), role.alias("role"), escape(F.col("text")).alias("text"))))
    grouped = messages.groupBy("conv_id").agg(turns.alias("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(START), t.role, F.lit("\n"), t.text, F.lit(END + "\n"))), "")
    spans = F.transform("turns", lambda t, i: F.struct(
        (i + 1).alias("turn"), (F.length(t.role) + 2).alias("start"), F.length(t.text).alias("length"),
        (t.role == learn_from).alias("learned")))
    return grouped.select("conv_id", whole.alias("formatted"),
                          F.transform(F.filter(spans, lambda s: s.learned),
                                      lambda s: F.struct(s.turn, s.start, s.length)).alias("loss_spans"))


def read_back(rendered: DataFrame) -> DataFrame:
    """conv_id, turns (role and text of each) and learned (the texts under the loss spans), from the rendered text."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, F.length("formatted") + 1)
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(
        F.element_at(F.col("parts"), s.turn), s.start, s.length)))
    turn = F.transform("parts", lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))
    return (rendered.withColumn("parts", parts)
            .select("conv_id", turn.alias("turns"), learned.alias("learned"), "formatted"))


def row_events(conversations: DataFrame) -> DataFrame:
    """A log in which every row of ``conversations`` is one whole message, in the order of its turn.

    Rows without a turn come last; rows of equal turn follow role and text, and
    repeated rows each stay a message.
    """
    place = F.struct(F.col("turn").isNull().alias("unplaced"), F.col("turn"), F.col("role"),
                     F.xxhash64("text").alias("digest"), F.monotonically_increasing_id().alias("row"))
    return conversations.select("conv_id", place.alias("message"), F.lit(0).alias("seq"), F.lit("delta").alias("kind"),
                                "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of every rendered conversation, as read back from its text."""
    back = read_back(render(fold_events(row_events(conversations))))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
