"""Chat transcripts rebuilt from event logs and rendered with a loss mask.

A log holds what happened to a conversation: messages, streamed deltas, edits
and regenerations.  Events are put in order, folded into final messages and
rendered as one text per conversation, in which only the assistant's words
count for the training loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
# Strings that models read as commands; none of them stays whole inside a text.
CONTROL = [START, END, "[INST]", "[/INST]"]


def escaped(text: Column) -> Column:
    """Break up control strings with a backslash after their first character."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + "\\" + c[1:])), CONTROL, doubled)


def unescaped(text: Column) -> Column:
    """Undo `escaped`."""
    whole = reduce(lambda t, c: F.replace(t, F.lit(c[0] + "\\" + c[1:]), F.lit(c)), CONTROL, text)
    return F.replace(whole, F.lit("\\\\"), F.lit("\\"))


def _role(role: Column) -> Column:
    """A role on one line; its line feeds are written like a control string."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("<\\n>"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of every conversation: conv_id, message (from 1), role, text.

    `events` has conv_id, seq, role, kind, text and target, and is applied in
    the order of seq (nulls first; ties by role, then text).  By kind:

    * `message` opens a message with the given text;
    * `delta` adds its text to the newest message; before any message it opens
      one of the assistant;
    * `regenerate` empties the newest message and starts it again with its text;
    * `edit` replaces the text of message number `target`, or of the newest if
      that is null; edits of messages that never existed are left out.

    Null texts and roles are empty.  Repeated events happen repeatedly.
    """
    in_order = Window.partitionBy("conv_id").orderBy("seq", "role", "text", "kind", "target")
    opened = F.sum((F.col("kind") == "message").cast("long")).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    step = F.struct("n", "text", (F.col("kind") != "delta").alias("anew"))
    steps = (events.select("conv_id", "seq", "kind", "target", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("n", F.row_number().over(in_order))
             .withColumn("newest", opened)
             .withColumn("message", F.when(F.col("kind") == "edit", F.coalesce("target", "newest"))
                         .otherwise(F.col("newest")).cast("long")))
    messages = steps.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("kind") == "message", F.col("role"))).alias("role"),
        F.max(F.when(F.col("kind") != "delta", F.col("n"))).alias("since"),
        F.min(F.when(F.col("kind") != "edit", F.col("n"))).alias("opened"),
        F.sort_array(F.collect_list(step)).alias("steps"))
    last = F.filter("steps", lambda s: s.n >= F.greatest("since", "opened"))
    return messages.where("role is not null or message = 0 and opened is not null").select(
        "conv_id", "message", F.coalesce("role", F.lit("assistant")).alias("role"),
        F.array_join(F.transform(last, lambda s: s.text), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its `turns` in order.

    A turn has `text`, `loss_start` and `loss_length` in characters of that
    text; the mask is empty but for assistants.  The turns on end are the
    transcript (`transcript`).
    """
    head = F.concat(F.lit(START), _role(F.col("role")), F.lit("\n"))
    body = escaped(F.col("text"))
    turn = F.struct("message", F.concat(head, body, F.lit(END)).alias("text"), F.length(head).alias("loss_start"),
                    F.when(F.col("role") == "assistant", F.length(body)).otherwise(0).alias("loss_length"))
    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def transcript(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: t.text), "")


def loss_text(turns: Column) -> Column:
    """What the mask covers, as it was before rendering, on end."""
    return F.array_join(F.transform(
        turns, lambda t: unescaped(F.substring(t.text, t.loss_start + 1, t.loss_length))), "")


def read_back(text: Column) -> Column:
    """Roles and texts of a transcript, as they were before rendering."""
    turns = F.split(text, END)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def turn(t: Column) -> Column:
        parts = F.split(F.substring(t, F.lit(len(START) + 1), F.length(t)), "\n", 2)
        return F.struct(unescaped(F.replace(parts[0], F.lit("<\\n>"), F.lit("\n"))).alias("role"),
                        unescaped(parts[1]).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows of conv_id, turn, role and text.

    Returns per conversation what a reader recovers from its transcript: the
    number of turns, a SHA-256 over roles and texts, the characters and SHA-256
    of the text under the loss mask, and the length of the transcript.
    """
    events = turns.select("conv_id", F.col("turn").alias("seq"), "role", F.lit("message").alias("kind"), "text",
                          F.lit(None).cast("long").alias("target"))
    shown = (render(fold_events(events))
             .select("conv_id", transcript(F.col("turns")).alias("formatted"), loss_text(F.col("turns")).alias("loss"))
             .withColumn("read", read_back(F.col("formatted"))))
    said = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return shown.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
