"""Chat transcripts from event logs.

A log has events of messages that come in pieces and change later: ``delta``
adds text, ``edit`` replaces it, ``regenerate`` starts the message anew. Events
are sorted by sequence within their message and folded into its final text;
messages, in order, become the turns of the rendered conversation.

The template opens a turn with ``<|role|>`` and closes it with ``<|end|>``.
Signs that could open or end a control string are escaped inside texts, so no
text can pass for a control string, and texts come back unchanged. Spans mark
what a model is trained to say: the texts of the assistant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.runs import let, stored

# Escaped signs; the backslash is escaped first and restored last.
ESCAPES = (("\\", "\\s"), ("<", "\\l"), ("[", "\\b"), ("|", "\\p"))
END = "<|end|>\n"


def escaped(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[0]), F.lit(e[1])), ESCAPES, text)


def restored(text: Column) -> Column:
    return reduce(lambda t, e: F.replace(t, F.lit(e[1]), F.lit(e[0])), reversed(ESCAPES), text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log (conv_id, message, seq, kind, role, text): conv_id, message, role, text.

    Work is split by message, so a conversation of any length spreads over many
    tasks. A null text adds nothing. The role is that of the last event that
    names one, or empty. Events of one sequence number are taken in order of
    kind and text. A message whose last event is ``regenerate`` is empty.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"))
    # the last event that replaces the text, if any, is where the final text starts
    start = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i))), F.lit(0))
    final = F.slice("log", start + 1, F.size("log") - start)
    text = F.array_join(F.transform(final, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "")
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return folded.select("conv_id", "message", F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"), text.alias("text"))


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans`` (start and length in code points, from 0)."""
    opening = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n"))
    turn = F.struct("message", opening.alias("opening"), escaped(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learn"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(a: Column, t: Column) -> Column:
        start = a["at"] + F.length(t["opening"])
        span = F.struct(start.alias("start"), F.length(t["body"]).alias("length"))
        return F.struct((start + F.length(t["body"]) + len(END)).alias("at"), F.when(t["learn"], F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    return turns.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t["opening"], t["body"], F.lit(END))), "").alias("formatted"), F.aggregate("turns", zero, step)["spans"].alias("loss_spans")
    )


def parse_conversations(rendered: DataFrame) -> DataFrame:
    """Adds ``turns`` (role, text) and ``loss_text`` (all text under the loss spans), read from the rendered text."""
    turns = F.transform(
        F.filter(F.split("formatted", r"<\|end\|>\n"), lambda t: t != ""),
        lambda t: F.struct(restored(F.regexp_extract(t, r"^<\|([^|]*)\|>\n", 1)).alias("role"), restored(F.regexp_replace(t, r"^<\|[^|]*\|>\n", "")).alias("text")),
    )
    said = let(F.col("formatted"), lambda f: F.array_join(F.transform("loss_spans", lambda s: restored(F.substring(f, s["start"] + 1, s["length"]))), ""))
    return rendered.select("*", turns.alias("turns"), said.alias("loss_text"))


def transcript_digests(events: DataFrame, folder: str) -> DataFrame:
    """Format a log, store the transcripts under ``folder``, and describe each as read back.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break
    per turn), loss_chars, loss_sha256 and formatted_chars.
    """
    parsed = parse_conversations(stored(render_conversations(fold_events(events)), folder))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
