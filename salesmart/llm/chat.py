"""Conversations with typed content parts as one training text each.

A message is a list of parts: text, image, audio or document.  Neighbouring texts
are one part.  Each part becomes a segment, in order: text as it is, the others as a placeholder.  Attachments are
listed with their reference, the segment that stands for them and the number of
tokens that the model will put there.  A segment also says whether the loss
counts it; it does for text that the assistant wrote.

Turns look like ``<|turn|>role<|text|>...<|end|>``.  Strings that some template
uses as control strings, this one's included, get a backslash after their first
character when they occur in a text, and backslashes are doubled, so texts can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>>"
PATCH = 28  # pixels a side that make one image token
AUDIO_TOKENS = 25  # a second
PAGE_TOKENS = 256
CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_only(text: Column) -> Column:
    """The parts of a message that is only text."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.cast("string").alias("reference"), nothing.cast("int").alias("width"),
                            nothing.cast("int").alias("height"), nothing.cast("double").alias("seconds"), nothing.cast("int").alias("pages")))


def _tokens(part: Column) -> Column:
    """Tokens that an attachment takes in the model's input."""
    side = lambda name: F.ceil(F.coalesce(part[name], F.lit(1)) / PATCH)
    return (F.when(part["kind"] == "image", side("width") * side("height"))
            .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS))
            .otherwise(F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS).cast("bigint"))


def _segment(text: Column, loss: Column, reference: Column | None = None, kind: Column | None = None, tokens: Column | None = None) -> Column:
    nothing = F.lit(None)
    return F.struct(text.alias("text"), loss.alias("loss"), (nothing.cast("string") if kind is None else kind).alias("kind"),
                    (nothing.cast("string") if reference is None else reference).alias("reference"), (nothing.cast("bigint") if tokens is None else tokens).alias("tokens"))


def _merged(parts: Column) -> Column:
    """Parts with neighbouring texts joined: escaped one by one, they could make up a control string together."""
    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        text = last.withField("text", F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit(""))))
        joins = (F.size(done) > 0) & (last["kind"] == "text") & (part["kind"] == "text")
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(text))).otherwise(F.concat(done, F.array(part)))

    return F.when(F.size(parts) > 1, F.aggregate(parts, F.array().cast(PARTS), add)).otherwise(parts)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, n_turns, segments (text, loss), attachments (segment, kind, reference, tokens).

    ``messages`` has conv_id, turn, role and ``parts`` (see ``PARTS``).  Turns are
    in order of ``turn``, equal ones in order of role and content, and null comes
    first.  A null role, text or list of parts counts as empty; a part of unknown
    kind is a document.  Messages without a conv_id are one conversation.  A
    conversation is one training text, so it is gathered in one row.
    """
    no = F.lit(False)
    role = F.coalesce("role", F.lit(""))

    def visit(part: Column) -> Column:
        kind = F.when(part["kind"].isin("text", "image", "audio"), part["kind"]).otherwise(F.lit("document"))
        text = _segment(escaped(F.coalesce(part["text"], F.lit(""))), role == "assistant")
        return F.when(part["kind"] == "text", text).otherwise(_segment(F.concat(F.lit("<|"), kind, F.lit("|>")), no, F.coalesce(part["reference"], F.lit("")), kind, _tokens(part)))

    parts = F.transform(_merged(F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))), visit)
    turn = F.concat(F.array(_segment(F.concat(F.lit("<|turn|>"), escaped(role), F.lit("<|text|>")), no)), parts, F.array(_segment(F.lit("<|end|>"), no)))
    turns = messages.select("conv_id", F.struct("turn", "role", turn.alias("segments")).alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    flat = turns.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.flatten("turns.segments").alias("segments"))
    numbered = F.filter(F.transform("segments", lambda s, k: F.struct(k.alias("segment"), s["kind"].alias("kind"), s["reference"].alias("reference"), s["tokens"].alias("tokens"))), lambda a: a["kind"].isNotNull())
    return flat.select("conv_id", "n_turns", F.transform("segments", lambda s: F.struct(s["text"].alias("text"), s["loss"].alias("loss"))).alias("segments"), numbered.alias("attachments"))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text; attachments are placeholders in it."""
    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|text\|>", 2)
        return F.struct(unescaped(halves[0]).alias("role"), unescaped(F.regexp_replace(halves[1], r"<\|end\|>$", "")).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|turn\|>"), lambda piece: piece != ""), turn)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format text messages (conv_id, turn, role, text) and describe each conversation as read back from the result."""
    formatted = format_conversations(messages.select("conv_id", "turn", "role", text_only(F.col("text")).alias("parts")))
    read = formatted.withColumn("formatted", joined(F.col("segments")))
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return (read.withColumn("learned", loss).select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length("learned").cast("bigint").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars")))
