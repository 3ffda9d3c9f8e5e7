"""Format conversations of typed content parts for training, with a loss mask.

A message is a list of parts: text, image, audio or document.  They are
flattened in order; an attachment leaves a placeholder and a record of what it
refers to and how many tokens it expands to.  Control strings inside texts are
escaped, so no text can open or close a turn, and the original comes back
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"

#: Tokens that one unit of an attachment expands to: an image tile, a second
#: of sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}

PART = "struct<type:string,text:string,ref:string,units:int>"


def escape(text: Column) -> Column:
    """Text in which no control string can begin and no backslash stands alone."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\0")), F.lit("<|"), F.lit("<\\1|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\1"), F.lit("")), F.lit("\\0"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """A message that is one text, as a list of parts; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"))).cast(f"array<{PART}>")


def flatten_parts(parts: Column) -> Column:
    """Parts in order as text: texts escaped, attachments as placeholders such as ``<|image|>``.

    An attachment of another type than :data:`UNIT_TOKENS` lists leaves ``<|attachment|>``, so no type can be a control string.
    """
    def written(p: Column, i: Column) -> Column:
        text = escape(F.coalesce(p["text"], F.lit("")))
        # A control string can't begin in one part and end in the next.
        parted = F.when(text.endswith("<") & (i < F.size(parts) - 1), F.concat(text, F.lit("\\1"))).otherwise(text)
        kind = F.when(p["type"].isin(*UNIT_TOKENS), p["type"]).otherwise(F.lit("attachment"))
        return F.when(F.coalesce(p["type"], F.lit("text")) == "text", parted).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>")))

    return F.array_join(F.transform(parts, written), "")


def attachments(parts: Column) -> Column:
    """What the placeholders refer to, in order: ``type``, ``ref`` and ``tokens`` (at least one unit's)."""
    size = F.create_map(*(F.lit(x) for pair in UNIT_TOKENS.items() for x in pair))
    others = F.filter(parts, lambda p: F.coalesce(p["type"], F.lit("text")) != "text")
    return F.transform(others, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), (
        F.greatest(F.coalesce(p["units"], F.lit(1)), F.lit(1)) * F.coalesce(F.try_element_at(size, p["type"]), F.lit(1))).alias("tokens")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation of ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``).

    ``segments`` lists the pieces of the formatted conversation in order, each with
    ``text`` and ``loss``: whether a model learns to write it, which holds for an
    assistant's message and nothing else.  Joined, they are the formatted text.
    ``attachments`` lists what placeholders refer to.  Turns go by ``turn`` (null
    first), equal ones by role and content, and repeated rows stay.  A null role or
    message is empty; null ids form one conversation.
    """
    turns = messages.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), flatten_parts(F.coalesce("parts", F.array().cast(f"array<{PART}>"))).alias("text"),
        attachments(F.coalesce("parts", F.array().cast(f"array<{PART}>"))).alias("attachments")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(OPEN), escape(t["role"]), F.lit("<|says|>")), F.lit(False)),
        segment(t["text"], t["role"] == "assistant"),
        segment(F.lit(CLOSE + "\n"), F.lit(False)))))
    return grouped.select("conv_id", segments.alias("segments"), F.flatten("turns.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, parsed from its text alone: ``role`` and ``text``, unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p, i: i > 0)
    body = lambda p: F.split(p, r"<\|says\|>", 2)
    return F.transform(pieces, lambda p: F.struct(
        unescape(body(p)[0]).alias("role"),
        unescape(F.replace(body(p)[1], F.lit(CLOSE + "\n"), F.lit(""))).alias("text")))


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Sizes and checksums read back from formatted ``conversations``.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn as parsed
    from the formatted text; ``loss_sha256`` and ``loss_chars`` all text under the loss
    mask, unescaped.
    """
    read_back = conversations.select("conv_id", "attachments", F.array_join("segments.text", "").alias("formatted"), unescape(
        F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("learned"))
    turns = read_back.withColumn("turns", read_turns(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.coalesce(F.aggregate("attachments", F.lit(0).cast("long"), lambda s, a: s + a["tokens"]), F.lit(0)).alias("attachment_tokens"))


def format_texts(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, and read them back."""
    return conversation_digest(format_conversations(rows.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))))
