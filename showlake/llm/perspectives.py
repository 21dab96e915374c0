"""Chat samples from every speaker's point of view.

A conversation of several speakers gives one sample for each of them: that speaker is the
assistant, the others are users under their own names, and only the assistant's words are
to be learned. System messages stay what they are and belong to no speaker.

Conversations are cut after every TURNS turns, so a sample stays short however long its
conversation is. Every speaker of the conversation has a sample of each part, also of those
in which they are silent, so a speaker's parts in order are the whole dialogue. A part opens
with the system messages of the parts before it. Repeated messages count once. Messages
without a turn number have no place in the dialogue and come as samples of their own. Null texts are empty messages; a null speaker is called ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """Text that cannot open or close a message."""
    return F.replace(F.replace(text, F.lit(START), F.lit("<im_start>")), F.lit(END), F.lit("<im_end>"))


def _message(m: Column, speaker: Column) -> Column:
    """A message as its heading and its content with the closing mark."""
    heading = F.when(m.role == "system", F.lit("system")).when(m.role == speaker, F.lit("assistant")).otherwise(
        F.concat(F.lit("user name="), F.translate(_harmless(m.role), "\r\n", "  "))  # a heading is one line
    )
    return F.struct(
        F.concat(F.lit(START), heading, F.lit("\n")).alias("heading"),
        F.concat(_harmless(m.text), F.lit(END)).alias("content"),
        ((m.role == speaker) & (m.role != "system")).alias("learned"),
    )


def rotate(messages: DataFrame, turns: int = TURNS) -> DataFrame:
    """Samples from messages (conv_id, turn, role, text).

    Returns conv_id, part (which stretch of turns), speaker, text, and ``learned``: the
    spans [start, stop) of characters in the text that the speaker wrote.
    """
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    part = F.coalesce(F.floor(F.col("turn") / turns), -1 - F.pmod(F.xxhash64("role", "text"), F.lit(1 << 62)))
    message = F.struct("turn", "role", "text")
    parts = rows.groupBy("conv_id", part.alias("part")).agg(
        F.array_sort(F.collect_list(message)).alias("_own"), F.max("turn").isNotNull().alias("_numbered")
    )
    system = F.col("role") == "system"
    whole = rows.where("turn is not null").groupBy(F.col("conv_id").alias("_conv")).agg(
        F.array_sort(F.collect_set(F.when(~system, F.col("role")))).alias("_speakers"),
        F.array_sort(F.collect_list(F.when(system, message))).alias("_system"),
    )
    joined = parts.join(whole, F.col("_numbered") & F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    earlier = F.filter("_system", lambda m: m.turn < F.col("part") * turns)
    own_speakers = F.array_distinct(F.filter(F.transform("_own", lambda m: m.role), lambda r: r != "system"))
    seen = joined.select(
        "conv_id", "part", F.when(F.col("_numbered"), F.concat(earlier, "_own")).otherwise(F.col("_own")).alias("_all"),
        F.explode(F.when(F.col("_numbered"), F.col("_speakers")).otherwise(own_speakers)).alias("speaker"),
    )
    said = seen.withColumn("_said", F.transform("_all", lambda m: _message(m, F.col("speaker")))).drop("_all")
    # Each message's start: the lengths of all before it, plus their line ends.
    length = F.transform("_said", lambda m: F.length(m.heading) + F.length(m.content) + 1)
    placed = said.withColumn("_length", length).withColumn(
        "_spans",
        F.transform(
            "_said",
            lambda m, i: F.struct(
                m.learned.alias("learned"),
                (F.aggregate(F.slice("_length", F.lit(1), i), F.lit(0), lambda a, b: a + b) + F.length(m.heading)).alias("start"),
                F.length(m.content).alias("size"),
            ),
        ),
    )
    spans = F.transform(
        F.filter("_spans", lambda s: s.learned), lambda s: F.struct(s.start.alias("start"), (s.start + s["size"]).alias("stop"))
    )
    text = F.concat_ws("", F.transform("_said", lambda m: F.concat(m.heading, m.content, F.lit("\n"))))
    return placed.select("conv_id", "part", "speaker", text.alias("text"), spans.alias("learned"))
