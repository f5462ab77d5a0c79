"""Chat formatting: every dialogue as seen by each of its speakers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.running import running
from farebox.llm.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
#: Turns whose messages are numbered together.
BLOCK_TURNS = 512


def _plain(text: Column) -> Column:
    """Message text in which the format's own marks have no meaning."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_")), F.lit("\r\n"), F.lit("\n"))


def _numbered(messages: DataFrame) -> DataFrame:
    """Adds place, each message's number within its dialogue from 0.

    Messages are counted per block of turns first, so no task needs a whole dialogue.
    """
    blocks = messages.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    before = Window.partitionBy("dialogue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy("dialogue", "block").count().select(
        "dialogue", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("dialogue", "block").orderBy("turn", "speaker", "text"))
    return (blocks.withColumn("within", within).join(earlier, ["dialogue", "block"])
            .withColumn("place", F.col("earlier") + F.col("within") - 1).drop("block", "earlier", "within"))


def rotate_perspectives(messages: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Renders every dialogue once for each speaker, who becomes the assistant.

    Needs columns conv_id, turn, role (the speaker's name) and text. Each message
    becomes ``<|im_start|>assistant``, ``user name=<speaker>`` or ``system``, a new
    line, its text and ``<|im_end|>``. Returns conv_id, speaker, part, n_messages,
    text and mask: the places (start, stop in characters, stop excluded) of what the
    assistant is to learn, its texts with their end marks. A dialogue is one text of any
    length, part 0. Only if ``part_turns`` is given is it cut into parts of up to so many
    messages; later parts begin with the dialogue's first system message again, which
    n_messages does not count twice.

    Messages are in order of turn, then speaker, then text; equal rows count once. A
    missing role is the speaker "unknown", a missing text is empty, a missing turn
    comes first. A message without a conv_id is a dialogue of its own. Dialogues in
    which only the system speaks have no perspective and give no rows.
    """
    known = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), _plain(F.col("text")).alias("text"))
    known = known.withColumn("own", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "speaker", "text")).otherwise(0)).distinct()
    speakers = known.where(F.col("speaker") != SYSTEM).select(
        F.struct("conv_id", "own").alias("dialogue"), F.col("speaker").alias("viewer")).distinct()
    numbered = _numbered(known.select(
        F.struct("conv_id", "own").alias("dialogue"), F.coalesce("turn", F.lit(-1)).alias("turn"), "speaker", "text"))
    message = F.struct("place", "speaker", "text")
    opening = numbered.where(F.col("speaker") == SYSTEM).groupBy("dialogue").agg(F.min(message).alias("opening"))
    part = F.floor(F.col("place") / part_turns) if part_turns else F.lit(0)
    parts = (numbered.groupBy("dialogue", part.cast("long").alias("part"))
             .agg(F.array_sort(F.collect_list(message)).alias("own_messages")))
    repeats = F.col("opening.place") < F.col("own_messages")[0]["place"]

    def head(m: Column) -> Column:
        who = (F.when(m["speaker"] == SYSTEM, F.lit(SYSTEM)).when(m["speaker"] == F.col("viewer"), F.lit("assistant"))
               .otherwise(F.concat(F.lit("user name="), m["speaker"])))
        return F.concat(F.lit(OPEN), who, F.lit("\n"))

    def learnt(at: Column, m: Column) -> Column:
        start = at + F.length(head(m))
        return F.when(m["speaker"] == F.col("viewer"), F.struct(
            start.alias("start"), (start + F.length(m["text"]) + len(CLOSE)).alias("stop")))

    spans = running(F.col("messages"), F.lit(0), lambda at, m: at + F.length(head(m)) + F.length(m["text"]) + len(CLOSE) + 1,
                    learnt, "struct<start:int,stop:int>")
    text = F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["text"], F.lit(CLOSE + "\n"))), "")
    seen = parts.join(speakers.join(opening, "dialogue", "left"), "dialogue").withColumn(
        "messages", F.when(repeats, F.concat(F.array("opening"), "own_messages")).otherwise(F.col("own_messages")))
    return seen.select(
        "dialogue.conv_id", F.col("viewer").alias("speaker"), "part", F.size("own_messages").cast("long").alias("n_messages"),
        text.alias("text"), F.filter(spans, lambda s: s.isNotNull()).alias("mask"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, once for each of their speakers."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
