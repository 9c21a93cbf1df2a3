"""Multi-party dialogues rendered once from every speaker's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.sources.tables import read_table

SPANS = "array<struct<start: bigint, end: bigint>>"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                        speaker: str = "role", text: str = "text",
                        instructions: tuple[str, ...] = ("system",), part_turns: int = 256) -> DataFrame:
    """Render each dialogue once for every participant, with that one as the assistant.

    The others appear as named users.  ``trained`` holds the character spans
    (end exclusive) that the loss covers: the assistant's words and their end
    mark.  Speakers listed in ``instructions`` address the model: they stay
    system messages and get no rendition of their own.

    Result: conversation, assistant, part, n_messages, text, trained.  A part
    holds the messages of ``part_turns`` successive turn numbers, so a dialogue
    of any length is spread over tasks; short dialogues are one part, 0.

    Odd rows: a message repeated exactly, turn number included, is rendered once; messages
    that share a turn number follow each other by speaker and text; messages without a turn
    number form a last part (null), where each row is a message; a null text is an empty message; a message
    without a speaker is shown as user ``unknown``.  A dialogue without
    participants gives no rows.  Template marks inside texts and names are broken
    up.  Other columns are ignored.
    """
    said = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("at"),
                        F.col(speaker).cast("string").alias("speaker"), F.col(text).alias("body"),
                        # Messages without a turn number may be equal and still be two.
                        F.when(F.col(order).isNull(), F.monotonically_increasing_id()).alias("apart"))
    people = (said.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*instructions))
              .select(F.col("conversation").alias("dialogue"), F.col("speaker").alias("assistant")).distinct())
    parts = (said.withColumn("part", F.floor(F.col("at") / part_turns))
             .groupBy("conversation", "part")
             .agg(F.sort_array(F.collect_set(F.struct("at", "speaker", "body", "apart"))).alias("messages")))

    def unmarked(value):
        return F.replace(value, F.lit("<|"), F.lit("< |"))

    def piece(message):
        own = F.coalesce(message["speaker"] == F.col("assistant"), F.lit(False))
        name = unmarked(F.coalesce(message["speaker"], F.lit("unknown")))
        head = (F.when(own, F.lit("<|assistant|>\n"))
                .when(message["speaker"].isin(*instructions), F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user "), name, F.lit("|>\n"))))
        body = F.concat(unmarked(F.coalesce(message["body"], F.lit(""))), F.lit("<|end|>\n"))
        return F.struct(head.alias("head"), body.alias("body"), own.alias("own"))

    def advance(state, part):
        start = state["length"] + F.length(part["head"])
        end = start + F.length(part["body"])
        added = F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("length"), F.when(part["own"], added).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).cast("bigint").alias("length"), F.array().cast(SPANS).alias("spans"))
    return (parts.join(people, F.col("conversation").eqNullSafe(F.col("dialogue")))
            .select("conversation", "assistant", "part", F.transform("messages", piece).alias("pieces"))
            .select(F.col("conversation").alias(conversation), "assistant", "part",
                    F.size("pieces").alias("n_messages"),
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                    F.aggregate("pieces", begin, advance, lambda s: s["spans"]).alias("trained")))


def conversation_perspectives(spark: SparkSession, data: str) -> DataFrame:
    """Every stored conversation from each participant's point of view."""
    return rotate_perspectives(read_table(spark, data, "conversations"))
