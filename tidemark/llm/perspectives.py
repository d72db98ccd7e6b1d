"""Multi-party dialogues as chat training text, once for every participant.

Each speaker of a dialogue takes the assistant's place in turn. The others become named users, and
only what the assistant says is marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

#: Speakers who set the scene and take no one's place.
NARRATORS = ("system",)


def _name(speaker: Column) -> Column:
    """A speaker's name without characters that could end the mark it stands in."""
    return F.regexp_replace(speaker, r"[|<>\s]+", "_")


def _head(speaker: Column, assistant: Column) -> Column:
    return (F.when(speaker.eqNullSafe(assistant), F.lit("<|assistant|>\n"))
            .when(speaker.isin(*NARRATORS), F.concat(F.lit("<|"), speaker, F.lit("|>\n")))
            .otherwise(F.concat(F.lit("<|user"), F.coalesce(F.concat(F.lit(" "), _name(speaker)), F.lit("")), F.lit("|>\n"))))


def rotate_perspectives(turns: DataFrame, dialogue_col: str = "conv_id", order_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each dialogue and participant: the whole dialogue as text, and its trained spans.

    `masks` has the start and end, in characters, of what the participant says, with the closing mark. Repeated rows
    count once; turns that tie on their number follow each other by speaker and text. A null text is empty, a
    null speaker is an unnamed user whose view is not rendered. A turn without a number or a
    dialogue has no place in an order: it is rendered alone, with a negative number in `part`, which is 0 for dialogues.
    Dialogues without any participant give no rows.
    """
    clean = turns.select(
        F.col(dialogue_col).alias("dialogue"), F.col(order_col).cast("long").alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct()
    alone = -1 - F.expr("shiftrightunsigned(xxhash64(dialogue, turn, speaker, text), 2)")
    part = F.when(F.col("turn").isNull() | F.col("dialogue").isNull(), alone).otherwise(0)
    parts = (clean.groupBy("dialogue", part.alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")))
    seen = F.array_distinct(F.filter(F.col("turns.speaker"), lambda s: s.isNotNull() & ~s.isin(*NARRATORS)))
    views = parts.withColumn("participant", F.explode(seen))

    close = "<|end|>\n"
    pieces = F.transform("turns", lambda t: F.struct(
        _head(t["speaker"], F.col("participant")).alias("head"), F.concat(t["text"], F.lit(close)).alias("body"),
        t["speaker"].eqNullSafe(F.col("participant")).alias("trained")))
    views = views.withColumn("pieces", pieces)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(acc: Column, p: Column) -> Column:
        begin = acc["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["trained"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))
    return views.select(
        F.col("dialogue").alias(dialogue_col), "part", "participant", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
        F.aggregate("pieces", start, add, lambda acc: acc["spans"]).alias("masks"))


def conversation_perspectives(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation, rendered from the side of each of its participants."""
    return rotate_perspectives(read_table(spark, base, "conversations"))
