"""Conversations as training texts, once from the point of view of each participant.

The participant in turn speaks as the assistant and is learned from; everyone
else speaks as a user under their own name. System turns set the scene in
every view. Nothing that is said can pass for a mark of the format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.lake import read_table

TURNS = 256  # turn numbers per row of the result; longer conversations take several rows
SCENE = "system"


def without_marks(said: Column) -> Column:
    """``said`` with one backslash more inside each ``<|`` and ``|>``, so that it holds no mark and can be turned back."""
    return F.regexp_replace(F.regexp_replace(said, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def perspectives(turns: DataFrame) -> DataFrame:
    """One row per conversation, participant (``speaker``) and part of TURNS turn numbers, in order of ``part``.

    ``text`` is the rendered dialogue and ``learn`` lists the [start, end)
    character spans of the speaker's own words with their end mark. The system
    turns of the first part that has any stand at the head of every later part too.
    Marks inside texts and names are escaped (see :func:`without_marks`).
    ``turns`` has conv_id, turn, role and text. A null text is empty, a null
    role reads ``unknown``, a null turn comes first, and repeated turns are
    kept in order of role and text. An empty table gives no rows. A conversation of system turns alone has
    no participant and no row.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                        without_marks(F.coalesce("text", F.lit(""))).alias("text"),
                        F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(0)).cast("long").alias("part"))
    speakers = said.where(F.col("role") != SCENE).groupBy("conv_id", F.col("role").alias("speaker")).agg(F.count("*").alias("own_turns"))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    parts = said.groupBy("conv_id", "part").agg(in_order.alias("turns"))
    # One part's worth at most, so that a part stays bounded however many system turns there are.
    scenes = (said.where(F.col("role") == SCENE).groupBy("conv_id", "part").agg(in_order.alias("scene"))
              .groupBy(F.col("conv_id").alias("scene_of")).agg(F.min("part").alias("set_in"), F.min_by("scene", "part").alias("scene")))
    parts = (parts.join(scenes, parts.conv_id.eqNullSafe(scenes.scene_of) & (F.col("part") > F.col("set_in")), "left")
             .select("conv_id", "part", F.when(F.col("scene").isNull(), F.col("turns")).otherwise(F.concat("scene", "turns")).alias("turns")))
    own = F.col("speaker")

    def head(turn):
        return (F.when(turn["role"] == own, "<|assistant|>\n").when(turn["role"] == SCENE, "<|system|>\n")
                .otherwise(F.concat(F.lit("<|user name="), without_marks(turn["role"]), F.lit("|>\n"))))

    heads = F.transform("turns", lambda t: F.struct(head(t).alias("head"), F.concat(t["text"], F.lit("<|end|>\n")).alias("body"),
                                                    (t["role"] == own).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"))

    def add(state, turn):
        begin = state["at"] + F.char_length(turn["head"])
        end = begin + F.char_length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    joined = parts.join(speakers, parts.conv_id.eqNullSafe(speakers.conv_id)).select(parts.conv_id, "part", "speaker", heads.alias("said"))
    return joined.select("conv_id", "speaker", "part",
                         F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
                         F.aggregate("said", start, add, lambda state: state["spans"]).alias("learn"))


def conversation_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from every participant's point of view."""
    return perspectives(read_table(spark, root, "conversations"))
