"""Chat formatting that lets every participant of a dialogue be the assistant once.

Each dialogue is rendered once per speaker. That speaker's turns become the
assistant's, everyone else becomes a user with a name, and only the assistant's
words are marked for training. The rendering stays one row per turn, with its
place in the whole text, so a dialogue of any length is never gathered into one
row; ``whole_dialogues`` joins the turns where texts of bounded length are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from placelink.plans.storage import materialize

OPEN, CLOSE = "<|turn|>", "<|end|>\n"


def rotate_perspectives(turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", narrators: tuple[str, ...] = ("system",), part_turns: int = 1000) -> DataFrame:
    """One row per dialogue, perspective and turn.

    Columns: dialogue, perspective, position (from 0), turn, role (assistant,
    user or a narrator's own), name, content (the rendered turn), start (its
    first character in the whole text), train_from and train_to (characters of
    the content to learn from; equal where there are none).

    Turns go by ``turn``; equal or null turns go by speaker and text, and
    repeated rows are turns of their own. A null speaker is called 'unknown', a
    null text is empty. ``narrators`` set the scene: they keep their role and
    have no perspective. The markers that frame turns become spaces in texts and
    speakers' names, so that what stands around one cannot join into another.
    """
    def unmarked(column: str, instead: str) -> Column:
        return F.regexp_replace(F.coalesce(F.col(column), F.lit(instead)), r"<\|(turn|end)\|>", " ")

    rows = turns.select(F.col(dialogue).alias("dialogue"), F.col(turn).alias("turn"),
                        unmarked(speaker, "unknown").alias("speaker"), unmarked(text, "").alias("text"))
    # long dialogues are numbered in parts, so that no task sorts a whole one
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1))
    within = W.partitionBy("dialogue", "part").orderBy("turn", "speaker", "text")
    numbered = rows.withColumn("part", part).withColumn("nth", F.row_number().over(within) - 1)
    people = numbered.where(~F.col("speaker").isin(*narrators)).select(
        F.col("dialogue").alias("of"), F.col("speaker").alias("perspective")).distinct()
    seen = numbered.join(people, F.col("dialogue").eqNullSafe(F.col("of")))
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker").isin(*narrators), F.col("speaker")).otherwise("user")
    head = F.concat(F.lit(OPEN), role, F.when(role == "user", F.concat(F.lit(" name="), "speaker")).otherwise(""), F.lit("\n"))
    framed = materialize(seen.select(
        "dialogue", "perspective", "part", "nth", "turn", role.alias("role"), F.col("speaker").alias("name"),
        F.concat(head, "text", F.lit(CLOSE)).alias("content"), F.length(head).alias("train_from"),
        (F.length(head) + F.when(own, F.length("text") + len(CLOSE)).otherwise(0)).alias("train_to")), "framed")
    sizes = framed.groupBy("dialogue", "perspective", "part").agg(
        F.count(F.lit(1)).alias("turns"), F.sum(F.length("content")).alias("characters"))
    before = W.partitionBy("dialogue", "perspective").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    sizes = sizes.select(F.struct("dialogue", "perspective", "part").alias("at"), *(
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("turns", "characters")))
    in_part = W.partitionBy("dialogue", "perspective", "part").orderBy("nth").rowsBetween(W.unboundedPreceding, -1)
    placed = framed.withColumn("start", F.coalesce(F.sum(F.length("content")).over(in_part), F.lit(0)))
    return (placed.join(sizes, F.struct("dialogue", "perspective", "part").eqNullSafe(F.col("at")))
            .select(F.col("dialogue").alias(dialogue), "perspective", (F.col("nth") + F.col("turns_before")).alias("position"),
                    F.col("turn").alias(turn), F.col("role"), "name", "content",
                    (F.col("start") + F.col("characters_before")).alias("start"), "train_from", "train_to"))


def whole_dialogues(rotated: DataFrame, dialogue: str = "conv_id") -> DataFrame:
    """(dialogue, perspective, text, spans): the joined turns and the character spans to learn from."""
    def spans(turns: Column) -> Column:
        return F.transform(F.filter(turns, lambda t: t["train_to"] > t["train_from"]), lambda t: F.struct(
            (t["start"] + t["train_from"]).alias("from"), (t["start"] + t["train_to"]).alias("to")))

    turns = F.array_sort(F.collect_list(F.struct("position", "content", "start", "train_from", "train_to")))
    return rotated.groupBy(dialogue, "perspective").agg(turns.alias("turns")).select(
        dialogue, "perspective", F.array_join(F.transform("turns", lambda t: t["content"]), "").alias("text"),
        spans(F.col("turns")).alias("spans"))
