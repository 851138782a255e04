"""Render multi-party dialogues once for every speaker, with that speaker as the assistant.

Everything is expressed with DataFrame functions.  A dialogue is rendered in
parts of bounded length, so even one that holds a third of all turns is spread
over many tasks; the usual dialogue is one part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that a part spans.
PART = 128
START, END = "<|im_start|>", "<|im_end|>\n"


#: What names a part of a dialogue, in order.
_PLACE = ["_part", "_turn", "_slice"]


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with the keys of the part that they belong to, and ``_order``, their order within a turn number.

    A part that holds a number with very many turns is cut at each number, and within
    one by ranges of ``_order``.  So the order of all turns stays the same however they are cut.
    """
    last = F.lit(2**62)  # turns without a number come last
    rows = turns.select("conv_id", F.coalesce("turn", last).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), "text")
    rows = rows.withColumn("_part", F.when(F.col("turn") == last, last).otherwise(F.floor(F.col("turn") / PART)))
    rows = rows.withColumn("_order", F.xxhash64("role", "text"))
    numbers = rows.groupBy("conv_id", "_part", "turn").count()
    crowded = numbers.groupBy("conv_id", "_part").agg(F.max("count").alias("_most")).where(F.col("_most") > PART)
    share = F.floor((F.col("_order") / 2.0**64 + 0.5) * F.ceil(F.col("_most") / PART))
    return (
        rows.join(crowded, ["conv_id", "_part"], "left")
        .withColumn("_turn", F.when(F.col("_most").isNotNull(), F.col("turn")).otherwise(0))
        .withColumn("_slice", F.coalesce(share, F.lit(0)))
        .drop("_most")
    )


def _harmless(text: Column) -> Column:
    """A text in which no control mark is left whole."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def _heading(role: Column, speaker: Column) -> Column:
    name = _harmless(F.regexp_replace(role, r"\R", " "))
    return F.concat(
        F.lit(START),
        F.when(role == speaker, "assistant").when(role == "system", "system").when(role == "", "user").otherwise(F.concat(F.lit("user name="), name)),
        F.lit("\n"),
    )


def render_perspectives(turns: DataFrame) -> DataFrame:
    """Every dialogue from the side of each of its speakers.

    Args:
        turns: ``conv_id``, ``turn`` (number), ``role`` (who speaks) and ``text``;
            other columns are ignored.

    Returns:
        ``conv_id``, ``speaker``, ``part`` (from 0), ``start`` (characters of the
        dialogue before this part), ``text`` and ``trained``: the spans of ``text``
        to train on, which are the speaker's own words with the end mark.  The
        speaker appears as the assistant and others as named users.

        System turns set the scene for everyone and have no side of their own; nor
        have turns without a role, which an unnamed user speaks.  A null text is an
        empty turn.  A turn delivered twice (all four columns equal) is rendered
        once; others with equal numbers follow in the order of a hash of role and text.
        Turns without a number come last.  Control marks inside texts and names are
        broken up, and line ends in names replaced, so that no turn can forge another.
        Rows without a ``conv_id`` are left out.
    """
    clean = _harmless(F.coalesce("text", F.lit("")))
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), "role", clean.alias("text")).distinct()
    speakers = rows.where("role <> 'system' and role <> ''").select("conv_id", F.col("role").alias("speaker")).distinct()

    def add(done: Column, turn: Column) -> Column:
        before = done["size"] + F.length(_heading(turn["role"], F.col("speaker")))
        after = before + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(before.alias("start"), after.alias("end")))
        return F.struct(after.alias("size"), F.when(turn["role"] == F.col("speaker"), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    placed = _placed(rows)
    # Parts are numbered by their sizes alone, so the words of a long dialogue never meet in one task
    size = F.length(_heading(F.col("role"), F.col("speaker"))) + F.col("_length") + len(END)
    sizes = placed.select("conv_id", *_PLACE, "role", F.length("text").alias("_length")).join(speakers, "conv_id")
    order = Window.partitionBy("conv_id", "speaker").orderBy(*_PLACE)
    numbered = (
        sizes.groupBy("conv_id", "speaker", *_PLACE)
        .agg(F.sum(size).alias("_size"))
        .withColumn("part", F.row_number().over(order) - 1)
        .withColumn("start", F.coalesce(F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    return (
        placed.groupBy("conv_id", *_PLACE)
        .agg(F.array_sort(F.collect_list(F.struct("turn", "_order", "role", "text"))).alias("_turns"))
        .join(numbered, ["conv_id", *_PLACE])
        .withColumn("text", F.array_join(F.transform("_turns", lambda t: F.concat(_heading(t["role"], F.col("speaker")), t["text"], F.lit(END))), ""))
        .withColumn("trained", F.aggregate("_turns", nothing, add)["spans"])
        .select("conv_id", "speaker", "part", "start", "text", "trained")
    )
