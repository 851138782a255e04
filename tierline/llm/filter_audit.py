"""How a set of document filters interacts: what each one removes in every order in which they can be applied.

Documents are first counted in *mask cells*: one for each part of the corpus and
each combination of failed filters.  A recursive query then extends every order by
each filter not used yet and reads that step's figures off the cells, so its cost
depends on the number of parts, not of documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.shared import saved

#: In place of a condition: fails if the same text stands under a smaller id.
COPY = "copy"
#: Failure conditions over the documents' columns and ``words``, the list of a text's words; by letter.
FILTERS: dict[str, str] = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 5 * length(text)",
    "D": "text rlike '[#$%&*|]'",
    "E": COPY,
}
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Each level adds one filter to every order that lacks it.  ``applied`` holds the bits of the filters used so far.
ORDERS = """
WITH RECURSIVE steps AS (
  SELECT part, cells, '' AS filter_order, 0 AS applied, 0 AS bit, 0 AS step,
         named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L) AS found
  FROM {cells}
  UNION ALL
  SELECT /*+ BROADCAST(f) */ s.part, s.cells, s.filter_order || f.letter, s.applied | f.bit, f.bit, s.step + 1,
         aggregate(
           s.cells,
           named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L),
           (t, c) -> named_struct(
             'kept', t.kept + if(c.mask & (s.applied | f.bit) = 0, c.docs, 0L),
             'removed', t.removed + if(c.mask & f.bit <> 0 AND c.mask & s.applied = 0, c.docs, 0L),
             'redundant', t.redundant + if(c.mask & f.bit <> 0 AND c.mask & s.applied <> 0, c.docs, 0L),
             'unique_fails', t.unique_fails + if(c.mask = f.bit, c.docs, 0L),
             'good_lost', t.good_lost + if(c.mask & f.bit <> 0 AND c.mask & s.applied = 0, c.good, 0L),
             'toxic_lost', t.toxic_lost + if(c.mask & f.bit <> 0 AND c.mask & s.applied = 0, c.toxic, 0L)))
  FROM steps s JOIN {filters} f ON s.applied & f.bit = 0
)
SELECT part, filter_order, applied, bit, step, found.* FROM steps WHERE step > 0
"""


def mask_cells(docs: DataFrame, labels: DataFrame, filters: Mapping[str, str], part: str, text: str) -> DataFrame:
    """Documents per ``part`` and combination of failed filters (``mask``): ``docs``, and ``good`` and ``toxic`` ones.

    The first document of each distinct text is told apart by a join on text and id,
    so a text that a third of all documents share is spread like any other.
    """
    whole = docs.withColumn("text", F.coalesce(text, F.lit("")))
    words = whole.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    bits = [F.when(F.expr(c), 1 << i).otherwise(0) for i, c in enumerate(filters.values()) if c != COPY]
    copy_bit = sum(1 << i for i, c in enumerate(filters.values()) if c == COPY)
    judged = words.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), F.sha2("text", 256).alias("same"), reduce(Column.bitwiseOR, bits, F.lit(0)).alias("mask")
    )
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(*[F.max(F.when(F.col(c) == 1, 1)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    rows = saved(judged.join(marks, F.col("doc_id") == F.col("_id"), "left").drop("_id"), "judged")
    first = rows.groupBy(F.col("same").alias("_same")).agg(F.min("doc_id").alias("_first"))
    originals = rows.join(first, (F.col("same") == F.col("_same")) & F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")

    def counted(some: DataFrame, bit: int, sign: int) -> DataFrame:
        counts = [(sign * F.count("*")).alias("docs"), *[(sign * F.count(c)).alias(c) for c in ("good", "toxic")]]
        return some.groupBy("part", F.col("mask").bitwiseOR(F.lit(bit)).alias("mask")).agg(*counts)

    every = counted(rows, copy_bit, 1)
    if copy_bit:  # all documents count as copies, less those that are none
        every = every.union(counted(originals, copy_bit, -1)).union(counted(originals, 0, 1))
    return every.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]).where("docs > 0")


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, str] = FILTERS, part: str = "source", text: str = "text"
) -> DataFrame:
    """What each filter removes at each step of every order in which the filters can be applied.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``part``; other columns may serve the filters.
        labels: ``doc_id``, ``quality`` (1: good) and ``toxic`` (1: toxic); documents may lack a label.
        filters: Failure condition of each filter by its letter, as SQL, or :data:`COPY`.
        part: Column whose values are audited apart from each other.

    Returns:
        One row per ``part``, ``filter_order`` and ``step`` (from 1), with counts of
        documents: ``kept`` after the step; ``removed`` by it, with ``good_lost`` and
        ``toxic_lost`` among them; ``redundant``, which fail its filter but were removed
        before; ``unique_fails``, which fail no other filter; and ``shapley``, what the
        filter removes in all orders together.

        A null text counts as empty, a null part as an empty name, and a condition that
        is null as passed.  Each repeated row counts.  Documents without an id come after
        all others with the same text.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    cells = mask_cells(docs, labels, filters, part, text).groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))
    letters = spark.createDataFrame([(letter, 1 << i) for i, letter in enumerate(filters)], "letter string, bit int")
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the default stops at about 3,000 parts
    try:
        steps = saved(spark.sql(ORDERS, cells=saved(cells, "cells"), filters=letters), "steps")
    finally:
        spark.conf.set(ROW_LIMIT, before)
    # Orders that begin alike share their first steps
    orders = steps.where(F.col("step") == len(filters)).select("part", F.col("filter_order").alias("whole"), F.explode(F.sequence(F.lit(1), "step")).alias("step"))
    every = orders.withColumn("filter_order", F.expr("left(whole, step)")).join(steps, ["part", "filter_order", "step"])
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit"))
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return every.select("part", F.col("whole").alias("filter_order"), "step", *counts, shapley.alias("shapley"))
