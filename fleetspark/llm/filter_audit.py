"""What each filter of a sequence removes, in every order the filters could run in.

A document fails some of the filters: its mask. In a given order it goes at the
step of the first filter that it fails. Orders are numbered as in a dictionary
(Lehmer ranks), so all orders that begin alike lie next to each other: those in
which a mask goes at a step through a filter form a few intervals of ranks.
Documents are first counted by mask. Each count is then added where an interval
begins and taken off behind its end, and running sums over the ranks give the
removals of every order and step.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import saved, table

MEASURES = ("removed", "good_lost", "toxic_lost")


LETTERS = "ABCDE"


def failed_filters(documents: DataFrame) -> DataFrame:
    """``documents`` with ``mask``, the filters that its column ``text`` fails by itself.

    Bit 0: under 200 words; bit 1: fewer than half of the words are distinct;
    bit 2: over 2 % capitals; bit 3: a symbol of markup or code.
    """
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]", ""))
    checks = [
        F.col("n_words") < 200,
        100 * F.col("n_distinct") < 50 * F.col("n_words"),
        100 * capitals > 2 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    mask = F.lit(0)
    for i, check in enumerate(checks):
        mask = mask.bitwiseOR(F.when(check, 1 << i).otherwise(0))
    return (
        documents.withColumn("words", words)
        .withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words"))})
        .withColumn("mask", mask)
        .drop("words", "n_words", "n_distinct")
    )


def removal_intervals(letters: str) -> list[tuple[int, int, int, int]]:
    """``mask``, ``step``, first rank and the rank behind the last, for each interval.

    A mask has bit i for the i-th letter. It goes at a step in the orders that
    start with filters it passes and then have one that it fails; they are the
    ranks from that beginning's first order on.
    """
    n, found = len(letters), []
    for step in range(1, n + 1):
        for start in permutations(range(n), step):
            rest, rank = list(range(n)), 0
            for i, letter in enumerate(start):
                rank += rest.index(letter) * factorial(n - 1 - i)
                rest.remove(letter)
            passed = sum(1 << i for i in start[:-1])
            found += [
                (mask, step, rank, rank + factorial(n - step))
                for mask in range(1 << n)
                if mask >> start[-1] & 1 and not mask & passed
            ]
    return found


def documents_by_mask(
    documents: DataFrame, doc_id: Column, text: Column, part: Column, labels: DataFrame, good: Column, toxic: Column
) -> DataFrame:
    """``part``, ``mask``, ``good``, ``toxic`` and the number ``docs`` of such documents.

    The last filter fails copies: rows whose text a smaller id has as well.
    Rows of one text are counted before they meet, with the smallest id and its
    number of rows, so copies by the thousand move as a few rows.
    """
    texts = documents.select(
        doc_id.cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(part, F.lit("")).alias("part")
    )
    rows = failed_filters(texts).select("doc_id", "part", "mask", F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(good, F.lit(False))).alias("good"), F.max(F.coalesce(toxic, F.lit(False))).alias("toxic")
    )
    alike = ["part", "mask", "digest", "good", "toxic"]
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "docs")  # a null id comes after all others
    counted = (
        rows.join(known, "doc_id", "left")
        .na.fill(False, ["good", "toxic"])
        .groupBy("doc_id", *alike)
        .agg(F.count("*").alias("docs"))
        .groupBy(alike)
        .agg(F.sum("docs").alias("docs"), F.min(first).alias("first"))
    )
    own = F.struct("first.none", "first.doc_id")
    originals = F.when(own == F.min(own).over(Window.partitionBy("digest")), F.col("first.docs")).otherwise(0)
    copy = 1 << LETTERS.index("E")
    return (
        counted.withColumn("originals", originals)
        .select(
            "part", "good", "toxic",
            F.explode(F.array(
                F.struct("mask", F.col("originals").alias("docs")),
                F.struct(F.col("mask").bitwiseOR(copy).alias("mask"), (F.col("docs") - F.col("originals")).alias("docs")),
            )).alias("x"),
        )
        .groupBy("part", "x.mask", "good", "toxic")
        .agg(F.sum("x.docs").alias("docs"))
    )


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``counts`` has ``part``, ``mask`` (bit i: fails the filter of the i-th
    letter), ``good``, ``toxic`` and ``docs``. See ``audit_filters`` for the
    columns that come back.
    """
    n, orders = len(letters), ["".join(p) for p in permutations(letters)]
    lost = [F.sum(F.when(F.col(name), F.col("docs")).otherwise(0)).alias(f"{name}_lost") for name in ("good", "toxic")]
    masks = counts.groupBy("part", "mask").agg(F.sum("docs").alias("removed"), *lost)
    intervals = counts.sparkSession.createDataFrame(removal_intervals(letters), "mask int, step int, begin int, stop int")
    edges = F.array(
        F.struct(F.col("begin").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("stop").alias("rank"), F.lit(-1).alias("sign"))
    )
    changes = (
        masks.join(F.broadcast(intervals), "mask")
        .select("*", F.explode(edges).alias("edge"))
        .select("part", "step", "edge.rank", *[(F.col(m) * F.col("edge.sign")).alias(m) for m in MEASURES])
    )

    def failing(condition: Callable[[int], Column]) -> Column:
        return F.array(*[F.sum(F.when(condition(1 << i), F.col("removed")).otherwise(0)) for i in range(n)])

    parts = masks.groupBy("part").agg(
        F.sum("removed").alias("docs"),
        failing(lambda bit: F.col("mask").bitwiseAND(bit) > 0).alias("fails"),
        failing(lambda bit: F.col("mask") == bit).alias("alone"),
    )
    grid = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).alias(m) for m in MEASURES]
    )
    up_to_rank = Window.partitionBy("part", "step").orderBy("rank")
    up_to_step = Window.partitionBy("part", "rank").orderBy("step")
    at = F.instr(F.lit(letters), F.col("letter"))
    return (
        changes.unionByName(grid)
        .groupBy("part", "step", "rank")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
        .select("part", "step", "rank", *[F.sum(m).over(up_to_rank).alias(m) for m in MEASURES])
        .where(F.col("rank") < len(orders))
        .withColumn("gone", F.sum("removed").over(up_to_step))
        .withColumn("filter_order", F.element_at(F.array(*[F.lit(o) for o in orders]), F.col("rank") + 1))
        .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))
        .join(parts, "part")
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("docs") - F.col("gone")).alias("kept"),
            "removed",
            (F.element_at("fails", at) - F.col("removed")).alias("redundant"),
            F.element_at("alone", at).alias("unique_fails"),
            "good_lost",
            "toxic_lost",
            "shapley",
        )
    )


def audit_filters(
    documents: DataFrame, doc_id: Column, text: Column, part: Column, labels: DataFrame, good: Column, toxic: Column
) -> DataFrame:
    """How five document filters act in each of their 120 orders, within each part of a corpus.

    A: under 200 words; B: fewer than half of the words are distinct; C: over
    2 % of the characters are capitals A-Z; D: holds one of ``#$%&*|``; E: the
    same text as a row with a smaller id, in whatever part, removed or not.
    Words are separated by white space.

    Null texts and parts are empty. Rows that share an id and a text are not
    copies of each other; a null id counts as larger than any other. ``labels``
    has ``doc_id``; ``good`` and ``toxic`` are conditions over it, true for an
    id if any of its rows says so. Texts of any length are read whole. No
    documents give no rows.

    Returns per ``part``, ``filter_order`` and ``step``: ``kept`` documents
    after it, ``removed`` by it, ``redundant`` (fail its filter, but went
    earlier), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what its filter removes
    over all orders together.
    """
    return audit_orders(saved(documents_by_mask(documents, doc_id, text, part, labels, good, toxic), "filter-masks"), LETTERS)


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit of every source of the documents."""
    return audit_filters(
        table(spark, folder, "documents"), F.col("doc_id"), F.col("text"), F.col("source"),
        table(spark, folder, "labels"), good=F.col("quality") == 1, toxic=F.col("toxic") == 1,
    )
