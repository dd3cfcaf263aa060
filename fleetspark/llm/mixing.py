"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target divided by its size. The documents of a source are laid out on
a line, each as long as its expected copies, the line starts at one random
offset, and a document is taken once for every integer boundary inside it.

The line is ordered by size, so that the taken words follow the target closely
even when a few documents are very long. No source is ever sorted as a whole:
positions are the sum of three prefix sums, over size bands of a source, over
chunks of a band, and over the few hundred documents of a chunk. A source, a
size or a group of copies that holds a large share of all rows is therefore
spread over many chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.common import WORD, row_hash, saved, table

CHUNK_ROWS = 400


def word_count(text: Column) -> Column:
    """Words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and share
    the total of all sizes by them. No target exceeds ``most_repeats`` times
    its source's size; what a source cannot take is shared by the others by
    weight. That ends at one common level: each target is the smaller of its
    limit and level x weight. Going through the sources by limit / weight, the
    level is the largest share per weight that is left at any of them.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * F.lit(most_repeats))
    before = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        weighted.withColumn("share", left / weight_left)
        .withColumn("level", F.max("share").over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_to_weights(
    documents: DataFrame,
    size: Column,
    source: Column,
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``row`` (the input row as a struct, so its
    column names cannot clash), ``size``, ``source_size``, ``target`` (both of
    its source) and ``copies``, from 0 to ``most_repeats``. A null source is a
    source of its own. Documents of size 0 may be taken but add nothing; a
    source without words has target 0 and copies 0. Repeated rows are separate
    documents. An empty table gives an empty result. Reruns agree.
    """
    sized = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        size.alias("size"),
        source.alias("source"),
        row_hash(documents).alias("tie"),
    ).withColumn("source_key", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")))
    # Sizes within an eighth of an octave share a band.
    sized = sized.withColumn(
        "band", F.when(F.col("size") < 12, F.col("size")).otherwise(F.floor(F.log2("size") * 8)).cast("int")
    )

    bands = saved(
        sized.groupBy("source_key", "source", "band").agg(F.count("*").alias("rows"), F.sum("size").alias("words")),
        "mix-bands",
    )
    sources = source_targets(
        bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats
    ).withColumnRenamed("source", "of")
    # The offset is a multiple of 1/1024: positions then keep their exact distance to it.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source_key")), F.lit(1024)) / F.lit(1024.0)
    earlier = Window.partitionBy("source_key").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    plan = saved(
        bands.join(sources, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("before_band", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("offset", offset)
        .withColumn("chunks", F.ceil(F.col("rows") / CHUNK_ROWS))
        .select("source_key", "band", "source_size", "target", "rate", "offset", "before_band", "chunks"),
        "mix-plan",
    )

    chunk = ["source_key", "band", "chunk"]
    placed = (
        sized.drop("source")
        .join(plan, ["source_key", "band"])
        .withColumn("chunk", F.pmod(F.xxhash64("tie"), F.col("chunks")))
    )
    ahead = Window.partitionBy("source_key", "band").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        placed.groupBy(*chunk)
        .agg(F.count("*").alias("chunk_rows"))
        .withColumn("before_chunk", F.coalesce(F.sum("chunk_rows").over(ahead), F.lit(0)))
        .drop("chunk_rows")
    )
    inside = F.row_number().over(Window.partitionBy(*chunk).orderBy("size", "tie"))

    def boundary(place: Column) -> Column:
        return F.floor(F.col("rate") * place + F.col("offset"))

    return (
        placed.join(chunks, chunk)
        .withColumn("place", F.col("before_band") + F.col("before_chunk") + inside)
        .withColumn("copies", F.least(boundary(F.col("place")) - boundary(F.col("place") - 1), F.lit(most_repeats)))
        .select("row", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: the input's rows, each repeated as often as it is taken."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and taken words of every document, with weights 1, 2, 3 in turn."""
    sizes = saved(
        table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words")),
        "mix-sizes",
    )
    return mix_to_weights(sizes, size=F.col("words"), source=F.col("source")).select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
