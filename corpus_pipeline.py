"""From raw documents to training shards.

Five stages, each over all that the one before kept: rate quality and drop
rejected documents, keep one document of each near-duplicate group, drop
documents with benchmark passages, mix the sources to their target weights, and
store the token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.classifier import good_label, score_quality
from fleetspark.llm.common import saved, table
from fleetspark.llm.decontaminate import find_benchmark_passages
from fleetspark.llm.mixing import mix_to_weights, take_copies, word_count
from fleetspark.llm.near_dedup import near_duplicates
from fleetspark.llm.token_store import store_and_read


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = score_quality(docs, table(spark, sf_dir, "labels"), good_label(), keep=docs.columns)
    return scored.where("quality_score >= 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    A document is told by its id and text together, so rows that share an id,
    or have none, are judged one by one; rows that repeat both become one.
    """
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    kept = near_duplicates(rows, F.col("row_key"), F.col("text")).where("kept").select(F.col("doc_id").alias("row_key"))
    kept = saved(kept, "kept-rows")
    rows = rows.join(kept, "row_key", "left_semi")
    repeated = kept.groupBy("row_key").count().where("count > 1")
    return (rows if repeated.isEmpty() else rows.dropDuplicates(["row_key"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    items = table(spark, sf_dir, "benchmark")
    found = find_benchmark_passages(docs, "text", items, F.col("item_id"), F.col("text"), keep=docs.columns)
    return found.where("n_hit = 0").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources by weight; a document that is taken more than once is repeated."""
    return take_copies(mix_to_weights(docs, size=word_count(F.col("text")), source=F.col("source")))


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids in the store."""
    return store_and_read(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again as the next one's input."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
