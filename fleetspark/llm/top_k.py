"""Exact top-k search by inner product, in three phases with one threshold.

Vectors are cut into slices of components, and each slice has its own scores.
First, every slice lists its best vectors for each query; the k-th best of
their whole scores is a lower bound for the k-th best of all. Second, the bound
divided by the number of slices goes back as a cutoff: a vector below it in
every slice cannot be among the best, so only the others are collected. Third, their scores
in the remaining slices are added, and those that reach the bound are written
out. All slices of a block of vectors lie together, so the last two phases
happen in one place and few scores ever move.

Partial scores can be negative; each slice counts from its lowest one, which
moves all scores of a query alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.common import saved, table

SLICES = 2
BLOCK = 1024
BLOCKS = "size int, ids array<long>, slices array<binary>"


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length, cut into slices."""
    for batch in batches:
        lengths = np.asarray(batch["vector"].value_lengths())
        ids = np.asarray(batch["v"])
        for size in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == size)
            for at in range(0, len(rows), BLOCK):
                some = rows[at : at + BLOCK]
                block = np.asarray(batch["vector"].take(pa.array(some)).flatten()).reshape(-1, size)
                cut = [np.ascontiguousarray(x).tobytes() for x in np.array_split(block, SLICES, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size], pa.int32()), pa.array([ids[some]], pa.list_(pa.int64())), pa.array([cut], pa.list_(pa.binary()))],
                    ["size", "ids", "slices"],
                )


def products(q: bytes, n: int, c: bytes, m: int) -> np.ndarray:
    """Exact inner products of two integer blocks."""
    one, other = np.frombuffer(q, np.int64).reshape(n, -1), np.frombuffer(c, np.int64).reshape(m, -1)
    if not one.size:
        return np.zeros((n, m), np.int64)
    if float(np.abs(one).max()) * float(np.abs(other).max()) * one.shape[1] < 2**53:
        return (one.astype(float) @ other.T.astype(float)).astype(np.int64)
    return one @ other.T


def scored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Each pair of blocks with the ids of queries and vectors, and their scores in every slice."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            q_ids, c_ids = np.asarray(row["q_ids"][0].values), np.asarray(row["ids"][0].values)
            slices = zip(row["q_slices"][0].as_py(), row["slices"][0].as_py())
            yield row, q_ids, c_ids, [products(q, len(q_ids), c, len(c_ids)) for q, c in slices]


def list_best(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each pair of blocks and query, the k best whole scores of the vectors that lead in some slice.

    With them goes the lowest partial score of every slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, q_ids, c_ids, parts in scored_blocks(batches):
            most = min(k, len(c_ids))
            lowest = np.stack([part.min(axis=1) for part in parts], axis=1)
            whole = np.sum(parts, axis=0)
            leads = np.zeros(whole.shape, bool)
            for part in parts:
                np.put_along_axis(leads, np.argpartition(part, len(c_ids) - most, axis=1)[:, -most:], True, axis=1)
            scores = np.where(leads, whole, np.iinfo(np.int64).min)
            best = np.partition(scores, len(c_ids) - most, axis=1)[:, -most:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(q_ids), pa.array(list(best), pa.list_(pa.int64())), pa.array(list(lowest), pa.list_(pa.int64()))],
                ["q", "scores", "lowest"],
            )

    return run


def collect_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole scores that reach their query's least one, of vectors that reach the cutoff in some slice."""
    for row, q_ids, c_ids, parts in scored_blocks(batches):
        limits = row["limits"][0].values
        cutoffs = np.asarray(limits.field("cutoffs").flatten()).reshape(len(q_ids), -1)
        rows, columns = np.nonzero(np.any([part >= cutoffs[:, i, None] for i, part in enumerate(parts)], axis=0))
        scores = np.sum([part[rows, columns] for part in parts], axis=0)
        good = scores >= np.asarray(limits.field("least"))[rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array(q_ids[rows[good]]), pa.array(c_ids[columns[good]]), pa.array(scores[good].astype(np.int64))], ["q", "c", "score"]
        )


def best(df: DataFrame, by: str, k: int) -> DataFrame:
    """The rows whose ``score`` is at least the k-th best of their ``by``."""
    ranked = df.withColumn("rank", F.rank().over(Window.partitionBy(by).orderBy(F.desc("score"))))
    return ranked.where(F.col("rank") <= k).drop("rank")


def best_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``q``, ``c`` and ``score`` of at least the ``k`` best vectors of each query, all ties included.

    ``vectors`` and ``queries`` have a unique number ``v`` and ``vector``
    (array of long). A query meets vectors of its own length.
    """
    spread = max(1, vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = saved(vectors.select("v", "vector").mapInArrow(pack, BLOCKS), "top-blocks").withColumn(
        "share", F.pmod(F.xxhash64("ids"), F.lit(spread))
    )
    asked = saved(queries.select("v", "vector").mapInArrow(pack, BLOCKS), "top-queries").select(
        "size", F.col("ids").alias("q_ids"), F.col("slices").alias("q_slices")
    )
    shares = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("share")
    keys = ["size", "share"]

    lists = saved(
        blocks.join(asked.select("*", shares), keys).mapInArrow(list_best(k), "q long, scores array<long>, lowest array<long>"), "top-lists"
    )
    floors = lists.groupBy("q").agg(*[F.min(F.get("lowest", F.lit(i))).alias(f"floor{i}") for i in range(SLICES)])
    kth = (
        lists.select("q", F.explode("scores").alias("score"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"))))
        .where(F.col("rank") == k)
        .select("q", F.col("score").alias("least"))
    )
    floor = [F.col(f"floor{i}") for i in range(SLICES)]
    total = sum(floor[1:], floor[0])
    # With fewer than k vectors listed there is no bound: everything counts.
    least = F.coalesce("least", total)
    cutoffs = F.array(*[f + F.ceil((least - total) / SLICES) for f in floor])
    limits = floors.join(kth, "q", "left").select("q", F.struct(cutoffs.alias("cutoffs"), least.alias("least")).alias("limits"))
    with_limits = (
        asked.select("*", F.posexplode("q_ids").alias("at", "q"))
        .join(saved(limits, "top-limits"), "q")
        .groupBy("size", "q_ids", "q_slices")
        .agg(F.sort_array(F.collect_list(F.struct("at", "limits"))).limits.alias("limits"))
    )
    collected = saved(
        blocks.join(with_limits.select("*", shares), keys).mapInArrow(collect_scores, "q long, c long, score long"), "top-scores"
    )
    return best(collected, "q", k)


def search(embeddings: DataFrame, vec_id: Column, vector: Column, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    Components are scaled and rounded down to integers, so scores are exact.
    Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, take no part. An id given several times counts once,
    with its smallest vector. Vectors of different length don't meet. Scores
    must fit a long.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and a query never finds itself.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        embeddings.select(vec_id.alias("vec_id"), vector.cast("array<double>").alias("vector"), is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & usable)
        .select("vec_id", "asks", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
        .groupBy("vec_id", "asks")
        .agg(F.min("vector").alias("vector"))
    )
    # Equal vectors are scored once. Of them only the k + 1 smallest ids can be among any query's best.
    slices = Window.partitionBy("vector", F.pmod("vec_id", F.lit(64))).orderBy("vec_id")
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = saved(rows, "top-rows")
    least = rows.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= k + 1)
    least = least.withColumn("rank", F.row_number().over(same)).where(F.col("rank") <= k + 1)
    distinct = saved(
        least.groupBy("vector").agg(F.collect_list("vec_id").alias("ids")).withColumn("v", F.monotonically_increasing_id()),
        "top-vectors",
    )
    askers = saved(rows.where("asks").join(distinct.select("vector", "v"), "vector").select("vec_id", "v"), "top-askers")
    queries = distinct.join(askers.select("v").distinct(), "v", "left_semi")
    found = best_scores(distinct.select("v", "vector"), queries.select("v", "vector"), k + 1)
    hits = (
        found.join(distinct.select(F.col("v").alias("c"), F.explode("ids").alias("vec_id")), "c")
        .withColumn("rank", F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")))
        .where(F.col("rank") <= k + 1)
    )
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        askers.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
        .join(hits.drop("rank"), "q")
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return search(
        table(spark, folder, "embeddings"), F.col("vec_id"), F.col("embedding"), F.pmod("vec_id", F.lit(100)) == 0
    )


ship_by_value(__name__)
