"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.common import saved

TASK_LINKS = 1 << 18  # links that one task takes; fewer than that need no shuffle at all


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node connects its larger
    neighbours to the smallest one it knows, then itself and its smaller
    neighbours. The number of links never grows, and a node with very many
    links is only ever part of joins and of sums that combine before the
    shuffle.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        links = links.coalesce(1 + state[0] // TASK_LINKS)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(
            larger.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("link"))
            .select(F.col("link.a").alias("a"), F.col("link.low").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
