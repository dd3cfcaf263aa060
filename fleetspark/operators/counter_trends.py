"""How SMART counters change before a failure, compared with drives that never failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTERS = (
    "smart_1_raw", "smart_5_raw", "smart_9_raw", "smart_187_raw",
    "smart_197_raw", "smart_198_raw", "smart_241_raw", "smart_242_raw",
)
DAYS_BEFORE = 30


def counter_changes(clean: DataFrame, lifetimes: DataFrame, days: int = DAYS_BEFORE) -> DataFrame:
    """Average daily change of each counter of each drive: ``counter``, ``model_prefix``, ``failed``, ``change``.

    A failed drive counts from ``days`` days before its failure up to that day,
    another one over all its days. A drive needs two days with a value of the
    counter. All counters of a drive are reduced in one pass over its days.
    """
    drives = lifetimes.select("serial_number", "model_prefix", "failed", "failure_day")
    ends = []
    for counter in COUNTERS:
        known = F.when(F.col(counter).isNotNull(), F.struct("day", F.col(counter).alias("value")))
        ends.append(F.struct(F.lit(counter).alias("counter"), F.min(known).alias("first"), F.max(known).alias("last")))
    between = F.datediff("end.last.day", "end.first.day")
    return (
        clean.select("serial_number", "day", *COUNTERS)
        .join(drives, "serial_number")
        .where(~F.col("failed") | F.col("day").between(F.date_sub("failure_day", days), F.col("failure_day")))
        .groupBy("serial_number", "model_prefix", "failed")
        .agg(F.array(*ends).alias("ends"))
        .select("model_prefix", "failed", F.explode("ends").alias("end"))
        .where(between > 0)
        .select(
            "end.counter", "model_prefix", "failed",
            ((F.col("end.last.value") - F.col("end.first.value")) / between).alias("change"),
        )
    )


def compare_changes(changes: DataFrame) -> DataFrame:
    """Per counter and brand: drives and mean change of failed and healthy drives, and how well it tells them apart.

    ``strength`` is the share of all pairs of a failed and a healthy drive in
    which the failed one changed more, equal changes counting half. It comes
    from running counts over the sorted changes; no pair is ever formed.
    """
    failed, group = F.col("failed"), ["counter", "model_prefix"]
    counts = changes.groupBy(*group, "change").agg(
        F.sum(F.when(failed, 1).otherwise(0)).alias("f"), F.sum(F.when(failed, 0).otherwise(1)).alias("h")
    )
    smaller = Window.partitionBy(*group).orderBy("change").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("h").over(smaller), F.lit(0)) + F.col("h") / 2
    pairs = F.sum("f") * F.sum("h")
    return (
        counts.withColumn("ahead", F.col("f") * ahead)
        .groupBy(*group)
        .agg(
            F.sum("f").alias("failed_drives"),
            F.sum("h").alias("healthy_drives"),
            F.try_divide(F.sum(F.col("f") * F.col("change")), F.sum("f")).alias("failed_change"),
            F.try_divide(F.sum(F.col("h") * F.col("change")), F.sum("h")).alias("healthy_change"),
            F.when(pairs > 0, F.sum("ahead") / pairs).alias("strength"),
        )
    )
