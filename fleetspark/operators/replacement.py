"""What SMART counters would have told in time: backtest of replacement thresholds, and training features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.cleaning import CLEAN_DRIVE_DAYS_CTE
from fleetspark.operators.reliability import lifetimes_cte

COUNTERS = ("smart_5_raw", "smart_187_raw", "smart_197_raw")
THRESHOLDS = (1, 10, 100)
RISE_DAYS = (7, 30)
SOON_DAYS = 30


def replacement_backtest(clean: DataFrame, lifetimes: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """What replacing each drive once a counter reaches a threshold would have done, per brand.

    ``caught``: drives that reach it before the day they fail; ``false_alarms``:
    drives that reach it and never fail, with the days they would have lost.
    ``any`` stands for the largest of the counters. Drives that never report a
    counter do not count for it, nor do days after a failure.
    """
    values = {**{c: F.col(c) for c in COUNTERS}, "any": F.greatest(*COUNTERS)}

    def first_day(reached: F.Column) -> F.Column:
        return F.min(F.when(reached, F.col("day")))

    policies = [
        F.struct(
            F.lit(name).alias("counter"),
            F.lit(least).alias("threshold"),
            first_day(value.isNotNull()).alias("known"),
            first_day(value >= least).alias("trip"),
        )
        for name, value in values.items()
        for least in thresholds
    ]
    # First days are taken over all days of a drive: one after its failure counts as never.
    drives = clean.groupBy("serial_number").agg(F.array(*policies).alias("policies"))
    ends = lifetimes.select("serial_number", "model_prefix", "failed", "failure_day", "last_day")
    tried = (
        drives.join(ends, "serial_number")
        .select("model_prefix", "failed", "failure_day", "last_day", F.explode("policies").alias("p"))
        .select("*", "p.*")
        .where("known <= coalesce(failure_day, last_day)")
    )
    caught = F.col("failed") & (F.col("trip") < F.col("failure_day"))
    alarm = ~F.col("failed") & F.col("trip").isNotNull()
    return tried.groupBy("counter", "threshold", "model_prefix").agg(
        F.count_if("failed").alias("failed_drives"),
        F.count_if(~F.col("failed")).alias("healthy_drives"),
        F.count_if(caught).alias("caught"),
        F.percentile(F.when(caught, F.datediff("failure_day", "trip")), 0.5).alias("median_warning_days"),
        F.count_if(alarm).alias("false_alarms"),
        F.coalesce(F.sum(F.when(alarm, F.datediff("last_day", "trip"))), F.lit(0)).alias("days_given_up"),
    )


def training_features(clean: DataFrame) -> DataFrame:
    """Per drive and day: counters, how they rose over the last days, and whether the drive failed soon after.

    A rise is measured from the smallest value of the last 7 or 30 days. ``label``
    is 1 for a failure within 30 days, 0 when the drive was still reported 30 days
    later, and null while that is not known. All windows share one partitioning
    and order, so a drive's days are shuffled and sorted once.
    """
    drive = Window.partitionBy("serial_number")
    by_day = drive.orderBy(F.unix_date("day"))
    failure_day = F.min(F.when(F.col("failure") == 1, F.col("day"))).over(drive)
    rises = [
        (F.col(c) - F.min(c).over(by_day.rangeBetween(-days, 0))).alias(f"{c.removesuffix('_raw')}_rise_{days}d")
        for c in COUNTERS
        for days in RISE_DAYS
    ]
    rows = clean.select(
        "*", *rises, F.min("day").over(drive).alias("first_day"), F.max("day").over(drive).alias("last_day"), failure_day.alias("failure_day")
    )
    label = F.when(F.datediff("failure_day", "day") <= SOON_DAYS, 1).when(F.datediff("last_day", "day") >= SOON_DAYS, 0)
    return rows.where("failure_day is null or day <= failure_day").select(
        "serial_number", "day", "model_prefix", "capacity_bytes", F.datediff("day", "first_day").alias("days_seen"), "smart_9_raw",
        *[name for c in COUNTERS for name in (c, *[f"{c.removesuffix('_raw')}_rise_{days}d" for days in RISE_DAYS])],
        label.alias("label"),
    )


# SQL statements of the same results, used to cross-check the DataFrame plans.
REPLACEMENT_POLICY_BACKTEST_SQL = f"""
WITH {CLEAN_DRIVE_DAYS_CTE},
{lifetimes_cte()},
long AS (
  SELECT c.serial_number, c.day, unnest(['smart_5_raw', 'smart_187_raw', 'smart_197_raw', 'any']) AS counter,
         unnest([smart_5_raw, smart_187_raw, smart_197_raw, greatest(smart_5_raw, smart_187_raw, smart_197_raw)]) AS value
  FROM clean c
),
tried AS (
  SELECT counter, threshold, l.serial_number, l.model_prefix, l.failure_day, l.last_day, MIN(CASE WHEN value >= threshold THEN day END) AS trip
  FROM long JOIN lifetimes l USING (serial_number), (SELECT unnest([1, 10, 100]) AS threshold)
  WHERE value IS NOT NULL AND (l.failure_day IS NULL OR day <= l.failure_day) GROUP BY ALL
)
SELECT counter, threshold, model_prefix, COUNT(failure_day) AS failed_drives, COUNT(*) - COUNT(failure_day) AS healthy_drives,
       COUNT(*) FILTER (trip < failure_day) AS caught,
       CAST(quantile_cont(failure_day - trip, 0.5) FILTER (trip < failure_day) AS DOUBLE) AS median_warning_days,
       COUNT(*) FILTER (failure_day IS NULL AND trip IS NOT NULL) AS false_alarms,
       CAST(COALESCE(SUM(last_day - trip) FILTER (failure_day IS NULL), 0) AS BIGINT) AS days_given_up
FROM tried GROUP BY 1, 2, 3
"""


def _features_sql() -> str:
    def rise(counter: str, days: int) -> str:
        return (
            f"c.{counter}_raw - (SELECT MIN(o.{counter}_raw) FROM clean o WHERE o.serial_number = c.serial_number "
            f"AND o.day BETWEEN c.day - {days} AND c.day) AS {counter}_rise_{days}d"
        )

    counters = ",\n       ".join(f"c.{n}_raw, {rise(n, 7)}, {rise(n, 30)}" for n in ("smart_5", "smart_187", "smart_197"))
    return f"""
WITH {CLEAN_DRIVE_DAYS_CTE},
{lifetimes_cte()}
SELECT c.serial_number, c.day, c.model_prefix, c.capacity_bytes, c.day - l.first_day AS days_seen, c.smart_9_raw,
       {counters},
       CASE WHEN l.failure_day - c.day BETWEEN 0 AND 30 THEN 1 WHEN l.last_day - c.day >= 30 THEN 0 END AS label
FROM clean c JOIN lifetimes l USING (serial_number) WHERE l.failure_day IS NULL OR c.day <= l.failure_day
"""


FAILURE_TRAINING_FEATURES_SQL = _features_sql()
