"""The monthly balance of a fleet: drives that join, fail and retire."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.cleaning import CLEAN_DRIVE_DAYS_CTE
from fleetspark.operators.reliability import lifetimes_cte

SILENT_DAYS = 7  # a drive not reported for longer than this has retired


def fleet_flow_by_month(lifetimes: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Per brand and month: drives that joined, failed and retired, and those in service at its end.

    A failed drive leaves in the month of its failure, even if it is reported
    later. Any other leaves in the month of its last day if that lies more than
    ``silent_days`` before the latest day of all drives. Months without changes
    have a row too, from a brand's first drive to the latest day's month.
    """
    latest = lifetimes.agg(F.max("last_day")).first()[0]
    silent = ~F.col("failed") & (F.date_add("last_day", silent_days) < F.lit(latest))
    days = {
        "joined": F.col("first_day"),
        "failed": F.when(F.col("failed"), F.col("failure_day")),
        "retired": F.when(silent, F.col("last_day")),
    }
    moves = F.array(*[F.struct(F.lit(kind).alias("kind"), day.alias("day")) for kind, day in days.items()])
    counts = (
        lifetimes.select("model_prefix", F.explode(moves).alias("move"))
        .where("move.day is not null")
        .groupBy("model_prefix", F.trunc("move.day", "month").alias("month"))
        .agg(*[F.sum(F.when(F.col("move.kind") == kind, 1).otherwise(0)).alias(kind) for kind in days])
    )
    calendar = counts.groupBy("model_prefix").agg(F.min("month").alias("first")).select(
        "model_prefix", F.explode(F.sequence("first", F.trunc(F.lit(latest), "month"), F.expr("interval 1 month"))).alias("month")
    )
    so_far = Window.partitionBy("model_prefix").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("joined") - F.col("failed") - F.col("retired")).over(so_far)
    return (
        calendar.join(counts, ["model_prefix", "month"], "left")
        .na.fill(0, list(days))
        .select(F.year("month").alias("year"), F.month("month").alias("month"), "model_prefix", *days, balance.alias("in_service"))
    )


# The same balance in SQL, used to cross-check the plan.
FLEET_FLOW_BY_MONTH_SQL = f"""
WITH {CLEAN_DRIVE_DAYS_CTE},
{lifetimes_cte()},
e AS (SELECT MAX(last_day) AS latest FROM lifetimes),
moves AS (
  SELECT model_prefix, date_trunc('month', first_day) AS month, date_trunc('month', CASE WHEN failed THEN failure_day
         WHEN last_day < latest - 7 THEN last_day END) AS gone, failed FROM lifetimes, e
),
months AS (
  SELECT model_prefix, unnest(generate_series(MIN(month), (SELECT date_trunc('month', latest) FROM e), INTERVAL 1 MONTH)) AS month
  FROM moves GROUP BY model_prefix
)
SELECT CAST(year(m.month) AS INTEGER) AS year, CAST(month(m.month) AS INTEGER) AS month, m.model_prefix,
       COUNT(*) FILTER (v.month = m.month) AS joined, COUNT(*) FILTER (v.gone = m.month AND failed) AS failed,
       COUNT(*) FILTER (v.gone = m.month AND NOT failed) AS retired,
       COUNT(*) FILTER (v.month <= m.month) - COUNT(*) FILTER (v.gone <= m.month) AS in_service
FROM months m JOIN moves v ON v.model_prefix = m.model_prefix GROUP BY m.month, m.model_prefix
"""
