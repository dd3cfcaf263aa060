"""Failure rates compared fairly: with like drives, with a model's own past, and by how hard drives work.

Drive-days are counted by group first, so rates, running totals and
confidence bounds are computed over counts and never over drive-days.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.dates import parse_date_sql
from fleetspark.functions.special import binomial_tail
from fleetspark.operators.cleaning import CLEAN_DRIVE_DAYS_CTE
from fleetspark.operators.placement import PLACED_CTE
from fleetspark.operators.reliability import HOURS_PER_YEAR, afr, lifetimes_cte
from fleetspark.operators.survival import poisson_bounds

BAND_TB = 10
BLOCK_BYTES = 512
WORKLOAD_COUNTERS = ("smart_241_raw", "smart_242_raw")  # blocks written and read


def _drive_days() -> F.Column:
    return F.count(F.lit(1)).alias("drive_days")


def _failures() -> F.Column:
    return F.sum(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failures")


def until_failure(days: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Drive-days up to a drive's failure, with the columns of ``lifetimes`` in place of their own."""
    own = [c for c in days.columns if c == "serial_number" or c not in lifetimes.columns]
    known = days.select(*own).join(lifetimes, "serial_number")
    return known.where(F.col("failure_day").isNull() | (F.col("day") <= F.col("failure_day")))


def brand_comparison(clean: DataFrame) -> DataFrame:
    """Each brand's failures against those expected if its drives failed like all of their age and capacity.

    ``ratio`` is failures by expected failures, with exact 95% bounds. It is
    null where no drive of the brand's ages and capacities failed.
    """
    alike = ["age_years", "capacity_gb"]
    counts = (
        clean.where("smart_9_raw is not null and capacity_bytes > 0")
        .groupBy(
            "model_prefix",
            F.floor(F.col("smart_9_raw") / HOURS_PER_YEAR).alias("age_years"),
            F.floor(F.col("capacity_bytes") / 10**9).alias("capacity_gb"),
        )
        .agg(_drive_days(), _failures())
    )
    fleet = Window.partitionBy(*alike)
    rate = F.sum("failures").over(fleet) / F.sum("drive_days").over(fleet)
    brands = (
        counts.withColumn("expected", F.col("drive_days") * rate)
        .groupBy("model_prefix")
        .agg(
            F.sum("drive_days").alias("drive_days"),
            F.sum("failures").alias("failures"),
            F.sum("expected").alias("expected_failures"),
        )
    )
    low, high = poisson_bounds("failures")
    return brands.select(
        "*",
        *[
            F.when(F.col("expected_failures") > 0, value / F.col("expected_failures")).alias(name)
            for name, value in {"ratio": F.col("failures"), "ratio_low": low, "ratio_high": high}.items()
        ],
    )


def rising_rates(clean: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Each model's failures per quarter against its own record before that quarter.

    ``p_value`` is the chance of at least as many failures in the quarter if
    the model's failures fell on its drive-days alike; a small one means that
    the rate rose. A model's first quarter has no record to compare with.
    """
    models = lifetimes.where("model is not null").select("serial_number", "model")
    quarters = (
        clean.select("serial_number", "day", "failure")
        .join(models, "serial_number")
        .groupBy("model", F.year("day").alias("year"), F.quarter("day").alias("quarter"))
        .agg(_drive_days(), _failures())
    )
    before = Window.partitionBy("model").orderBy("year", "quarter").rowsBetween(Window.unboundedPreceding, -1)

    @F.pandas_udf("double")
    def at_least(now: pd.Series, earlier: pd.Series, share: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(k, k + e, p) for k, e, p in zip(now, earlier, share)], dtype="float64")

    share = F.col("drive_days") / (F.col("drive_days") + F.col("earlier_drive_days"))
    return (
        quarters.withColumn("earlier_drive_days", F.sum("drive_days").over(before))
        .withColumn("earlier_failures", F.sum("failures").over(before))
        .where("earlier_drive_days is not null")
        .withColumn("p_value", at_least("failures", "earlier_failures", share))
    )


def workload_rates(clean: DataFrame, lifetimes: DataFrame, band_tb: int = BAND_TB) -> DataFrame:
    """Failure rate per brand and band of terabytes that a drive reads and writes in a year.

    A drive's workload comes from the first and last day on which it reports
    both counters. Drives without two such days, or whose counters fell, form
    a band of their own (null). ``clean`` has the ``WORKLOAD_COUNTERS``.
    """
    written, read = WORKLOAD_COUNTERS
    both = F.when(
        F.col(written).isNotNull() & F.col(read).isNotNull(),
        F.struct("day", *[F.col(c).cast("decimal(20,0)").alias(c) for c in WORKLOAD_COUNTERS]),
    )
    drives = (
        until_failure(clean.select("serial_number", "day", *WORKLOAD_COUNTERS), lifetimes)
        .groupBy("serial_number", "model_prefix", "failed")
        .agg(F.min(both).alias("first"), F.max(both).alias("last"), _drive_days())
    )
    rises = [F.col(f"last.{c}") - F.col(f"first.{c}") for c in WORKLOAD_COUNTERS]
    between = F.datediff("last.day", "first.day")
    yearly = (rises[0] + rises[1]).cast("double") * BLOCK_BYTES / 1e12 / between * 365
    known = (between > 0) & (rises[0] >= 0) & (rises[1] >= 0)
    return (
        drives.withColumn("workload_tb", F.when(known, F.floor(yearly / band_tb) * band_tb))
        .groupBy("model_prefix", "workload_tb")
        .agg(
            F.count(F.lit(1)).alias("drives"),
            F.sum("drive_days").alias("drive_days"),
            F.sum(F.col("failed").cast("int")).alias("failures"),
        )
        .withColumn("afr_pct", afr(F.col("failures"), F.col("drive_days")))
    )


def firmware_counts(placed: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Drive-days and failures per model, month, firmware and the version that a drive had before it.

    ``old_firmware`` is null until a drive's first change. ``placed`` comes
    from ``placed_drive_days``; days without a firmware are left out.
    """
    models = lifetimes.where("model is not null").select("serial_number", "model", "failure_day")
    days = until_failure(placed.where("firmware is not null").select("serial_number", "day", "failure", "firmware"), models)
    drive = Window.partitionBy("serial_number").orderBy("day")
    before = F.lag("firmware").over(drive)
    return (
        days.withColumn("changed_from", F.when(before != F.col("firmware"), before))
        .withColumn("old_firmware", F.last("changed_from", ignorenulls=True).over(drive))
        .groupBy("model", F.trunc("day", "month").alias("month"), "firmware", "old_firmware")
        .agg(_drive_days(), _failures())
    )


def upgrade_effect(counts: DataFrame) -> DataFrame:
    """Failures after each firmware upgrade against drives of the model still on the old version.

    Both are compared month by month, and ``rate_ratio`` weighs the months as
    Mantel and Haenszel do, so that neither age nor season tips it. It is null
    where the old version has no failures to compare with. ``counts`` comes
    from ``firmware_counts``.
    """
    old = counts.groupBy("model", "month", F.col("firmware").alias("old_firmware")).agg(
        F.sum("drive_days").alias("n0"), F.sum("failures").alias("f0")
    )
    months = counts.where("old_firmware is not null").join(old, ["model", "month", "old_firmware"], "left").fillna(0, ["n0", "f0"])
    n1, f1, n0, f0 = (F.col(c) for c in ("drive_days", "failures", "n0", "f0"))
    after, still = F.sum(f1 * n0 / (n1 + n0)), F.sum(f0 * n1 / (n1 + n0))
    return months.groupBy("model", "old_firmware", F.col("firmware").alias("new_firmware")).agg(
        F.sum(n1).alias("drive_days"),
        F.sum(f1).alias("failures"),
        F.sum(n0).alias("old_drive_days"),
        F.sum(f0).alias("old_failures"),
        F.when(still > 0, after / still).alias("rate_ratio"),
    )


# SQL statements of the same results, used to cross-check the DataFrame plans.
FAILURE_RATE_BY_WORKLOAD_SQL = f"""
WITH {CLEAN_DRIVE_DAYS_CTE},
{lifetimes_cte()},
blocks AS (
  SELECT p.serial_number, p.day, MAX(r.smart_241_raw) AS w, MAX(r.smart_242_raw) AS r
  FROM clean p JOIN (SELECT *, {parse_date_sql('date')} AS d FROM rows_in) r ON r.serial_number = p.serial_number AND r.d = p.day
  GROUP BY 1, 2
),
used AS (
  SELECT b.*, l.model_prefix, l.failed FROM blocks b JOIN lifetimes l USING (serial_number)
  WHERE l.failure_day IS NULL OR b.day <= l.failure_day
),
ends AS (
  SELECT serial_number, model_prefix, failed, COUNT(*) AS n,
         MIN(day) FILTER (w IS NOT NULL AND r IS NOT NULL) AS d0, MAX(day) FILTER (w IS NOT NULL AND r IS NOT NULL) AS d1
  FROM used GROUP BY 1, 2, 3
),
loads AS (
  SELECT e.*, CASE WHEN d1 > d0 AND b.w >= a.w AND b.r >= a.r
    THEN CAST(floor((b.w - a.w + b.r - a.r) * 512 / 1e12 / (d1 - d0) * 365 / 10) * 10 AS BIGINT) END AS workload_tb
  FROM ends e LEFT JOIN used a ON a.serial_number = e.serial_number AND a.day = d0
    LEFT JOIN used b ON b.serial_number = e.serial_number AND b.day = d1
)
SELECT model_prefix, workload_tb, COUNT(*) AS drives, CAST(SUM(n) AS BIGINT) AS drive_days,
       CAST(SUM(CAST(failed AS INTEGER)) AS BIGINT) AS failures, 100.0 * SUM(CAST(failed AS INTEGER)) * 365 / SUM(n) AS afr_pct
FROM loads GROUP BY 1, 2
"""

FIRMWARE_UPGRADE_EFFECT_SQL = f"""
WITH {PLACED_CTE},
{lifetimes_cte()},
used AS (
  SELECT p.serial_number, p.day, p.firmware, l.model, date_trunc('month', p.day) AS month, CASE WHEN p.failure = 1 THEN 1 ELSE 0 END AS f
  FROM placed p JOIN lifetimes l USING (serial_number)
  WHERE p.firmware IS NOT NULL AND l.model IS NOT NULL AND (l.failure_day IS NULL OR p.day <= l.failure_day)
),
lagged AS (SELECT *, lag(firmware) OVER (PARTITION BY serial_number ORDER BY day) AS before FROM used),
changes AS (SELECT serial_number, day, before AS a, firmware AS b FROM lagged WHERE before <> firmware),
after AS (SELECT u.*, c.a, c.b FROM used u ASOF JOIN changes c ON u.serial_number = c.serial_number AND u.day >= c.day),
new_months AS (SELECT model, a, b, month, COUNT(*) AS n1, SUM(f) AS f1 FROM after GROUP BY 1, 2, 3, 4),
months AS (
  SELECT m.model, m.a, m.b, m.month, n1, f1, COUNT(u.serial_number) AS n0, COALESCE(SUM(u.f), 0) AS f0
  FROM new_months m LEFT JOIN used u ON u.model = m.model AND u.firmware = m.a AND u.month = m.month GROUP BY ALL
)
SELECT model, a AS old_firmware, b AS new_firmware, CAST(SUM(n1) AS BIGINT) AS drive_days, CAST(SUM(f1) AS BIGINT) AS failures,
       CAST(SUM(n0) AS BIGINT) AS old_drive_days, CAST(SUM(f0) AS BIGINT) AS old_failures,
       CASE WHEN SUM(f0) > 0 THEN SUM(f1 * n0 / (n1 + n0)) / SUM(f0 * n1 / (n1 + n0)) END AS rate_ratio
FROM months GROUP BY 1, 2, 3
"""
