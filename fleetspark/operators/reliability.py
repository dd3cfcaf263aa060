"""Reliability statistics over deduplicated drive-days.

Inputs are ``clean_drive_days`` rows (one per serial and day) or the
per-drive ``drive_lifetimes`` derived from them. Per-serial windows are
bounded: a serial has at most one row per calendar day. Time-series windows
(rolling, trailing twelve months) run over small per-brand aggregates, never
over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.brands import brand_of

HOURS_PER_YEAR = 8760
DAYS_PER_YEAR = 365


def _failed() -> F.Column:
    return F.when(F.col("failure") == 1, 1).otherwise(0)


def afr(failures: F.Column, drive_days: F.Column) -> F.Column:
    """Annualized failure rate in percent."""
    return (F.lit(100.0) * failures * F.lit(DAYS_PER_YEAR) / drive_days).cast("double")


def drive_lifetimes(clean: DataFrame) -> DataFrame:
    """One record per drive: dominant model, first/last day, days seen, failure day."""
    from fleetspark.operators.cleaning import most_frequent

    per_model = clean.groupBy("serial_number", "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("day").alias("lo"),
        F.max("day").alias("hi"),
        F.min(F.when(F.col("failure") == 1, F.col("day"))).alias("fd"),
    )
    return (
        per_model.groupBy("serial_number")
        .agg(
            most_frequent(per_model, "model").alias("model"),
            F.min("lo").alias("first_day"),
            F.max("hi").alias("last_day"),
            F.sum("n").alias("days_observed"),
            F.min("fd").alias("failure_day"),
        )
        .select(
            "serial_number", "model", brand_of("model").alias("model_prefix"), "first_day", "last_day",
            "days_observed", F.col("failure_day").isNotNull().alias("failed"), "failure_day",
        )
    )


def failure_events(clean: DataFrame) -> DataFrame:
    """One record per failed drive, taken from its first day with failure = 1."""
    first = F.min(F.struct("day", "model", "model_prefix", "capacity_bytes", "smart_9_raw"))
    return (
        clean.where(F.col("failure") == 1)
        .groupBy("serial_number")
        .agg(first.alias("r"), F.count(F.lit(1)).alias("n"))
        .select(
            "serial_number",
            F.col("r.day").alias("failure_day"),
            F.col("r.model").alias("model"),
            F.col("r.model_prefix").alias("model_prefix"),
            F.col("r.capacity_bytes").alias("capacity_bytes"),
            F.col("r.smart_9_raw").alias("power_on_hours"),
            (F.col("n") - 1).alias("repeat_failures"),
        )
    )


def rows_after_failure(clean: DataFrame) -> DataFrame:
    """Drives still reported on days after their first failure day."""
    w = Window.partitionBy("serial_number")
    x = clean.select(
        "serial_number", "day", F.min(F.when(F.col("failure") == 1, F.col("day"))).over(w).alias("fd")
    ).where(F.col("fd").isNotNull())
    return (
        x.groupBy("serial_number")
        .agg(
            F.min("fd").alias("failure_day"),
            F.max("day").alias("last_day"),
            F.sum(F.when(F.col("day") > F.col("fd"), 1).otherwise(0)).cast("bigint").alias("days_after"),
        )
        .where(F.col("days_after") > 0)
    )


def drive_observation_gaps(clean: DataFrame) -> DataFrame:
    """Runs of missing days between two reported days of one drive."""
    w = Window.partitionBy("serial_number").orderBy("day")
    x = clean.select("serial_number", "day", F.lag("day").over(w).alias("prev"))
    gap = F.datediff("day", "prev")
    return x.where(gap > 1).select(
        "serial_number",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (gap - 1).cast("int").alias("gap_days"),
    )


def afr_by(clean: DataFrame, *keys) -> DataFrame:
    """Drive-days, failures and annualized failure rate per grouping keys."""
    return (
        clean.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("drive_days"), F.sum(_failed()).cast("bigint").alias("failures"))
        .withColumn("afr_pct", afr(F.col("failures"), F.col("drive_days")))
    )


def afr_by_model_year(clean: DataFrame) -> DataFrame:
    return afr_by(clean, "model", F.year("day").cast("int").alias("year"))


def afr_by_brand_year(clean: DataFrame) -> DataFrame:
    return afr_by(clean, "model_prefix", F.year("day").cast("int").alias("year"))


def afr_by_age_bucket(clean: DataFrame) -> DataFrame:
    """AFR per brand and whole years of power-on time (the bathtub curve)."""
    aged = clean.where(F.col("smart_9_raw").isNotNull())
    age = F.floor(F.col("smart_9_raw") / F.lit(HOURS_PER_YEAR)).cast("bigint").alias("age_years")
    return afr_by(aged, "model_prefix", age)


def daily_fleet_size(clean: DataFrame) -> DataFrame:
    """Per day: drives, failures, brands and raw capacity in TB."""
    cap = F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes"))
    return clean.groupBy("day").agg(
        F.count(F.lit(1)).alias("drives"),
        F.sum(_failed()).cast("bigint").alias("failures"),
        F.count_distinct("model_prefix").alias("brands"),
        (F.coalesce(F.sum(cap.cast("decimal(38,0)")), F.lit(0)).cast("double") / F.lit(1e12)).alias("capacity_tb"),
    )


def monthly_failure_trend(clean: DataFrame) -> DataFrame:
    """Monthly drive-days and failures per brand with a trailing 12-month failure total."""
    monthly = clean.groupBy(
        F.year("day").cast("int").alias("year"), F.month("day").cast("int").alias("month"), "model_prefix"
    ).agg(F.count(F.lit(1)).alias("drive_days"), F.sum(_failed()).cast("bigint").alias("failures"))
    idx = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("model_prefix").orderBy(idx).rangeBetween(-11, 0)
    return monthly.withColumn("failures_12m", F.sum("failures").over(w).cast("bigint")).select(
        "year", "month", "model_prefix", "drive_days", "failures", "failures_12m"
    )


def rolling_failures_30d(clean: DataFrame, days: int = 30) -> DataFrame:
    """Per brand and day: failures and drive-days over the trailing ``days`` days."""
    daily = clean.groupBy("day", "model_prefix").agg(
        F.count(F.lit(1)).alias("dd"), F.sum(_failed()).alias("ff")
    )
    idx = F.datediff("day", F.lit("1970-01-01"))
    w = Window.partitionBy("model_prefix").orderBy(idx).rangeBetween(-(days - 1), 0)
    return daily.select(
        "day", "model_prefix",
        F.sum("ff").over(w).cast("bigint").alias("failures_30d"),
        F.sum("dd").over(w).cast("bigint").alias("drive_days_30d"),
    ).withColumn("afr_30d_pct", afr(F.col("failures_30d"), F.col("drive_days_30d")))


def top_failing_models_by_year(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the ``k`` models with the most failures."""
    per = (
        clean.where(F.col("model").isNotNull())
        .groupBy(F.year("day").cast("int").alias("year"), "model")
        .agg(F.sum(_failed()).cast("bigint").alias("failures"), F.count(F.lit(1)).alias("drive_days"))
        .where(F.col("failures") >= 1)
    )
    w = Window.partitionBy("year").orderBy(F.desc("failures"), F.desc("drive_days"), F.asc("model"))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("year", "rank", "model", "failures", "drive_days")
    )


def cohort_failure_rates(lifetimes: DataFrame) -> DataFrame:
    """Drives by first-seen quarter and brand, and those failing within their first year."""
    failed365 = F.col("failure_day").isNotNull() & (F.datediff("failure_day", "first_day") <= 364)
    followed = (F.datediff("last_day", "first_day") >= 364) | failed365
    return lifetimes.groupBy(
        F.year("first_day").cast("int").alias("cohort_year"),
        F.quarter("first_day").cast("int").alias("cohort_quarter"),
        "model_prefix",
    ).agg(
        F.count(F.lit(1)).alias("drives"),
        F.sum(F.when(failed365, 1).otherwise(0)).cast("bigint").alias("failed_365"),
        F.sum(F.when(followed, 1).otherwise(0)).cast("bigint").alias("followed_365"),
    )


def model_fleet_timeline(clean: DataFrame) -> DataFrame:
    """Per model: first/last day, drives, drive-days and the peak daily count."""
    m = clean.where(F.col("model").isNotNull())
    per_day = m.groupBy("model", "day").agg(F.count(F.lit(1)).alias("n"))
    neg_day = -F.datediff("day", F.lit("1970-01-01"))
    days = per_day.groupBy("model").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("n").cast("bigint").alias("drive_days"),
        F.max(F.struct(F.col("n"), neg_day.alias("neg"))).alias("peak"),
    )
    drives = m.groupBy("model").agg(F.count_distinct("serial_number").alias("drives"))
    return days.join(drives, "model").select(
        "model", "first_day", "last_day", "drives", "drive_days",
        F.col("peak.n").alias("peak_drives"),
        F.date_add(F.lit("1970-01-01").cast("date"), -F.col("peak.neg")).alias("peak_day"),
    )


def capacity_mix_by_year(clean: DataFrame) -> DataFrame:
    """Drive-days, drives and failures per calendar year and capacity class in GB."""
    gb = F.when(F.col("capacity_bytes") > 0, F.floor(F.col("capacity_bytes") / F.lit(10**9)).cast("bigint"))
    return clean.groupBy(F.year("day").cast("int").alias("year"), gb.alias("capacity_gb")).agg(
        F.count(F.lit(1)).alias("drive_days"),
        F.count_distinct("serial_number").alias("drives"),
        F.sum(_failed()).cast("bigint").alias("failures"),
    )


def drive_age_at_failure_by_model(events: DataFrame) -> DataFrame:
    """Per model: failed drives and the exact median, min and max power-on hours at failure."""
    return events.where(F.col("model").isNotNull()).groupBy("model").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count("power_on_hours").alias("aged_failures"),
        F.percentile(F.col("power_on_hours"), 0.5).cast("double").alias("median_hours"),
        F.min("power_on_hours").alias("min_hours"),
        F.max("power_on_hours").alias("max_hours"),
    )


# SQL statements of the same statistics, used to cross-check the DataFrame plans.
def _with_clean(body: str) -> str:
    from fleetspark.operators.cleaning import CLEAN_DRIVE_DAYS_CTE

    return f"WITH {CLEAN_DRIVE_DAYS_CTE},\n{body}"


def lifetimes_cte() -> str:
    from fleetspark.functions.brands import brand_case_sql

    return f"""
lt_model AS (
  SELECT serial_number, model FROM (
    SELECT serial_number, model, row_number() OVER (PARTITION BY serial_number ORDER BY COUNT(*) DESC, model ASC) AS rn
    FROM clean WHERE model IS NOT NULL GROUP BY serial_number, model) t WHERE rn = 1
),
lifetimes AS (
  SELECT c.serial_number, m.model, {brand_case_sql('m.model')} AS model_prefix, MIN(c.day) AS first_day,
         MAX(c.day) AS last_day, CAST(COUNT(*) AS BIGINT) AS days_observed,
         MIN(CASE WHEN c.failure = 1 THEN c.day END) IS NOT NULL AS failed,
         MIN(CASE WHEN c.failure = 1 THEN c.day END) AS failure_day
  FROM clean c LEFT JOIN lt_model m ON m.serial_number = c.serial_number
  GROUP BY c.serial_number, m.model
)"""


def _events_cte() -> str:
    return """
events AS (
  SELECT f.serial_number, f.failure_day, c.model, c.model_prefix, c.capacity_bytes,
         c.smart_9_raw AS power_on_hours, CAST(f.n - 1 AS BIGINT) AS repeat_failures
  FROM (SELECT serial_number, MIN(day) AS failure_day, COUNT(*) AS n FROM clean WHERE failure = 1 GROUP BY 1) f
  JOIN clean c ON c.serial_number = f.serial_number AND c.day = f.failure_day
)"""


DRIVE_LIFETIMES_SQL = _with_clean(lifetimes_cte() + "\nSELECT * FROM lifetimes")
FAILURE_EVENTS_SQL = _with_clean(_events_cte() + "\nSELECT * FROM events")

ROWS_AFTER_FAILURE_SQL = _with_clean("""
fd AS (SELECT serial_number, MIN(day) AS failure_day FROM clean WHERE failure = 1 GROUP BY 1)
SELECT c.serial_number, fd.failure_day, MAX(c.day) AS last_day,
       CAST(SUM(CASE WHEN c.day > fd.failure_day THEN 1 ELSE 0 END) AS BIGINT) AS days_after
FROM clean c JOIN fd ON fd.serial_number = c.serial_number
GROUP BY c.serial_number, fd.failure_day HAVING SUM(CASE WHEN c.day > fd.failure_day THEN 1 ELSE 0 END) > 0
""")

DRIVE_OBSERVATION_GAPS_SQL = _with_clean("""
l AS (SELECT serial_number, day, lag(day) OVER (PARTITION BY serial_number ORDER BY day) AS prev FROM clean)
SELECT serial_number, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(day - prev - 1 AS INTEGER) AS gap_days
FROM l WHERE day - prev > 1
""")

_AFR = "CAST(COUNT(*) AS BIGINT) AS drive_days, CAST(SUM(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS BIGINT) AS failures, 100.0 * SUM(CASE WHEN failure = 1 THEN 1 ELSE 0 END) * 365 / COUNT(*) AS afr_pct"

AFR_BY_MODEL_YEAR_SQL = _with_clean(f"x AS (SELECT 1)\nSELECT model, CAST(year(day) AS INTEGER) AS year, {_AFR} FROM clean GROUP BY 1, 2")
AFR_BY_BRAND_YEAR_SQL = _with_clean(f"x AS (SELECT 1)\nSELECT model_prefix, CAST(year(day) AS INTEGER) AS year, {_AFR} FROM clean GROUP BY 1, 2")
AFR_BY_AGE_BUCKET_SQL = _with_clean(
    f"x AS (SELECT 1)\nSELECT model_prefix, CAST(floor(smart_9_raw / 8760) AS BIGINT) AS age_years, {_AFR} "
    "FROM clean WHERE smart_9_raw IS NOT NULL GROUP BY 1, 2")

DAILY_FLEET_SIZE_SQL = _with_clean("""x AS (SELECT 1)
SELECT day, CAST(COUNT(*) AS BIGINT) AS drives, CAST(SUM(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS BIGINT) AS failures,
       CAST(COUNT(DISTINCT model_prefix) AS BIGINT) AS brands,
       CAST(COALESCE(SUM(CASE WHEN capacity_bytes > 0 THEN capacity_bytes END), 0) AS DOUBLE) / 1e12 AS capacity_tb
FROM clean GROUP BY day
""")

MONTHLY_FAILURE_TREND_SQL = _with_clean("""
m AS (SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, model_prefix,
             COUNT(*) AS drive_days, SUM(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failures
      FROM clean GROUP BY 1, 2, 3)
SELECT a.year, a.month, a.model_prefix, CAST(a.drive_days AS BIGINT) AS drive_days,
       CAST(a.failures AS BIGINT) AS failures, CAST(SUM(b.failures) AS BIGINT) AS failures_12m
FROM m a JOIN m b ON a.model_prefix = b.model_prefix
 AND (b.year * 12 + b.month) BETWEEN (a.year * 12 + a.month) - 11 AND (a.year * 12 + a.month)
GROUP BY 1, 2, 3, 4, 5
""")

ROLLING_FAILURES_30D_SQL = _with_clean("""
d AS (SELECT day, model_prefix, COUNT(*) AS dd, SUM(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS ff FROM clean GROUP BY 1, 2)
SELECT a.day, a.model_prefix, CAST(SUM(b.ff) AS BIGINT) AS failures_30d, CAST(SUM(b.dd) AS BIGINT) AS drive_days_30d,
       100.0 * SUM(b.ff) * 365 / SUM(b.dd) AS afr_30d_pct
FROM d a JOIN d b ON a.model_prefix = b.model_prefix AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY 1, 2
""")

TOP_FAILING_MODELS_BY_YEAR_SQL = _with_clean("""
p AS (SELECT CAST(year(day) AS INTEGER) AS year, model, CAST(SUM(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS BIGINT) AS failures,
             CAST(COUNT(*) AS BIGINT) AS drive_days FROM clean WHERE model IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY failures DESC, drive_days DESC, model ASC) AS INTEGER) AS rank
      FROM p WHERE failures >= 1)
SELECT year, rank, model, failures, drive_days FROM r WHERE rank <= 5
""")

COHORT_FAILURE_RATES_SQL = _with_clean(lifetimes_cte() + """
SELECT CAST(year(first_day) AS INTEGER) AS cohort_year, CAST(quarter(first_day) AS INTEGER) AS cohort_quarter, model_prefix,
       CAST(COUNT(*) AS BIGINT) AS drives,
       CAST(SUM(CASE WHEN failure_day IS NOT NULL AND failure_day - first_day <= 364 THEN 1 ELSE 0 END) AS BIGINT) AS failed_365,
       CAST(SUM(CASE WHEN last_day - first_day >= 364 OR (failure_day IS NOT NULL AND failure_day - first_day <= 364) THEN 1 ELSE 0 END) AS BIGINT) AS followed_365
FROM lifetimes GROUP BY 1, 2, 3
""")

MODEL_FLEET_TIMELINE_SQL = _with_clean("""
pd AS (SELECT model, day, COUNT(*) AS n FROM clean WHERE model IS NOT NULL GROUP BY 1, 2),
pk AS (SELECT model, n AS peak_drives, day AS peak_day FROM (
         SELECT *, row_number() OVER (PARTITION BY model ORDER BY n DESC, day ASC) AS rn FROM pd) t WHERE rn = 1)
SELECT c.model, MIN(c.day) AS first_day, MAX(c.day) AS last_day, CAST(COUNT(DISTINCT c.serial_number) AS BIGINT) AS drives,
       CAST(COUNT(*) AS BIGINT) AS drive_days, CAST(ANY_VALUE(pk.peak_drives) AS BIGINT) AS peak_drives, ANY_VALUE(pk.peak_day) AS peak_day
FROM clean c JOIN pk ON pk.model = c.model GROUP BY c.model
""")

CAPACITY_MIX_BY_YEAR_SQL = _with_clean("""x AS (SELECT 1)
SELECT CAST(year(day) AS INTEGER) AS year,
       CAST(CASE WHEN capacity_bytes > 0 THEN floor(capacity_bytes / 1e9) END AS BIGINT) AS capacity_gb,
       CAST(COUNT(*) AS BIGINT) AS drive_days, CAST(COUNT(DISTINCT serial_number) AS BIGINT) AS drives,
       CAST(SUM(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS BIGINT) AS failures
FROM clean GROUP BY 1, 2
""")

DRIVE_AGE_AT_FAILURE_BY_MODEL_SQL = _with_clean(_events_cte() + """
SELECT model, CAST(COUNT(*) AS BIGINT) AS failures, CAST(COUNT(power_on_hours) AS BIGINT) AS aged_failures,
       CAST(quantile_cont(power_on_hours, 0.5) AS DOUBLE) AS median_hours, MIN(power_on_hours) AS min_hours,
       MAX(power_on_hours) AS max_hours
FROM events WHERE model IS NOT NULL GROUP BY model
""")
