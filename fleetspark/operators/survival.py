"""Lifetime statistics per model: Kaplan-Meier curves, censored Weibull fits,
Poisson confidence bounds of failure rates and SMART precursor rates.

Drives are first reduced to counts per (model, duration, failed), so every
per-model step works on at most one row per distinct duration (bounded by the
number of calendar days), whatever the fleet size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.special import chi2_ppf, weibull_censored_mle
from fleetspark.operators.reliability import DAYS_PER_YEAR

SMART_ATTRIBUTES = ("smart_5_raw", "smart_187_raw", "smart_197_raw")
MIN_WEIBULL_FAILURES = 5
PRECURSOR_DAYS = 30


def durations(lifetimes: DataFrame) -> DataFrame:
    """Per drive with a model: duration in days (to failure, else to last day) and the event flag."""
    end = F.coalesce("failure_day", "last_day")
    return lifetimes.where(F.col("model").isNotNull()).select(
        "model",
        (F.datediff(end, "first_day") + 1).cast("int").alias("t"),
        F.col("failed").cast("int").alias("event"),
    )


def duration_counts(lifetimes: DataFrame) -> DataFrame:
    """Drives per (model, duration, event)."""
    return durations(lifetimes).groupBy("model", "t", "event").agg(F.count(F.lit(1)).alias("n"))


def survival_curve(lifetimes: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per model at each duration with at least one failure."""
    per_t = durations(lifetimes).groupBy("model", "t").agg(
        F.count(F.lit(1)).alias("ended"), F.sum("event").cast("bigint").alias("failures")
    )
    at_risk = F.sum("ended").over(
        Window.partitionBy("model").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    )
    x = per_t.withColumn("at_risk", at_risk.cast("bigint")).where(F.col("failures") > 0)
    term = F.lit(1.0) - F.col("failures") / F.col("at_risk")
    running = Window.partitionBy("model").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("zeros", F.sum(F.when(term <= 0, 1).otherwise(0)).over(running)).withColumn(
        "logsum", F.sum(F.when(term > 0, F.log(term)).otherwise(0.0)).over(running)
    )
    surv = F.when(F.col("zeros") > 0, F.lit(0.0)).otherwise(F.exp("logsum"))
    return x.select("model", "t", "at_risk", "failures", surv.cast("double").alias("survival"))


def weibull_fit(lifetimes: DataFrame, min_failures: int = MIN_WEIBULL_FAILURES) -> DataFrame:
    """Censored maximum-likelihood Weibull shape and scale per model with enough failures."""
    counts = duration_counts(lifetimes)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        drives = int(pdf["n"].sum())
        failures = int((pdf["n"] * pdf["event"]).sum())
        k, s = weibull_censored_mle(pdf["t"].to_numpy(), pdf["event"].to_numpy(), pdf["n"].to_numpy())
        return pd.DataFrame({
            "model": [pdf["model"].iloc[0]], "drives": [drives], "failures": [failures],
            "shape": [k], "scale_days": [s],
        })

    schema = "model string, drives bigint, failures bigint, shape double, scale_days double"
    fitted = counts.groupBy("model").applyInPandas(fit, schema)
    return fitted.where(F.col("failures") >= min_failures)


def poisson_bounds(failures: str) -> tuple[F.Column, F.Column]:
    """Exact 95% bounds of the mean behind a Poisson count (chi-square quantiles)."""

    @F.pandas_udf("double")
    def low(f: pd.Series) -> pd.Series:
        return f.map(lambda v: chi2_ppf(0.025, 2.0 * v) / 2 if v > 0 else 0.0).astype("float64")

    @F.pandas_udf("double")
    def high(f: pd.Series) -> pd.Series:
        return f.map(lambda v: chi2_ppf(0.975, 2.0 * v + 2.0) / 2).astype("float64")

    return low(F.col(failures).cast("double")), high(F.col(failures).cast("double"))


def poisson_afr_bounds(per_model: DataFrame) -> DataFrame:
    """Add exact 95% Poisson bounds of the annualized failure rate."""
    low, high = poisson_bounds("failures")
    years = F.col("drive_days") / F.lit(float(DAYS_PER_YEAR))
    return per_model.select(
        "model", "drive_days", "failures",
        (F.lit(100.0) * F.col("failures") / years).alias("afr_pct"),
        (F.lit(100.0) * low / years).alias("afr_low_pct"),
        (F.lit(100.0) * high / years).alias("afr_high_pct"),
    )


def afr_confidence_by_model(clean: DataFrame) -> DataFrame:
    """Whole-period annualized failure rate per model with exact 95% Poisson bounds."""
    per = (
        clean.where(F.col("model").isNotNull())
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("drive_days"),
            F.sum(F.when(F.col("failure") == 1, 1).otherwise(0)).cast("bigint").alias("failures"),
        )
    )
    return poisson_afr_bounds(per)


def smart_precursor_rates(clean: DataFrame, lifetimes: DataFrame, days: int = PRECURSOR_DAYS) -> DataFrame:
    """Per SMART counter and brand: failed drives flagged in their last ``days`` days vs healthy drives."""
    lt = lifetimes.select("serial_number", "model_prefix", "failed", "failure_day")
    x = clean.select("serial_number", "day", *SMART_ATTRIBUTES).join(lt, "serial_number")
    in_window = F.col("day").between(F.date_sub("failure_day", days), F.col("failure_day"))
    x = x.where(~F.col("failed") | in_window)
    stacked = x.select(
        "serial_number", "model_prefix", "failed",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in SMART_ATTRIBUTES
        ])).alias("kv"),
    ).select("serial_number", "model_prefix", "failed", "kv.attribute", "kv.value")
    per_drive = (
        stacked.where(F.col("value").isNotNull())
        .groupBy("attribute", "model_prefix", "failed", "serial_number")
        .agg(F.max((F.col("value") > 0).cast("int")).alias("flagged"))
    )
    failed = F.col("failed")
    return per_drive.groupBy("attribute", "model_prefix").agg(
        F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias("failed_drives"),
        F.sum(F.when(failed, F.col("flagged")).otherwise(0)).cast("bigint").alias("failed_flagged"),
        F.sum(F.when(~failed, 1).otherwise(0)).cast("bigint").alias("healthy_drives"),
        F.sum(F.when(~failed, F.col("flagged")).otherwise(0)).cast("bigint").alias("healthy_flagged"),
    )


def _survival_sql() -> str:
    from fleetspark.operators.reliability import lifetimes_cte, _with_clean

    return _with_clean(lifetimes_cte() + """,
d AS (SELECT model, CAST(COALESCE(failure_day, last_day) - first_day + 1 AS INTEGER) AS t,
             CAST(failed AS INTEGER) AS event FROM lifetimes WHERE model IS NOT NULL),
pt AS (SELECT model, t, COUNT(*) AS ended, SUM(event) AS failures FROM d GROUP BY 1, 2),
ar AS (SELECT *, SUM(ended) OVER (PARTITION BY model ORDER BY t DESC ROWS UNBOUNDED PRECEDING) AS at_risk FROM pt),
f AS (SELECT *, 1.0 - failures / at_risk AS term FROM ar WHERE failures > 0)
SELECT model, t, CAST(at_risk AS BIGINT) AS at_risk, CAST(failures AS BIGINT) AS failures,
       CASE WHEN SUM(CASE WHEN term <= 0 THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
            ELSE exp(SUM(CASE WHEN term > 0 THEN ln(term) ELSE 0 END) OVER w) END AS survival
FROM f WINDOW w AS (PARTITION BY model ORDER BY t ROWS UNBOUNDED PRECEDING)
""")


def _precursor_sql() -> str:
    from fleetspark.operators.reliability import lifetimes_cte, _with_clean

    return _with_clean(lifetimes_cte() + """,
x AS (SELECT c.serial_number, l.model_prefix, l.failed, c.smart_5_raw, c.smart_187_raw, c.smart_197_raw
      FROM clean c JOIN lifetimes l ON l.serial_number = c.serial_number
      WHERE NOT l.failed OR c.day BETWEEN l.failure_day - 30 AND l.failure_day),
s AS (SELECT serial_number, model_prefix, failed, 'smart_5_raw' AS attribute, smart_5_raw AS value FROM x
      UNION ALL SELECT serial_number, model_prefix, failed, 'smart_187_raw', smart_187_raw FROM x
      UNION ALL SELECT serial_number, model_prefix, failed, 'smart_197_raw', smart_197_raw FROM x),
pd AS (SELECT attribute, model_prefix, failed, serial_number, MAX(CASE WHEN value > 0 THEN 1 ELSE 0 END) AS flagged
       FROM s WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT attribute, model_prefix,
       CAST(SUM(CASE WHEN failed THEN 1 ELSE 0 END) AS BIGINT) AS failed_drives,
       CAST(SUM(CASE WHEN failed THEN flagged ELSE 0 END) AS BIGINT) AS failed_flagged,
       CAST(SUM(CASE WHEN NOT failed THEN 1 ELSE 0 END) AS BIGINT) AS healthy_drives,
       CAST(SUM(CASE WHEN NOT failed THEN flagged ELSE 0 END) AS BIGINT) AS healthy_flagged
FROM pd GROUP BY 1, 2
""")


SURVIVAL_CURVE_BY_MODEL_SQL = _survival_sql()
SMART_PRECURSOR_RATES_SQL = _precursor_sql()
