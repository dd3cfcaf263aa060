"""Reliability jobs over a folder of snapshot tables, all starting from the
deduplicated drive-day table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import cleaning, reliability
from fleetspark.plans.context import Fleet


def clean_days(spark: SparkSession, folder: str, counters: tuple[str, ...] = ()) -> DataFrame:
    fleet = Fleet.load(spark, folder)
    rows = fleet.eligible_rows("serial_number", "date", "model", *cleaning.MAX_MERGED, *counters)
    return cleaning.clean_drive_days(rows, counters)


def lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    return reliability.drive_lifetimes(clean_days(spark, folder))


def drive_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """One record per drive: model, first and last day, days seen, failure day."""
    return lifetimes(spark, folder)


def failure_events(spark: SparkSession, folder: str) -> DataFrame:
    """One record per failed drive: failure day, model, power-on hours, capacity."""
    return reliability.failure_events(clean_days(spark, folder))


def rows_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Drives still reported after the day they failed."""
    return reliability.rows_after_failure(clean_days(spark, folder))


def drive_observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which a drive in service was not reported."""
    return reliability.drive_observation_gaps(clean_days(spark, folder))


def afr_by_model_year(spark: SparkSession, folder: str) -> DataFrame:
    """Annualized failure rate per model and calendar year."""
    return reliability.afr_by_model_year(clean_days(spark, folder))


def afr_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    """Annualized failure rate per brand and calendar year."""
    return reliability.afr_by_brand_year(clean_days(spark, folder))


def afr_by_age_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Annualized failure rate per brand and whole years of power-on time."""
    return reliability.afr_by_age_bucket(clean_days(spark, folder))


def daily_fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: drives, failures, brands and raw capacity under observation."""
    return reliability.daily_fleet_size(clean_days(spark, folder))


def monthly_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly drive-days and failures per brand with a trailing 12-month total."""
    return reliability.monthly_failure_trend(clean_days(spark, folder))


def rolling_failures_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand and day: failures and drive-days over the trailing 30 days."""
    return reliability.rolling_failures_30d(clean_days(spark, folder))


def top_failing_models_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """For each year, the five models with the most failures."""
    return reliability.top_failing_models_by_year(clean_days(spark, folder))


def cohort_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Drives by first-seen quarter and brand, and their first-year failures."""
    return reliability.cohort_failure_rates(lifetimes(spark, folder))


def model_fleet_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: first and last day, drives, drive-days and the peak daily count."""
    return reliability.model_fleet_timeline(clean_days(spark, folder))


def capacity_mix_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Drive-days, drives and failures per year and capacity class."""
    return reliability.capacity_mix_by_year(clean_days(spark, folder))


def drive_age_at_failure_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: power-on hours of failed drives at failure (median, min, max)."""
    return reliability.drive_age_at_failure_by_model(failure_events(spark, folder))


def survival_curve_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier survival of drives per model, retired and running drives censored."""
    from fleetspark.operators import survival

    return survival.survival_curve(lifetimes(spark, folder))


def weibull_fit_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Censored maximum-likelihood Weibull shape and scale per model."""
    from fleetspark.operators import survival

    return survival.weibull_fit(lifetimes(spark, folder))


def afr_confidence_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-period AFR per model with exact 95% Poisson bounds."""
    from fleetspark.operators import survival

    return survival.afr_confidence_by_model(clean_days(spark, folder))


def smart_precursor_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per SMART counter and brand: flagged failed drives vs flagged healthy drives."""
    from fleetspark.operators import survival

    clean = clean_days(spark, folder)
    return survival.smart_precursor_rates(clean, reliability.drive_lifetimes(clean))


def failure_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the 30-day failure classifier, save it for scoring, and report train/test quality."""
    from fleetspark.operators import prediction
    from fleetspark.session import work_dir

    return prediction.prediction_quality(clean_days(spark, folder), work_dir(spark, "failure-model"))


def failure_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of failing within 30 days for each drive reported on the as-of day."""
    from fleetspark.operators import prediction

    return prediction.failure_risk_scores(clean_days(spark, folder))


def lifetime_hazard_regression(spark: SparkSession, folder: str) -> DataFrame:
    """How age at first sight and capacity change a drive's hazard, among drives of one brand."""
    from fleetspark.operators import hazard
    from fleetspark.session import materialize

    days = materialize(clean_days(spark, folder), "drive-days")
    drives = materialize(hazard.drive_covariates(days, reliability.drive_lifetimes(days)), "drive-covariates")
    return hazard.proportional_hazards(drives, hazard.COVARIATES)


def smart_counter_trend_before_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Per SMART counter and brand: how it changes before failures and in healthy drives."""
    from fleetspark.operators import counter_trends
    from fleetspark.session import materialize

    days = materialize(clean_days(spark, folder, counter_trends.COUNTERS), "drive-days")
    changes = counter_trends.counter_changes(days, reliability.drive_lifetimes(days))
    return counter_trends.compare_changes(materialize(changes, "counter-changes"))


def fleet_flow_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly balance of the fleet per brand: joined, failed, retired and in service."""
    from fleetspark.operators import fleet_flow
    from fleetspark.session import materialize

    return fleet_flow.fleet_flow_by_month(materialize(lifetimes(spark, folder), "lifetimes"))


def brand_failure_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's failures against those expected of drives of the same age and capacity."""
    from fleetspark.operators import fair_rates

    return fair_rates.brand_comparison(clean_days(spark, folder))


def rising_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Models that fail more often in a quarter than their own earlier record explains."""
    from fleetspark.operators import fair_rates
    from fleetspark.session import materialize

    days = materialize(clean_days(spark, folder), "drive-days")
    return fair_rates.rising_rates(days, reliability.drive_lifetimes(days))


def failure_rate_by_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate per brand and terabytes read and written in a year."""
    from fleetspark.operators import fair_rates
    from fleetspark.session import materialize

    days = materialize(clean_days(spark, folder, fair_rates.WORKLOAD_COUNTERS), "drive-days")
    return fair_rates.workload_rates(days, reliability.drive_lifetimes(days))


def replacement_policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What replacing drives at a SMART threshold would have caught, and what it would have cost."""
    from fleetspark.operators import replacement
    from fleetspark.session import materialize

    days = materialize(clean_days(spark, folder), "drive-days")
    return replacement.replacement_backtest(days, reliability.drive_lifetimes(days))


def failure_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Store the table that failure predictions are trained on, and read it back."""
    from fleetspark.operators import replacement
    from fleetspark.session import materialize

    return materialize(replacement.training_features(clean_days(spark, folder)), "training-features")
