"""Report jobs over a folder of snapshot tables: the daily, brand-daily and
brand-yearly reports, the file listing, brand classification and date parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.brands import brand_of
from fleetspark.functions.dates import parse_snapshot_date
from fleetspark.operators import reports, sinks
from fleetspark.plans import batch_jobs
from fleetspark.plans.context import Fleet
from fleetspark.session import work_dir


def discover_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshot files the reports use, with label, folder year/quarter and layout."""
    return Fleet.load(spark, folder).files()


def classify_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Every model text seen, with its brand label and row count."""
    snaps = Fleet.load(spark, folder).snapshots
    return (
        snaps.groupBy("model")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("model", brand_of("model").alias("model_prefix"), "rows")
    )


def normalize_snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every date text seen, with its parsed date and row count."""
    snaps = Fleet.load(spark, folder).snapshots
    return (
        snaps.groupBy(F.col("date").alias("date_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("date_text", parse_snapshot_date("date_text").alias("date"), "rows")
    )


def daily_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report's rows, computed from the raw ones."""
    fleet = Fleet.load(spark, folder)
    return reports.daily_summary(fleet.files(), reports.file_brand_aggregate(fleet.snapshots))


def daily_failure_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per eligible file: its label, drives with a serial and the failure total.

    The report is stored below ``out`` as one CSV without header. If committed
    output is there already, it is returned as it is. Without ``out`` the run
    stores into a new folder below the checkpoint folder.
    """
    path = batch_jobs.ReportPaths(out or work_dir(spark, "reports")).daily
    if not sinks.is_committed(spark, path):
        sinks.write_daily_summary(daily_rows(spark, folder), path)
    return sinks.read_daily_summary(spark, path)


def _store_brand_daily(spark: SparkSession, folder: str, paths: batch_jobs.ReportPaths) -> None:
    fleet = Fleet.load(spark, folder)
    batch_jobs.brand_daily_job(fleet.files(), batch_jobs.table_row_reader(fleet.snapshots), paths.brand_daily)


def brand_daily_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per eligible file and brand: rows, failures and the file's row date with its parts.

    The report is stored below ``out``, one headered CSV per folder year; only
    years without committed output are computed.
    """
    paths = batch_jobs.ReportPaths(out or work_dir(spark, "reports"))
    _store_brand_daily(spark, folder, paths)
    return sinks.read_brand_daily(spark, paths.brand_daily).drop("source_year")


def brand_yearly_report(spark: SparkSession, folder: str, out: str | None = None, years: list[int] | None = None) -> DataFrame:
    """Per folder year and brand: drive-days and failures.

    The report sums the stored brand-daily one, all years or the given ones,
    and is itself stored below ``out`` as one headered CSV. If committed output
    is there already, it is returned as it is.
    """
    paths = batch_jobs.ReportPaths(out or work_dir(spark, "reports"))
    if not sinks.is_committed(spark, paths.brand_yearly):
        _store_brand_daily(spark, folder, paths)
        sinks.write_brand_yearly(reports.brand_yearly(sinks.read_brand_daily(spark, paths.brand_daily, years)), paths.brand_yearly)
    return sinks.read_brand_yearly(spark, paths.brand_yearly)
