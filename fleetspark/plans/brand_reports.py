"""Brand-level jobs over a folder of snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import brand_reports, reports
from fleetspark.operators.joins import join_small
from fleetspark.plans.context import Fleet


def _daily(fleet: Fleet) -> DataFrame:
    base = reports.file_brand_aggregate(fleet.snapshots)
    return reports.brand_daily(fleet.files(), base, keep_source=True)


def brand_failure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Drive-days and failures by folder year, quarter and brand with subtotals."""
    return brand_reports.brand_failure_rollup(_daily(Fleet.load(spark, folder)))


def brand_daily_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file with rows; one row-count column per brand."""
    fleet = Fleet.load(spark, folder)
    base = reports.file_brand_aggregate(fleet.snapshots)
    listing = fleet.files().select(F.col("path").alias("source_file"), "file_label")
    return brand_reports.brand_daily_wide(join_small(base, listing, "source_file"))


def brand_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of its folder year's drive-days."""
    return brand_reports.brand_share_by_year(_daily(Fleet.load(spark, folder)))


def distinct_drives_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct drives and drive-days per folder year and brand."""
    rows = Fleet.load(spark, folder).eligible_rows("serial_number", "model")
    return brand_reports.distinct_drives_by_brand_year(rows)


def approx_distinct_drives_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct drives per folder year and brand."""
    rows = Fleet.load(spark, folder).eligible_rows("serial_number", "model")
    return brand_reports.approx_distinct_drives_by_brand_year(rows)


def approx_drive_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate power-on-hour percentiles per folder year and brand."""
    rows = Fleet.load(spark, folder).eligible_rows("smart_9_raw", "model")
    return brand_reports.approx_drive_age_quantiles(rows)


def datacenter_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drive-days, drives and failures per datacenter and brand, for files with that column."""
    fleet = Fleet.load(spark, folder)
    files = fleet.files(keep_header=True).where(
        F.array_contains(F.split("header_line", ",", -1), "datacenter")
    ).select(F.col("path").alias("source_file"))
    rows = fleet.snapshots.select("source_file", "datacenter", "model", "serial_number", "failure")
    return brand_reports.datacenter_failure_report(join_small(rows, files, "source_file"))


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder year: raw counts and whether the three reports agree with them."""
    fleet = Fleet.load(spark, folder)
    base = reports.file_brand_aggregate(fleet.snapshots)
    rows = fleet.eligible_rows("serial_number", "failure")
    return brand_reports.report_reconciliation(fleet.files(), base, rows)
