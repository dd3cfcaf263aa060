"""Data-quality jobs over a folder of snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import cleaning, completeness, quality, redelivery
from fleetspark.plans.context import Fleet
from fleetspark.session import materialize, work_dir
from fleetspark.sources.tables import SNAPSHOT_COLUMNS


def clean_drive_days(spark: SparkSession, folder: str) -> DataFrame:
    """One merged record per drive and parsed day, from eligible files."""
    return cleaning.clean_drive_days(Fleet.load(spark, folder).eligible_rows())


def quarantine_bad_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows of eligible files that break basic rules, each with the rules it breaks.

    Stores three tables in ``out``, or in a new folder below the checkpoint
    folder: ``accepted`` and ``quarantined`` rows, and ``rule_counts``.
    """
    out = out or work_dir(spark, "quarantine")
    rows = Fleet.load(spark, folder).eligible_rows(*SNAPSHOT_COLUMNS)
    counts = cleaning.write_quarantine(rows, f"{out}/accepted", f"{out}/quarantined")
    counts.coalesce(1).write.parquet(f"{out}/rule_counts")
    return spark.read.parquet(f"{out}/quarantined")


def duplicate_drive_days(spark: SparkSession, folder: str) -> DataFrame:
    """Serials listed more than once in one file."""
    return quality.duplicate_drive_days(Fleet.load(spark, folder).eligible_rows(*SNAPSHOT_COLUMNS))


def model_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Model texts that differ only by case or outer white space."""
    return quality.model_spelling_variants(Fleet.load(spark, folder).snapshots)


def serials_with_multiple_models(spark: SparkSession, folder: str) -> DataFrame:
    """Serials reported under more than one canonical model."""
    return quality.serials_with_multiple_models(
        Fleet.load(spark, folder).eligible_rows("serial_number", "model", "date"))


def misdated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, lines dated before or after the file's own day."""
    return quality.misdated_rows(Fleet.load(spark, folder).eligible_rows("date"))


def file_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per file with rows: nulls, repeats, bad and shifted dates."""
    return quality.file_quality_profile(Fleet.load(spark, folder).eligible_rows(*SNAPSHOT_COLUMNS))


def layout_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct CSV header layouts of eligible files over time."""
    return quality.layout_drift(Fleet.load(spark, folder).files(keep_header=True))


def late_file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible files arriving more than two days after the day they describe."""
    return quality.late_file_arrivals(Fleet.load(spark, folder).files())


def quarter_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per in-range quarter: days, files, header-only files and missing days."""
    fleet = Fleet.load(spark, folder)
    return completeness.quarter_completeness(spark, fleet.files(), fleet.snapshots, fleet.first, fleet.last)


def missing_snapshot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days of the report range without usable snapshot data."""
    fleet = Fleet.load(spark, folder)
    return completeness.missing_snapshot_days(spark, fleet.files(), fleet.snapshots, fleet.first, fleet.last)


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per in-range quarter: its archive, readability and match with the unpacked tree."""
    fleet = Fleet.load(spark, folder)
    return completeness.archive_inventory(spark, fleet.archives, fleet.listing, fleet.files(),
                                          fleet.first, fleet.last)


def file_arrival_latency_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter folder: how late daily files arrive (median, 95th percentile, maximum hours)."""
    return quality.file_arrival_latency(Fleet.load(spark, folder).files())


def serials_in_several_datacenters(spark: SparkSession, folder: str) -> DataFrame:
    """Drives reported under more than one datacenter, with their day range."""
    return quality.serials_in_several_datacenters(
        Fleet.load(spark, folder).eligible_rows("serial_number", "datacenter", "date"))


def redelivered_file_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Each re-delivered snapshot file against the earlier file for the same day."""
    fleet = Fleet.load(spark, folder)
    pairs = materialize(redelivery.redelivered_files(fleet.files()), "redelivered-files")
    return redelivery.redelivered_file_diff(fleet.snapshots, pairs)
