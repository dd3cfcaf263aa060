"""Placement jobs over a folder of snapshot tables: drive-days joined to the placement register.

Jobs that need both placed days and lifetimes store the merged drive-days once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import fair_rates, placement, reliability
from fleetspark.plans.context import Fleet
from fleetspark.plans.reliability import clean_days, failure_events, lifetimes
from fleetspark.session import materialize
from fleetspark.sources.tables import drive_placements


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(clean_days(spark, folder), "drive-days")


def placed_drive_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every drive-day with the site, chassis, slot and firmware that the register gives for it."""
    return placement.placed_drive_days(clean_days(spark, folder), drive_placements(spark, folder))


def placement_failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Datacenters, chassis and firmware versions with their failures and those their models explain."""
    days = stored_days(spark, folder)
    placed = placement.placed_drive_days(days, drive_placements(spark, folder))
    return placement.failure_hotspots(placed, reliability.drive_lifetimes(days))


def chassis_failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of failures in one chassis within days of each other."""
    return placement.failure_bursts(failure_events(spark, folder), drive_placements(spark, folder))


def replacement_lag_by_datacenter(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a drive's failure to the first new drive of its model at the same datacenter."""
    return placement.replacement_lag(lifetimes(spark, folder), drive_placements(spark, folder))


def placement_register_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Drives without an entry, never reported, in conflicting sites or sharing a slot."""
    register = drive_placements(spark, folder)
    placed = materialize(placement.placed_drive_days(clean_days(spark, folder), register), "placed-days")
    rows = Fleet.load(spark, folder).eligible_rows("serial_number", "date", "datacenter")
    return placement.register_audit(placed, register, placement.reported_sites(rows))


def spare_stock_by_datacenter(spark: SparkSession, folder: str) -> DataFrame:
    """Spare drives to hold per datacenter and model for the next 90 days."""
    days = stored_days(spark, folder)
    placed = placement.placed_drive_days(days, drive_placements(spark, folder))
    return placement.spare_stock(placed, reliability.drive_lifetimes(days))


def firmware_upgrade_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Failures after each firmware upgrade against drives still on the old version at the same time."""
    days = stored_days(spark, folder)
    placed = placement.placed_drive_days(days, drive_placements(spark, folder))
    counts = fair_rates.firmware_counts(placed, reliability.drive_lifetimes(days))
    return fair_rates.upgrade_effect(materialize(counts, "firmware-counts"))
