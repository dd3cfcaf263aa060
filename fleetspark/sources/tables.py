"""Loading the typed snapshot tables from a folder of Parquet files.

``drive_snapshots`` holds one row per data line of a daily file with its
provenance (``source_file``, ``file_modified_at``); ``snapshot_files`` lists
every entry of the unpacked archive tree with its header line; ``archives``
lists the downloaded archive files; ``drive_placements`` is the register of where
each drive sits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_COLUMNS = (
    "date", "serial_number", "model", "capacity_bytes", "failure", "datacenter",
    "smart_1_raw", "smart_5_raw", "smart_9_raw", "smart_187_raw", "smart_197_raw",
    "smart_198_raw", "smart_241_raw", "smart_242_raw", "source_file", "file_modified_at",
)

SNAPSHOT_SCHEMA = (
    "date STRING, serial_number STRING, model STRING, capacity_bytes BIGINT, failure INT, "
    "datacenter STRING, smart_1_raw BIGINT, smart_5_raw BIGINT, smart_9_raw BIGINT, "
    "smart_187_raw BIGINT, smart_197_raw BIGINT, smart_198_raw BIGINT, smart_241_raw BIGINT, "
    "smart_242_raw BIGINT, source_file STRING, file_modified_at TIMESTAMP"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drive_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drive_snapshots")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archives")


def drive_placements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drive_placements")
