"""The tables one job reads, loaded once from a folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.paths import FIRST_QUARTER, LAST_QUARTER
from fleetspark.operators.joins import join_small
from fleetspark.session import configure, materialize
from fleetspark.sources import tables
from fleetspark.sources.listing import discover_snapshot_files


@dataclass
class Fleet:
    """Snapshot tables of one folder and the eligible-file listing derived from them."""

    spark: SparkSession
    folder: str
    first: tuple = FIRST_QUARTER
    last: tuple = LAST_QUARTER
    _files: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **kw) -> "Fleet":
        configure(spark)
        return cls(spark, folder, **kw)

    @property
    def snapshots(self) -> DataFrame:
        return tables.drive_snapshots(self.spark, self.folder)

    @property
    def listing(self) -> DataFrame:
        return tables.snapshot_files(self.spark, self.folder)

    @property
    def archives(self) -> DataFrame:
        return tables.archives(self.spark, self.folder)

    def files(self, keep_header: bool = False) -> DataFrame:
        """Eligible snapshot files, checkpointed once per job (a small table: one row per file)."""
        if self._files is None:
            self._files = materialize(
                discover_snapshot_files(self.listing, self.first, self.last, keep_header=True),
                "eligible-files",
            )
        if keep_header:
            return self._files
        return self._files.drop("header_line")

    def eligible_rows(self, *columns: str) -> DataFrame:
        """Raw rows of eligible files with ``file_label``, ``source_year`` and ``source_quarter``.

        Only the listing (one row per file) is joined to the rows; it is
        broadcast behind a row-count check.
        """
        snaps = self.snapshots
        if columns:
            snaps = snaps.select(*dict.fromkeys(list(columns) + ["source_file"]))
        listing = self.files().select(
            F.col("path").alias("source_file"), "file_label", "source_year", "source_quarter"
        )
        return join_small(snaps, listing, "source_file", "inner")
