"""The eligible-file listing: which entries of an archive tree the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.paths import FIRST_QUARTER, LAST_QUARTER, in_quarter_range, with_path_parts

LISTING_COLUMNS = ("path", "file_label", "source_year", "source_quarter", "layout", "modified_at")


def discover_snapshot_files(listing: DataFrame, first=FIRST_QUARTER, last=LAST_QUARTER,
                            keep_header: bool = False) -> DataFrame:
    """Eligible daily snapshot files of a tree listing.

    ``listing`` has ``path`` (relative to the tree root), ``header_line`` (null
    for an empty file) and ``modified_at``. A file is eligible when its path
    follows one of the three quarter-folder layouts, its name ends in ``.csv``
    and does not start with a dot, it has a header line, and its quarter lies
    in ``[first, last]``. Several files for one day are all kept.
    """
    df = with_path_parts(listing, "path")
    df = df.where(
        F.col("is_snapshot")
        & F.col("header_line").isNotNull()
        & in_quarter_range(F.col("source_year"), F.col("source_quarter"), first, last)
    )
    cols = list(LISTING_COLUMNS) + (["header_line"] if keep_header else [])
    return df.select(*cols)
