"""What changed in a snapshot file that was delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROVENANCE = ("source_file", "file_modified_at")


def redelivered_files(files: DataFrame) -> DataFrame:
    """``path`` and ``previous_path`` of every file that another one for the same day precedes.

    Files of a day are ordered by arrival, then by path.
    """
    in_order = Window.partitionBy(F.substring("file_label", 1, 10)).orderBy("modified_at", "path")
    return files.select("path", F.lag("path").over(in_order).alias("previous_path")).where("previous_path is not null")


def redelivered_file_diff(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Lines that a re-delivered file keeps, adds and leaves out, and the drives whose lines differ.

    Lines are compared as a whole, nulls as equal, and repeats count. Equal
    lines are counted per pair of files, so nothing is compared one by one.
    A file between two others is read once and counted for both pairs.
    """
    line = [c for c in rows.columns if c not in PROVENANCE]
    sides = pairs.select(
        "path", F.explode(F.array(F.struct(F.col("path").alias("file"), F.lit(1).alias("new")),
                                  F.struct(F.col("previous_path").alias("file"), F.lit(0).alias("new")))).alias("side")
    ).select(F.col("path").alias("newer"), "side.file", "side.new")
    counted = (
        rows.join(sides, F.col("source_file") == F.col("file"))
        .groupBy("newer", *line)
        .agg(F.sum("new").alias("now"), F.sum(1 - F.col("new")).alias("before"))
    )
    zero = F.lit(0).cast("long")
    drives = counted.groupBy("newer", "serial_number").agg(
        F.sum(F.least("now", "before")).alias("unchanged"),
        F.sum(F.greatest(F.col("now") - F.col("before"), zero)).alias("added"),
        F.sum(F.greatest(F.col("before") - F.col("now"), zero)).alias("removed"),
        (F.sum("now") * F.sum("before") > 0).alias("in_both"),
    )
    changed = F.col("serial_number").isNotNull() & F.col("in_both") & (F.col("added") + F.col("removed") > 0)
    sums = ["unchanged", "added", "removed"]
    files = drives.groupBy(F.col("newer").alias("path")).agg(
        *[F.sum(c).alias(c) for c in sums], F.sum(changed.cast("long")).alias("changed_drives")
    )
    return pairs.join(files, "path", "left").na.fill(0, [*sums, "changed_drives"]).select(
        "path", "previous_path", *sums, "changed_drives"
    )
