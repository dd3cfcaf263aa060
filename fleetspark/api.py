"""The public operators, one function each, composable on DataFrames.

Sources: ``read_snapshot``, ``read_snapshots``, ``read_quarters``, ``read_archives``,
``read_brand_daily``. Filters: ``filter_snapshot_files``, ``filter_quarters``. Projections:
``classify_brand``, ``file_date``, ``normalize_dates``, ``date_parts``, ``project_report``.
Aggregations: ``daily_failures``, ``daily_drive_count``, ``daily_summary``, ``brand_daily``,
``brand_yearly``. Set operations: ``union_batches``. Sinks: ``write_daily_summary``,
``write_brand_daily``, ``write_brand_yearly``, ``write_once``, ``write_missing_partitions``,
``preview``. Composite: ``build_reports``.

Row tables carry ``source_file`` (the file's path relative to its tree root) and, once
filtered, ``source_year`` and ``source_quarter``; listings carry ``path`` and ``header_line``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.brands import BRAND_RULES, DEFAULT_BRAND
from fleetspark.functions.brands import classify_brand as _classify_brand
from fleetspark.functions.dates import date_parts as _date_parts
from fleetspark.functions.dates import parse_snapshot_date
from fleetspark.functions.paths import FIRST_QUARTER, LAST_QUARTER, in_quarter_range, with_path_parts
from fleetspark.operators import reports, sinks
from fleetspark.session import materialize
from fleetspark.sources import fs

REPORT_COLUMNS = {
    "daily_summary": reports.DAILY_SUMMARY_COLUMNS,
    "brand_daily": reports.BRAND_DAILY_COLUMNS,
    "brand_yearly": reports.BRAND_YEARLY_COLUMNS,
}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


# Sources ------------------------------------------------------------------------------------

def read_snapshots(spark: SparkSession, directories, root: str | None = None) -> DataFrame:
    """Daily CSV files directly inside the given folders, each read with its own column order.

    Files are grouped by header line and each group is read with that header's schema, so
    columns bind by name. ``source_file`` is the path relative to ``root`` (default: the
    parent of each folder, so it starts with the quarter folder name).
    """
    from fleetspark.sources.csvtree import CORE_COLUMNS, _first_lines, read_snapshot_groups

    dirs = [directories] if isinstance(directories, str) else list(directories)
    parts = []
    for d in dirs:
        base = fs.qualify(spark, root if root else d.rstrip("/").rsplit("/", 1)[0]) + "/"
        here = fs.qualify(spark, d) + "/"
        listing = (
            spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true").load(d)
            .select(F.col("path").alias("abs_path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at"))
            .where(~F.expr(f"substring(abs_path, {len(here) + 1})").contains("/"))
            .withColumn("path", F.expr(f"substring(abs_path, {len(base) + 1})"))
        )
        parts.append(listing)
    listing = union_batches(*parts)
    schema = "abs_path string, size_bytes bigint, modified_at timestamp, path string, header_line string"
    listing = listing.mapInPandas(_first_lines, schema)
    files = with_path_parts(listing).where(F.col("header_line").isNotNull())
    return read_snapshot_groups(spark, files, CORE_COLUMNS)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """One headered daily CSV file, columns bound by its header.

    ``source_file`` starts at the quarter folder when the path holds one, and gives
    ``source_year`` and ``source_quarter``; otherwise it is the file's name and they are null.
    """
    from fleetspark.sources.csvtree import CORE_COLUMNS, _header_columns

    head = spark.read.text(path).limit(1).first()
    header = _header_columns(head[0]) if head else list(CORE_COLUMNS)
    schema = ", ".join(f"`{c}` string" for c in header)
    df = spark.read.schema(schema).option("header", "true").option("escape", '"').csv(path)
    out = df.select(*[F.col(f"`{c}`") if c in header else F.lit(None).cast("string").alias(c)
                      for c in CORE_COLUMNS])
    in_quarter = re.search(r"(?:^|/)(data_Q[1-4]_[0-9]{4}/(?:data_Q[1-4]_[0-9]{4} ?/)?[^/]+)$", path)
    source = in_quarter[1] if in_quarter else path.rsplit("/", 1)[-1]
    out = out.withColumn("failure", F.col("failure").try_cast("int")).withColumn("source_file", F.lit(source))
    return with_path_parts(out, "source_file").select(*CORE_COLUMNS, "source_file", "source_year", "source_quarter")


def read_quarters(spark: SparkSession, root: str, first=FIRST_QUARTER, last=LAST_QUARTER,
                  require_all: bool = True) -> DataFrame:
    """Rows of an unpacked tree of quarter folders in any of the three layouts."""
    from fleetspark.sources.csvtree import read_quarter_tree

    return read_quarter_tree(spark, root, first, last, require_all)[0]


def read_archives(spark: SparkSession, folder: str, first=FIRST_QUARTER, last=LAST_QUARTER) -> DataFrame:
    """Rows of the in-range quarterly ZIP archives of a folder, streamed on executors."""
    from fleetspark.sources.archives import read_archives as _read

    return _read(spark, folder, first, last)[0]


def read_brand_daily(spark: SparkSession, path: str, years=None) -> DataFrame:
    """Stored brand-daily rows of the requested committed years, with ``source_year``."""
    return sinks.read_brand_daily(spark, path, years)


# Filters --------------------------------------------------------------------------------------

def filter_snapshot_files(listing: DataFrame) -> DataFrame:
    """Entries that are daily files: ``.csv`` (case-sensitive), not hidden, directly in a quarter
    folder or its same-named inner folder, with a header line. Adds label, year, quarter, layout."""
    return with_path_parts(listing).where(F.col("is_snapshot") & F.col("header_line").isNotNull()).drop(
        "is_snapshot")


def filter_quarters(df: DataFrame, first=FIRST_QUARTER, last=LAST_QUARTER) -> DataFrame:
    """Rows whose (source_year, source_quarter) lies in the inclusive range."""
    return df.where(in_quarter_range(F.col("source_year"), F.col("source_quarter"), first, last))


# Projections ----------------------------------------------------------------------------------

def classify_brand(df: DataFrame, rules=BRAND_RULES, default: str = DEFAULT_BRAND) -> DataFrame:
    """Add ``model_prefix`` from ordered, case-sensitive model prefix rules."""
    return _classify_brand(df, "model", "model_prefix", rules, default)


def file_date(df: DataFrame, name_col: str = "source_file", out_col: str = "date") -> DataFrame:
    """Add the file's day label: its name without the ``.csv`` suffix, never parsed."""
    name = F.regexp_extract(F.col(name_col), r"([^/]+)$", 1)
    return df.withColumn(out_col, F.regexp_replace(name, r"\.csv$", ""))


def normalize_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Replace a date-text column by its DATE (ISO or M/d/yy with a 69 pivot), null when unparseable."""
    return df.withColumn(column, parse_snapshot_date(column))


def date_parts(df: DataFrame, column: str = "date_time") -> DataFrame:
    """Add INT ``year``, ``month`` and ``day`` of a DATE column."""
    return _date_parts(df, column)


def project_report(df: DataFrame, report: str) -> DataFrame:
    """Select a report's columns in their stored order."""
    return df.select(*REPORT_COLUMNS[report])


# Aggregations ---------------------------------------------------------------------------------

def daily_failures(df: DataFrame) -> DataFrame:
    """Failure total per source file (null when no failure value is present)."""
    return df.groupBy("source_file").agg(F.sum("failure").cast("bigint").alias("total_failures"))


def daily_drive_count(df: DataFrame) -> DataFrame:
    """Rows with a serial per source file (not a distinct count)."""
    return df.groupBy("source_file").agg(F.count("serial_number").alias("drive_count"))


def _listing_from_rows(df: DataFrame) -> DataFrame:
    return file_date(df.select("source_file", "source_year", "source_quarter").distinct(), out_col="file_label") \
        .withColumnRenamed("source_file", "path")


def daily_summary(df: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """One row per file: label, drives with a serial, failures. With ``listing`` (eligible files,
    with ``path`` and ``file_label``), header-only files are kept with count 0."""
    files = listing if listing is not None else _listing_from_rows(df)
    if "source_year" not in files.columns:
        files = files.withColumn("source_year", F.lit(None).cast("int")).withColumn(
            "source_quarter", F.lit(None).cast("int"))
    return reports.daily_summary(files, reports.file_brand_aggregate(df))


def brand_daily(df: DataFrame, listing: DataFrame | None = None, keep_source: bool = True) -> DataFrame:
    """Per file and brand: rows, failures and the earliest parseable row date with its parts."""
    files = listing if listing is not None else _listing_from_rows(df)
    return reports.brand_daily(files, reports.file_brand_aggregate(df), keep_source=keep_source)


def brand_yearly(brand_daily_rows: DataFrame) -> DataFrame:
    """Drive-days and failures per folder year and brand, summed from brand-daily rows."""
    return reports.brand_yearly(brand_daily_rows)


# Set operations -------------------------------------------------------------------------------

def union_batches(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing on one side are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


# Sinks ----------------------------------------------------------------------------------------

write_daily_summary = sinks.write_daily_summary
write_brand_yearly = sinks.write_brand_yearly


def write_brand_daily(df: DataFrame, path: str, years=None) -> list[int]:
    """One headered CSV per folder year; committed years are kept. Returns the years written."""
    return sinks.write_brand_daily_years(df, path, years)


def write_once(build: Callable[[], DataFrame], path: str, writer: Callable[[DataFrame, str], object]) -> bool:
    """Build and write a result unless committed output (a ``_SUCCESS`` marker) exists."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    if sinks.is_committed(spark, path):
        return False
    writer(build(), path)
    return True


def _escaped(value: object) -> str:
    """A partition value as a folder name, with the characters escaped that Spark escapes."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", str(value))


def write_missing_partitions(df: DataFrame, path: str, key: str, writer=None) -> list:
    """Write each value of ``key`` into ``<path>/<key>=<value>`` unless that folder is committed.

    Rows of committed values are left out first; the rest is computed once and stored below the
    checkpoint folder, then each value is written and committed on its own. Null keys go to the
    folder Spark names for them. Returns the values written, null last.
    """
    spark = df.sparkSession
    done = [re.sub("%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)), name.split("=", 1)[1]) for name in fs.list_names(spark, path)
            if name.startswith(f"{key}=") and sinks.is_committed(spark, f"{path}/{name}")]
    label = F.coalesce(F.col(key).cast("string"), F.lit(NULL_PARTITION))
    todo = materialize(df.where(~label.isin(done)) if done else df, "missing-partitions")
    values = sorted((r[0] for r in todo.select(key).distinct().collect()), key=lambda v: (v is None, 0 if v is None else v))
    for v in values:
        part = todo.where(F.col(key).eqNullSafe(F.lit(v))).drop(key)
        target = f"{path}/{key}={NULL_PARTITION if v is None else _escaped(v)}"
        if writer:
            writer(part, target)
        else:
            part.write.mode("overwrite").option("header", True).csv(target)
    return values


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order (sorted by every column)."""
    return df.orderBy(*df.columns).limit(n)


def single_file_report(spark: SparkSession, path: str) -> DataFrame:
    """Drives and failures per brand of one daily snapshot file, without a folder tree or listing."""
    return reports.file_brands(read_snapshot(spark, path))


# Composite ------------------------------------------------------------------------------------

def build_reports(spark: SparkSession, source: str, out: str, first=FIRST_QUARTER, last=LAST_QUARTER,
                  require_all: bool = True, refresh: bool = False) -> DataFrame:
    """All three stored reports from a folder of quarterly ZIP archives or an unpacked tree;
    returns brand-yearly. A folder holding ``data_Q<q>_<yyyy>.zip`` files is read as archives.

    A later run reads only files that are new and brings the reports up to date with them;
    ``refresh`` reads everything again."""
    from fleetspark.functions.paths import ARCHIVE_PATTERN
    from fleetspark.plans import batch_jobs

    if any(re.match(ARCHIVE_PATTERN, n) for n in fs.list_names(spark, source)):
        return batch_jobs.build_reports_from_archives(spark, source, out, first, last, refresh)
    return batch_jobs.build_reports_from_tree(spark, source, out, first, last, require_all, refresh)
