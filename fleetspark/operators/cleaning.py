"""Row validation and the deduplicated drive-day table.

``clean_drive_days`` merges every line of one serial on one parsed day into a
single record: repeated lines, lines re-delivered in a copied file, misdated
lines and lines with other model spellings. The reliability statistics all
start from it. The merge is one aggregation keyed by (serial, day) whose
aggregates (``mode``, ``max``, ``count``) all combine map-side, so repeated
lines of a hot drive or file are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.brands import brand_case_sql, brand_of
from fleetspark.functions.dates import file_day, parse_date_sql, parse_snapshot_date
from fleetspark.operators.reports import ELIGIBLE_ROWS_CTE

CLEAN_COLUMNS = (
    "serial_number", "day", "model", "model_prefix", "failure", "capacity_bytes",
    "smart_5_raw", "smart_9_raw", "smart_187_raw", "smart_197_raw", "lines",
)
MAX_MERGED = ("failure", "capacity_bytes", "smart_5_raw", "smart_9_raw", "smart_187_raw", "smart_197_raw")


def most_frequent(counted: DataFrame, value: str, count_col: str = "n"):
    """Aggregate picking the non-null ``value`` with the largest count, ties to the smallest value.

    ``counted`` holds one row per key and value with its count; the minimum of
    (-count, value) orders by count descending, then value ascending (binary).
    """
    best = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(count_col)).alias("k"), F.col(value).alias("v"))))
    return best["v"]


def clean_drive_days(rows: DataFrame, counters: tuple[str, ...] = ()) -> DataFrame:
    """One row per serial and parsed row date from raw snapshot rows.

    model: most frequent non-null model of the merged lines, ties to the
    smallest; failure and the counters: largest non-null value; lines: merged
    line count. Rows without serial or parseable date are left out. Further
    ``counters`` are merged alike and added behind the other columns.

    Two hash aggregates: first per (serial, day, model), which collapses
    repeated lines map-side before the shuffle, then per (serial, day).
    """
    return merge_lines(count_lines(rows, counters), counters)


def merged_columns(counters: tuple[str, ...] = ()) -> tuple[str, ...]:
    return (*MAX_MERGED, *(c for c in counters if c not in MAX_MERGED))


def count_lines(rows: DataFrame, counters: tuple[str, ...] = ()) -> DataFrame:
    """Lines per serial, parsed day and model (``n``), with the largest value of each counter."""
    columns = merged_columns(counters)
    parsed = rows.where(F.col("serial_number").isNotNull()).select(
        "serial_number",
        parse_snapshot_date("date").alias("day"),
        "model",
        *columns,
    )
    return parsed.groupBy("serial_number", "day", "model").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in columns]
    )


def merge_lines(per_model: DataFrame, counters: tuple[str, ...] = (), keep_models: bool = False) -> DataFrame:
    """One drive-day from its counted lines.

    ``keep_models`` adds ``models``, the lines of each model, with which later
    lines of the same day can still be merged in (see ``add_lines``).
    """
    columns = merged_columns(counters)
    models = [F.collect_list(F.struct("model", "n")).alias("models")] if keep_models else []
    merged = per_model.groupBy("serial_number", "day").agg(
        most_frequent(per_model, "model").alias("model"),
        *[F.max(c).alias(c) for c in columns],
        F.sum("n").alias("lines"),
        *models,
    )
    # Unparseable days are dropped after the merge (one group per serial), so
    # the date parse is evaluated once per line rather than again in a filter.
    merged = merged.where(F.col("day").isNotNull())
    further = [*columns[len(MAX_MERGED):], *(["models"] if keep_models else [])]
    return merged.withColumn("model_prefix", brand_of("model")).select(*CLEAN_COLUMNS, *further)


def add_lines(days: DataFrame, per_model: DataFrame, counters: tuple[str, ...] = ()) -> DataFrame:
    """Drive-days with ``models`` after further counted lines, as if all lines had come at once."""
    columns = merged_columns(counters)
    before = days.select("serial_number", "day", F.explode("models").alias("of"), *columns).select(
        "serial_number", "day", "of.model", "of.n", *columns
    )
    counted = before.unionByName(per_model).groupBy("serial_number", "day", "model").agg(
        F.sum("n").alias("n"), *[F.max(c).alias(c) for c in columns]
    )
    return merge_lines(counted, counters, keep_models=True)


QUARANTINE_RULES = ("null_serial", "bad_date", "date_mismatch", "null_model", "bad_failure")


def rule_checks(rows: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken rules in rule order, comma-joined."""
    parsed = parse_snapshot_date("date")
    fday = file_day("file_label")
    checks = [
        F.when(F.col("serial_number").isNull(), F.lit("null_serial")),
        F.when(parsed.isNull(), F.lit("bad_date")),
        F.when(parsed.isNotNull() & ~parsed.eqNullSafe(fday), F.lit("date_mismatch")),
        F.when(F.col("model").isNull(), F.lit("null_model")),
        F.when(F.col("failure").isNull() | ~F.col("failure").isin(0, 1), F.lit("bad_failure")),
    ]
    return rows.withColumn("reasons", F.concat_ws(",", *checks))


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with reasons) of eligible snapshot rows."""
    checked = rule_checks(rows)
    accepted = checked.where(F.col("reasons") == "").drop("reasons")
    quarantined = checked.where(F.col("reasons") != "").select(
        "source_file", "serial_number", F.col("date").alias("date_text"), "model", "failure", "reasons"
    )
    return accepted, quarantined


def rule_counts(quarantined: DataFrame) -> DataFrame:
    """Rows breaking each rule (a row breaking several counts once per rule)."""
    return (
        quarantined.select(F.explode(F.split("reasons", ",")).alias("rule"))
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def write_quarantine(rows: DataFrame, accepted_path: str, quarantined_path: str) -> DataFrame:
    """Write accepted and quarantined rows as two new Parquet tables; returns the rule counts."""
    accepted, quarantined = split_quarantine(rows)
    accepted.write.parquet(accepted_path)
    quarantined.write.parquet(quarantined_path)
    return rule_counts(quarantined.sparkSession.read.parquet(quarantined_path))


CLEAN_DRIVE_DAYS_CTE = f"""
{ELIGIBLE_ROWS_CTE},
parsed AS (
  SELECT serial_number, {parse_date_sql('date')} AS day, model, failure, capacity_bytes,
         smart_5_raw, smart_9_raw, smart_187_raw, smart_197_raw
  FROM rows_in WHERE serial_number IS NOT NULL
),
model_counts AS (
  SELECT serial_number, day, model, COUNT(*) AS n FROM parsed
  WHERE day IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2, 3
),
top_model AS (
  SELECT serial_number, day, model FROM (
    SELECT *, row_number() OVER (PARTITION BY serial_number, day ORDER BY n DESC, model ASC) AS rn
    FROM model_counts) t WHERE rn = 1
),
clean AS (
  SELECT p.serial_number, p.day, m.model, {brand_case_sql('m.model')} AS model_prefix,
         MAX(p.failure) AS failure, MAX(p.capacity_bytes) AS capacity_bytes,
         MAX(p.smart_5_raw) AS smart_5_raw, MAX(p.smart_9_raw) AS smart_9_raw,
         MAX(p.smart_187_raw) AS smart_187_raw, MAX(p.smart_197_raw) AS smart_197_raw,
         COUNT(*) AS lines
  FROM parsed p LEFT JOIN top_model m ON p.serial_number = m.serial_number AND p.day = m.day
  WHERE p.day IS NOT NULL
  GROUP BY p.serial_number, p.day, m.model
)"""

CLEAN_DRIVE_DAYS_SQL = f"""
WITH {CLEAN_DRIVE_DAYS_CTE}
SELECT serial_number, day, model, model_prefix, failure, capacity_bytes, smart_5_raw, smart_9_raw,
       smart_187_raw, smart_197_raw, CAST(lines AS BIGINT) AS lines
FROM clean
"""

QUARANTINE_BAD_ROWS_SQL = f"""
WITH {ELIGIBLE_ROWS_CTE},
checked AS (
  SELECT source_file, serial_number, date AS date_text, model, failure,
         {parse_date_sql('date')} AS d, TRY_CAST(substr(file_label, 1, 10) AS DATE) AS fd
  FROM rows_in
),
r AS (
  SELECT *, concat_ws(',',
     CASE WHEN serial_number IS NULL THEN 'null_serial' END,
     CASE WHEN d IS NULL THEN 'bad_date' END,
     CASE WHEN d IS NOT NULL AND d IS DISTINCT FROM fd THEN 'date_mismatch' END,
     CASE WHEN model IS NULL THEN 'null_model' END,
     CASE WHEN failure IS NULL OR failure NOT IN (0, 1) THEN 'bad_failure' END) AS reasons
  FROM checked
)
SELECT source_file, serial_number, date_text, model, failure, reasons FROM r WHERE reasons <> ''
"""
