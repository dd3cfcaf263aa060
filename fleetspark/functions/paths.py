"""Rules that pick the daily snapshot files out of an archive tree.

A daily file sits directly in a quarter folder ``data_Q<q>_<yyyy>`` (flat
layout), or one level deeper in a folder of the same name (nested layout),
whose name may end in one space (nested_space layout). Its name ends in
``.csv`` (case-sensitive) and does not start with a dot. Only quarters inside
the report range are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report range, inclusive: (year, quarter).
FIRST_QUARTER = (2019, 1)
LAST_QUARTER = (2023, 3)

# Outer quarter folder, optional inner folder, last path component.
PATH_PATTERN = r"^(data_Q([1-4])_([0-9]{4}))/(?:(data_Q[1-4]_[0-9]{4} ?)/)?([^/]+)$"
NAME_PATTERN = r"^(.+)\.csv$"
# All rules for a daily file's path at once, with its label.
SNAPSHOT_PATTERN = r"^data_Q([1-4])_([0-9]{4})/(?:data_Q\1_\2 ?/)?(?!\.)((?:(?!/).)+)\.csv$"
ARCHIVE_PATTERN = r"^data_Q([1-4])_([0-9]{4})\.zip$"


def quarter_index(year: Column | int, quarter: Column | int):
    """A running quarter number, so ranges of quarters compare as integers."""
    return year * 4 + (quarter - 1)


def parse_snapshot_path(path: Column | str) -> dict[str, Column]:
    """Pieces of a relative snapshot path: outer, inner folder, name, year, quarter."""
    c = F.col(path) if isinstance(path, str) else path
    return {
        "outer": F.regexp_extract(c, PATH_PATTERN, 1),
        "quarter": F.regexp_extract(c, PATH_PATTERN, 2).try_cast("int"),
        "year": F.regexp_extract(c, PATH_PATTERN, 3).try_cast("int"),
        "inner": F.regexp_extract(c, PATH_PATTERN, 4),
        "name": F.regexp_extract(c, PATH_PATTERN, 5),
    }


def with_path_parts(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``file_label``, ``source_year``, ``source_quarter``, ``layout`` and
    ``is_snapshot`` (the file passes the path rules, range not yet applied)."""
    p = parse_snapshot_path(path_col)
    name = p["name"]
    label = F.regexp_extract(name, NAME_PATTERN, 1)
    layout = (
        F.when(p["inner"] == "", F.lit("flat"))
        .when(p["inner"] == p["outer"], F.lit("nested"))
        .when(p["inner"] == F.concat(p["outer"], F.lit(" ")), F.lit("nested_space"))
    )
    ok = (p["outer"] != "") & layout.isNotNull() & (label != "") & ~name.startswith(".")
    return (
        df.withColumn("file_label", F.when(ok, label))
        .withColumn("source_year", F.when(ok, p["year"]))
        .withColumn("source_quarter", F.when(ok, p["quarter"]))
        .withColumn("layout", F.when(ok, layout))
        .withColumn("is_snapshot", F.coalesce(ok, F.lit(False)))
    )


def snapshot_rows(rows: DataFrame, path_col: str, first=FIRST_QUARTER, last=LAST_QUARTER) -> DataFrame:
    """Rows of the daily files in a range of quarters, with ``file_label``, ``source_year`` and ``source_quarter``.

    The same rules as ``with_path_parts``, for tables with many rows per file:
    a row costs one pattern match, and its label is cut out of the path.
    """
    path = F.col(path_col)
    name = F.substring_index(path, "/", -1)
    # The pattern also fits names that end in a line break behind ".csv".
    label = F.when(name.endswith(".csv"), F.left(name, F.length(name) - 4)).otherwise(F.regexp_extract(path, SNAPSHOT_PATTERN, 3))
    # The digits of the quarter folder stand in fixed places.
    year, quarter = F.substring(path, 9, 4).try_cast("int"), F.substring(path, 7, 1).try_cast("int")
    return rows.where(in_quarter_range(year, quarter, first, last) & path.rlike(SNAPSHOT_PATTERN)).select(
        *rows.columns,
        label.alias("file_label"),
        year.alias("source_year"),
        quarter.alias("source_quarter"),
    )


def in_quarter_range(year: Column, quarter: Column, first=FIRST_QUARTER, last=LAST_QUARTER) -> Column:
    """True when (year, quarter) lies in the inclusive range."""
    qi = quarter_index(year, quarter)
    return qi.between(quarter_index(*first), quarter_index(*last))


def quarters_in_range(first=FIRST_QUARTER, last=LAST_QUARTER) -> list[tuple[int, int]]:
    """All (year, quarter) pairs of an inclusive range, in order."""
    out = []
    y, q = first
    while (y, q) <= tuple(last):
        out.append((y, q))
        y, q = (y, q + 1) if q < 4 else (y + 1, 1)
    return out


def eligible_files_sql(first=FIRST_QUARTER, last=LAST_QUARTER) -> str:
    """SQL for the eligible-file listing over a ``snapshot_files`` table."""
    lo, hi = first[0] * 4 + first[1] - 1, last[0] * 4 + last[1] - 1
    pat = PATH_PATTERN
    return f"""
    SELECT path, file_label, source_year, source_quarter, layout, modified_at, header_line FROM (
      SELECT path, header_line, modified_at,
             regexp_extract(name, '^(.+)\\.csv$', 1) AS file_label,
             TRY_CAST(yr AS INTEGER) AS source_year, TRY_CAST(qt AS INTEGER) AS source_quarter,
             CASE WHEN inner_dir = '' THEN 'flat' WHEN inner_dir = outer_dir THEN 'nested'
                  WHEN inner_dir = outer_dir || ' ' THEN 'nested_space' END AS layout,
             name, outer_dir
      FROM (SELECT path, header_line, modified_at,
                   regexp_extract(path, '{pat}', 1) AS outer_dir,
                   regexp_extract(path, '{pat}', 2) AS qt,
                   regexp_extract(path, '{pat}', 3) AS yr,
                   regexp_extract(path, '{pat}', 4) AS inner_dir,
                   regexp_extract(path, '{pat}', 5) AS name
            FROM snapshot_files) s
    ) t
    WHERE outer_dir <> '' AND layout IS NOT NULL AND file_label <> '' AND NOT starts_with(name, '.')
      AND header_line IS NOT NULL
      AND source_year * 4 + source_quarter - 1 BETWEEN {lo} AND {hi}
    """
