"""Column expressions shared by every job: brand rules, date parsing, path rules."""

from fleetspark.functions.brands import BRAND_RULES, DEFAULT_BRAND, BRAND_LABELS, brand_of
from fleetspark.functions.dates import parse_snapshot_date, file_day
from fleetspark.functions.paths import FIRST_QUARTER, LAST_QUARTER, quarter_index

__all__ = [
    "BRAND_RULES",
    "DEFAULT_BRAND",
    "BRAND_LABELS",
    "brand_of",
    "parse_snapshot_date",
    "file_day",
    "FIRST_QUARTER",
    "LAST_QUARTER",
    "quarter_index",
]
