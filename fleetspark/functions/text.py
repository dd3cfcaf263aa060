"""Text normalisation of model names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTER_SPACE = r"^\s+|\s+$"


def canonical_model(model: Column | str) -> Column:
    """Model text without leading and trailing white space, upper-cased."""
    c = F.col(model) if isinstance(model, str) else model
    return F.upper(F.regexp_replace(c, OUTER_SPACE, ""))


def canonical_model_sql(model: str = "model") -> str:
    return f"upper(regexp_replace({model}, '^\\s+|\\s+$', '', 'g'))"
