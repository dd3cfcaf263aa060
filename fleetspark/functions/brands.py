"""Brand classification of drive model text.

A model's brand is decided by ordered, case-sensitive prefix rules on the
untrimmed model text; the first rule that matches wins and anything else,
including a null model, is the default label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brand rules in priority order: (label, model prefixes that give the label).
BRAND_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("CT", ("CT",)),
    ("DELLBOSS", ("DELLBOSS",)),
    ("HGST", ("HGST",)),
    ("Seagate", ("Seagate", "ST")),
    ("TOSHIBA", ("TOSHIBA",)),
    ("WDC", ("WDC",)),
)
# Label for models that match no rule, null included.
DEFAULT_BRAND = "Others"

BRAND_LABELS: tuple[str, ...] = tuple(label for label, _ in BRAND_RULES) + (DEFAULT_BRAND,)


def brand_of(model: Column | str, rules=BRAND_RULES, default: str = DEFAULT_BRAND) -> Column:
    """Brand label of a model column, as one CASE expression (stays in codegen)."""
    col = F.col(model) if isinstance(model, str) else model
    expr = None
    for label, prefixes in rules:
        cond = None
        for prefix in prefixes:
            c = col.startswith(prefix)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    # startswith on a null model is null, so a null model falls through to the default.
    return expr.otherwise(F.lit(default))


def classify_brand(df, model_col: str = "model", out_col: str = "model_prefix", rules=BRAND_RULES,
                   default: str = DEFAULT_BRAND):
    """Add the brand label of ``model_col`` as ``out_col``."""
    return df.withColumn(out_col, brand_of(model_col, rules, default))


def brand_case_sql(model: str = "model") -> str:
    """The same rules as a SQL CASE expression, for SQL cross-checks."""
    parts = []
    for label, prefixes in BRAND_RULES:
        cond = " OR ".join(f"starts_with({model}, '{p}')" for p in prefixes)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{DEFAULT_BRAND}' END"
