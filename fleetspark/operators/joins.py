"""Joins against lookup sides such as file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with a side that is usually small.

    Spark broadcasts it where its size in bytes allows that, and shuffles both
    sides where it does not.
    """
    return big.join(small, on, how)
