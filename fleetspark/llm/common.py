"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.shipping import ship_by_value
from fleetspark.session import work_dir

# A word, for every operator that counts or compares white-space separated words.
WORD = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER_BYTES = bytes.maketrans(UPPER.encode(), LOWER.encode())


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table to the cluster's shared folder and read it back.

    Later steps then start from files that survive lost executors, and the
    table is computed once however often they read it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reading_tasks(files: DataFrame) -> int:
    """Tasks in which to read files named by a table's rows: one for each, up to a few for each core.

    Left to itself, Spark sees a small table and reads all files in one task.
    """
    return max(1, min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism))


def row_hash(df: DataFrame) -> Column:
    """A hash of the whole row, to order rows that tie on everything else."""
    plain = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    return F.xxhash64(*plain) if plain else F.lit(0).cast("long")


def carried(batch: pa.RecordBatch, names: list[str]) -> pa.StructArray:
    """Some columns of a batch as one struct, so that their names cannot clash with an operator's own."""
    return pa.StructArray.from_arrays([batch[name] for name in names], names)


def struct_type(df: DataFrame, names: list[str]) -> str:
    """The SQL type of such a struct."""
    return df.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row")).schema["row"].dataType.simpleString()


def lower_ascii(column: Column) -> Column:
    return F.translate(column, UPPER, LOWER)


ship_by_value(__name__)
