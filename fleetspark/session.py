"""Session settings and the shared work folder.

Jobs that cut lineage or keep intermediate tables write them below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for file timestamps, AQE for runtime re-planning
# (coalescing small shuffles, splitting skewed join partitions).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Snapshot lines are stored in about 20 bytes each and take ten times that and more in memory, so tasks get
    # smaller shares than Spark's 128 MB of files and 64 MB of shuffled rows: those are millions of lines.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh temporary folder (there is
    only one machine); on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d and not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    if not d and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetspark-checkpoints-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return d.rstrip("/")


def materialize(df, name: str = "table"):
    """Write a small derived table below the shared checkpoint folder and read it back.

    Used for the file listing: it fixes the listing for the rest of the job,
    survives lost executors, and keeps the listing's path predicates from
    being copied onto the raw-row scan through the join key (the optimizer
    infers filters across equi-joins, and a checkpoint keeps the original
    plan's constraints; a fresh scan has none).
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/fleetspark/{name}-{uuid.uuid4().hex[:12]}"
