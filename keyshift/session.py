"""Session settings the library relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a migration session should carry.  Adaptive execution re-plans
# joins at run time (broadcasting id maps that prove small, splitting skewed
# partitions such as a department holding a third of all employees).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# Removes a query's shuffle files when it ends, not when its plan is collected as garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; lineage is cut there.

    The folder must be visible to every executor (HDFS, object storage or a
    shared mount).  It is read from ``spark.checkpoint.dir`` or from the
    SparkContext.  Only a local-mode session (one machine, as in tests) with
    neither set gets a fresh scratch folder; on a cluster that is an error.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
    )


def new_folder(spark: SparkSession, kind: str) -> str:
    """The name of a folder nobody uses yet, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/keyshift-{kind}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df, label: str = "stage"):
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage of iterative plans (each round of a graph walk
    builds on the last) and pins non-deterministic results, at the cost of
    one write.  A lost executor then recomputes from the written files, not
    from the start of the iteration.  The shuffle files behind it are removed as
    soon as it is written.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
