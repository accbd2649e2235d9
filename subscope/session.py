"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "subscope") -> SparkSession:
    """A local session tuned for small tables; clusters bring their own configuration."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that the session names for checkpoints, created on demand.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) is used as is.
    When neither is set, a ``checkpoints`` folder under the SQL warehouse is
    registered as the checkpoint folder, so the cluster's shared storage is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        conf_dir = warehouse.rstrip("/") + "/checkpoints"
    sc.setCheckpointDir(conf_dir)
    return (sc.getCheckpointDir() or conf_dir).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and continue from the copy.

    Used for small aggregated tables (one row per series and day) that several
    later steps read: they are computed once, and lineage is cut so a lost
    executor never forces the event scan to be replayed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
