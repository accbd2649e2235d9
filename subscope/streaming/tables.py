"""Small helpers for tables that streaming jobs maintain in storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def replace_partitions(df: DataFrame, target: str, partition_col: str) -> None:
    """Overwrite only the partitions of ``target`` present in ``df``.

    ``df`` is first written completely to a staging folder created for this
    call, so it may be derived from ``target`` itself; the staging folder is
    removed afterwards.
    """
    spark = df.sparkSession
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(staging)
    try:
        staged = spark.read.parquet(staging)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(target))
    finally:
        fs, hpath = _fs(spark, staging)
        if fs.exists(hpath):
            fs.delete(hpath, True)
