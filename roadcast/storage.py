"""Where jobs write their tables.

Jobs that publish a table, keep a checkpoint or cut lineage write below the
shared folder that the cluster names in ``spark.checkpoint.dir``. Each run
takes a fresh sub-folder, so a job never overwrites or deletes anything it did
not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``; falls back to the SparkContext's
    checkpoint directory. Raises when neither is set: a machine-local default
    would silently lose data when an executor is lost.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/roadcast/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return the table read back.

    The write fails if the path already exists, so nothing is ever replaced.
    Reading the written table back also cuts the lineage of ``df``. Its schema is that of
    ``df``, so that a table without rows keeps its columns.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or one without rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish(df: DataFrame, job: str, partition_by: list[str] | None = None,
            order_by: list[str] | None = None) -> DataFrame:
    """Write a job's result to a fresh run folder and return it, sorted if asked."""
    spark = df.sparkSession
    out = write_table(df, new_run_folder(spark, job) + "/result", partition_by)
    out = out.select(*df.columns)
    return out.orderBy(*order_by) if order_by else out


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder.

    Uses the SparkContext's checkpoint directory; when only ``spark.checkpoint.dir``
    is configured, the context is pointed at that folder first.
    """
    spark = df.sparkSession
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_folder(spark) + "/checkpoints")
    except Exception:  # Spark Connect manages checkpoint storage itself
        pass
    return df.checkpoint(eager=True)
