"""A restart-safe sink for running aggregates.

Each micro-batch appends the rows it changed to ``<folder>/batch_id=<n>``; the
current table is the newest row per key. A batch replayed after a failure writes
the same rows under the same batch id, which the reader de-duplicates, so the
sink is exactly-once without ever deleting files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def append_changes(folder: str):
    """A ``foreachBatch`` function appending each batch's changed rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").partitionBy("batch_id").parquet(folder)
    return write


def _latest_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot of ``folder`` and the last batch id it covers."""
    try:
        snaps = spark.read.parquet(folder + "_snapshots")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e) or "UNABLE_TO_INFER" in str(e):
            return None, -1
        raise
    upto = snaps.agg(F.max("upto")).first()[0]
    return snaps.where(F.col("upto") == upto).drop("upto"), upto


def ensure_table(rows: DataFrame, folder: str) -> None:
    """Let readers find ``folder`` when no batch had rows: append a batch without any."""
    empty = rows.sparkSession.createDataFrame([], rows.schema)
    empty.coalesce(1).write.mode("append").parquet(folder + "/batch_id=-1")


def current_rows(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The newest row per key: the latest snapshot plus all batches written after it."""
    snapshot, upto = _latest_snapshot(spark, folder)
    changes = spark.read.parquet(folder).where((F.col("batch_id") > upto) & (F.col("batch_id") >= 0)).distinct()
    if snapshot is not None:
        changes = snapshot.withColumn("batch_id", F.lit(upto).cast("bigint")).unionByName(changes)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def compact(spark: SparkSession, folder: str, keys: list[str]) -> None:
    """Write the current rows as a new snapshot covering every batch so far.

    Readers then skip the batches the snapshot covers (partition pruning on
    ``batch_id``). Snapshots are new folders; nothing is replaced or deleted.
    """
    upto = spark.read.parquet(folder).agg(F.max("batch_id")).first()[0]
    _, covered = _latest_snapshot(spark, folder)
    if upto is None or upto < 0 or upto <= covered:
        return
    current_rows(spark, folder, keys).write.mode("errorifexists").parquet(f"{folder}_snapshots/upto={upto}")


def run_available(query_builder, checkpoint: str, folder: str, output_mode: str = "update") -> None:
    """Run a streaming DataFrame over all data available now, then stop.

    Progress and aggregation state live in ``checkpoint``; running it again later
    continues from there with only new input.
    """
    q = (query_builder.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(append_changes(folder))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    ensure_table(query_builder, folder)
