"""Numbered Parquet snapshots of a table kept by a stream, one per micro-batch.

Each micro-batch reads the newest complete snapshot older than itself, merges its rows in
and writes snapshot ``v=<batch id>``. A batch that is replayed after a failure reads the
same older snapshot and overwrites its own number, so replays are idempotent; a snapshot
counts only once Spark's commit has written its ``_SUCCESS`` marker. Every snapshot is
materialized files, which also cuts the lineage between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.sources import paths


class SnapshotTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of the complete snapshots, oldest first."""
        names = [n for n in paths.children(spark, self.root) if n.startswith("v=")]
        return sorted(int(n[2:]) for n in names if paths.is_complete(spark, f"{self.root}/{n}"))

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest complete snapshot (older than ``before`` when given), or None."""
        vs = [v for v in self.versions(spark) if before is None or v < before]
        return spark.read.parquet(self.path(vs[-1])) if vs else None

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))


def run_merge_stream(stream: DataFrame, table: SnapshotTable, merge, checkpoint: str) -> None:
    """Drive ``stream`` to the end of its input, merging each micro-batch into ``table``.

    ``merge(previous, batch)`` returns the new table contents; ``previous`` is None for the
    first batch. The query is checkpointed, so a restart neither loses nor repeats input.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table.write(merge(table.read(spark, before=batch_id), batch), batch_id)

    query = (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_state_stream(aggregated: DataFrame, table: SnapshotTable, checkpoint: str) -> None:
    """Drive a streaming aggregation to the end of its input, writing its full result per batch.

    The aggregation's state lives in Spark's state store under ``checkpoint``; in complete
    output mode each micro-batch hands over the whole current result, which becomes snapshot
    ``v=<batch id>``. A replayed batch rewrites the same snapshot.
    """

    def step(result: DataFrame, batch_id: int) -> None:
        table.write(result, batch_id)

    query = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
