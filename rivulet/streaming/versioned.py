"""Exactly-once table versions written from Structured Streaming micro-batches.

``foreachBatch`` hands each micro-batch to ``apply(batch, previous_path,
new_path)``, which writes the next full version of the table to a fresh folder.
A one-row commit record per micro-batch is appended afterwards. When a query
restarts from its checkpoint and replays a micro-batch whose commit record
exists, the batch is skipped, so nothing is applied twice; a batch that failed
before its commit is applied again from the same previous version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Apply = Callable[[DataFrame, "str | None", str], None]


class VersionedTable:
    """Committed versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.log)
        except Exception:
            return None

    def last(self) -> tuple[int, str] | None:
        log = self._commits()
        if log is None:
            return None
        row = log.orderBy(F.desc("batch_id")).limit(1).collect()
        return (row[0].batch_id, row[0].path) if row else None

    def commit(self, batch_id: int, path: str) -> None:
        self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string").write.mode(
            "append"
        ).parquet(self.log)

    def read(self) -> DataFrame:
        last = self.last()
        if last is None:
            raise ValueError(f"no committed version under {self.root}")
        return self.spark.read.parquet(last[1])


def run_versioned(
    stream: DataFrame, table: VersionedTable, apply: Apply, checkpoint: str
) -> VersionedTable:
    """Drain ``stream`` (available-now trigger) into committed table versions."""

    def each(batch: DataFrame, batch_id: int) -> None:
        last = table.last()
        if last is not None and last[0] >= batch_id:
            return
        new_path = f"{table.root}/v{batch_id:06d}"
        apply(batch, last[1] if last else None, new_path)
        table.commit(batch_id, new_path)

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table
