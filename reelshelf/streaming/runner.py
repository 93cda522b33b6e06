"""Write streams to snapshot tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelshelf.sources import files
from reelshelf.sources.snapshots import Snapshot
from reelshelf.sources.upserts import UpsertTable


def start_publishing(
    stream: DataFrame,
    target: str,
    apply_batch: Callable[[Snapshot, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `apply_batch` on each micro-batch and publishes to `target`.

    The batch id is committed together with the tables, so batches replayed after a restart are
    skipped. With a trigger `interval`, such as "1 minute", the query runs until stopped; otherwise
    it stops after processing all available data. Restarting resumes from the checkpoint.
    """
    spark = stream.sparkSession
    snapshot = Snapshot(spark, target)
    checkpoint = f"{snapshot.folder}/_checkpoint"
    if "batch_id" in snapshot.notes and not files.exists(spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so the stream can't tell where it stopped"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > snapshot.notes.get("batch_id", -1):
            apply_batch(snapshot, batch)
            snapshot.publish(batch_id=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)


@dataclass(frozen=True)
class DeduplicationLog:
    """A table that records each processed response's `seq` for deduplication across batches.

    Small parts are compacted as they accumulate. Each part stores its min and max `seq`, so a
    batch is checked only against the parts that overlap its range.
    """

    snapshot: Snapshot
    table: str

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the rows of `batch` whose `seq` was not recorded by an earlier batch."""
        if self.table not in self.snapshot:
            return batch
        min_seq, max_seq = batch.agg(F.min("seq"), F.max("seq")).first()
        overlapping_parts = [
            part
            for part in self.snapshot.parts(self.table)
            if part.overlaps(min_seq, max_seq)
        ]
        seen = self.snapshot.read(self.table, overlapping_parts).filter(
            F.col("seq").between(min_seq, max_seq)
        )
        return batch.join(seen, "seq", "left_anti")

    def add(self, df: DataFrame, **options: Any) -> None:
        """Append `df` to the log. `options` are passed to `Snapshot.write`."""
        log_table = UpsertTable(
            self.snapshot, self.table, merge=lambda distinct_df: distinct_df
        )
        log_table.upsert(df, bounds_of="seq", **options)
