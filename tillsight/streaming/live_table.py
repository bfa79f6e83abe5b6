"""A streaming query paired with the output table it maintains."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillsight.session import using_settings

# Late rows must be counted, so no stream sets a watermark. Use RocksDB because the state outgrows the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so start queries one at a time to keep their overrides isolated.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a streaming query.

    ``store`` receives each micro-batch of ``changes`` and its batch ID; ``read`` returns the current table.
    Progress is checkpointed under ``folder``, so a restart resumes where the query stopped.
    The in-flight batch is then reprocessed, so ``store`` must be idempotent.
    """

    changes: DataFrame
    folder: str
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start the query. ``trigger`` is passed to Spark, e.g. ``processingTime="1 minute"``.

        The number of state partitions is fixed on the first start; it defaults to the session's
        shuffle partitions.
        """
        writer = self.changes.writeStream.outputMode("update").foreachBatch(self.store)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with _QUERY_START_LOCK, using_settings(
            self.changes.sparkSession, {**_STATE_SETTINGS, **shuffle_settings}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep only the first row per key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )
