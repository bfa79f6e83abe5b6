"""Tables written in numbered batches by a streaming query or an incremental job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.session import create_small_dataframe
from tillsight.sources import files

# Maximum number of lookup keys to broadcast, and the number of hash buckets they are mapped to first.
_MAX_BROADCAST_KEYS = 2**17
_KEY_HASHES = 2**22

# Each task holds its partition of the lookup keys in a hash table, which cannot spill.
_KEYS_PER_TASK = 2**18


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table with one ``batch=N`` partition for each batch.

    A retried batch overwrites its own partition, which gives exactly-once writes.
    Batch IDs are consecutive and start at 0. ``schema`` is a DDL string.
    """

    spark: SparkSession
    path: str
    schema: str

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        names = files.list_names(self.spark, self.path)
        last_id = max(
            (
                int(name.removeprefix("batch="))
                for name in names
                if name.startswith("batch=")
            ),
            default=0,
        )
        return (
            last_id + 1
            if files.is_complete(self.spark, self._folder(last_id))
            else last_id
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame that reads its partition."""
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]
        files.create_overwrite_writer(
            self._to_store(df.select(*columns), batch_id), self._folder(batch_id)
        ).save()
        return self.read_batch(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch ID."""
        return self._scan(range(self.batch_count() if before is None else before)).drop(
            "batch"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan([batch_id]).drop("batch")

    def _to_store(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, batch long"
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return (
            reader.parquet(*map(self._folder, batch_ids))
            if batch_ids
            else create_small_dataframe(self.spark, [], schema)
        )


@dataclass(frozen=True)
class KeyedBatchTable(BatchTable):
    """A batch table with upsert semantics: a batch's rows replace all earlier rows with the same key.

    A batch writes only changed rows. Every ``merge_every``-th batch compacts the table into a full snapshot,
    so readers can skip earlier batches. ``merge_every`` must not change for the lifetime of a table.
    """

    keys: Sequence[str]
    merge_every: int = 20

    def __post_init__(self):
        if self.merge_every < 2:
            raise ValueError("a merge takes at least two batches")

    def read(self, before: int | None = None) -> DataFrame:
        return self._newest(
            self._versions(self.batch_count() if before is None else before)
        )

    def matching(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the latest rows before the given batch ID for the keys in ``lookup_df``.

        Small key sets are broadcast to pre-filter the table before any shuffle. Large ones stay on the executors.
        The keys are the build side of the join, so only versions of matching rows are buffered and sorted.
        """
        if not before:
            return self.read(before)
        join_key = F.struct(*self.keys)
        versions = self._versions(before)
        key_count = lookup_df.count()
        if key_count <= _MAX_BROADCAST_KEYS:
            hashes = F.broadcast(
                lookup_df.select(self._key_hash().alias("wanted")).distinct()
            )
            versions = versions.join(
                hashes, self._key_hash() == F.col("wanted"), "left_semi"
            )
        num_partitions = max(
            key_count // _KEYS_PER_TASK + 1,
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )
        # An implicit cast in the join would reshuffle the keys to the session's shuffle partition count.
        typed_key = join_key.cast(versions.select(join_key).schema[0].dataType)
        keys_df = (
            lookup_df.select(typed_key.alias("wanted"))
            .repartition(num_partitions, "wanted")
            .hint("shuffle_hash")
        )
        return self._newest(
            versions.join(keys_df, join_key == F.col("wanted"), "left_semi")
        )

    def _to_store(self, df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id and batch_id % self.merge_every == 0:
            return self._newest(
                self._versions(batch_id).unionByName(
                    df.withColumn("batch", F.lit(batch_id))
                )
            )
        return df

    def _key_hash(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        key_hash = F.xxhash64(
            *(F.col(key).cast(schema[key].dataType) for key in self.keys)
        )
        return F.pmod(key_hash, F.lit(_KEY_HASHES)).cast("int")

    def _versions(self, before: int) -> DataFrame:
        start_id = max(before - 1, 0) // self.merge_every * self.merge_every
        # Older releases stored a key_hash column, and their compactions after the first may be partial snapshots.
        if (
            start_id > self.merge_every
            and "key_hash" in self.spark.read.parquet(self._folder(start_id)).columns
        ):
            start_id = self.merge_every
        return self._scan(range(start_id, before))

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age", "batch")
        )


@dataclass(frozen=True)
class SnapshotTable(BatchTable):
    """A small table that stores a full snapshot per batch. Reads return the latest committed snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(
            range(self.batch_count() if before is None else before)[-1:]
        ).drop("batch")
