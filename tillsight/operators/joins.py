"""Skew-tolerant joins and aggregations of payments by customer or product."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.operators.sizing import (
    estimate_aggregation_tasks,
    is_broadcast_enabled,
    fits_broadcast,
    fits_hash_join,
)
from tillsight.session import create_small_dataframe
from tillsight.sources.workspace import stage

# Fraction of rows sampled to detect hot keys. The sample only determines salt counts; every row is joined.
_PROBE_SAMPLE_FRACTION = 0.02

# Caps both the number of hot keys and the number of dimension rows replicated for them.
_MAX_SLICES = 100_000

# The Bloom filter uses 16 bits per key, up to 64 MB. Beyond that its false positive rate increases.
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 64
_MAX_BLOCKS = 2**19

# Bytes of fact data that a task buffers at a time during serialization or deserialization.
_CHUNK_BYTES = 32 * 2**20


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    row_id: str = "transaction_id",
    probe: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Left or inner join a fact table to a dimension that has one row per key.

    A dimension under the session's broadcast threshold is broadcast, and a larger one falls
    back to :func:`salted_join`.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return salted_join(facts, dimension, [key], how, row_id, probe, wide)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str = "left",
    row_id: str = "transaction_id",
    probe: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Perform a left or inner shuffle join, salting hot keys (including null) to prevent partition skew.

    Fact rows with a hot key are salted by ``row_id``, and the dimension row is replicated once per salt.
    AQE skew join handling is not a substitute: it does not apply to joins with an aggregate.

    Detecting hot keys requires a scan of the key columns. If the facts are expensive to compute, pass
    a cheaper DataFrame with a similar key distribution as ``probe``.

    Sorting ``wide`` facts would spill to disk, so they use a shuffle hash join if the dimension fits.
    """
    left, right, join_keys = _salt_join_inputs(facts, dimension, keys, row_id, probe)
    if wide and fits_hash_join(dimension):
        right = right.hint("shuffle_hash")
    return left.join(right, join_keys, how).drop("_salt")


def packed_lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, row_id: str = "transaction_id"
) -> DataFrame:
    """Return the rows of a left :func:`lookup_join`, for wide, flat facts whose columns are all needed downstream.

    In a row-based shuffle, such rows take several times their stored size. This join shuffles each
    partition's facts as compressed Parquet buffers, trading CPU time for less disk and network I/O.
    """
    if fits_broadcast(dimension) or not fits_hash_join(dimension):
        return lookup_join(facts, dimension, key, row_id=row_id)
    cast_dimension = dimension.withColumn(
        key, F.col(key).try_cast(facts.schema[key].dataType)
    )
    left, right, join_keys = _salt_join_inputs(
        facts, cast_dimension, [key], row_id, None
    )
    output_schema = (
        left.join(right, join_keys, "left").drop("_salt").schema.toNullable()
    )
    fact_schema, dimension_schema = (
        to_arrow_schema(df.schema.toNullable()) for df in (left, right)
    )
    num_buckets = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def serialize_input(df: DataFrame, is_fact: bool) -> DataFrame:
        bucketed = df.withColumn(
            "_bucket", F.pmod(F.hash(*join_keys), F.lit(num_buckets))
        )
        return bucketed.mapInArrow(
            _serialize_buckets, "_bucket int, pack binary"
        ).withColumn("is_fact", F.lit(is_fact))

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimension_table = dimension_schema.empty_table()
        for is_fact, serialized_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("is_fact"),
        ):
            for chunk in _iter_chunks(
                batch
                for row in serialized_rows
                for batch in _deserialize_bucket(row["pack"])
            ):
                if is_fact:
                    joined = chunk.cast(fact_schema).join(
                        dimension_table,
                        join_keys,
                        join_type="left outer",
                        use_threads=False,
                    )
                    yield from joined.select(output_schema.names).to_batches()
                else:
                    dimension_table = pa.concat_tables(
                        [dimension_table, chunk.cast(dimension_schema)]
                    )

    # Each task handles one bucket: it loads the bucket's dimension rows into memory, then streams the facts.
    combined = (
        serialize_input(right, False)
        .union(serialize_input(left, True))
        .repartitionById(num_buckets, "_bucket")
    )
    return combined.sortWithinPartitions("is_fact").mapInArrow(
        join_partition, output_schema
    )


def _serialize_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        buckets, counts = np.unique(chunk["_bucket"].to_numpy(), return_counts=True)
        sorted_chunk = chunk.sort_by("_bucket").drop_columns("_bucket")
        payloads = []
        for end, count in zip(counts.cumsum(), counts):
            sink = pa.BufferOutputStream()
            pq.write_table(
                sorted_chunk.slice(end - count, count),
                sink,
                compression="zstd",
                write_statistics=False,
            )
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {"_bucket": buckets, "pack": pa.array(payloads, pa.binary())}
        )


def _deserialize_bucket(payload: bytes) -> Iterator[pa.RecordBatch]:
    return pq.ParquetFile(pa.BufferReader(payload)).iter_batches(use_threads=False)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _salt_join_inputs(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    row_id: str,
    probe: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and their join keys, adding a ``_salt`` column if any key is hot."""
    # Equal numbers of different types hash differently, so cast keys to the fact table's types before hashing.
    fact_types = dict(facts.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(fact_types[key]) for key in keys))
    hot_keys = _find_hot_keys(facts if probe is None else probe, key_hash)
    if not hot_keys:
        return facts, dimension, keys

    salt_counts = F.broadcast(
        create_small_dataframe(
            facts.sparkSession, hot_keys, "_key_hash long, _salts int"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(salt_counts, key_hash == F.col("_key_hash"), "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    left = add_salt(facts, F.pmod(F.hash(row_id), num_salts))
    right = add_salt(dimension, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left, right, [*keys, "_salt"]


def anti_join_large_table(df: DataFrame, large_table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is absent from a much larger table.

    A plain anti join always shuffles the large table. Finding the matches with a semi join first lets
    Spark broadcast ``df``, when it is small enough, and only scan the large table.
    """
    matches = large_table.select(key).join(df, key, "left_semi")
    return df.join(matches, key, "left_anti").select(*df.columns)


def split_by_bloom_filter(
    table: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows whose key may occur in ``keys_df`` and rows whose key definitely does not.

    The table is scanned against a bounded-size Bloom filter, not shuffled. The first DataFrame has every match
    and some false positives, so an exact join must follow. If broadcasting is disabled, it is the whole table.
    Otherwise its scan skips stored data outside the key range of ``keys_df``.
    """
    if not is_broadcast_enabled(table):
        return table, table.limit(0)
    cast_key = F.col(key).try_cast(table.schema[key].dataType)
    key_count, min_key, max_key = keys_df.agg(
        F.approx_count_distinct(cast_key), F.min(cast_key), F.max(cast_key)
    ).first()
    num_blocks = min(key_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    key_hash = F.xxhash64(cast_key)
    block = F.shiftrightunsigned(key_hash, 24) % num_blocks
    word = F.pmod(key_hash, F.lit(_WORDS_PER_BLOCK)).cast("int")
    mask = F.lit(0).cast("long")
    for shift in (6, 12, 18):
        bit_position = (F.shiftrightunsigned(key_hash, shift) % 64).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )

    key_masks = keys_df.select(
        block.alias("_block"), word.alias("word"), mask.alias("mask")
    )
    words = [
        F.bit_or(F.when(F.col("word") == index, F.col("mask")).otherwise(0))
        for index in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = stage(
        key_masks.groupBy("_block").agg(F.array(*words).alias("_words"))
    )
    joined = table.join(F.broadcast(bloom_filter), block == F.col("_block"), "left")
    may_match = _is_null_or_between(F.col(key), min_key, max_key) & F.get(
        "_words", word
    ).bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(may_match).select(*table.columns), joined.where(
        ~may_match
    ).select(*table.columns)


def _is_null_or_between(
    value: Column, lower_bound: object, upper_bound: object
) -> Column:
    """Build a range predicate from collected bounds that can be pushed down to Parquet. It never evaluates to null."""
    if lower_bound is None:
        return value.isNull()
    # Invalid UTF-8 is collected with replacement characters, so it no longer sorts like the stored value.
    if "\ufffd" in f"{lower_bound}{upper_bound}":
        return F.lit(True)
    return value.isNull() | value.between(lower_bound, upper_bound)


def aggregate_by_key(facts: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``facts.groupBy(key).agg(*aggregates)`` with per-task memory independent of key cardinality.

    With millions of keys, a scan task rarely sees the same key twice, so map-side aggregation would hold
    nearly every row in a hash table. The facts are repartitioned by key first, with more partitions for
    larger inputs. Only hot keys use map-side aggregation, since they would skew a partition.

    The partition count is estimated from the size of the facts, so pass only the required columns.
    """
    num_partitions = estimate_aggregation_tasks(facts)
    if num_partitions == 1:
        return facts.groupBy(key).agg(*aggregates)
    key_hash = F.xxhash64(key)
    is_hot = key_hash.isin(
        [hot_hash for hot_hash, _ in _find_hot_keys(facts, key_hash, num_partitions)]
    )
    non_hot_result = (
        facts.where(~is_hot)
        .repartition(num_partitions, key)
        .groupBy(key)
        .agg(*aggregates)
    )
    return non_hot_result.union(facts.where(is_hot).groupBy(key).agg(*aggregates))


def _find_hot_keys(
    facts: DataFrame, key_hash: Column, num_partitions: int | None = None
) -> list[tuple[int, int]]:
    """Return each hot key's hash and a salt count proportional to its share of the rows."""
    num_slices = min(
        8
        * (
            num_partitions
            or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
        _MAX_SLICES,
    )
    key_counts = (
        facts.sample(_PROBE_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    num_salts = F.floor(
        F.col("count") * num_slices / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = key_counts.select("hash", num_salts.alias("salts")).where(
        F.col("salts") > 1
    )
    return [tuple(row) for row in hot_keys.collect()]
