"""Read and write a corpus as Simple-8b encoded token ids, sorted by ``doc_id``.

A token store is a directory with two tables:

- ``shards``: one file per ``doc_id`` range and one record per document. A record holds the document's
  ``words`` and ``escapes`` as little-endian integers (see :mod:`tillsight.llm.simple8b`), the offsets of each
  256-token block into both, its ``n_tokens``, and its ``position`` (the token offset within its ``shard``).
- ``index``: the global token offset of each shard. It is written last and serves as the completion marker.

Records are stored as Parquet, so Spark's output committer excludes files from failed or duplicate task
attempts, any file system is supported, and a filter on ``doc_id`` skips non-matching shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm import simple8b
from tillsight.llm.corpus import sanitized_text
from tillsight.llm.tokenizing import SharedTokenizer
from tillsight.llm.words import (
    as_binaries,
    as_lists,
    split_segments,
    from_binaries,
    lengths_to_offsets,
    text_slices,
)
from tillsight.sources.tables import load_table, table_path

IDS_PER_BLOCK = 256

_RECORD_SCHEMA = (
    "doc_id long, shard int, position long, n_tokens long, "
    "words binary, escapes binary, word_offsets array<int>, escape_offsets array<int>"
)
_INDEX_SCHEMA = "shard int, ids_before long"
_DECODED_SCHEMA = "doc_id long, shard int, position long, n_tokens long, ids binary"

# Small row groups let readers split a shard across tasks and keep memory usage low.
_ROW_GROUP_BYTES = 16 * 2**20


def write_token_store(
    docs: DataFrame, store_dir: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each text, append ``end_id``, and write a new token store. Fails if the store already exists.

    Empty or null text is stored as ``end_id`` alone. Null ``doc_id`` values sort first. Rows with a duplicate
    ``doc_id`` are all stored, ordered by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position = tokenizer.encoder(), 0
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            ids, offsets = encoder.encode(chunk["text"], end_id)
            spans = {"position": position + offsets[:-1], "n_tokens": np.diff(offsets)}
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    **spans,
                    **_encode_columns(ids, offsets),
                }
            )
            position += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    records = sorted_texts.select(
        "doc_id", F.spark_partition_id().alias("shard"), "text"
    ).mapInArrow(encode_shard, _RECORD_SCHEMA)
    records.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        table_path(store_dir, "shards")
    )

    shard_sizes = (
        load_table(spark, store_dir, "shards", _RECORD_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"))
    )
    ids_before = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    shard_sizes.select("shard", ids_before.alias("ids_before")).write.parquet(
        table_path(store_dir, "index")
    )


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: range | None = None
) -> DataFrame:
    """Read and decode a token store, optionally filtered to a ``doc_id`` range.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["words"])
        ):
            ids = as_binaries(
                simple8b.decode(records_to_blocks(chunk)),
                lengths_to_offsets(chunk["n_tokens"].to_numpy()),
            )
            yield chunk.select(
                ["doc_id", "shard", "position", "n_tokens"]
            ).append_column("ids", ids)

    records = load_table(spark, store_dir, "shards", _RECORD_SCHEMA)
    if doc_ids is not None:
        records = records.filter(
            F.col("doc_id").between(doc_ids.start, doc_ids.stop - 1)
        )
    # The index has only one row per write task, so it is small enough to broadcast.
    index = F.broadcast(load_table(spark, store_dir, "index", _INDEX_SCHEMA))
    start = F.col("ids_before") + F.col("position")
    decoded = records.mapInArrow(decode_batches, _DECODED_SCHEMA).join(index, "shard")
    return decoded.select("doc_id", start.alias("start"), "n_tokens", "ids")


def records_to_blocks(records: pa.RecordBatch) -> simple8b.Blocks:
    """Convert stored records to Simple-8b blocks for full or selective decoding."""
    id_offsets, doc_block_offsets = split_segments(
        lengths_to_offsets(records["n_tokens"].to_numpy()), IDS_PER_BLOCK
    )
    words, doc_word_offsets = from_binaries(records["words"], simple8b.WORD)
    escapes, doc_escape_offsets = from_binaries(records["escapes"], simple8b.ESCAPE)

    def to_absolute_offsets(column: str, doc_offsets: np.ndarray) -> np.ndarray:
        relative_offsets = records[column].flatten().to_numpy()
        return np.append(
            relative_offsets + np.repeat(doc_offsets[:-1], np.diff(doc_block_offsets)),
            doc_offsets[-1],
        )

    return simple8b.Blocks(
        words,
        escapes,
        id_offsets,
        to_absolute_offsets("word_offsets", doc_word_offsets),
        to_absolute_offsets("escape_offsets", doc_escape_offsets),
    )


def _encode_columns(ids: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode token ids as Simple-8b record columns, with ``offsets`` marking the document boundaries."""
    id_offsets, doc_block_offsets = split_segments(offsets, IDS_PER_BLOCK)
    blocks = simple8b.encode(ids, id_offsets)

    def to_relative_offsets(absolute_offsets: np.ndarray) -> pa.Array:
        relative_offsets = absolute_offsets[:-1] - np.repeat(
            absolute_offsets[doc_block_offsets[:-1]], np.diff(doc_block_offsets)
        )
        return as_lists(relative_offsets.astype(np.int32), doc_block_offsets)

    return {
        "words": as_binaries(blocks.words, blocks.word_offsets[doc_block_offsets]),
        "escapes": as_binaries(
            blocks.escapes, blocks.escape_offsets[doc_block_offsets]
        ),
        "word_offsets": to_relative_offsets(blocks.word_offsets),
        "escape_offsets": to_relative_offsets(blocks.escape_offsets),
    }
