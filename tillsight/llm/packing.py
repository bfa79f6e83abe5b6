"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling", 2024. Only documents longer than a
sequence are split. The three steps are :func:`chunk_documents`, :func:`pack_chunks` and :func:`assemble_sequences`.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.llm.corpus import materialize, sanitized_text
from tillsight.llm.tokenizing import SharedTokenizer
from tillsight.llm.words import as_binaries, split_segments, text_slices

SEQUENCE_TOKENS = 4096


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Leaf ``r`` holds ``r`` if some sequence has exactly that much capacity left, and 0 otherwise. Each
    internal node holds the maximum of its children. Lookups and updates therefore take O(log capacity)
    time, regardless of how many sequences are open.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence, opening a new one if needed, and return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._most_room[1] >= length:
            remaining = self._least_room_for(length)
            sequence_id = self._by_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining = self._capacity
            sequence_id = self._opened
            self._opened += 1
        if remaining > length:
            self._by_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self._capacity - remaining

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        value = remaining if self._by_room[remaining] else 0
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def chunk_documents(
    docs: DataFrame,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into chunks of ``capacity`` (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``,
    and ``ids`` as little-endian unsigned 32-bit integers. An empty or null text yields one chunk containing
    ``eos_id``. Input rows are not deduplicated. Other columns are ignored.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            ids, offsets = tokenizer.encoder().encode(sub_batch["text"], eos_id)
            bounds, doc_chunk_offsets = split_segments(offsets, capacity)
            doc_indices = np.repeat(
                np.arange(len(sub_batch)), np.diff(doc_chunk_offsets)
            )
            starts = bounds[:-1] - offsets[doc_indices]
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(doc_indices),
                    "piece": (starts // capacity).astype(np.int32),
                    "start": starts,
                    "length": np.diff(bounds),
                    "ids": as_binaries(ids, bounds),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, chunks_per_group: int = 25_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk. ``length`` must be between 1 and ``capacity``.

    Chunks are distributed round-robin into equal-sized groups, which preserves the corpus's length
    distribution and avoids key skew. Each group is packed as a stream, longest chunk first. Compared
    with global packing, this wastes about half a sequence per group. Ties on length are broken by
    ``doc_id`` and ``piece``. Sequence ids are unique but not consecutive.
    """
    staged = materialize(chunks.drop("sequence_id", "offset"))
    n_groups = max(1, -(-staged.count() // chunks_per_group))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sequences = None, None
        for batch in batches:
            assignments = np.empty((len(batch), 2), np.int64)
            lengths = batch["row"].field("length").to_numpy().tolist()
            for index, (group, length) in enumerate(
                zip(batch["group"].to_numpy().tolist(), lengths, strict=True)
            ):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(capacity)
                local_sequence_id, offset = sequences.place(length)
                assignments[index] = local_sequence_id * n_groups + group, offset
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": assignments[:, 0],
                    "offset": assignments[:, 1],
                }
            )

    # Every task attempt reads the materialized rows in the same order, so group assignment is stable across retries.
    grouped = staged.select(
        F.struct("*").alias("row"),
        (F.monotonically_increasing_id() % n_groups).alias("group"),
    )
    sort_keys = ["group", F.desc("row.length"), "row.doc_id", "row.piece"]
    output_schema = (
        StructType([grouped.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        grouped.repartition(n_groups, "group")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, output_schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids``, ``n_tokens``, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
