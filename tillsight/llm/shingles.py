"""Build shingle sets ordered by ascending document frequency, for adaptive prefix filtering.

Exploding to one row per shingle would shuffle many times the corpus size. Instead, distinct texts are
hash-partitioned into groups ("packs") of a few megabytes. Each pack's shingle counts are shuffled as
binary arrays to aggregation buckets, which return a one-byte frequency per shingle. Packs and buckets
grow in number rather than size as the corpus grows, and even a hot shingle costs only one entry per pack.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm.words import (
    Words,
    as_binaries,
    from_binaries,
    lengths_to_offsets,
    segment_sums,
    text_slices,
    window_hashes,
)

# Frequencies are quantised to levels: ceil(LEVELS_PER_DOUBLING * log2(frequency)). Level 0 means a single text.
LEVELS_PER_DOUBLING = 4

_MIN_PACK_BYTES = 2**18
_MAX_PACK_BYTES = 2**23
_PACKS_PER_BUCKET = 2

_MAX_PREFIX_MATCHES = 16

_ORDERED_SET_SCHEMA = pa.schema(
    {
        "fingerprint": pa.binary(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "matches": pa.int32(),
        "levels": pa.list_(pa.int32()),
        "prefix": pa.list_(pa.int64()),
        "suffix": pa.list_(pa.int64()),
    }
)


def build_ordered_sets(
    texts: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one ordered shingle set per distinct ``fingerprint``. Input rows must have a non-null ``text``.

    ``size`` counts the text's distinct shingles and ``n_shared`` those that also occur in other texts. If
    too few are shared to reach ``threshold``, the remaining columns are null. Otherwise ``prefix`` and
    ``suffix`` together hold the shared shingles in global order. A near-duplicate shares at least one
    shingle with the base prefix, which has one entry in ``levels`` per shingle, and at least ``matches``
    with the full prefix, which is ``matches - 1`` shingles longer.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_packs = 1 + max(
        text_bytes // _MAX_PACK_BYTES,
        min(text_bytes // _MIN_PACK_BYTES, 4 * n_partitions),
    )
    n_buckets = -(-n_packs // _PACKS_PER_BUCKET)

    def count_shingles(pack: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            _batched_shingle_sets(_deduplicate_pack(pack)["text"], width)[0],
            return_counts=True,
        )
        # The upper 32 bits of a hash select the bucket, and the lower 32 identify the shingle within it.
        # Rare collisions inflate a shingle's frequency, which affects only the ordering.
        bucket_ids, starts = np.unique(
            (shingles >> 32) * n_buckets >> 32, return_index=True
        )
        bounds = np.append(starts, len(shingles))
        return pa.table(
            {
                "sender": pa.repeat(pack["pack"][0], len(bucket_ids)),
                "bucket": bucket_ids.astype(np.int32),
                "shingles": as_binaries(shingles.astype(np.uint32), bounds),
                "counts": as_binaries(counts.astype(np.uint32), bounds),
            }
        )

    def order_by_frequency(pack: pa.Table, frequencies: pa.Table) -> pa.Table:
        distinct = _deduplicate_pack(pack)
        shingles, offsets = _batched_shingle_sets(distinct["text"], width)
        levels, _ = from_binaries(
            frequencies.sort_by("bucket")["levels"].combine_chunks(), np.uint8
        )
        levels = levels[np.unique(shingles, return_inverse=True)[1]]
        columns = zip(
            *_order_shingles(shingles.view(np.int64), levels, offsets, threshold),
            strict=True
        )
        return pa.table(
            [distinct["fingerprint"], *map(list, columns)], schema=_ORDERED_SET_SCHEMA
        )

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(min(n_packs, n_partitions), id_col).groupBy(id_col)

    deduped = texts.select("fingerprint", "text").mapInArrow(
        _deduplicate_batches, "fingerprint binary, text string"
    )
    packs = repartition_and_group(
        deduped.withColumn(
            "pack", F.pmod(F.xxhash64("fingerprint"), F.lit(n_packs)).cast("int")
        ),
        "pack",
    )
    partial_counts = packs.applyInArrow(
        count_shingles, "sender int, bucket int, shingles binary, counts binary"
    )
    frequencies = repartition_and_group(partial_counts, "bucket").applyInArrow(
        _compute_frequency_levels, "sender int, bucket int, levels binary"
    )
    return packs.cogroup(repartition_and_group(frequencies, "sender")).applyInArrow(
        order_by_frequency, from_arrow_schema(_ORDERED_SET_SCHEMA)
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and the per-text offsets.

    ASCII letters are lowercased. A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts()
    windows = window_hashes(hashes, width)
    is_valid = np.arange(len(hashes)) + width <= np.repeat(words.offsets[1:], counts)
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        start, end = words.offsets[row : row + 2]
        windows[start], is_valid[start] = (
            window_hashes(hashes[start:end], width)[0],
            True,
        )
    shingles = windows[is_valid]
    offsets = lengths_to_offsets(is_valid)[words.offsets]
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def choose_prefix_matches(levels: np.ndarray, base_length: int) -> int:
    """Return the required prefix overlap with the lowest estimated cost, given a set's sorted shared-shingle levels.

    Every other text containing one of the first ``base_length`` shingles is a candidate. Requiring ``m``
    matches extends the prefix compared against each candidate by ``m - 1``. In return, each candidate
    that reaches full-set verification accounts for ``m`` occurrences of the prefix's shingles in
    other texts, which bounds the number of verifications.
    """
    occurrences = np.cumsum(
        2.0 ** (levels[: base_length + _MAX_PREFIX_MATCHES - 1] / LEVELS_PER_DOUBLING)
        - 1
    )[base_length - 1 :]
    matches = np.arange(1, len(occurrences) + 1)
    n_candidates = occurrences[0]
    costs = n_candidates * (base_length + matches - 1) + np.minimum(
        n_candidates, occurrences / matches
    ) * len(levels)
    return int(matches[costs.argmin()])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate by fingerprint within each partition so that heavily repeated texts do not inflate the shuffle."""
    seen: set[bytes] = set()
    for batch in batches:
        new_rows = {
            key: row
            for row, key in enumerate(batch["fingerprint"].to_pylist())
            if key not in seen
        }
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _deduplicate_pack(pack: pa.Table) -> pa.RecordBatch:
    fingerprints = pack["fingerprint"].combine_chunks()
    return pa.concat_batches(
        pack.take(pc.index_in(fingerprints.unique(), fingerprints)).to_batches()
    )


def _batched_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = zip(
        *(shingle_sets(texts[rows], width) for rows in text_slices(texts)), strict=True
    )
    return np.concatenate(shingles), lengths_to_offsets(
        np.concatenate([np.diff(part) for part in offsets])
    )


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Sum shingle counts across packs and return the frequency levels of each pack's shingles, in input order."""
    shingles, offsets = from_binaries(bucket["shingles"].combine_chunks(), np.uint32)
    counts, _ = from_binaries(bucket["counts"].combine_chunks(), np.uint32)
    codes = np.unique(shingles, return_inverse=True)[1]
    levels = np.ceil(LEVELS_PER_DOUBLING * np.log2(np.bincount(codes, counts))).astype(
        np.uint8
    )
    return bucket.select(["sender", "bucket"]).append_column(
        "levels", as_binaries(levels[codes], offsets)
    )


def _order_shingles(
    shingles: np.ndarray, levels: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    sizes = np.diff(offsets).tolist()
    shared_sizes = segment_sums(levels > 0, offsets).tolist()
    for start, size, n_shared in zip(
        offsets[:-1].tolist(), sizes, shared_sizes, strict=True
    ):
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        if not 0 < min_overlap <= n_shared:
            yield size, n_shared, None, None, None, None
            continue
        # The hashes are already sorted, so a stable sort orders by level and then by hash.
        shared_indices = (
            start
            + np.argsort(levels[start : start + size], kind="stable")[size - n_shared :]
        )
        base_length = n_shared - min_overlap + 1
        matches = choose_prefix_matches(levels[shared_indices], base_length)
        prefix, suffix = np.split(shingles[shared_indices], [base_length + matches - 1])
        yield size, n_shared, matches, levels[shared_indices[:base_length]].astype(
            np.int32
        ), prefix, suffix
