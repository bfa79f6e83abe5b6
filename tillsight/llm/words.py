"""Utilities for representing the words and word n-grams of a text batch as flat NumPy arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about 20 bytes per byte of text, so limit how much text a task processes at once.
_SLICE_BYTES = 2**22

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices with a few megabytes of text each. A text is never split."""
    # Workers are reused across tasks, and Arrow's pool would otherwise retain memory freed by earlier batches and jobs.
    pa.default_memory_pool().release_unused()
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to each slice of ``texts`` and concatenate the results. It must return one value per text."""
    return pa.concat_arrays([func(texts[rows]) for rows in text_slices(texts)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment defined by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def split_segments(
    offsets: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of at most ``chunk_size`` values.

    Returns the chunk offsets into the values, and the segment offsets into the chunks.
    """
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    segment_offsets = lengths_to_offsets(chunk_counts)
    starts = (
        np.repeat(offsets[:-1] - segment_offsets[:-1] * chunk_size, chunk_counts)
        + np.arange(segment_offsets[-1]) * chunk_size
    )
    return np.append(starts, offsets[-1]), segment_offsets


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binaries(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(dtype),
        (byte_offsets - byte_offsets[0]) // itemsize,
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def chain_hashes(state: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's running hash with the hash of its next element."""
    mixed = (state ^ next_hashes) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position. Windows are truncated at the end of the array."""
    windows = np.zeros_like(hashes)
    for offset in range(min(window_size, len(hashes))):
        n_windows = len(hashes) - offset
        windows[:n_windows] = chain_hashes(windows[:n_windows], hashes[offset:])
    return windows


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, split on ASCII whitespace. Text ``i`` maps to ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        dict_encoded = tokens.values.filter(is_word).dictionary_encode()
        return cls(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return string_hashes(self.vocabulary)[self.codes]
