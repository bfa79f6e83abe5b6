"""Simple-8b encoding of 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a 64-bit word select how the other 60 are divided into slots, with the first id in
the lowest bits. A slot with all bits set is an escape: the id is the next entry in a separate list,
so one outlier does not force wide slots on its neighbours. Ids are grouped into word-aligned blocks
that can be decoded independently. Unused slots at the end of a block are zero.
"""

from dataclasses import dataclass

import numpy as np

from tillsight.llm.words import lengths_to_offsets

WORD = np.dtype("<u8")
ESCAPE = np.dtype("<u4")

# Slots per word and bits per slot, indexed by selector. The first two selectors encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], WORD)

_SELECTOR_SHIFT = np.uint64(60)
_MASKS = (np.uint64(1) << SLOT_BITS) - np.uint64(1)


@dataclass(frozen=True)
class Blocks:
    """Blocks of encoded ids. Block ``i`` lies between entries ``i`` and ``i + 1`` of each of the three offset arrays."""

    words: np.ndarray
    escapes: np.ndarray
    id_offsets: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def between(self, start: int, end: int) -> "Blocks":
        """Return the blocks from ``start`` (inclusive) to ``end`` (exclusive)."""
        id_offsets, word_offsets, escape_offsets = (
            offsets[start : end + 1]
            for offsets in (self.id_offsets, self.word_offsets, self.escape_offsets)
        )
        return Blocks(
            self.words[word_offsets[0] : word_offsets[-1]],
            self.escapes[escape_offsets[0] : escape_offsets[-1]],
            id_offsets - id_offsets[0],
            word_offsets - word_offsets[0],
            escape_offsets - escape_offsets[0],
        )


def encode(ids: np.ndarray, id_offsets: np.ndarray) -> Blocks:
    """Encode ``ids`` into the blocks delimited by ``id_offsets``. Blocks must be non-empty."""
    best_selectors = _best_selectors(ids)
    starts = _word_starts(best_selectors, id_offsets)
    selectors = best_selectors[starts]
    slot_counts = np.diff(starts, append=len(ids))
    masks, shifts = _slot_masks_and_shifts(selectors, slot_counts)
    escape_indices = np.flatnonzero((ids >= masks) & (ids > 0))
    words = np.bitwise_or.reduceat(np.minimum(ids, masks) << shifts, starts)
    words |= selectors.astype(WORD) << _SELECTOR_SHIFT
    return Blocks(
        words.astype(WORD, copy=False),
        ids[escape_indices].astype(ESCAPE, copy=False),
        id_offsets,
        np.searchsorted(starts, id_offsets),
        np.searchsorted(escape_indices, id_offsets),
    )


def decode(blocks: Blocks) -> np.ndarray:
    """Decode the ids of all blocks using only vectorised operations."""
    selectors = (blocks.words >> _SELECTOR_SHIFT).astype(np.intp)
    slot_counts = SLOTS[selectors]
    unused_slots = np.diff(
        lengths_to_offsets(slot_counts)[blocks.word_offsets] - blocks.id_offsets
    )
    slot_counts[blocks.word_offsets[1:] - 1] -= unused_slots
    masks, shifts = _slot_masks_and_shifts(selectors, slot_counts)
    slots = (np.repeat(blocks.words, slot_counts) >> shifts) & masks
    ids = slots.astype(ESCAPE)
    ids[(slots == masks) & (ids > 0)] = blocks.escapes
    return ids


def _best_selectors(ids: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that minimises bits per id for a word starting there."""
    max_id = ids.max(initial=0)
    limits = np.maximum(_MASKS, 1).tolist()
    no_escape_selector = next(
        selector for selector, limit in enumerate(limits) if int(max_id) < limit
    )
    # Costs are in half words (the size of an escape) per id. Their lowest bits encode the selector.
    half_word_costs = (np.lcm.reduce(SLOTS) // SLOTS * len(SLOTS)).tolist()
    no_escape_cost = 2 * half_word_costs[no_escape_selector] + no_escape_selector
    best_costs = np.full(len(ids), no_escape_cost, np.uint32)
    # Pad with the largest id to avoid underestimating costs near the end of the array.
    padded = np.concatenate((ids, np.full(SLOTS[0], max_id)))
    for selector in range(no_escape_selector):
        escape_counts = _window_counts(
            padded >= limits[selector], int(SLOTS[selector])
        )[: len(ids)]
        # Zero-run selectors cannot encode escapes.
        escape_cost = (
            half_word_costs[selector] if SLOT_BITS[selector] else no_escape_cost
        )
        fixed_cost = 2 * half_word_costs[selector] + selector
        if int(escape_counts.min()) * escape_cost + fixed_cost < no_escape_cost:
            np.minimum(
                best_costs,
                escape_counts * np.uint32(escape_cost) + fixed_cost,
                out=best_costs,
            )
    return (best_costs & (len(SLOTS) - 1)).astype(np.uint8)


def _window_counts(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the set flags in each full sliding window. ``width`` must be less than 256."""
    if width == 1:
        return flags.view(np.uint8)
    if width % 2:
        return _window_counts(flags[:-1], width - 1) + flags[width - 1 :].view(np.uint8)
    half_counts = _window_counts(flags, width // 2)
    return half_counts[: -width // 2] + half_counts[width // 2 :]


def _word_starts(selectors: np.ndarray, id_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    cursors, ends = id_offsets[:-1], id_offsets[1:]
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + SLOTS[selectors[cursors]]
        is_active = cursors < ends
        cursors = cursors[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)


def _slot_masks_and_shifts(
    selectors: np.ndarray, slot_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit mask and shift of every used slot."""
    bounds = lengths_to_offsets(slot_counts)
    # A word has fewer than 256 slots, so slot indices stay correct despite uint8 wraparound.
    slot_indices = np.arange(bounds[-1]).astype(np.uint8) - np.repeat(
        bounds[:-1].astype(np.uint8), slot_counts
    )
    bits = np.repeat(SLOT_BITS.astype(np.uint8)[selectors], slot_counts)
    return (np.uint64(1) << bits) - np.uint64(1), slot_indices * bits
