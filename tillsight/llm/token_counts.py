"""Incremental token counting that re-encodes only the edited regions of a text.

Each document stores a segment tree whose leaves cover short runs of pre-tokens and whose internal
nodes hold character and token sums. An edit locates the affected leaves by character offset,
re-encodes only those leaves, and propagates the new sums to the root. No shuffle is required.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillsight.llm.corpus import sanitized_text, with_struct_fields
from tillsight.llm.tokenizing import Encoder, SharedTokenizer
from tillsight.llm.words import split_segments, map_slices, segment_sums

# Larger leaves reduce tree size but increase the amount of text re-encoded per edit.
_PRE_TOKENS_PER_LEAF = 16

_SUM_DTYPE = np.dtype("<i4")
_CHARACTERS, _TOKENS = 0, 1

_COUNT_RESULT_TYPE = pa.struct({"tree": pa.binary(), "n_tokens": pa.int64()})
_EDIT_RESULT_TYPE = pa.struct(
    [
        *_COUNT_RESULT_TYPE,
        ("text", pa.string()),
        ("n_edits", pa.int32()),
        ("reencoded_chars", pa.int64()),
    ]
)


class TokenTree:
    """Segment tree of character and token counts in heap order: the root is node 1 and leaves fill the second half."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), _SUM_DTYPE)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            nodes[width // 2 : width] = (
                nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        return cls(np.frombuffer(data, _SUM_DTYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def characters(self) -> int:
        return int(self._nodes[1, _CHARACTERS])

    @property
    def tokens(self) -> int:
        return int(self._nodes[1, _TOKENS])

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the node index, start and end offsets of the leaf containing ``position``, clamped to the text."""
        width = len(self._nodes) // 2
        if not self.characters:
            return width, 0, 0
        position = min(max(position, 0), self.characters - 1)
        node = 1
        start = 0
        while node < width:
            middle = start + int(self._nodes[2 * node, _CHARACTERS])
            node, start = (
                (2 * node, start) if position < middle else (2 * node + 1, middle)
            )
        return node, start, start + int(self._nodes[node, _CHARACTERS])

    def replace(self, first: int, last: int, pre_tokens: np.ndarray) -> None:
        """Distribute pre-tokens across leaves ``first`` through ``last``, rebuilding with more leaves on overflow."""
        n_available = last - first + 1
        n_required = (
            n_available
            if len(pre_tokens) <= 2 * _PRE_TOKENS_PER_LEAF * n_available
            else len(pre_tokens) // _PRE_TOKENS_PER_LEAF
        )
        leaves = [chunk.sum(axis=0) for chunk in np.array_split(pre_tokens, n_required)]
        if n_required > n_available:
            all_leaves = np.vstack(
                [
                    self._nodes[len(self._nodes) // 2 : first],
                    *leaves,
                    self._nodes[last + 1 :],
                ]
            )
            self._nodes = TokenTree.over(
                all_leaves[all_leaves[:, _CHARACTERS] > 0]
            )._nodes
            return
        self._nodes[first : last + 1] = leaves
        while first > 1:
            first, last = first // 2, last // 2
            self._nodes[first : last + 1] = (
                self._nodes[2 * first : 2 * last + 2].reshape(-1, 2, 2).sum(axis=1)
            )


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the ``tree`` column required by :func:`apply_edits`. Null or empty text has zero tokens."""
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                (tree.to_bytes(), tree.tokens)
                for tree in _build_token_trees(tokenizer.encoder(), texts)
            ],
            _COUNT_RESULT_TYPE,
        )

    @F.arrow_udf(from_arrow_type(_COUNT_RESULT_TYPE))
    def count_udf(texts: pa.Array) -> pa.Array:
        return map_slices(count_chunk, texts)

    return with_struct_fields(
        docs, count_udf(sanitized_text()), _COUNT_RESULT_TYPE.names
    )


def apply_edits(
    counted_docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and update its ``tree`` and ``n_tokens``.

    ``edits`` is an array of structs with ``start``, exclusive ``end`` and ``replacement``. Offsets are code
    points in the input text. A null array is a no-op, and a null replacement deletes the range. Edits with the
    same start keep their order, insertions first. An edit is skipped if its range is null, is out of bounds,
    or overlaps one that starts earlier. Rows without edits are unchanged. The tokenizer must be the one that
    built the trees. An edited row is fully recounted if its tree is null or does not match the text length.

    Adds ``n_edits`` (the number applied) and ``reencoded_chars``. The result can be stored and edited again.
    """
    tokenizer = SharedTokenizer(counted_docs.sparkSession, tokenizer_path)

    @F.arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_udf(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        rows = (
            [value.as_py() for value in row]
            for row in zip(texts, trees, edits, strict=True)
        )
        return pa.array(
            (
                _apply_text_edits(tokenizer.encoder(), *row) if row[-1] else None
                for row in rows
            ),
            _EDIT_RESULT_TYPE,
        )

    has_edits = F.size("edits") > 0
    edited = edit_udf(
        F.when(has_edits, sanitized_text()), F.when(has_edits, F.col("tree")), "edits"
    )
    defaults = {name: F.col(name) for name in _EDIT_RESULT_TYPE.names} | dict.fromkeys(
        ["n_edits", "reencoded_chars"], F.lit(0)
    )
    return counted_docs.withColumns(
        {name: F.coalesce(edited[name], default) for name, default in defaults.items()}
    ).drop("edits")


def _pre_token_sizes(
    encoder: Encoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character and token counts per pre-token, and each text's offset into the pre-tokens."""
    pre_tokens, text_offsets = encoder.split(texts)
    token_counts = np.diff(encoder.encode_pre_tokens(pre_tokens)[1])
    return (
        np.column_stack((pc.utf8_length(pre_tokens).to_numpy(), token_counts)),
        text_offsets,
    )


def _build_token_trees(encoder: Encoder, texts: pa.Array) -> list[TokenTree]:
    sizes, text_offsets = _pre_token_sizes(encoder, texts)
    leaf_bounds, leaf_offsets = split_segments(text_offsets, _PRE_TOKENS_PER_LEAF)
    leaves = np.column_stack([segment_sums(column, leaf_bounds) for column in sizes.T])
    return [
        TokenTree.over(leaves[leaf_offsets[row] : leaf_offsets[row + 1]])
        for row in range(len(texts))
    ]


def _select_valid_edits(
    edits: Sequence[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    candidates = (
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    )
    valid_edits, previous_end = [], 0
    for edit in sorted(
        candidates, key=lambda edit: (edit["start"], edit["end"] > edit["start"])
    ):
        if previous_end <= edit["start"] <= edit["end"] <= text_length:
            valid_edits.append((edit["start"], edit["end"], edit["replacement"] or ""))
            previous_end = edit["end"]
    return valid_edits


def _apply_text_edits(
    encoder: Encoder,
    text: str,
    tree_bytes: bytes | None,
    edits: Sequence[dict | None] | None,
) -> tuple:
    tree = TokenTree.from_bytes(tree_bytes) if tree_bytes else None
    reencoded_chars = 0
    if tree is None or tree.characters != len(text):
        (tree,), reencoded_chars = _build_token_trees(encoder, pa.array([text])), len(
            text
        )
    valid_edits = _select_valid_edits(edits or [], len(text))
    # Apply edits right to left so the remaining offsets stay valid. The current text is the original
    # up to the cursor, then `pending` (the latest edit and its context), then the finalized parts.
    cursor, pending, finalized = len(text), "", []
    for start, end, replacement in reversed(valid_edits):
        # Include one unedited character on each side so the region's pre-token boundaries stay valid.
        first_leaf, region_start, _ = tree.leaf_at(start - 1)
        last_leaf, _, region_end = tree.leaf_at(end)
        suffix = text[end:cursor] + pending
        finalized.append(suffix[region_end - end :])
        cursor = start
        pending = replacement + suffix[: region_end - end]
        region = text[region_start:start] + pending
        tree.replace(
            first_leaf, last_leaf, _pre_token_sizes(encoder, pa.array([region]))[0]
        )
        reencoded_chars += len(region)
    return (
        tree.to_bytes(),
        tree.tokens,
        "".join([text[:cursor], pending, *reversed(finalized)]),
        len(valid_edits),
        reencoded_chars,
    )
