"""Quality filters for repetition within a document and boilerplate lines across a host's documents.

Menus, footers and cookie notices are detected by their document frequency within a host.
Texts are read once into a narrow table of metrics and line hashes. All aggregations run on that table.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.corpus import materialize, sanitized_text
from tillsight.llm.words import (
    Words,
    as_lists,
    chain_hashes,
    map_slices,
    segment_sums,
    string_hashes,
    window_hashes,
)
from tillsight.operators.joins import lookup_join

_REPEAT_WINDOW = 8
_SYMBOLS = r"[#*$%&|<>]"
_NUMBER = re.compile(r"[0-9][0-9]*")

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    + ", line_hashes array<long>, line_words array<long>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, or in more than
    ``max_share`` of them and also more than ``min_documents``. A document needs at least ``min_words`` words,
    before and after removal, and must retain at least ``min_kept_share`` of its words.
    """

    max_documents: int = 200
    max_share: float = 0.01
    min_documents: int = 5
    min_words: int = 20
    min_kept_share: float = 0.25
    max_repeat_percent: int = 30


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and filter results for each input row.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words (split on ASCII whitespace), their
      code points, and characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: too few words, or too many repeated words. A null or empty text fails.
    - ``removed_lines``, ``n_removed_words``: zero-based indices of boilerplate lines, and their word count.
    - ``kept``: the document passes the base checks and retains enough words after boilerplate removal.

    Lines are compared after normalizing case, whitespace and numbers. Documents with the same text
    count once, so duplicate rows and exact copies do not cause a page to be flagged as boilerplate.
    Rows with a null host are grouped as one separate host.
    """
    metrics = _compute_document_metrics(docs, host_col)
    results = lookup_join(
        metrics, _find_boilerplate_lines(metrics, thresholds), "page", row_id="doc_id"
    )
    results = results.withColumns(_quality_filter_columns(thresholds))
    return results.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "removed_lines",
        "n_removed_words",
    )


def remove_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows kept by :func:`evaluate_quality`, with boilerplate lines removed from ``text``."""
    metrics = _compute_document_metrics(docs, host_col)
    pages = (
        metrics.select("page", *_COUNT_COLUMNS)
        .distinct()
        .join(_find_boilerplate_lines(metrics, thresholds), "page", "left")
    )
    kept_pages = materialize(
        pages.withColumns(_quality_filter_columns(thresholds))
        .filter("kept")
        .select("page", "removed_lines")
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", _page_key(host_col).alias("page")
    )
    lines = F.filter(
        F.split("row.text", "\n"),
        lambda _, index: ~F.array_contains("removed_lines", index),
    )
    cleaned_row = F.col("row").withField("text", F.array_join(lines, "\n"))
    return (
        lookup_join(rows, kept_pages, "page", "inner", "doc_id")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _page_key(host_col: str) -> Column:
    """Return a 128-bit hash of the host and text."""
    host_hash = F.xxhash64(F.col(host_col), F.col(host_col).isNull()).cast("string")
    return F.unhex(
        F.substring(F.sha2(F.concat_ws(":", host_hash, sanitized_text()), 256), 1, 32)
    )


def _compute_document_metrics(docs: DataFrame, host_col: str) -> DataFrame:
    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return map_slices(_compute_text_metrics, texts)

    host_hash = F.xxhash64(F.col(host_col), F.col(host_col).isNull())
    rows = docs.select(
        "doc_id",
        host_hash.alias("host"),
        _page_key(host_col).alias("page"),
        compute_metrics(sanitized_text()).alias("all"),
    )
    return materialize(rows.select("doc_id", "host", "page", "all.*"))


def _find_boilerplate_lines(
    metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the indices and total word count of boilerplate lines for each page that has any."""
    entries = F.posexplode(F.arrays_zip("line_hashes", "line_words")).alias(
        "number", "entry"
    )
    page_lines = (
        metrics.dropDuplicates(["page"])
        .select("host", "page", entries)
        .filter("entry.line_words > 0")
    )
    line_key = F.xxhash64("host", "entry.line_hashes").alias("line")
    lines = materialize(
        page_lines.select(
            "host", "page", "number", line_key, F.col("entry.line_words").alias("words")
        )
    )

    host_counts = materialize(
        metrics.groupBy("host").agg(F.count_distinct("page").alias("host_documents"))
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("page").alias("documents")
    )
    doc_frequency = F.col("documents")
    frequent_lines = materialize(
        line_counts.filter(
            doc_frequency > min(thresholds.min_documents, thresholds.max_documents)
        )
    )
    is_boilerplate = (doc_frequency > thresholds.max_documents) | (
        doc_frequency > thresholds.max_share * F.col("host_documents")
    )
    boilerplate = materialize(
        lookup_join(frequent_lines, host_counts, "host", row_id="line")
        .filter(is_boilerplate)
        .select("line")
    )

    boilerplate_by_page = lookup_join(
        lines, boilerplate, "line", "inner", row_id="page"
    ).groupBy("page")
    line_indices = F.array_sort(F.collect_list("number"))
    return materialize(
        boilerplate_by_page.agg(
            line_indices.alias("removed_lines"), F.sum("words").alias("n_removed_words")
        )
    )


def _quality_filter_columns(thresholds: QualityThresholds) -> dict[str, Column]:
    word_count = F.col("n_words")
    removed_count = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (word_count < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    too_few_remaining = word_count - removed_count < F.greatest(
        F.lit(thresholds.min_words), thresholds.min_kept_share * word_count
    )
    return {
        "removed_lines": F.coalesce("removed_lines", F.array()),
        "n_removed_words": removed_count,
        "base_failed": base_failed,
        "kept": ~base_failed & ~too_few_remaining,
    }


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.values
    line_offsets = split_texts.offsets.to_numpy()
    line_words = Words.of(lines)
    words = Words(
        line_words.vocabulary, line_words.codes, line_words.offsets[line_offsets]
    )

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(vocab_values.to_numpy()[words.codes], words.offsets)

    text_indices = np.repeat(np.arange(len(texts)), np.diff(line_offsets))
    is_duplicate = line_words.counts() > 0
    _, first_occurrences = np.unique(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate[first_occurrences] = False
    normalized_lines = [
        _NUMBER.sub("0", " ".join(line.casefold().split()))
        for line in lines.to_numpy(zero_copy_only=False)
    ]
    metrics = {
        "n_words": words.counts(),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(pc.count_substring_regex(words.vocabulary, _SYMBOLS)),
        "n_dup_lines": segment_sums(is_duplicate, line_offsets),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
        "line_hashes": as_lists(
            string_hashes(pa.array(normalized_lines, pa.string())).view(np.int64),
            line_offsets,
        ),
        "line_words": as_lists(line_words.counts(), line_offsets),
    }
    return pa.record_batch(metrics).to_struct_array()


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    text_indices = words.owners()
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + _REPEAT_WINDOW <= words.offsets[text_indices + 1]
    )
    ngram_hashes = chain_hashes(
        window_hashes(words.hashes(), _REPEAT_WINDOW), text_indices.astype(np.uint64)
    )[starts]
    _, codes, counts = np.unique(ngram_hashes, return_inverse=True, return_counts=True)
    mask = np.zeros(len(text_indices), bool)
    mask[starts[counts[codes] > 1, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
