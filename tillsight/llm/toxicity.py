"""Toxicity classifier with a counterfactual fairness penalty on identity terms.

In labelled data, identity terms mostly occur in abusive text, so a naive classifier also flags neutral
mentions. Counterfactual logit pairing (Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019) swaps those terms in the labelled sentences and penalises any change in the score.

The model is a sparse logistic regression on words and word stems. Spark handles feature selection and
extraction, the weights are fitted on a bounded sample, and scoring is a single pass with no shuffle.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.llm.corpus import materialize, sanitized_text
from tillsight.llm.words import Words, as_lists, map_slices, text_slices

# Groups of interchangeable identity terms. The last entry in each group is a neutral term.
IDENTITY_GROUPS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
        "local",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
        "people",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "local",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "mexican",
        "chinese",
        "indian",
        "local",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "local"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "person"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "people"),
)

# Word roots vary in length, so each word emits a prefix stem for every one of these lengths that fits.
_STEM_LENGTHS = (4, 6, 8)

# Unrelated texts rarely share a sentence of this many characters.
_MIN_SENTENCE_LENGTH = 60

# Feature selection threshold: the chi-squared critical value for one degree of freedom at p = 0.001.
_MIN_CHI_SQUARED = 10.83

# Smoothing added to the word count so that terms in very short texts are not overweighted.
_LENGTH_PRIOR = 20

_L1_PENALTY = 0.1
_L2_PENALTY = 1e-4
_TRAINING_STEPS = 400

_FEATURES_SCHEMA = "terms array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with one weight per term. A term is a lowercase word, or a stem followed by an asterisk."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 based only on ``text``. Texts with no vocabulary terms score low."""
        return docs.withColumn("score", self._score())

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.filter(self._score() < threshold)

    def _score(self) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _Sparse.of_texts(texts, self.terms).times(self.weights) + self.bias
                )
            )

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return map_slices(predict_proba, texts)

        return score_udf(sanitized_text())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    max_examples: int = 25_000,
    max_terms: int = 4_096,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Samples at most ``max_examples`` labelled ids and selects at most ``max_terms`` terms.
    An id with multiple labels is toxic if any label is 1. Duplicate rows, duplicate texts and most near-duplicates
    are deduplicated, so a heavily repeated text cannot make its words appear predictive. Unless both
    classes are present, every text gets the same score, which is below 0.5 unless all examples are toxic.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(
        KeyedRandom(seed, "doc_id").bits("example"), "doc_id"
    ).limit(max_examples)
    labelled_texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    duplicate_groups = labelled_texts.groupBy(
        _sentence_minhash("text").alias("kind"), "toxic"
    )
    examples = materialize(duplicate_groups.agg(F.max("text").alias("text")))
    terms = _select_top_terms(examples, max_terms)
    swapper = IdentitySwapper(identity_groups)

    def extract_features(texts: pa.Array) -> pa.Array:
        swapped = pa.array(
            map(swapper, texts.to_numpy(zero_copy_only=False)), pa.string()
        )
        original, counterfactual = (
            _Sparse.of_texts(variant, terms).to_arrow()
            for variant in (texts, swapped.fill_null(""))
        )
        columns = {
            "own": original,
            "swapped": counterfactual,
            "is_paired": swapped.is_valid(),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(
        f"own struct<{_FEATURES_SCHEMA}>, swapped struct<{_FEATURES_SCHEMA}>, is_paired boolean"
    )
    def features_udf(texts: pa.Array) -> pa.Array:
        return map_slices(extract_features, texts)

    example_features = examples.select(
        "kind", "toxic", features_udf("text").alias("all")
    ).select("kind", "toxic", "all.*")
    table = example_features.toArrow().sort_by(
        [("kind", "ascending"), ("toxic", "ascending")]
    )
    pairs = table.filter(table["is_paired"])
    pair_deltas = _Sparse.of_arrow(pairs["swapped"], len(terms)).minus(
        _Sparse.of_arrow(pairs["own"], len(terms))
    )
    features = _Sparse.of_arrow(table["own"], len(terms))
    targets = table["toxic"].to_numpy()
    return ToxicityModel(
        terms, *_fit_elastic_net(features, targets, pair_deltas, counterfactual_weight)
    )


class IdentitySwapper:
    """Generates a counterfactual text by swapping identity terms. Returns None if the text contains none."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group[:-1]
        }

    def __call__(self, text: str) -> str | None:
        tokens = re.split(r"([\W_]+)", text.lower())
        if self._others.keys().isdisjoint(tokens):
            return None
        text_hash = zlib.crc32(text.encode())
        candidate_lists = (self._others.get(token, [token]) for token in tokens)
        return "".join(
            candidates[text_hash % len(candidates)] for candidates in candidate_lists
        )


@dataclass(frozen=True)
class _Sparse:
    """Sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_texts(cls, texts: pa.Array, terms: Sequence[str]) -> "_Sparse":
        """Build features as the square root of smoothed relative term frequency, to normalise for text length."""
        words, term_variants = _extract_words_and_terms(texts)
        vocabulary = pa.array(terms, pa.string())
        text_indices = words.owners()
        term_indices = [
            pc.index_in(variant, vocabulary).fill_null(-1).to_numpy()[words.codes]
            for variant in term_variants
        ]
        flat_indices = np.concatenate(
            [
                (text_indices * len(terms) + columns)[columns >= 0]
                for columns in term_indices
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, max(len(terms), 1))
        return cls(
            rows,
            columns,
            np.sqrt(counts / (words.counts()[rows] + _LENGTH_PRIOR)),
            (len(texts), len(terms)),
        )

    @classmethod
    def of_arrow(cls, features: pa.ChunkedArray, n_columns: int) -> "_Sparse":
        columns, values = features.combine_chunks().flatten()
        coo_arrays = (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
        return cls(
            *(array.to_numpy() for array in coo_arrays), (len(features), n_columns)
        )

    def to_arrow(self) -> pa.Array:
        offsets = np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        lists = [
            as_lists(self.columns.astype(np.int32), offsets),
            as_lists(self.values.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(lists, ["terms", "values"])

    def minus(self, other: "_Sparse") -> "_Sparse":
        n_columns = max(self.shape[1], 1)
        flat_indices = np.concatenate(
            [matrix.rows * n_columns + matrix.columns for matrix in (self, other)]
        )
        flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate((self.values, -other.values)), len(flat_indices)
        )
        return _Sparse(
            *np.divmod(flat_indices[values != 0], n_columns),
            values[values != 0],
            self.shape,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def curvature(self) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix ``X.T @ X``."""
        abs_matrix = _Sparse(self.rows, self.columns, np.abs(self.values), self.shape)
        return abs_matrix.transposed_times(abs_matrix.times(np.ones(self.shape[1])))


def _sentence_minhash(text_col: str) -> Column:
    """Compute a MinHash over a text's long sentences. Near-duplicates are likely to share it; unrelated texts are not."""
    sentences = F.filter(
        F.split(text_col, r"[.!?\n]"),
        lambda sentence: F.length(sentence) >= _MIN_SENTENCE_LENGTH,
    )
    return F.coalesce(
        F.array_min(F.transform(sentences, lambda sentence: F.xxhash64(sentence))),
        F.xxhash64(text_col),
    )


def _extract_words_and_terms(texts: pa.Array) -> tuple[Words, list[pa.Array]]:
    """Return the alphanumeric words and each distinct word's terms: the word and its stems (null if too short)."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ").cast(
            pa.string()
        )
    )
    lengths = pc.utf8_length(words.vocabulary)

    def extract_stems(stem_length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length), "*", ""
        )
        return pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)

    return words, [words.vocabulary, *map(extract_stems, _STEM_LENGTHS)]


def _select_top_terms(examples: DataFrame, max_terms: int) -> tuple[str, ...]:
    """Select the terms most strongly associated with the label, using a chi-squared test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            words, term_variants = _extract_words_and_terms(chunk["text"])
            for dict_encoded in (
                variant.dictionary_encode("encode") for variant in term_variants
            ):
                flat_indices = np.sort(
                    dict_encoded.indices.to_numpy().astype(np.int64)[words.codes]
                    * len(chunk)
                    + words.owners()
                )
                term_indices, rows = np.divmod(
                    flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(chunk)
                )
                toxic_counts = np.bincount(
                    term_indices, chunk["toxic"].to_numpy()[rows]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "term": dict_encoded.dictionary,
                        "texts": np.bincount(term_indices),
                        "toxic": toxic_counts,
                    }
                )

    n_examples, n_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not 0 < (n_toxic or 0) < n_examples:
        return ()
    partial_counts = (
        examples.select("text", "toxic")
        .mapInArrow(count_doc_frequencies, "term string, texts long, toxic long")
        .dropna()
    )
    doc_freq = F.sum("texts")
    toxic_freq = F.sum("toxic")
    base_rate = n_toxic / n_examples
    chi_squared = F.try_divide(
        (toxic_freq - doc_freq * base_rate) ** 2,
        doc_freq * (1 - doc_freq / n_examples) * base_rate * (1 - base_rate),
    )
    term_stats = partial_counts.groupBy("term").agg(
        chi_squared.alias("evidence"), doc_freq.alias("texts")
    )
    significant_terms = term_stats.filter(
        (F.col("evidence") >= _MIN_CHI_SQUARED) & (F.col("texts") > 1)
    )
    return tuple(
        row.term
        for row in significant_terms.orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_elastic_net(
    features: _Sparse, targets: np.ndarray, pair_deltas: _Sparse, pairing_weight: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus an elastic net penalty and ``pairing_weight / 2`` times the squared logit differences.

    Uses accelerated proximal gradient descent with per-weight step sizes. Terms with a larger absolute
    log-count ratio between the classes get a smaller L1 penalty (Wang and Manning, "Baselines and
    Bigrams", 2012). A pseudo-observation with no terms and a target of 0.25 keeps the bias finite.
    """
    toxic_rates, clean_rates = (
        (
            np.bincount(features.columns, class_mask[features.rows], features.shape[1])
            + 0.5
        )
        / (class_mask.sum() + 1)
        for class_mask in (targets, 1 - targets)
    )
    l1_penalties = _L1_PENALTY / np.maximum(
        np.abs(np.log(toxic_rates / clean_rates)), 0.1
    )
    step_sizes = 1 / (
        features.curvature() / 2
        + pairing_weight * pair_deltas.curvature()
        + _L2_PENALTY
    )
    bias_step_size = 2 / (len(targets) + 1)
    params = prev_params = np.zeros(features.shape[1] + 1)
    for step in range(_TRAINING_STEPS):
        lookahead = params + (params - prev_params) * step / (step + 3)
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = _sigmoid(features.times(weights) + bias) - targets
        penalty_grad = (
            pairing_weight * pair_deltas.transposed_times(pair_deltas.times(weights))
            + _L2_PENALTY * weights
        )
        updated = weights - step_sizes * (
            features.transposed_times(errors) + penalty_grad
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * l1_penalties, 0
        )
        prev_params = params
        params = np.append(
            thresholded, bias - bias_step_size * (errors.sum() + _sigmoid(bias) - 0.25)
        )
    return params[:-1], float(params[-1])
