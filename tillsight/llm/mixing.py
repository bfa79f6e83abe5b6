"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. Projected gradient descent then fits a per-document sampling rate so that each domain's
expected token count meets its target. Only built-in DataFrame functions are used, and only a few
aggregates per domain are collected to the driver. Tokens are whitespace-delimited.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.llm.corpus import materialize, sanitized_text, with_lookup_columns

log = logging.getLogger(__name__)

# Together these limits cap the broadcast classifier at 32 MiB.
_WORD_BUCKETS = 2**16
_MAX_DOMAINS = 64

_SMOOTHING = 0.1

# Words are not independent, so cap the effective word count. Otherwise a long text's posterior collapses to one domain.
_EVIDENCE_WORDS = 4

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``likelihoods`` holds each bucket's log probability per domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    likelihoods: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``rows`` (input row count), ``n_tokens`` and ``posterior`` for each distinct id and text."""
        domain_indices = range(len(self.domains))
        words = _explode_words(
            docs.select(
                "doc_id", F.xxhash64(sanitized_text()).alias("text_hash"), "text"
            )
        )
        doc_stats = (
            words.join(F.broadcast(self.likelihoods), "bucket", "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                F.count_if(F.col("position") == 0).alias("rows"),
                F.count("bucket").alias("words"),
                F.count("log_likelihood").alias("known"),
                *(
                    F.avg(F.col("log_likelihood")[i]).alias(f"mean_{i}")
                    for i in domain_indices
                ),
            )
        )
        evidence_weight = F.least(
            F.col("known") / F.col("rows"), F.lit(_EVIDENCE_WORDS)
        )
        scores = [
            F.zeroifnull(f"mean_{i}") * evidence_weight + self.log_priors[i]
            for i in domain_indices
        ]
        odds = F.transform("scores", lambda score: F.exp(score - F.array_max("scores")))
        total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        scored = doc_stats.withColumn(
            "scores", F.array(*scores).cast("array<double>")
        ).withColumn("odds", odds)
        return scored.select(
            F.struct("doc_id", "text_hash").alias("key"),
            "rows",
            F.expr("words DIV rows").alias("n_tokens"),
            F.transform("odds", lambda x: x / total_odds).alias("posterior"),
        )


def fit_domain_classifier(
    labelled_docs: DataFrame,
    label_col: str,
    examples_per_domain: int = 5_000,
    seed: int = DEFAULT_SEED,
) -> DomainClassifier:
    """Train a classifier to predict ``label_col`` from ``text``, sampling about ``examples_per_domain`` rows per label.

    Rows with a null label are dropped. Raises ``ValueError`` if there are more than 64 distinct labels.
    """
    examples = labelled_docs.select(
        F.col(label_col).cast("string").alias("domain"), "doc_id", "text"
    ).dropna(subset="domain")
    domain_sizes = dict(
        examples.groupBy("domain")
        .count()
        .orderBy("domain")
        .limit(_MAX_DOMAINS + 1)
        .collect()
    )
    if len(domain_sizes) > _MAX_DOMAINS:
        raise ValueError(f"{label_col} has more than {_MAX_DOMAINS} different values")

    domain = F.col("domain")
    size = F.coalesce(
        *(F.when(domain == name, size) for name, size in domain_sizes.items()), F.lit(0)
    )
    sample = examples.filter(
        KeyedRandom(seed, "doc_id", "text").uniform("example") * size
        < examples_per_domain
    )
    domain_counts = F.array(
        *(F.count_if(domain == name) for name in domain_sizes)
    ).cast("array<long>")
    counts = materialize(
        _explode_words(sample)
        .dropna(subset="bucket")
        .groupBy("bucket")
        .agg(domain_counts.alias("counts"))
    )
    totals = _collect_sums(
        counts, [F.col("counts")[i] + _SMOOTHING for i in range(len(domain_sizes))]
    )
    log_likelihood = F.zip_with(
        "counts",
        _double_array_literal(totals),
        lambda count, total: F.log((count + _SMOOTHING) / total),
    )
    log_priors = tuple(
        math.log(size / sum(domain_sizes.values())) for size in domain_sizes.values()
    )
    return DomainClassifier(
        tuple(domain_sizes),
        log_priors,
        counts.select("bucket", log_likelihood.alias("log_likelihood")),
    )


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``n_tokens``, per-domain ``posteriors``, a sampling ``rate`` from 0 to ``max_rate``, and sampled ``n_copies``.

    ``total_tokens`` is the target mixture size. It defaults to the corpus size, reduced if the scarcest
    domain cannot reach its share at ``max_rate``. A domain without a weight has a target of zero. Weights
    for domains missing from the classifier or the corpus are ignored; if none remain, every rate is 1.
    Infeasible targets are approximated by least squares.

    A text with no words has zero tokens, and its posterior equals the prior. Duplicate rows (same id and
    text) all count towards the totals and get the same rate and number of copies.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "the highest rate must be positive, and no weight may be negative"
        )
    memberships = materialize(classifier.memberships(docs))
    rates = fit_rates(
        memberships,
        [weights.get(domain, 0.0) for domain in classifier.domains],
        max_rate,
        total_tokens,
    )
    plan = rates.select(
        "key",
        "n_tokens",
        F.map_from_arrays(
            F.lit(list(classifier.domains)).cast("array<string>"), "posterior"
        ).alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + KeyedRandom(seed, "key").uniform("copies"))
        .cast("int")
        .alias("n_copies"),
    )
    return with_lookup_columns(
        docs,
        F.struct("doc_id", F.xxhash64(sanitized_text()).alias("text_hash")),
        plan,
        "doc_id",
    )


def sample_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    max_rate: float = 4.0,
    total_tokens: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each input row unchanged, repeated ``n_copies`` times as sampled by :func:`plan_mixture`."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("original"))
    plan = plan_mixture(wrapped, classifier, weights, max_rate, total_tokens, seed)
    return plan.select(
        "original", F.explode(F.array_repeat(F.lit(0), F.col("n_copies")))
    ).select("original.*")


def fit_rates(
    memberships: DataFrame,
    weights: list[float],
    max_rate: float,
    total_tokens: float | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Add the sampling ``rate`` that minimises the squared error against the per-domain token targets.

    Uses accelerated projected gradient descent (Beck and Teboulle, 2009), with one aggregation per step.
    Residuals are scaled by the domain's token count and each document's update by its own token count.
    This bounds the curvature at 1 for any corpus, so the step size needs no tuning. Stops once every
    residual is within ``tolerance`` relative to the mixture size, or the totals stop changing.
    """
    weighted_tokens = [
        F.col("rows") * F.col("n_tokens") * F.col("posterior")[i]
        for i in range(len(weights))
    ]
    domain_tokens = _collect_sums(memberships, weighted_tokens)
    weights = [
        weight if tokens >= 1 else 0.0
        for weight, tokens in zip(weights, domain_tokens, strict=True)
    ]
    if not any(weights):
        return memberships.withColumn("rate", F.lit(min(1.0, float(max_rate))))
    shares = [weight / sum(weights) for weight in weights]
    if total_tokens is None:
        feasible_totals = (
            max_rate * tokens / share
            for tokens, share in zip(domain_tokens, shares, strict=True)
            if share
        )
        total_tokens = min(sum(domain_tokens), *feasible_totals)
    targets = [share * total_tokens for share in shares]

    initial_rate = float(min(total_tokens / sum(domain_tokens), max_rate))
    state = memberships.withColumns(
        {"rate": F.lit(initial_rate), "earlier_rate": F.lit(initial_rate)}
    )
    # Totals are linear in the rates, so the look-ahead residuals can be extrapolated from the last two steps.
    residuals = prev_residuals = [
        initial_rate * tokens - target
        for tokens, target in zip(domain_tokens, targets, strict=True)
    ]
    scales = [1 / max(tokens, 1) for tokens in domain_tokens]
    steps_since_restart = 0

    def loss(errors: list[float]) -> float:
        return sum(
            scale * error**2 for scale, error in zip(scales, errors, strict=True)
        )

    for step in range(1, max_steps + 1):
        if max(map(abs, residuals)) <= tolerance * total_tokens:
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead_rate = (
            F.col("rate") + (F.col("rate") - F.col("earlier_rate")) * momentum
        )
        gradient = sum(
            F.col("posterior")[i]
            * (scales[i] * (residual + (residual - prev_residual) * momentum))
            for i, (residual, prev_residual) in enumerate(
                zip(residuals, prev_residuals, strict=True)
            )
        )
        projected_rate = F.least(
            F.greatest(lookahead_rate - gradient, F.lit(0.0)), F.lit(float(max_rate))
        )
        state = state.withColumns(
            {"rate": projected_rate, "earlier_rate": F.col("rate")}
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
        totals = _collect_sums(
            state, [expr * F.col("rate") for expr in weighted_tokens]
        )
        prev_residuals, residuals = residuals, [
            total - target for total, target in zip(totals, targets, strict=True)
        ]
        steps_since_restart = (
            steps_since_restart + 1 if loss(residuals) < loss(prev_residuals) else 0
        )
        if math.dist(residuals, prev_residuals) <= tolerance * math.hypot(*residuals):
            break
    log.info("token targets %s are missed by %s", targets, residuals)
    return state.drop("earlier_rate")


def _explode_words(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word, with ``position`` and ``bucket``. A text with no words gets a null bucket."""
    words = df.select(
        "*", F.posexplode(F.split(sanitized_text(), r"\s+")).alias("position", "word")
    )
    bucket = F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(_WORD_BUCKETS)))
    return words.withColumn("bucket", bucket).drop("text", "word")


def _double_array_literal(values: list[float]) -> Column:
    return F.lit(values).cast("array<double>")


def _collect_sums(df: DataFrame, exprs: list[Column]) -> list[float]:
    return (
        [float(total or 0) for total in df.agg(*map(F.sum, exprs)).first()]
        if exprs
        else []
    )
