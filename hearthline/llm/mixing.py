"""Resamples a corpus to target domain weights when domain membership is probabilistic.

A document with n tokens, posteriors p and sampling rate r adds r * n * p to the expected token totals per domain.
Rates are fitted to the targets by accelerated projected gradient descent on the squared residuals. Each step updates
a rate by the dot product of the document's posteriors and a per-domain vector, so the short list of steps fully
describes the solution. Tasks replay those steps, which avoids rewriting or joining a table of rates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    floor,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from hearthline.functions.columns import column
from hearthline.llm.subword_classifier import SubwordClassifier
from hearthline.llm.tables import doc_id, materialize_parquet, deterministic_uniform
from hearthline.llm.texts import MEDIUM_BLOCK_BYTES, make_text_udf, sanitize_text
from hearthline.llm.vocabulary import Vocabulary

MAX_RATE = 4.0


@dataclass(frozen=True)
class RateFit:
    """Fitted sampling rates, stored as gradient steps, with the token ``targets`` and ``expected`` totals per domain."""

    start: float
    max_rate: float
    targets: np.ndarray
    expected: np.ndarray
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute each document's sampling rate by replaying the steps on its row of ``posteriors``."""
        rates = prev_rates = np.full(len(posteriors), self.start)
        for iteration, step in enumerate(self.steps):
            rates, prev_rates = (
                np.clip(
                    _nesterov_lookahead(rates, prev_rates, iteration)
                    - posteriors @ step,
                    0,
                    self.max_rate,
                ),
                rates,
            )
        return rates


@dataclass(frozen=True)
class Mixture:
    """A corpus's materialized domain ``memberships`` from ``classifier``, and the sampling rates fitted to them."""

    classifier: SubwordClassifier
    memberships: DataFrame
    descent: RateFit

    def plan(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies`` for each corpus row.

        ``copies`` is the stochastically rounded rate: deterministic per row, and equal to the rate in expectation.
        """
        rate_fit = self.descent
        rate = arrow_udf(
            lambda posteriors: pa.array(rate_fit.rates(_to_matrix(posteriors))),
            "double",
        )("posteriors")
        posterior_map = map_from_arrays(
            lit(list(self.classifier.labels)), "posteriors"
        ).alias("posteriors")
        copies = floor(col("rate") + col("draw")).alias("copies")
        return self.memberships.withColumn("rate", rate).select(
            "doc_id", "n_tokens", posterior_map, "rate", copies
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Repeat each row of ``documents`` according to its ``copies`` in :meth:`plan`, keeping all columns.

        Texts are reclassified because that is cheaper than the shuffle needed to join the rates back.
        """
        classifier = self.classifier
        rate_fit = self.descent

        def compute_rates(texts: pa.StringArray) -> pa.Array:
            return pa.array(rate_fit.rates(classifier.posteriors(texts)))

        copies = floor(
            make_text_udf(compute_rates, "double", MEDIUM_BLOCK_BYTES)("text")
            + _sampling_draw()
        ).cast("int")
        copies_df = documents.select(
            struct(*map(column, documents.columns)).alias("row"), copies.alias("copies")
        )
        return copies_df.select(inline(array_repeat("row", "copies")))


def fit_mixture(
    documents: DataFrame,
    classifier: SubwordClassifier,
    vocabulary: Vocabulary,
    weights: Mapping[str, float],
    other_weight: float = 0.0,
    budget: float = 1.0,
    max_rate: float = MAX_RATE,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that yield ``budget`` times the corpus's tokens, split by ``weights``.

    Domains are the classifier's labels. Those missing from ``weights`` default to ``other_weight``, and weights for
    unknown domains are ignored. Texts are not truncated; null and empty texts have no tokens and uniform posteriors.
    A null ``doc_id`` is preserved, duplicate rows are all counted and get identical results, and empty input
    produces no rows.
    """
    memberships = _compute_memberships(documents, classifier, vocabulary)
    domain_weights = [weights.get(domain, other_weight) for domain in classifier.labels]
    return Mixture(
        classifier,
        memberships,
        fit_rates(memberships, domain_weights, budget, max_rate),
    )


def fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    max_rate: float = MAX_RATE,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> RateFit:
    """Fit sampling rates to rows of ``n_tokens`` and ``posteriors``, running one full aggregation per gradient step.

    Stops when every domain is within ``tolerance`` of its target, as a fraction of the token budget. If the targets
    are infeasible, converges to the weighted least-squares solution, with each squared residual divided by the
    domain's available tokens.
    """
    domain_weights = np.array(weights, np.float64)
    if (domain_weights < 0).any() or not domain_weights.sum() > 0 or budget < 0:
        raise ValueError(
            "The budget and the weights must not be negative, and some weight must be positive."
        )
    available = _compute_expected_tokens(
        memberships, RateFit(1.0, max_rate, domain_weights, domain_weights)
    )
    initial_rate = min(budget, max_rate)
    targets = domain_weights / domain_weights.sum() * budget * available.sum()
    rate_fit = RateFit(initial_rate, max_rate, targets, initial_rate * available)
    prev_expected = initial_rate * available
    abs_tolerance = tolerance * targets.sum()
    stalled_steps = 0
    while (
        np.abs(rate_fit.expected - targets).max() > abs_tolerance
        and stalled_steps < 2
        and len(rate_fit.steps) < max_steps
    ):
        # Dividing the residuals by the available tokens ensures that a step size of 1 cannot overshoot.
        step = (
            _nesterov_lookahead(rate_fit.expected, prev_expected, len(rate_fit.steps))
            - targets
        ) / np.maximum(available, 1)
        rate_fit, prev_expected = (
            replace(rate_fit, steps=(*rate_fit.steps, step)),
            rate_fit.expected,
        )
        rate_fit = replace(
            rate_fit, expected=_compute_expected_tokens(memberships, rate_fit)
        )
        stalled_steps = (
            stalled_steps + 1
            if np.abs(rate_fit.expected - prev_expected).max() < abs_tolerance / 100
            else 0
        )
    return rate_fit


def _compute_memberships(
    documents: DataFrame, classifier: SubwordClassifier, vocabulary: Vocabulary
) -> DataFrame:
    def compute_stats(texts: pa.StringArray) -> pa.Array:
        posteriors = classifier.posteriors(texts)
        posterior_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * posteriors.shape[1], posteriors.ravel()
        )
        return pa.StructArray.from_arrays(
            [vocabulary.count_block(texts), posterior_lists], ["n_tokens", "posteriors"]
        )

    stats = make_text_udf(
        compute_stats, "n_tokens long, posteriors array<double>", MEDIUM_BLOCK_BYTES
    )("text")
    stats_df = documents.select(
        doc_id(), stats.alias("described"), _sampling_draw().alias("draw")
    )
    return materialize_parquet(
        stats_df.select("doc_id", "described.*", "draw"), "domain-memberships"
    )


def _sampling_draw() -> Column:
    return deterministic_uniform(lit("mixing"), doc_id(), sanitize_text())


def _nesterov_lookahead(
    current: np.ndarray, previous: np.ndarray, iteration: int
) -> np.ndarray:
    """Extrapolate rates or token totals with Nesterov momentum before the step at ``iteration``."""
    return current + max(iteration - 1, 0) / (iteration + 2) * (current - previous)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _compute_expected_tokens(memberships: DataFrame, rate_fit: RateFit) -> np.ndarray:
    """Compute each domain's expected token total at the current sampling rates."""
    domains = np.arange(len(rate_fit.targets))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens = np.zeros(len(domains))
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"])
            tokens += (
                rate_fit.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"domain": domains, "tokens": tokens})

    partial_df = memberships.select("n_tokens", "posteriors").mapInArrow(
        aggregate_partition, "domain long, tokens double"
    )
    totals = dict(partial_df.groupBy("domain").agg(F.sum("tokens")).collect())
    return np.array([totals.get(domain, 0.0) for domain in domains])
