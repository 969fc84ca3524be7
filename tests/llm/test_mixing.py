"""Tests for domain mixing, checked against token targets and a NumPy projected gradient descent on sampling rates."""

from collections import Counter

import numpy as np
import pytest

from hearthline.llm.language_id import fit_text_classifier
from hearthline.llm.mixing import fit_mixture, fit_rates
from hearthline.sources.literals import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_text
from tests.support import get_physical_plan

LABELLED_SCHEMA = "doc_id long, text string, source string"
SYLLABLES_BY_SOURCE = {
    "web": "ba ko ti ne ru sa",
    "books": "ba ko zé wu xo fy",
    "code": "if_ x1 fn() qq zz ba",
}


def memberships(spark, token_counts, posteriors):
    rows = zip(token_counts.tolist(), posteriors.tolist(), strict=True)
    return create_local_dataframe(
        spark, rows, "n_tokens long, posteriors array<double>"
    ).coalesce(2)


@pytest.fixture(scope="module")
def soft():
    rng = np.random.default_rng(0)
    return rng.integers(0, 1000, 400), rng.dirichlet([0.8, 0.3, 0.2], 400)


def test_rates_meet_targets_with_soft_memberships(spark, soft):
    token_counts, posteriors = soft
    rates = fit_rates(memberships(spark, *soft), [1, 1, 1], budget=0.8).rates(
        posteriors
    )
    assert rates.min() == 0 and rates.max() <= 4
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [0.8 * token_counts.sum() / 3] * 3, rel=1e-3
    )


def test_infeasible_targets_yield_least_squares_solution(spark, soft):
    token_counts, posteriors = soft
    solution = fit_rates(memberships(spark, *soft), [0, 1, 9], max_rate=1.5)
    reference_rates = np.ones(len(token_counts))
    for _ in range(20_000):
        residuals = (reference_rates * token_counts) @ posteriors - solution.targets
        reference_rates = np.clip(
            reference_rates - posteriors @ (residuals / (token_counts @ posteriors)),
            0,
            1.5,
        )
    assert solution.expected == pytest.approx(
        (solution.rates(posteriors) * token_counts) @ posteriors
    )
    assert solution.expected == pytest.approx(
        (reference_rates * token_counts) @ posteriors, rel=0.01
    )


def test_imbalanced_corpus_is_resampled_to_target_weights(spark, vocabulary, capsys):
    sources = ["web"] * 1400 + ["books"] * 400 + ["code"] * 200
    rows = [
        (i, random_text(i, 20 + i % 40, syllables=SYLLABLES_BY_SOURCE[source]), source)
        for i, source in enumerate(sources)
    ]
    rows += [
        *((-1 - i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS[:-1])),
        (None, "bako", None),
        rows[1500],
    ]
    documents_df = corpus(spark, rows, LABELLED_SCHEMA)
    weights = {"web": 5, "books": 3, "unknown": 9}
    mixture = fit_mixture(
        documents_df,
        fit_text_classifier(documents_df, "source"),
        vocabulary,
        weights,
        other_weight=2,
    )

    resampled_df = mixture.resample(documents_df)
    plan_rows = mixture.plan().collect()
    assert len(plan_rows) == len(rows) and resampled_df.columns == documents_df.columns
    assert "Exchange" not in get_physical_plan(resampled_df, capsys)
    resampled_rows = resampled_df.collect()
    tokens_by_source = Counter()
    assert Counter(row.doc_id for row in resampled_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    for row in resampled_rows:
        tokens_by_source[row.source] += len(vocabulary.encode(row.text or ""))
    total_tokens = sum(row.n_tokens for row in plan_rows)
    assert [
        tokens_by_source[source] / total_tokens for source in SYLLABLES_BY_SOURCE
    ] == pytest.approx([0.5, 0.3, 0.2], abs=0.025)


def test_single_domain_keeps_each_document_once_regardless_of_length(spark, vocabulary):
    text = random_text(1, 300_000)
    documents_df = corpus(spark, [(1, text, None), (2, None, None)], LABELLED_SCHEMA)
    plan_df = fit_mixture(
        documents_df,
        fit_text_classifier(documents_df, "source"),
        vocabulary,
        {},
        other_weight=1,
    ).plan()
    expected = [(1, len(vocabulary.encode(text)), 1), (2, 0, 1)]
    assert (
        sorted((row.doc_id, row.n_tokens, row.copies) for row in plan_df.collect())
        == expected
    )


def test_empty_table_returns_no_rows_and_all_zero_weights_raise(spark, vocabulary):
    empty_df = corpus(spark, [], LABELLED_SCHEMA)
    mixture = fit_mixture(
        empty_df,
        fit_text_classifier(empty_df, "source"),
        vocabulary,
        {},
        other_weight=1,
    )
    assert mixture.plan().count() == mixture.resample(empty_df).count() == 0
    with pytest.raises(ValueError, match="some weight must be positive"):
        fit_rates(mixture.memberships, [0])
