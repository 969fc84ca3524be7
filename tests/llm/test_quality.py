"""Tests for the quality classifier, using synthetic documents whose label depends on a single passage."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hearthline.llm.arrays import lengths_to_offsets
from hearthline.llm.fitting import collect_training_sample
from hearthline.llm.gated_attention import GatedAttention, fit_gated_attention
from hearthline.llm.passages import PASSAGE_WORDS, extract_passage_features
from hearthline.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    filter_quality_documents,
    score_quality,
)
from hearthline.sources.literals import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    random_words,
    make_numbered_corpus,
    random_text,
)
from tests.support import get_physical_plan, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed, length, start):
    """Return a synthetic text in which the 100 words from index ``start`` are uppercased and suffixed with "!!"."""
    words = random_words(seed, length)
    return " ".join(
        [
            *words[:start],
            *(f"{word.upper()}!!" for word in words[start : start + 100]),
            *words[start + 100 :],
        ]
    )


def generate_labelled_texts(seeds):
    for seed in seeds:
        length = random.Random(seed).randint(150, 1200)
        yield (
            random_text(seed, length)
            if seed % 2
            else make_low_quality_text(
                seed, length, random.Random(-seed).randrange(length - 100)
            )
        )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 0),
        (2, 7),
    ]
    return fit_quality_model(
        make_numbered_corpus(spark, generate_labelled_texts(range(300))),
        corpus(spark, labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    offsets = lengths_to_offsets([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    untrained = fit_gated_attention(instances[:0], offsets[:1], labels[:0])
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in untrained.weights.items()
    }

    def compute_loss(name, delta):
        scores = (
            GatedAttention(untrained.centre, weights | {name: weights[name] + delta})
            .judge(instances, offsets)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        GatedAttention(untrained.centre, weights)
        .gradients(instances, offsets, labels)
        .items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2, rel=1e-4
        )


def test_classifies_unseen_documents_accurately(spark, model):
    scores = collect_tuples(
        score_quality(
            make_numbered_corpus(spark, generate_labelled_texts(range(1000, 1200))),
            model,
        ),
        "doc_id",
        "score",
    )
    assert (
        np.mean(
            [(score >= QUALITY_THRESHOLD) == doc_id % 2 for doc_id, score in scores]
        )
        >= 0.97
    )


def test_attention_locates_low_quality_passage_at_end_of_long_text(spark, model):
    rows = collect_by_id(
        score_quality(
            make_numbered_corpus(
                spark,
                [make_low_quality_text(1, 200_000, 199_800), random_text(1, 200_000)],
            ),
            model,
        )
    )
    assert rows[0].n_passages == 200_000 // PASSAGE_WORDS
    assert 199_800 - PASSAGE_WORDS < rows[0].key_word < 199_900
    assert rows[0].score < rows[1].score


def test_passage_features_are_independent_of_batching():
    texts = [
        text or "" for text in [*EDGE_CASE_TEXTS, "a a", "a a a", random_text(1, 200)]
    ]
    unbatched_features = np.vstack(
        [extract_passage_features(pa.array([text])).features for text in texts]
    )
    assert np.array_equal(
        extract_passage_features(pa.array(texts)).features, unbatched_features
    )


def test_edge_case_rows_are_scored_and_filtered_consistently_without_a_shuffle(
    spark, model, capsys
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_low_quality_text(2, 120, 0)]),
        (None, random_text(1, 300)),
        (None, random_text(1, 300)),
    ]
    documents_df = corpus(spark, rows)
    scores = collect_tuples(score_quality(documents_df, model), "doc_id", "score")
    filtered_df = filter_quality_documents(documents_df, model)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == pytest.approx(scores[1][1]) and scores[-1] == pytest.approx(
        scores[-2]
    )
    assert (
        filtered_df.columns == documents_df.columns
        and "Exchange" not in get_physical_plan(filtered_df, capsys)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [
        doc_id for doc_id, score in scores if score >= QUALITY_THRESHOLD
    ]


def test_model_fitted_without_labels_returns_neutral_scores(spark):
    model = fit_quality_model(
        make_numbered_corpus(spark, []), corpus(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(make_numbered_corpus(spark, []), model).count() == 0
    assert collect_tuples(
        score_quality(make_numbered_corpus(spark, ["a", None]), model), "score"
    ) == [(0.5,), (0.5,)]


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(random_text(i, 30), "rare" if i < 60 else "common") for i in range(2000)]
    labelled_df = create_local_dataframe(
        spark,
        [*rows, ("x" * 9000, "rare"), ("no label", None)],
        "text string, label string",
    )
    texts, labels = collect_training_sample(labelled_df, 20_000, balanced=True)
    assert (
        10_000 < texts.nbytes <= 20_000
        and 0.3 < labels.count("rare") / len(labels) < 0.7
    )
    assert collect_training_sample(
        labelled_df.repartition(7), 20_000, balanced=True
    ) == (texts, labels)
