"""Tests for the attention language model, using a token-by-token reference implementation and unseen text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthline.llm.causal_attention import CausalAttention, NetworkConfig
from hearthline.llm.language_model import train_language_model
from hearthline.llm.lm_scoring import score_documents
from hearthline.llm.texts import split_lowercase_words
from hearthline.llm.word_counts import count_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    make_numbered_corpus,
    random_text,
)

NETWORK_SHAPE = NetworkConfig(
    symbols=64, classes=8, width=6, hidden=7, window=8, stride=5
)
# Synthetic sentences whose last word is determined by the word two positions earlier.
SENTENCES = ["red the dog", "blue the cat"]


def make_random_sentences(seed, count):
    return " ".join(np.random.default_rng(seed).choice(SENTENCES, count))


def make_random_network():
    network = CausalAttention.untrained(
        NETWORK_SHAPE, np.full(NETWORK_SHAPE.classes, 1 / NETWORK_SHAPE.classes)
    )
    rng = np.random.default_rng(0)
    return CausalAttention(
        NETWORK_SHAPE,
        {
            name: rng.normal(0, 0.5, values.shape)
            for name, values in network.weights.items()
        },
    )


def approximate_softmax(logits):
    """Compute the network's softmax, which approximates exp by linear interpolation between powers of two."""
    exponent, fraction = np.divmod(
        (logits - logits.max()).astype(np.float64) / math.log(2), 1
    )
    exp_logits = 2**exponent * (1 + fraction)
    return exp_logits / exp_logits.sum()


def compute_class_probabilities(network, context):
    """Return next-class probabilities given the ``context`` symbols, computed for one position without a mask."""
    weights = network.weights
    inputs = weights["embedding"][:, context].T
    attention = approximate_softmax(
        inputs @ weights["query_key"] @ inputs[-1]
        + weights["distance_bias"][: len(context)][::-1]
    )
    features = np.concatenate([inputs[-1], attention @ inputs])
    hidden = np.maximum(weights["hidden"] @ features + weights["hidden_bias"][:, 0], 0)
    return approximate_softmax(
        weights["output"] @ hidden + weights["output_bias"][:, 0]
    )


def next_token_log10_probs(model, history, position):
    """Return the log10 probability of every subword at ``position`` in a text."""
    config = model.network.shape
    classes = model.classes
    context = classes.symbol_of[
        history[-(config.window - config.stride + 1 + position % config.stride) :]
    ]
    class_log_probs_by_symbol = np.log10(
        compute_class_probabilities(model.network, context)[classes.class_of]
    )
    return (class_log_probs_by_symbol + classes.log_symbol_in_class[context[-1]])[
        classes.symbol_of
    ] + classes.log_subword_in_symbol


def brute_force_score(model, text):
    vocabulary = model.vocabulary
    token_ids = [
        token
        for word in (text or "").encode().lower().split()
        for token in vocabulary.encode(f" {word.decode()}")
    ]
    history = [vocabulary.end_id] * model.network.shape.window
    total_log_prob = 0.0
    for position, token in enumerate([*token_ids, vocabulary.end_id]):
        total_log_prob += float(next_token_log10_probs(model, history, position)[token])
        history.append(token)
    return total_log_prob, len(token_ids) + 1


@pytest.fixture(scope="module")
def training_texts():
    return [*(random_text(seed, 150) for seed in range(60)), None, "One one"]


@pytest.fixture(scope="module")
def trained(spark, vocabulary, training_texts):
    documents_df = make_numbered_corpus(spark, training_texts)
    word_counts = count_words(documents_df)
    return (
        train_language_model(
            documents_df, word_counts, vocabulary, NETWORK_SHAPE, words_per_shard=3000
        ),
        word_counts,
    )


def test_gradients_match_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    windows = rng.integers(NETWORK_SHAPE.symbols, size=(NETWORK_SHAPE.window, 9))
    classes = rng.integers(NETWORK_SHAPE.classes, size=(NETWORK_SHAPE.stride, 9))
    loss_mask = rng.random((NETWORK_SHAPE.stride, 9)) < 0.8

    def compute_loss(name, delta):
        perturbed = CausalAttention(
            NETWORK_SHAPE, network.weights | {name: network.weights[name] + delta}
        )
        return -(np.log(perturbed.probabilities(windows, classes)) * loss_mask).mean()

    for name, gradient in network.gradients(windows, classes, loss_mask).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2, rel=1e-4
        )


@pytest.mark.parametrize("frequent_words", [1, 50, 100_000])
def test_each_token_is_scored_once_using_only_preceding_context(
    spark, trained, training_texts, frequent_words
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(100 + size, size) for size in (1, 2, 3, 40)),
            ]
        ),
        (None, "ba new"),
        (3, "one"),
    ]
    word_counts = count_words(
        make_numbered_corpus(spark, training_texts), frequent_words
    )
    scores = score_documents(corpus(spark, rows), trained[0], word_counts).collect()
    assert len(scores) == len(rows) - 1

    def tokenize(text):
        return [*(text or "").encode().lower().split(), b""]

    training_counts = Counter(
        token for text in training_texts for token in tokenize(text)
    )
    texts_by_id = dict(rows)
    for row in scores:
        counts = [training_counts[token] for token in tokenize(texts_by_id[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(
            sum(
                math.log10(
                    (n + 1) / (training_counts.total() + len(training_counts) + 1)
                )
                for n in counts
            )
        )
        assert (row.score, row.n_subwords) == pytest.approx(
            brute_force_score(trained[0], texts_by_id[row.doc_id]), rel=1e-5
        )


def test_probabilities_sum_to_one(trained, vocabulary):
    for position in range(5):
        assert (
            10
            ** next_token_log10_probs(
                trained[0], vocabulary.encode(random_text(position, 9)), position
            )
        ).sum() == pytest.approx(1, 1e-4)


def test_model_is_independent_of_partitioning(
    spark, vocabulary, trained, training_texts
):
    model, word_counts = trained
    retrained_model = train_language_model(
        make_numbered_corpus(spark, training_texts).repartition(3),
        word_counts,
        vocabulary,
        NETWORK_SHAPE,
        3000,
    )
    assert retrained_model.network.flat() == pytest.approx(
        model.network.flat(), abs=1e-6
    )


def test_attention_learns_dependencies_beyond_bigrams(spark, vocabulary):
    documents_df = make_numbered_corpus(
        spark, [make_random_sentences(seed, 1000) for seed in range(300)]
    )
    model = train_language_model(documents_df, count_words(documents_df), vocabulary)
    unseen_text = make_random_sentences(999, 500)
    words = split_lowercase_words(
        pa.array([unseen_text, unseen_text.replace("dog", "cat")])
    )
    valid_score, corrupted_score = model.log10_probabilities(
        model.windows(model.frequent.coded(words.values), words.offsets)
    )
    # Each sentence has one bit of entropy (p = 1/2); a bigram model would need two bits (p = 1/4).
    assert (
        corrupted_score
        < 500 * math.log10(1 / 4)
        < 500 * math.log10(1 / 2.4)
        < valid_score
    )


def test_long_text_is_not_truncated(spark, trained):
    text = random_text(1, 300_000)
    scores = collect_by_id(
        score_documents(make_numbered_corpus(spark, [text, f"{text} zzzq"]), *trained)
    )
    assert (scores[0].n_tokens, scores[1].n_tokens) == (300_001, 300_002)
    assert scores[1].score < scores[0].score - 5


def test_handles_empty_tables(spark, vocabulary):
    empty_df = make_numbered_corpus(spark, [])
    word_counts = count_words(empty_df)
    model = train_language_model(empty_df, word_counts, vocabulary)
    assert score_documents(empty_df, model, word_counts).count() == 0
    row = score_documents(
        make_numbered_corpus(spark, ["a b"]), model, word_counts
    ).first()
    assert (row.n_known, row.base_score, row.perplexity) == (
        0,
        0,
        pytest.approx(vocabulary.size, rel=1e-3),
    )
