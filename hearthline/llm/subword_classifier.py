"""A fastText-style classifier: linear softmax over averaged hashed subword embeddings (Joulin et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    softmax,
)
from hearthline.llm.texts import split_alphanumeric_words, to_utf8_buffers

BUCKET_BITS = 18
EMBEDDING_DIM = 16
# Subwords are byte n-grams of these sizes, taken after adding a boundary marker to each end of the word.
SUBWORD_NGRAM_SIZES = (2, 3, 4)

_BATCH_SIZE = 32
_STEPS_PER_LABEL = 150
_LEARNING_RATE = 2.0
_MAX_TRAINING_SNIPPET_WORDS = 32
_MAX_CALIBRATION_SNIPPET_WORDS = 256
_CALIBRATION_SNIPPETS = 4000
_CALIBRATION_STRIDE = 8


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. Its size is bounded by ``BUCKET_BITS`` and ``EMBEDDING_DIM``, regardless of training set size.

    Logits are scaled by ``sharpness * subwords ** length_power``, since an average over more subwords is less noisy.
    A prediction whose probability is below ``threshold`` should be rejected.
    """

    labels: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    threshold: float = 0.5

    def posteriors(self, texts: pa.StringArray) -> np.ndarray:
        """Return calibrated label probabilities for each text. A text with no words gets a uniform distribution."""
        words = split_alphanumeric_words(texts)
        encoded = words.values.dictionary_encode()
        return self.calibrated(
            *self.logits(
                *_hash_subwords(encoded.dictionary),
                encoded.indices.to_numpy(),
                words.offsets
            )
        )

    def logits(
        self,
        buckets: np.ndarray,
        bucket_offsets: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return raw logits and subword counts per segment of ``word_ids``, which index the segments of ``buckets``."""
        counts = np.maximum(segment_sums(np.diff(bucket_offsets)[word_ids], offsets), 1)
        sums = [
            segment_sums(
                segment_sums(dimension[buckets], bucket_offsets)[word_ids],
                offsets,
                np.float64,
            )
            for dimension in self.embeddings
        ]
        return np.stack(sums, axis=1) @ self.output / counts[:, None], counts

    def calibrated(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Convert the output of :meth:`logits` to calibrated probabilities."""
        return softmax(logits * (self.sharpness * counts**self.length_power)[:, None])


class _TrainingExamples:
    """Labelled texts, tokenized into words and subwords for sampling snippets of any length."""

    def __init__(self, texts: pa.StringArray, targets: np.ndarray, seed: int) -> None:
        words = split_alphanumeric_words(texts)
        encoded = words.values.dictionary_encode()
        self.words = encoded.indices.to_numpy()
        self.offsets = words.offsets
        self.targets = targets
        self.buckets, self.bucket_offsets = _hash_subwords(encoded.dictionary)
        self.random = np.random.default_rng(seed)

    def snippets(
        self, texts: np.ndarray, count: int, max_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample spans of 1 to ``max_words`` words, favouring short ones, and return word ids, offsets and targets."""
        sampled = self.random.choice(texts, count)
        text_lengths = self.offsets[sampled + 1] - self.offsets[sampled]
        lengths = np.minimum(
            np.rint(max_words ** self.random.random(count)).astype(np.int64),
            text_lengths,
        )
        starts = self.offsets[sampled] + self.random.integers(
            text_lengths - lengths + 1
        )
        return (
            self.words[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
            self.targets[sampled],
        )


def fit_subword_classifier(
    texts: pa.StringArray,
    labels: list[str],
    target_precision: float = 0.99,
    seed: int = 0,
) -> SubwordClassifier:
    """Train on 7/8 of each label's texts and calibrate on the holdout. Requires at least one label.

    The threshold is the lowest at which the accepted calibration snippets reach ``target_precision``.
    """
    classes, targets = np.unique(np.array(labels, object), return_inverse=True)
    examples = _TrainingExamples(texts, targets, seed)
    non_empty = np.flatnonzero(np.diff(examples.offsets))
    by_label = [
        non_empty[targets[non_empty] == target] for target in range(len(classes))
    ]
    holdout = np.concatenate(
        [
            indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
            for indices in by_label
        ]
    )

    embeddings, output = _train_sgd(
        examples, np.setdiff1d(non_empty, holdout), len(classes)
    )
    if len(classes) < EMBEDDING_DIM:
        # Averaging commutes with the output layer, so fold it into the embeddings to average fewer dimensions.
        embeddings = embeddings @ output
        output = np.eye(len(classes))
    model = SubwordClassifier(
        tuple(classes), np.ascontiguousarray(embeddings.T), output
    )
    return (
        _calibrate(model, examples, holdout, target_precision)
        if len(holdout)
        else model
    )


def _train_sgd(
    examples: _TrainingExamples, texts: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy on sampled snippets with SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output = examples.random.normal(0, 0.5, (EMBEDDING_DIM, n_labels)).astype(
        np.float32
    )
    subword_counts = np.diff(examples.bucket_offsets)
    steps = _STEPS_PER_LABEL * n_labels if len(texts) else 0
    for step in range(steps):
        word_ids, offsets, targets = examples.snippets(
            texts, _BATCH_SIZE, _MAX_TRAINING_SNIPPET_WORDS
        )
        buckets = examples.buckets[
            concat_ranges(examples.bucket_offsets[word_ids], subword_counts[word_ids])
        ]
        counts = segment_sums(subword_counts[word_ids], offsets)
        inv_counts = (1 / counts[:, None]).astype(np.float32)
        hidden = (
            segment_sums(embeddings[buckets], lengths_to_offsets(counts)) * inv_counts
        )
        errors = softmax(hidden @ output)
        errors[np.arange(_BATCH_SIZE), targets] -= 1
        errors *= _LEARNING_RATE * (1 - step / steps)
        flat_indices = buckets[:, None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        np.subtract.at(
            embeddings.ravel(),
            flat_indices.ravel(),
            np.repeat(errors @ output.T * inv_counts, counts, axis=0).ravel(),
        )
        output -= hidden.T @ errors / _BATCH_SIZE
    return embeddings, output


def _calibrate(
    model: SubwordClassifier,
    examples: _TrainingExamples,
    texts: np.ndarray,
    target_precision: float,
) -> SubwordClassifier:
    """Grid-search the temperature that minimizes log loss on holdout snippets, then select the threshold."""
    word_ids, offsets, targets = examples.snippets(
        texts, _CALIBRATION_SNIPPETS, _MAX_CALIBRATION_SNIPPET_WORDS
    )
    logits, counts = model.logits(
        examples.buckets, examples.bucket_offsets, word_ids, offsets
    )

    def log_loss(candidate: SubwordClassifier) -> float:
        # The epsilon caps the loss, so a few mislabelled or mixed texts cannot flatten every probability.
        return -np.log(
            candidate.calibrated(logits, counts)[np.arange(len(targets)), targets]
            + 1e-3
        ).mean()

    grid = [
        (sharpness, power)
        for sharpness in np.geomspace(0.02, 4, 24)
        for power in (0.0, 0.125, 0.25, 0.375, 0.5)
    ]
    model = min(
        (
            replace(model, sharpness=sharpness, length_power=power)
            for sharpness, power in grid
        ),
        key=log_loss,
    )

    posteriors = model.calibrated(logits, counts)
    confidence = posteriors.max(axis=1)
    confidence_order = np.argsort(-confidence, kind="stable")
    cumulative_correct = np.cumsum(
        (posteriors.argmax(axis=1) == targets)[confidence_order]
    )
    valid_cutoffs = confidence_order[
        cumulative_correct >= target_precision * np.arange(1, len(targets) + 1)
    ]
    return replace(
        model,
        threshold=max(
            float(confidence[valid_cutoffs].min(initial=target_precision)),
            model.threshold,
        ),
    )


def _hash_subwords(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hash buckets of all subwords and each word's offset into them."""
    data, offsets = to_utf8_buffers(pc.binary_join_element_wise("<", words, ">", ""))
    byte_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
    ).copy()
    bytes_left = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets)) - np.arange(
        len(data), dtype=np.int32
    )
    hashes = np.stack(
        [byte_windows & np.uint32(256**size - 1) for size in SUBWORD_NGRAM_SIZES],
        axis=1,
    )
    hashes = hashes[
        np.stack([bytes_left >= size for size in SUBWORD_NGRAM_SIZES], axis=1)
    ]
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= np.uint32(32 - BUCKET_BITS)
    counts = sum(
        np.maximum(np.diff(offsets) - size + 1, 0) for size in SUBWORD_NGRAM_SIZES
    )
    return hashes.view(np.int32), lengths_to_offsets(counts)
