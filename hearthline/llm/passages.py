"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hearthline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from hearthline.llm.texts import split_words, to_utf8_buffers, hash_words

PASSAGE_WORDS = 64

_WORD_BUCKETS = 64
_LENGTH_BINS = 16
_NUM_SHAPE_FEATURES = 5


def _classify_byte(code: int) -> str:
    """Return a byte's class. Each printable ASCII symbol has its own class; other bytes are grouped coarsely."""
    if code >= 128:
        return "continuation" if code < 0xC0 else f"lead {code >> 4}"
    character = chr(code)
    if character.isalpha():
        return ("upper " if character.isupper() else "lower ") + (
            "vowel" if character in "aeiouAEIOU" else "consonant"
        )
    return (
        "digit"
        if character.isdigit()
        else character if character.isprintable() else "control"
    )


_KIND_NAMES, _BYTE_KINDS = np.unique(
    [_classify_byte(code) for code in range(256)], return_inverse=True
)
NUM_FEATURES = len(_KIND_NAMES) + _LENGTH_BINS + _WORD_BUCKETS + _NUM_SHAPE_FEATURES


class PassageFeatures(NamedTuple):
    """One ``features`` row per passage, each text's row ``offsets``, and the index of each passage's first word."""

    features: np.ndarray
    offsets: np.ndarray
    first_words: np.ndarray


def extract_passage_features(texts: pa.StringArray) -> PassageFeatures:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and compute their features.

    The features are normalised histograms of byte classes, word lengths and hashed words, the passage length, and
    three repetition metrics. A text with no words yields one empty passage.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = offsets_to_segment_ids(offsets)
    first_words = (
        (np.arange(offsets[-1]) - offsets[text_ids])
        * word_counts[text_ids]
        // passage_counts[text_ids]
    )
    word_offsets = np.append(words.offsets[text_ids] + first_words, words.offsets[-1])

    data, byte_offsets = to_utf8_buffers(words.values)
    hashes = hash_words(words.values)
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[word_offsets[:-1][np.diff(word_offsets) > 0]] = 0
    passage_lengths = np.maximum(np.diff(word_offsets), 1)
    shape_features = [
        np.log(passage_lengths) / np.log(PASSAGE_WORDS),
        np.log1p(np.diff(byte_offsets[word_offsets]) / passage_lengths) / 2,
        segment_sums(hashes == previous_hashes, word_offsets, np.int64)
        / passage_lengths,
        1 - _count_distinct_per_segment(hashes, word_offsets) / passage_lengths,
        1
        - _count_distinct_per_segment(
            hashes + np.uint64(3) * previous_hashes, word_offsets
        )
        / passage_lengths,
    ]
    features = [
        _sqrt_bin_frequencies(
            _BYTE_KINDS[data], byte_offsets[word_offsets], len(_KIND_NAMES)
        ),
        _sqrt_bin_frequencies(
            np.minimum(np.diff(byte_offsets), _LENGTH_BINS) - 1,
            word_offsets,
            _LENGTH_BINS,
        ),
        _sqrt_bin_frequencies(
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
            word_offsets,
            _WORD_BUCKETS,
        ),
        np.stack(shape_features, axis=1),
    ]
    return PassageFeatures(np.hstack(features, dtype=np.float32), offsets, first_words)


def _sqrt_bin_frequencies(
    bins: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency within each segment."""
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_bins + bins,
        minlength=(len(offsets) - 1) * n_bins,
    )
    return np.sqrt(
        counts.reshape(-1, n_bins) / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _count_distinct_per_segment(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    keys = np.sort(
        offsets_to_segment_ids(offsets) << 32
        | (hashes >> np.uint64(32)).astype(np.int64)
    )
    return np.bincount(keys[run_offsets(keys)[:-1]] >> 32, minlength=len(offsets) - 1)
