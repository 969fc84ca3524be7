"""A causal self-attention language model over subwords, trained on the full corpus with local SGD and weight averaging."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from hearthline.llm.causal_attention import CausalAttention, NetworkConfig
from hearthline.llm.fitting import Adam
from hearthline.llm.subword_classes import (
    SubwordClasses,
    add_space_prefix,
    fit_subword_classes,
)
from hearthline.llm.tables import doc_id, deterministic_uniform
from hearthline.llm.texts import (
    LARGE_BLOCK_BYTES,
    WordIndex,
    split_lowercase_words,
    pack_segments,
    iter_text_blocks,
    sanitize_text,
)
from hearthline.llm.vocabulary import Vocabulary
from hearthline.llm.word_counts import WordCounts

# One epoch, split into phases of (cumulative fraction of the corpus, learning rate).
# Short early phases move all shards into the same loss basin, so their weights can be averaged.
TRAINING_PHASES = ((1 / 64, 0.04), (1 / 8, 0.03), (1.0, 0.015))
WORDS_PER_SHARD = 2_500_000

_BATCH_WINDOWS = 2048
# Small blocks use smaller batches so that a small corpus still gets enough gradient steps.
_LEAST_STEPS, _LEAST_WINDOWS = 192, 64


class ContextWindows(NamedTuple):
    """Sliding context windows over the subword ids of a batch of texts."""

    stream: np.ndarray
    starts: np.ndarray
    scored: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Assigns a probability to a text, encoded as the subwords of its lowercased words plus an end token.

    ``frequent_ids`` caches the subword ids of the ``frequent`` training words, so tasks do not re-encode them.
    """

    vocabulary: Vocabulary
    classes: SubwordClasses
    network: CausalAttention
    frequent: WordIndex
    frequent_ids: pa.BinaryArray

    def windows(
        self, words: pa.DictionaryArray, word_offsets: np.ndarray
    ) -> ContextWindows:
        """Build context windows from words dictionary-encoded by ``frequent``.

        Texts are padded with enough end tokens that no window spans two of them.
        """
        config = self.network.shape
        rare_ids = pack_segments(
            *self.vocabulary.encode_pieces(
                add_space_prefix(words.dictionary[len(self.frequent.words) :])
            )
        )
        encoded = pa.concat_arrays([self.frequent_ids, rare_ids])
        ids, id_offsets = self.vocabulary.assemble(encoded, words.indices, word_offsets)
        stream = np.insert(
            ids, np.repeat(id_offsets, config.window + 1), self.vocabulary.end_id
        )

        n_targets = np.diff(id_offsets) + 1
        offsets = lengths_to_offsets(-(-n_targets // config.stride))
        text_idx = offsets_to_segment_ids(offsets)
        target_pos = (np.arange(offsets[-1]) - offsets[text_idx]) * config.stride
        first_target = (
            id_offsets[text_idx] + (text_idx + 1) * (config.window + 1) + target_pos
        )
        starts = first_target - (config.window - config.stride + 1)
        return ContextWindows(
            stream,
            starts,
            np.minimum(n_targets[text_idx] - target_pos, config.stride),
            offsets,
        )

    def log10_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the log10 probability of each text."""
        config, classes = self.network.shape, self.classes
        window_log_probs = np.zeros(len(windows.starts))
        for start in range(0, len(window_log_probs), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            ids, symbols, target_mask = self._batch(windows, batch)
            prev_symbols = symbols[-config.stride - 1 : -1]
            next_symbols = symbols[-config.stride :]
            class_probs = self.network.probabilities(
                symbols[:-1], classes.class_of[next_symbols]
            )
            log_probs = np.log10(np.maximum(class_probs, np.finfo(np.float32).tiny))
            log_probs += classes.log_symbol_in_class.take(
                prev_symbols * config.symbols + next_symbols
            )
            log_probs += classes.log_subword_in_symbol.take(ids[-config.stride :])
            window_log_probs[batch] = (log_probs * target_mask).sum(axis=0)
        return segment_sums(window_log_probs, windows.offsets)

    def learn(
        self, windows: ContextWindows, optimizer: Adam, learning_rate: float
    ) -> None:
        """Train for one pass over ``windows``, using strided batches that sample evenly across texts."""
        stride = self.network.shape.stride
        n_windows = len(windows.starts)
        n_batches = max(
            math.ceil(n_windows / _BATCH_WINDOWS),
            min(n_windows // _LEAST_WINDOWS, _LEAST_STEPS),
        )
        for batch_idx in range(n_batches):
            _, symbols, target_mask = self._batch(
                windows, slice(batch_idx, None, n_batches)
            )
            target_classes = self.classes.class_of.take(symbols[-stride:])
            optimizer.step(
                self.network.gradients(symbols[:-1], target_classes, target_mask),
                learning_rate,
            )

    def _batch(
        self, windows: ContextWindows, window_slice: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids, symbols and target mask of the selected windows.

        Ids and symbols extend one position past the inputs to include the last target.
        """
        config = self.network.shape
        ids = windows.stream.take(
            np.arange(config.window + 1)[:, None] + windows.starts[window_slice]
        )
        return (
            ids,
            self.classes.symbol_of.take(ids),
            np.arange(config.stride)[:, None] < windows.scored[window_slice],
        )


def train_language_model(
    documents: DataFrame,
    word_counts: WordCounts,
    vocabulary: Vocabulary,
    config: NetworkConfig = NetworkConfig(),
    words_per_shard: int = WORDS_PER_SHARD,
) -> LanguageModel:
    """Train a language model on every subword in ``documents``, given their precomputed ``word_counts``.

    Each phase hash-partitions its documents into shards, trains every shard from the same starting weights, and
    averages the results. The model does not depend on how the input is partitioned. With empty input, all
    subwords are equally likely.
    """
    classes = fit_subword_classes(word_counts, vocabulary, config)
    frequent_words = word_counts.frequent["word"].combine_chunks().cast(pa.string())
    network = CausalAttention.untrained(config, classes.class_shares)
    frequent_ids = pack_segments(
        *vocabulary.encode_pieces(add_space_prefix(frequent_words))
    )
    model = LanguageModel(
        vocabulary, classes, network, WordIndex(frequent_words), frequent_ids
    )
    texts_df = documents.select(
        deterministic_uniform(doc_id(), "text").alias("draw"), sanitize_text()
    )
    phase_start = 0.0
    for phase_end, learning_rate in TRAINING_PHASES:
        n_shards = max(
            math.ceil(word_counts.total * (phase_end - phase_start) / words_per_shard),
            1,
        )
        sharded_df = texts_df.filter(
            (col("draw") >= phase_start) & (col("draw") < phase_end)
        ).repartition(n_shards, "draw")
        model = _train_phase(
            model, sharded_df.sortWithinPartitions("draw"), learning_rate
        )
        phase_start = phase_end
    return model


def _train_phase(
    model: LanguageModel, sharded_df: DataFrame, learning_rate: float
) -> LanguageModel:
    """Train one replica per partition of ``sharded_df`` and average the replicas, weighted by step count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(model, network=model.network.with_flat(model.network.flat()))
        optimizer = Adam(replica.network.weights)
        for _, texts in iter_text_blocks(batches, LARGE_BLOCK_BYTES):
            words = split_lowercase_words(texts)
            replica.learn(
                replica.windows(replica.frequent.coded(words.values), words.offsets),
                optimizer,
                learning_rate,
            )
        if optimizer.steps:
            weights = replica.network.flat().astype(np.float64)
            steps = np.full(len(weights), optimizer.steps)
            yield pa.record_batch(
                {"position": np.arange(len(weights)), "weight": weights, "steps": steps}
            )

    weights_df = sharded_df.mapInArrow(
        train_partition, "position long, weight double, steps long"
    )
    weighted_mean = F.sum(col("weight") * col("steps")) / F.sum("steps")
    averaged = (
        weights_df.groupBy("position")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("position")
    )
    return (
        replace(model, network=model.network.with_flat(averaged["weight"].to_numpy()))
        if len(averaged)
        else model
    )
