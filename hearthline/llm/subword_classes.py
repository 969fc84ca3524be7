"""Class-factored softmax for the language model (Goodman, 2001), fitted on exact corpus-wide subword counts.

The network predicts one of a few classes. The probability of a subword within its class is estimated from counts,
conditioned on the previous subword in the same word. The product is a normalized distribution over the vocabulary.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.causal_attention import NetworkConfig
from hearthline.llm.tables import materialize_parquet
from hearthline.llm.vocabulary import Vocabulary
from hearthline.llm.word_counts import END_TOKEN, WordCounts

# Additive smoothing, so that unseen subwords have non-zero probability.
_UNSEEN_PSEUDOCOUNT = 0.01
# Weight of the unigram prior, in pseudocounts, when smoothing the bigram counts.
_PRIOR_WEIGHT = 5.0


class SubwordClasses(NamedTuple):
    """Lookup tables whose size depends only on the vocabulary and the network config.

    Each frequent subword has its own *symbol*. The rest share two: one for word-initial subwords, one for all others.
    """

    symbol_of: np.ndarray
    class_of: np.ndarray
    class_shares: np.ndarray
    log_symbol_in_class: np.ndarray
    log_subword_in_symbol: np.ndarray


def add_space_prefix(words: pa.StringArray) -> pa.StringArray:
    """Prefix each word with a space, matching how the model encodes words."""
    return pc.binary_join_element_wise(" ", words.cast(pa.string()), "")


def fit_subword_classes(
    word_counts: WordCounts, vocabulary: Vocabulary, config: NetworkConfig
) -> SubwordClasses:
    """Bin subwords into classes of roughly equal frequency, reserving half the classes for word-initial subwords."""
    bigrams_df = materialize_parquet(
        _count_subword_bigrams(word_counts.table, vocabulary), "subword-pairs"
    )
    unigrams = (
        bigrams_df.groupBy("following").agg(F.sum("count").alias("count")).toArrow()
    )
    frequency = np.full(vocabulary.size, _UNSEEN_PSEUDOCOUNT)
    frequency[unigrams["following"].to_numpy()] += unigrams["count"].to_numpy()

    frequent_ids = np.argsort(-frequency, kind="stable")[: config.symbols - 2]
    symbol_of = config.symbols - 2 + vocabulary.starts_word.astype(np.int64)
    symbol_of[frequent_ids] = np.arange(len(frequent_ids))
    mass = np.maximum(
        np.bincount(symbol_of, frequency, config.symbols), _UNSEEN_PSEUDOCOUNT
    )
    starts_word = np.bincount(symbol_of, vocabulary.starts_word, config.symbols) > 0
    class_of = np.zeros(config.symbols, np.int64)
    half = config.classes // 2
    for mask, first_class in ((starts_word, 0), (~starts_word, half)):
        class_of[mask] = (
            first_class
            + (np.cumsum(mass[mask]) - mass[mask]) * half // mass[mask].sum()
        )
    class_mass = np.bincount(class_of, mass, config.classes)

    id_list = ", ".join(map(str, frequent_ids))
    frequent_bigrams = bigrams_df.filter(
        f"previous IN ({id_list}) AND following IN ({id_list})"
    ).toArrow()
    previous, following, count = (
        column.to_numpy() for column in frequent_bigrams.columns
    )
    bigram_probs = np.tile(
        _PRIOR_WEIGHT * mass / class_mass[class_of], (config.symbols, 1)
    )
    bigram_probs[symbol_of[previous], symbol_of[following]] += count
    bigram_probs /= (bigram_probs @ np.eye(config.classes)[class_of])[:, class_of]
    return SubwordClasses(
        symbol_of,
        class_of,
        class_mass / class_mass.sum(),
        np.log10(bigram_probs).astype(np.float32),
        np.log10(frequency / mass[symbol_of]).astype(np.float32),
    )


def _count_subword_bigrams(
    word_counts_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count subword bigrams within words, using ``end_id`` as the predecessor of each word's first subword."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = vocabulary.encode_pieces(add_space_prefix(batch["word"]))
            following = ids.astype(np.int32)
            following[
                offsets[:-1][
                    pc.equal(batch["word"], END_TOKEN).to_numpy(zero_copy_only=False)
                ]
            ] = vocabulary.end_id
            previous = np.roll(following, 1)
            previous[offsets[:-1]] = vocabulary.end_id
            weights = np.repeat(batch["count"].to_numpy(), np.diff(offsets))
            bigrams = pa.table(
                {"previous": previous, "following": following, "count": weights}
            )
            yield from bigrams.group_by(["previous", "following"], False).aggregate(
                [("count", "sum")]
            ).to_batches()

    partial_df = word_counts_df.mapInArrow(
        count_partition, "previous int, following int, count_sum long"
    )
    return partial_df.groupBy("previous", "following").agg(
        F.sum("count_sum").alias("count")
    )
