"""Scores documents with the attention language model and a unigram baseline with add-one smoothing."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    log10,
    posexplode,
    when,
    xxhash64,
)

from hearthline.llm.arrays import lengths_to_offsets, segment_sums
from hearthline.llm.language_model import LanguageModel
from hearthline.llm.tables import doc_id
from hearthline.llm.texts import (
    LARGE_BLOCK_BYTES,
    split_lowercase_words,
    iter_text_blocks,
    sanitize_text,
)
from hearthline.llm.word_counts import END_TOKEN, WordCounts
from hearthline.scaling.joins import disable_broadcast

_SCORE_SUMS_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, score double, n_subwords long"
)


def score_documents(
    documents: DataFrame, model: LanguageModel, word_counts: WordCounts
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``, ``n_subwords`` and ``perplexity``.

    A document's tokens are its words plus an end token; known tokens are those in ``word_counts``. ``base_score``
    is their log10 probability under the unigram baseline. ``score`` is the log10 probability of the full text under
    ``model``, and ``perplexity`` is the corresponding per-subword perplexity.

    Frequent words are looked up map-side and only the rest are joined, so hot keys are never shuffled. A null or
    empty text is scored as a single end token. Duplicate rows are deduplicated, a null ``doc_id`` is preserved, and
    empty input returns no rows.
    """
    texts_df = documents.select(
        doc_id(), xxhash64("text").alias("text_hash"), sanitize_text()
    )
    partial_df = _compute_partial_scores(texts_df, model, word_counts)

    # Pass each document's partial sums through the join on an extra row, with a join key that cannot match a word.
    sentinel_key = concat(lit(" "), xxhash64("doc_id", "text_hash").cast("string"))
    words_df = partial_df.select(
        "*",
        posexplode(array_prepend("rare_words", sentinel_key)).alias("place", "word"),
    )
    words_df = words_df.select(
        "doc_id",
        "text_hash",
        "word",
        when(col("place") == 0, col("sums")).alias("sums"),
    )
    totals_df = (
        words_df.join(disable_broadcast(word_counts.table), "word", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            count("sums").alias("copies"),
            count("count").alias("rare_known"),
            coalesce(F.sum(log10(col("count") + 1)), lit(0.0)).alias("rare_log_counts"),
            *[
                F.max(f"sums.{name}").alias(name)
                for name in partial_df.schema["sums"].dataType.names
            ],
        )
    )
    log_counts = col("log_counts") + col("rare_log_counts") / col("copies")
    return totals_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + expr("rare_known div copies")).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * math.log10(word_counts.total + word_counts.distinct + 1)
        ).alias("base_score"),
        "score",
        "n_subwords",
        F.pow(10, -col("score") / col("n_subwords")).alias("perplexity"),
    )


def _compute_partial_scores(
    texts_df: DataFrame, model: LanguageModel, word_counts: WordCounts
) -> DataFrame:
    """Compute each row's ``sums`` over subwords, the end token and frequent words, and list its ``rare_words``."""
    frequent_indices = pc.index_in(model.frequent.words, word_counts.frequent["word"])
    frequent_counts = (
        word_counts.frequent["count"].take(frequent_indices).fill_null(0).to_numpy()
    )
    end_count = (
        word_counts.table.filter(col("word") == END_TOKEN)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, LARGE_BLOCK_BYTES):
            words, offsets = split_lowercase_words(texts)
            encoded = model.frequent.coded(words)
            counts = np.pad(
                frequent_counts, (0, len(encoded.dictionary) - len(frequent_counts))
            )
            is_frequent = (counts > 0)[encoded.indices.to_numpy()]
            n_frequent = segment_sums(is_frequent, offsets, np.int64)
            windows = model.windows(encoded, offsets)
            sums = {
                "n_tokens": np.diff(offsets) + 1,
                "n_known": n_frequent + (end_count > 0),
                "log_counts": segment_sums(
                    np.log10(counts + 1)[encoded.indices.to_numpy()], offsets
                )
                + np.log10(end_count + 1),
                "score": model.log10_probabilities(windows),
                "n_subwords": segment_sums(windows.scored, windows.offsets),
            }
            rare_words = pa.ListArray.from_arrays(
                lengths_to_offsets(np.diff(offsets) - n_frequent),
                words.filter(~is_frequent),
            )
            columns = [
                block["doc_id"],
                block["text_hash"],
                pa.record_batch(sums).to_struct_array(),
                rare_words,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "text_hash", "sums", "rare_words"]
            )

    return texts_df.mapInArrow(
        score_partition,
        f"doc_id long, text_hash long, sums struct<{_SCORE_SUMS_SCHEMA}>, rare_words array<string>",
    )
