"""Exact corpus word counts, kept as a distributed table."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, octet_length

from hearthline.llm.tables import materialize_parquet
from hearthline.llm.texts import split_lowercase_words, iter_text_blocks, sanitize_text

# End-of-text sentinel. It cannot collide with a word, since words are never empty.
END_TOKEN = ""
MAX_FREQUENT_WORDS = 250_000
MAX_FREQUENT_WORD_BYTES = 64

_BLOCK_BYTES = 16 << 20


class WordCounts(NamedTuple):
    """A ``table`` of ``word`` and ``count``, the ``total`` of the counts, and the number of ``distinct`` words.

    ``frequent`` is a local copy of the rows for the most frequent short words, small enough to send to every task.
    """

    table: DataFrame
    total: int
    distinct: int
    frequent: pa.Table


def count_words(
    documents_df: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> WordCounts:
    """Count words after ASCII lowercasing and splitting on ASCII whitespace, plus one ``END_TOKEN`` per row.

    Counts are pre-aggregated per block before the shuffle, so frequent words do not cause skew.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            yield pa.record_batch(
                pc.value_counts(split_lowercase_words(texts).values).flatten(),
                names=["word", "count"],
            )
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(texts)]})

    partial_df = documents_df.select(sanitize_text()).mapInArrow(
        count_partition, "word string, count long"
    )
    counts_df = materialize_parquet(
        partial_df.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        "word-counts",
    )
    total, distinct = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    # At most 32 * max_frequent_words words can pass this filter, which bounds the input to the top-k sort.
    is_frequent = col("count") >= total / (32 * max_frequent_words)
    candidates_df = counts_df.filter(
        is_frequent & (octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    )
    return WordCounts(
        counts_df,
        total,
        distinct,
        candidates_df.orderBy(desc("count"), "word")
        .limit(max_frequent_words)
        .toArrow(),
    )
