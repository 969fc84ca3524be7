"""Detect benchmark items in a corpus, including copies with changed case, changed punctuation or light edits.

Every item-sized window of every text is considered. Random-walk LSH keys select the few candidates that may match an
item, and exact word-level edit distance verifies them. Documents are never shuffled: items are indexed in
size-bounded blocks and each index is sent to the executors, so a larger benchmark takes one scan per block.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from hearthline.llm.benchmark_index import BenchmarkIndex, Match
from hearthline.llm.tables import doc_id, materialize_parquet
from hearthline.llm.texts import make_text_udf, sanitize_text

MAX_EDIT_PERCENT = 15
TARGET_RECALL = 0.98
MAX_BLOCK_BYTES = 4 << 20

# Per-item overhead for index keys, counted towards the block size in addition to the text.
_ITEM_BYTES = 512
_TEXT_BLOCK_BYTES = 4 << 20
_MATCH_FIELDS = ("item_id", "item_words", "edit_distance", "first_word", "last_word")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    recall: float = TARGET_RECALL,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``documents`` row and ``benchmark`` item (``item_id``, ``text``) found in it.

    The output columns are ``doc_id``, ``item_id``, ``item_words``, and the ``edit_distance``, ``first_word`` and
    ``last_word`` (zero-based) of the best match; ties go to the earliest. Words are case-insensitive runs of letters
    and digits. There are no false positives, and exact matches are always found. A match with edits in the full
    ``max_edit_percent`` of its words is found with probability ``recall``; fewer edits give a higher probability.

    Null or empty texts and items never match. Items are deduplicated by text, keeping the smallest id. Null ids are
    passed through, and duplicate documents get identical results. If either input is empty, so is the result.
    """
    block_results = [
        materialize_parquet(
            documents.select(doc_id(), inline(matches)), "contamination"
        )
        for matches in _iter_match_columns(
            benchmark, max_edit_percent, recall, max_block_bytes
        )
    ]
    return reduce(DataFrame.union, block_results)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    recall: float = TARGET_RECALL,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    for block_number, matches in enumerate(
        _iter_match_columns(benchmark, max_edit_percent, recall, max_block_bytes)
    ):
        # Materialize between blocks so that no task holds two indexes in memory at once.
        documents = (
            materialize_parquet(documents, "decontaminated")
            if block_number
            else documents
        ).filter(size(matches) == 0)
    return documents


def _iter_match_columns(
    benchmark: DataFrame, max_edit_percent: int, recall: float, max_block_bytes: int
) -> Iterator[Column]:
    """Yield an array column of the matches in ``text`` for each block of items. Always yields at least one."""
    if not 0 <= max_edit_percent < 50:
        raise ValueError("max_edit_percent must be at least 0 and below 50.")
    items = benchmark.groupBy(sanitize_text()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    block, block_bytes = [], 0
    for item in items.orderBy("text").toLocalIterator():
        item_bytes = len(item.text.encode()) + _ITEM_BYTES
        if block and block_bytes + item_bytes > max_block_bytes:
            yield _build_match_column(block, max_edit_percent, recall)
            block, block_bytes = [], 0
        block.append(item)
        block_bytes += item_bytes
    yield _build_match_column(block, max_edit_percent, recall)


def _build_match_column(
    items: list[Row], max_edit_percent: int, recall: float
) -> Column:
    index = BenchmarkIndex(
        pa.array([item.text for item in items], pa.string()), max_edit_percent, recall
    )
    item_ids = pa.array([item.item_id for item in items], pa.int64())

    def search(texts: pa.StringArray) -> pa.Array:
        text_indices, item_indices, *alignment = (
            np.array(index.search(texts), np.int64).reshape(-1, len(Match._fields)).T
        )
        matches = pa.StructArray.from_arrays(
            [item_ids.take(item_indices), index.sizes[item_indices], *alignment],
            _MATCH_FIELDS,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), matches
        )

    fields = ", ".join(f"{name} long" for name in _MATCH_FIELDS)
    return make_text_udf(search, f"array<struct<{fields}>>", _TEXT_BLOCK_BYTES)("text")
