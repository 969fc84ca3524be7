"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

:func:`build_token_trees` computes the initial counts and a segment tree for each text. Persist that table; each later
revision then costs time proportional to the text it touches, and returns updated trees for the next one.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, desc, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.llm.segment_tree import (
    SegmentTree,
    split_into_leaves,
    build_subtree_sums,
)
from hearthline.llm.tables import doc_id
from hearthline.llm.texts import iter_text_blocks, sanitize_text
from hearthline.llm.vocabulary import Vocabulary

_TREE_SCHEMA = "doc_id long, text string, n_tokens long, character_sums array<int>, token_sums array<int>"
_EDITED_TREE_SCHEMA = (
    f"{_TREE_SCHEMA}, tokens_before long, n_edits long, reencoded_characters long"
)
_EDITS_TYPE = "array<struct<start:long, length:long, replacement:string>>"
_BLOCK_BYTES = 2 << 20


def build_token_trees(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a segment tree per input row: ``doc_id``, ``text``, ``n_tokens``, ``character_sums`` and ``token_sums``.

    ``n_tokens`` is the token count of the whole text, or 0 for a null or empty text. A null ``doc_id`` is
    preserved, duplicate rows produce identical results, and empty input produces no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            leaves = [split_into_leaves(text) for text in texts.to_pylist()]
            leaf_counts = iter(
                vocabulary.count_block(
                    pa.array(leaves, pa.list_(pa.string())).values
                ).tolist()
            )
            character_sums = [
                build_subtree_sums([len(leaf) for leaf in doc_leaves])
                for doc_leaves in leaves
            ]
            token_sums = [
                build_subtree_sums([next(leaf_counts) for _ in doc_leaves])
                for doc_leaves in leaves
            ]
            yield pa.record_batch(
                [
                    block["doc_id"],
                    texts,
                    [sums[1] for sums in token_sums],
                    character_sums,
                    token_sums,
                ],
                schema,
            )

    return documents_df.select(doc_id(), sanitize_text()).mapInArrow(
        build_trees, _TREE_SCHEMA
    )


def apply_edits(
    trees_df: DataFrame, edits: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Apply ``edits``, an array of (start, length, replacement), to each row of ``trees_df`` without a shuffle.

    Edits are applied sequentially; positions are zero-based character offsets, clamped to the text. An edit with a
    null start is ignored, a null length defaults to 0 and a null replacement to an empty string. Returns the
    updated trees with ``tokens_before``, ``n_edits`` and the number of ``reencoded_characters``.
    """
    return _apply_edit_stream(
        trees_df.select(*_tree_columns(), edits.cast(_EDITS_TYPE).alias("edits")),
        vocabulary,
        by_id=False,
    )


def apply_edit_log(
    trees_df: DataFrame, log_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Like :func:`apply_edits`, for a log of ``doc_id``, ``edit_no``, ``start``, ``length`` and ``replacement``.

    Both tables are unioned, sorted and streamed, so a document may have any number of edits. Edits are applied in
    ``edit_no`` order, with ties broken by descending ``start``, and are not deduplicated. Edits with a null or
    unmatched ``doc_id`` are ignored. Trees are deduplicated by ``doc_id``, keeping the first in ``text`` order.
    """
    edits = (
        array(struct("start", "length", "replacement")).cast(_EDITS_TYPE).alias("edits")
    )
    edits_df = log_df.select(doc_id(), lit("").alias("text"), "edit_no", edits).dropna(
        subset="doc_id"
    )
    combined_df = trees_df.select(*_tree_columns()).unionByName(
        edits_df, allowMissingColumns=True
    )
    combined_df = combined_df.repartition(coalesce("doc_id", xxhash64("text")))
    combined_df = combined_df.sortWithinPartitions(
        "doc_id", col("token_sums").isNull(), "text", "edit_no", desc("edits")
    )
    return _apply_edit_stream(combined_df.drop("edit_no"), vocabulary, by_id=True)


def _tree_columns() -> list[Column | str]:
    return [doc_id(), "text", "character_sums", "token_sums"]


class _TreeEditState:
    """A document's segment tree and the metrics accumulated while editing it."""

    def __init__(self, row: dict) -> None:
        self.doc_id = row["doc_id"]
        self._tree = SegmentTree(row["text"], row["character_sums"], row["token_sums"])
        self._before = self._tree.tokens[1]
        self._edits = 0
        self._reencoded = 0

    def apply(self, edits: list[dict | None] | None, vocabulary: Vocabulary) -> None:
        for edit in edits or ():
            if edit is not None and edit["start"] is not None:
                edit_args = (
                    edit["start"],
                    edit["length"] or 0,
                    edit["replacement"] or "",
                )
                self._reencoded += self._tree.edit(
                    *edit_args, lambda leaf: len(vocabulary.encode(leaf))
                )
                self._edits += 1

    def as_row(self) -> tuple:
        tree = self._tree
        metrics = (self._before, self._edits, self._reencoded)
        return (
            self.doc_id,
            tree.text,
            tree.tokens[1],
            tree.characters,
            tree.tokens,
            *metrics,
        )


def _apply_edit_stream(df: DataFrame, vocabulary: Vocabulary, by_id: bool) -> DataFrame:
    """Apply edits in a single streaming pass over ``df``.

    Each tree row starts a new edit state. With ``by_id``, consecutive rows with the same ``doc_id`` share one state.
    """
    schema = to_arrow_schema(StructType.fromDDL(_EDITED_TREE_SCHEMA))

    def to_batches(states: list[_TreeEditState]) -> Iterator[pa.RecordBatch]:
        if states:
            yield pa.record_batch(
                list(zip(*(state.as_row() for state in states))), schema
            )

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: list[_TreeEditState] = []
        for block, _ in iter_text_blocks(batches):
            for row in block.to_pylist():
                is_same_doc = (
                    by_id
                    and states
                    and row["doc_id"] is not None
                    and row["doc_id"] == states[-1].doc_id
                )
                if not is_same_doc:
                    if row["token_sums"] is None:
                        continue
                    states.append(_TreeEditState(row))
                states[-1].apply(row["edits"], vocabulary)
            yield from to_batches(states[:-1])
            del states[:-1]
        yield from to_batches(states)

    return df.mapInArrow(edit_partition, _EDITED_TREE_SCHEMA)
