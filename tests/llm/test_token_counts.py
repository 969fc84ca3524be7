"""Tests for incremental token counts, checked against fully re-encoding each version of a text."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, struct

from hearthline.llm.segment_tree import (
    LEAF_CHARACTERS,
    SegmentTree,
    split_into_leaves,
    build_subtree_sums,
)
from hearthline.llm.token_counts import apply_edit_log, apply_edits, build_token_trees
from hearthline.llm.vocabulary import load_vocabulary
from hearthline.sources.literals import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    make_numbered_corpus,
    random_text,
)
from tests.support import configured, get_physical_plan, collect_tuples

EDIT_LOG_SCHEMA = (
    "doc_id long, edit_no long, start long, length long, replacement string"
)
FRAGMENTS = [
    "the",
    " ",
    "  ",
    "\n",
    "\n\n",
    "'s",
    "'",
    "ll",
    "42",
    ".",
    "!?",
    "é",
    "汉。",
    "🙂",
    " ",
    " ",
    "\x7f",
]
edge_case_text = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
long_edge_case_text = st.builds(
    lambda text, repeats: text * repeats, edge_case_text, st.integers(0, 40)
)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(edge_case_text | st.text(), max_size=6))
@example(texts=["\x7f ", "a\x7f \x7fb \x7f"])
def test_batch_encoding_matches_per_text_encoding(vocabulary, texts):
    token_ids, offsets = vocabulary.encode_block(pa.array(texts, pa.string()))
    expected = [vocabulary.encode(text) for text in texts]
    assert [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected
    assert vocabulary.count_block(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@settings(max_examples=300, deadline=None)
@given(text=long_edge_case_text, data=st.data())
def test_segment_tree_counts_stay_exact_after_arbitrary_edits(vocabulary, text, data):
    def count_tokens(segment):
        return len(vocabulary.encode(segment))

    leaves = split_into_leaves(text)
    tree = SegmentTree(
        text,
        build_subtree_sums(list(map(len, leaves))),
        build_subtree_sums(list(map(count_tokens, leaves))),
    )
    for _ in range(6):
        near_leaf_boundary = st.integers(-1, 1).map(
            lambda offset: max(tree.characters[len(tree.characters) // 2] + offset, 0)
        )
        start = data.draw(st.integers(0, len(text) + 2) | near_leaf_boundary)
        length = data.draw(st.integers(0, 3) | st.integers(0, 900))
        replacement = data.draw(long_edge_case_text)
        tree.edit(start, length, replacement, count_tokens)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.characters[1], tree.tokens[1]) == (
            text,
            len(text),
            count_tokens(text),
        )
        assert tree.tokens == build_subtree_sums(tree.tokens[len(tree.tokens) // 2 :])


def test_counts_all_tokens_in_edge_case_long_and_duplicate_rows(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 400_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    counts = collect_tuples(
        build_token_trees(corpus(spark, rows), vocabulary), "doc_id", "n_tokens"
    )
    assert counts == [
        (doc_id, len(vocabulary.encode(text or ""))) for doc_id, text in rows
    ]


def test_edit_reencodes_only_nearby_text_without_a_shuffle(spark, vocabulary, capsys):
    text = random_text(2, 50_000)
    edits = array(struct(lit(123_456), lit(3), lit("patched in")))
    edited_df = apply_edits(
        build_token_trees(make_numbered_corpus(spark, [text]), vocabulary),
        edits,
        vocabulary,
    )
    row = edited_df.first()
    assert row.text == f"{text[:123_456]}patched in{text[123_459:]}"
    assert (row.tokens_before, row.n_tokens) == (
        len(vocabulary.encode(text)),
        len(vocabulary.encode(row.text)),
    )
    assert row.reencoded_characters < 3 * LEAF_CHARACTERS
    assert "Exchange" not in get_physical_plan(edited_df, capsys)


def test_applies_successive_edit_logs_to_stored_trees(spark, vocabulary, tmp_path):
    rows = [
        (1, "alpha beta"),
        (1, "alpha beta"),
        (2, None),
        (3, "untouched"),
        (None, "no id"),
    ]
    first_log_rows = [
        (1, 2, 0, 1, "A"),
        (1, 1, 0, 0, "an "),
        (1, 3, 99, 5, "!"),
        (1, 3, 3, None, "old "),
        (1, 4, None, 1, "ignored"),
        (1, 5, 2, 1, None),
        (9, 1, 0, 0, "no such tree"),
        (None, 1, 0, 0, "no id"),
    ]
    trees_df = build_token_trees(corpus(spark, rows), vocabulary)
    apply_edit_log(
        trees_df,
        create_local_dataframe(spark, first_log_rows, EDIT_LOG_SCHEMA),
        vocabulary,
    ).write.parquet(str(tmp_path / "trees"))
    second_log_df = create_local_dataframe(
        spark,
        [(2, edit_no, 0, 0, "la ") for edit_no in range(500)] * 2,
        EDIT_LOG_SCHEMA,
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows_by_id = collect_by_id(
            apply_edit_log(
                spark.read.parquet(str(tmp_path / "trees")), second_log_df, vocabulary
            )
        )
    expected = {1: "Anold alpha beta!", 2: "la " * 1000, 3: "untouched", None: "no id"}
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    assert all(
        row.n_tokens == len(vocabulary.encode(row.text)) for row in rows_by_id.values()
    )


def test_handles_empty_table_and_null_edits(spark, vocabulary):
    assert (
        apply_edits(
            build_token_trees(make_numbered_corpus(spark, []), vocabulary),
            lit(None),
            vocabulary,
        ).count()
        == 0
    )
    unedited_df = apply_edits(
        build_token_trees(make_numbered_corpus(spark, ["a b"]), vocabulary),
        lit(None),
        vocabulary,
    )
    assert collect_tuples(
        unedited_df, "n_tokens", "n_edits", "reencoded_characters"
    ) == [(2, 0, 0)]


def test_missing_vocabulary_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        load_vocabulary()
