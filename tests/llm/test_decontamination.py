"""Test decontamination against a full dynamic programming edit distance. All benchmark items are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.benchmark_index import BenchmarkIndex
from hearthline.llm.decontamination import (
    MAX_EDIT_PERCENT,
    TARGET_RECALL,
    find_contamination,
    remove_contaminated,
)
from hearthline.llm.edit_distance import (
    WalkHasher,
    find_best_alignment,
    hash_to_symbols,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    make_numbered_corpus,
    random_text,
)
from tests.support import get_physical_plan, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def edit_distance(pattern, text, anywhere):
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_deleted] = random_words(
            rng.random(), num_inserted
        )
    return words


@settings(max_examples=300, deadline=None)
@given(
    pattern=st.lists(st.integers(0, 3), min_size=1, max_size=70),
    text=st.lists(st.integers(0, 3), max_size=90),
)
def test_alignment_matches_reference_edit_distance(pattern, text):
    distance, start, end = find_best_alignment(pattern, text)
    assert distance == edit_distance(pattern, text, anywhere=True)
    assert distance == edit_distance(pattern, text[start:end], anywhere=False)


def test_walk_embedding_maps_shift_to_small_hamming_distance():
    symbols = hash_to_symbols(np.arange(401))
    windows = np.stack([symbols[:200], np.delete(symbols, 5)[:200], symbols[201:]])
    original, shifted, unrelated = np.moveaxis(WalkHasher(200, 64).embed(windows), 2, 0)
    assert (
        np.median((original != shifted).mean(axis=0))
        < 0.1
        < 0.9
        < (original != unrelated).mean()
    )


def test_search_meets_target_recall_without_false_positives():
    rng = random.Random(1)
    items = [random_words(seed, rng.randint(8, 70)) for seed in range(30)]
    contaminated_docs = []
    for i in range(600):
        item_idx = i % len(items)
        num_edits = len(items[item_idx]) * MAX_EDIT_PERCENT // 100 + rng.choice(
            [-99, 0, 0, 0, 2]
        )
        padding = [random_words(rng.random(), rng.choice([0, 15])) for _ in range(2)]
        contaminated_docs.append(
            (
                item_idx,
                [
                    *padding[0],
                    *apply_random_edits(items[item_idx], num_edits, rng),
                    *padding[1],
                ],
            )
        )
    index = BenchmarkIndex(
        pa.array(map(" ".join, items)), MAX_EDIT_PERCENT, TARGET_RECALL
    )
    actual = {
        match[:3]
        for match in index.search(
            pa.array([" ".join(words) for _, words in contaminated_docs])
        )
    }

    distances = [
        (doc_idx, item_idx, edit_distance(items[item_idx], words, True))
        for doc_idx, (item_idx, words) in enumerate(contaminated_docs)
    ]
    expected = {
        match
        for match in distances
        if 100 * match[2] <= MAX_EDIT_PERCENT * len(items[match[1]])
    }
    assert {match for match in expected if match[2] == 0} <= actual <= expected
    assert len(actual) >= TARGET_RECALL * len(expected) > 400


@pytest.mark.parametrize("length", [65, 200, 5000])
def test_long_item_is_retrieved_by_chunk_and_verified_in_full(length):
    item = random_words(length, length)
    rng = random.Random(length)
    index = BenchmarkIndex(pa.array([" ".join(item)]), MAX_EDIT_PERCENT, TARGET_RECALL)
    texts = [
        [*random_words(1, 50), *apply_random_edits(item, length // 10, rng)],
        item[: length * 2 // 3],
        item,
    ]
    matches = index.search(pa.array(map(" ".join, texts)))
    assert [match.text for match in matches] == [0, 2] and matches[1][2:] == (
        0,
        0,
        length - 1,
    )


@pytest.mark.parametrize("max_block_bytes", [1 << 20, 1200])
def test_detects_items_regardless_of_position_and_formatting(spark, max_block_bytes):
    question = f"Straße, {random_text(1, 29)}?"
    other_item = random_text(2, 40)
    words = other_item.split()
    items = [
        (7, question),
        (9, question),
        (8, other_item),
        (None, "zebra quartz violin"),
        (1, None),
        (2, " ... "),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, question),
        (1, question),
        (2, f"{random_text(3, 300_000)}\n“{question.upper().replace(' ', ' | ')}”"),
        (
            3,
            " ".join(
                ["before", *words[:10], "new", *words[10:25], *words[26:], "after"]
            ),
        ),
        (4, " ".join(words[:20])),
        (5, " ".join(words[20:])),
        (None, "a Zebra: quartz-violin"),
    ]
    documents_df = corpus(spark, rows).coalesce(1)
    benchmark_df = corpus(spark, items, ITEMS_SCHEMA)
    expected = [(1, 7, 30, 0, 0, 29)] * 2 + [
        (2, 7, 30, 0, 300_000, 300_029),
        (3, 8, 40, 2, 1, 40),
        (None, None, 3, 0, 1, 3),
    ]
    assert Counter(
        collect_tuples(
            find_contamination(
                documents_df, benchmark_df, max_block_bytes=max_block_bytes
            )
        )
    ) == Counter(expected)
    clean_df = remove_contaminated(
        documents_df, benchmark_df, max_block_bytes=max_block_bytes
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        4,
        5,
        *range(100, 100 + len(EDGE_CASE_TEXTS)),
    ]


def test_empty_inputs_yield_no_matches_and_plan_has_no_shuffle(spark, capsys):
    assert (
        find_contamination(
            make_numbered_corpus(spark, []), corpus(spark, [(1, "a b c")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    clean_df = remove_contaminated(
        make_numbered_corpus(spark, EDGE_CASE_TEXTS), corpus(spark, [], ITEMS_SCHEMA)
    )
    assert clean_df.count() == len(EDGE_CASE_TEXTS)
    assert "Exchange" not in get_physical_plan(clean_df, capsys)
