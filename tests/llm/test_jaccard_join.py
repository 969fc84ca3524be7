"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hearthline.llm.arrays import lengths_to_offsets
from hearthline.llm.jaccard_join import find_jaccard_components, remove_near_duplicates
from hearthline.llm.set_join import TILE_TOKENS, join_similar_sets
from hearthline.llm.shingles import flag_singletons, build_shingle_sets
from hearthline.llm.signature_tree import (
    build_signature_tree,
    find_similar_pairs,
    build_token_bitmaps,
)
from hearthline.llm.tables import materialize_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    make_numbered_corpus,
    random_text,
)
from tests.support import collect_tuples


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_jaccard_join(rows, n, percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, Counter()
    for left_id, right_id in combinations(shingles, 2):
        if is_similar(shingles[left_id], shingles[right_id], percent):
            link_counts.update([left_id, right_id])
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    )


def make_near_duplicates(seed, count, length, max_edits):
    """Yield copies of one synthetic text, each with up to ``max_edits`` words replaced or removed."""
    rng = random.Random(seed)
    original = random_words(seed, length)
    for _ in range(count):
        words = list(original)
        for _ in range(rng.randint(0, max_edits)):
            position = rng.randrange(len(words))
            words[position : position + 1] = random_words(
                rng.random(), rng.randint(0, 1)
            )
        yield " ".join(words)


def make_overlapping_documents():
    chain_words = random_words(1, 260)
    shared_passage = random_text(2, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        *(random_text(seed, 40) for seed in range(10, 30)),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    texts += [f"{shared_passage} {random_text(seed, seed % 15)}" for seed in range(30)]
    texts += [
        *make_near_duplicates(3, 90, 150, 3),
        *make_near_duplicates(4, 30, 40, 2),
        *make_near_duplicates(5, 6, 900, 25),
    ]
    random.Random(6).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("n", "percent", "tile_tokens"),
    [(3, 90, TILE_TOKENS), (3, 90, 4000), (5, 80, 3000), (1, 50, 9000)],
)
def test_components_and_link_counts_match_brute_force(spark, n, percent, tile_tokens):
    rows = make_overlapping_documents()
    assert sorted(
        collect_tuples(
            find_jaccard_components(corpus(spark, rows), n, percent, tile_tokens)
        )
    ) == brute_force_jaccard_join(rows, n, percent)


def test_large_input_plans_match_brute_force(spark, tiny_limits):
    rows = make_overlapping_documents()[:120]
    assert sorted(
        collect_tuples(find_jaccard_components(corpus(spark, rows), 3, 90, 4000))
    ) == brute_force_jaccard_join(rows, 3, 90)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(10)]
    long_text = random_text(7, 150_000)
    texts = [" ".join(words), " ".join(words[:9]), " ".join(words[2:])]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[0]),
        (7, "a b"),
        (7, "c d e"),
    ]
    assert sorted(
        collect_tuples(find_jaccard_components(corpus(spark, rows), 1, 90))
    ) == [
        (0, 10, 0, 1),
        (1, 9, 0, 1),
        (2, 8, 2, 0),
        (7, 3, 7, 0),
    ]
    rows = list(
        enumerate(
            [long_text, f"{long_text} the end", f"{long_text} {random_text(8, 60_000)}"]
        )
    )
    assert sorted(
        collect_tuples(find_jaccard_components(corpus(spark, rows)))
    ) == brute_force_jaccard_join(rows, 5, 80)


def test_large_near_duplicate_cluster_returns_one_row_per_set(spark):
    words = random_words(9, 400)
    texts = [" ".join([*words[:i], f"changed{i}", *words[i + 1 :]]) for i in range(400)]
    sets_df = build_shingle_sets(
        make_numbered_corpus(spark, texts).select("doc_id", "text"), 3
    ).withColumnRenamed("doc_id", "set_id")
    links_df = join_similar_sets(
        materialize_parquet(sets_df.withColumn("copies", lit(1).cast("long")), "sets"),
        90,
        tile_tokens=5000,
    )
    assert sorted(collect_tuples(links_df)) == [
        (set_id, 0, 399) for set_id in range(400)
    ]


def test_unique_texts_are_flagged_as_singletons(spark):
    documents_df = make_numbered_corpus(
        spark, [random_text(seed, 300) for seed in (1, 1, 2, 3, 4)]
    ).select("doc_id", "text")
    assert sorted(
        collect_tuples(
            flag_singletons(documents_df, 5, 80).filter("NOT is_loner"), "doc_id"
        )
    ) == [(0,), (1,)]


@settings(max_examples=150, deadline=None)
@given(
    sets=st.lists(
        st.frozensets(st.integers(0, 9) | st.integers(0, 200), min_size=1),
        min_size=2,
        max_size=40,
    ),
    percent=st.integers(1, 100),
)
def test_dual_traversal_finds_exactly_the_similar_pairs(sets, percent):
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps = build_token_bitmaps(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(sizes),
    )
    expected = [
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_similar(sets[pair[0]], sets[pair[1]], percent)
    ]

    def collect_pairs(left, right, right_offset):
        return sorted(
            pair
            for left_ids, right_ids in find_similar_pairs(left, right, percent)
            for pair in zip(left_ids, right_ids + right_offset)
        )

    full_tree = build_signature_tree(bitmaps, sizes)
    split = len(sets) // 5 + 1
    assert collect_pairs(full_tree, full_tree, 0) == expected
    cross_pairs = collect_pairs(
        build_signature_tree(bitmaps[:split], sizes[:split]),
        build_signature_tree(bitmaps[split:], sizes[split:]),
        split,
    )
    assert cross_pairs == [
        (left_id, right_id)
        for left_id, right_id in expected
        if left_id < split <= right_id
    ]


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, text.upper()),
        (4, other_text),
        (6, None),
        (7, ""),
        (None, text),
    ]
    documents_df = corpus(spark, rows)
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        [rows[1], *rows[4:]]
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_near_duplicates(make_numbered_corpus(spark, [])).count() == 0
