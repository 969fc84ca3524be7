"""Test exact deduplication against a brute-force, in-memory reference implementation."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from hearthline.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_numbered_corpus, random_text
from tests.support import get_physical_plan, collect_tuples


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id is not None and doc_id == keep_id)
            for doc_id in ids
        )


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 2], ids=["sha256", "colliding"]
)
def test_deduplicates_only_identical_texts(spark, either_plan, digest):
    long_text = random_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "one ",
        long_text,
        long_text,
        f"{long_text[:-1]}?",
        *["a hot text"] * 200,
    ]
    rows = [
        *enumerate(texts, -5),
        (None, "one"),
        (None, "only here"),
        (999, "twice"),
        (999, "twice"),
    ]
    result_df = find_exact_duplicates(
        corpus(spark, rows).repartition(5, "doc_id"), salts=3, digest=digest
    )
    assert Counter(collect_tuples(result_df.drop("digest"))) == Counter(
        brute_force_dedup(rows)
    )


def test_plan_uses_salted_shuffle_without_python_udfs_or_windows(spark, capsys):
    plan = get_physical_plan(
        find_exact_duplicates(make_numbered_corpus(spark, ["a", "a"])), capsys
    )
    assert re.search(r"hashpartitioning\(digest#\d+, salt#\d+, text#\d+", plan)
    assert not re.search("Python|Arrow|Pandas|Window", plan)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_numbered_corpus(spark, [])).count() == 0
