"""Tests for license scanning, checked against a pure-Python scan that runs every rule on every text."""

import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.license_rules import RULES, LicenseRule
from hearthline.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_numbered_corpus, random_text
from tests.support import get_physical_plan

LICENSES_BY_NOTICE = {
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "GNU Lesser General Public\nLicense, v2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation, either version 3": [
        "gpl-3.0"
    ],
    "Photo: CC BY-NC-SA 4.0; text: CC-BY.": ["cc-by-nc-sa", "cc-by"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "This is not licensed under the GNU General Public License.": ["denied"],
    "Copyright (c) 2020 Nobody. All Rights Reserved": ["copyright", "reserved"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": [
        "ofl"
    ],
    "Tous droits réservés.": ["reserved"],
    "acc by the river, a general public licensee, ein Haus mit Garten": [],
}


def brute_force_license_scan(text, rules):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    normalized = f" {' '.join(words)} "
    spans = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
        )
        for priority, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def encloses(outer, inner):
        return (
            outer[0] <= inner[0]
            and inner[1] <= outer[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    outermost = [
        span for span in spans if not any(encloses(other, span) for other in spans)
    ]
    unsuppressed = [
        span
        for span in outermost
        if not any(p < span[2] and s < span[1] and span[0] < e for s, e, p in outermost)
    ]
    return len(words), sorted((*span, span not in unsuppressed) for span in spans)


def run_license_scan(documents_df, rules=RULES):
    rows = scan_licenses(documents_df, rules).collect()
    return [
        (
            row.n_words,
            [(d.start, d.end, d.priority, d.suppressed) for d in row.detections],
        )
        for row in rows
    ]


def test_labels_known_notices(spark):
    rows = scan_licenses(
        make_numbered_corpus(spark, list(LICENSES_BY_NOTICE))
    ).collect()
    assert [
        [d.label for d in row.detections if not d.suppressed] for row in rows
    ] == list(LICENSES_BY_NOTICE.values())


def test_keyword_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *LICENSES_BY_NOTICE,
        *" ".join(LICENSES_BY_NOTICE).split(),
        "cc by",
        "all rights reserved",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=25)) for _ in range(80)),
    ]
    rows = [*enumerate(texts), (None, "cc by"), (None, "cc by")]
    assert run_license_scan(corpus(spark, rows)) == [
        brute_force_license_scan(text, RULES) for _, text in rows
    ]


def test_resolves_dense_overlaps_by_containment_and_priority(spark):
    patterns = ["b c", "a b", "c a(?: a)?", "a b", "a(?: b){1,3} c", "c", "b c a b"]
    rules = [LicenseRule(pattern, (pattern[0],), pattern, 0.5) for pattern in patterns]
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=size)) for size in range(70)]
    assert run_license_scan(make_numbered_corpus(spark, texts), rules) == [
        brute_force_license_scan(text, rules) for text in texts
    ]


def test_handles_long_text_with_many_matches(spark):
    [(n_words, detections)] = run_license_scan(
        make_numbered_corpus(
            spark, [f"{'CC-BY ' * 30_000}{random_text(1, 200_000)} all rights reserved"]
        )
    )
    assert n_words == 260_003
    assert [start for start, *_ in detections] == [*range(0, 60_000, 2), 260_000]


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.label)
@settings(max_examples=10, deadline=None, database=None)
@given(data=st.data())
def test_every_match_contains_a_rule_keyword(rule, data):
    assert set(data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")) & set(
        rule.keywords
    )


def test_scan_avoids_shuffles_and_python_udfs_and_handles_empty_table(
    spark, sample_tables, capsys
):
    documents_df = spark.read.parquet(f"{sample_tables('0.001')}/documents.parquet")
    assert not re.search(
        "Exchange|Python|Arrow|Pandas",
        get_physical_plan(scan_licenses(documents_df, RULES[:3]), capsys),
    )
    assert run_license_scan(make_numbered_corpus(spark, [])) == []
