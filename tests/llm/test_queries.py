"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hearthline.llm import queries, reference_sql
from hearthline.llm.tables import read_documents, read_labels, materialize_parquet
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    random_text,
)
from tests.support import collect_tuples

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(output_dir, **tables):
    """Write each table to Parquet, filling missing trailing values and all ``CLASHING_COLUMNS`` with nulls."""
    for table_name, column_types in SCHEMAS.items():
        schema = pa.schema(column_types | dict.fromkeys(CLASHING_COLUMNS, "string"))
        rows = [dict(zip(column_types, row)) for row in tables.get(table_name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def is_in_fold(doc_id, n_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "CC_BY cc by; All\nrights reserved",
        random_text(1, 30_000),
        f"{random_text(1, 30_000)} end",
    ]
    documents = [
        (doc_id, text, ["aa", "bb", None][doc_id % 3])
        for doc_id, text in enumerate(texts, -3)
    ]
    labels = [(doc_id, [1, 1, None][doc_id % 3]) for doc_id in range(-3, 40)]
    benchmark = [(1, None), (None, "cc by cc by all rights"), (2, "")]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=labels,
        benchmark=benchmark,
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_tables, awkward_corpus):
    return sample_tables("0.001") if request.param == "sample" else awkward_corpus


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_report, reference_sql.BASE_LICENSE_PHRASES_SQL),
        (queries.near_copies, reference_sql.NEAR_DUPLICATES_SQL),
        (queries.exact_copies, reference_sql.EXACT_DUPLICATES_SQL),
    ],
    ids=["licenses", "near copies", "exact copies"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_word_count_scores_match_reference_sql(spark, data_dir):
    scores_df = materialize_parquet(
        queries.language_model_scores(spark, data_dir), "scores"
    )
    assert all(
        row.held_out == is_in_fold(row.doc_id, 7, 2) and row.score < 0
        for row in scores_df.collect()
    )
    training_ids = scores_df.filter("NOT held_out").select("doc_id").toArrow()
    assert_matches_sql(
        scores_df, data_dir, reference_sql.WORD_COUNT_SCORES_SQL, training=training_ids
    )


def test_predicts_quality_of_held_out_documents(spark, sample_tables):
    data_dir = sample_tables("0.01")
    rows = (
        queries.quality_scores(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == is_in_fold(row.doc_id, 5, 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            >= 0.9
        )


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    data_dir = sample_tables("0.01")
    rows = (
        queries.document_languages(spark, data_dir)
        .join(read_documents(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(row.held_out == is_in_fold(row.doc_id, 4, 2) for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    results = []
    for flip_labels in (False, True):
        documents = [
            (
                n,
                random_text(n, 30),
                "leak" if flip_labels and is_in_fold(n, 4, 2) else "ab"[n % 2],
            )
            for n in range(60)
        ]
        labels = [
            (n, (n + (flip_labels and is_in_fold(n, 5, 0))) % 2) for n in range(60)
        ]
        (tmp_path / str(flip_labels)).mkdir()
        data_dir = write_corpus(
            tmp_path / str(flip_labels), documents=documents, labels=labels
        )
        results.append(
            [
                collect_tuples(query(spark, data_dir))
                for query in (queries.quality_scores, queries.document_languages)
            ]
        )
    assert results[0] == results[1]


def test_each_pipeline_stage_produces_expected_output(spark, sample_tables, vocabulary):
    data_dir = sample_tables("0.01")
    outputs = [read_documents(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_parquet(stage(spark, outputs[-1], data_dir), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    raw, filtered, deduplicated, decontaminated, resampled, shard_index = (
        output.collect() for output in outputs
    )

    quality_by_id = dict(
        collect_tuples(read_labels(spark, data_dir), "doc_id", "quality")
    )
    retained_counts = Counter(quality_by_id.get(row.doc_id) for row in filtered)
    label_counts = Counter(quality_by_id.values())
    assert (
        set(filtered) < set(raw)
        and retained_counts[0] <= 0.05 * label_counts[0]
        and retained_counts[1] >= 0.99 * label_counts[1]
    )
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    benchmark_items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    assert (
        set(decontaminated)
        == {
            row
            for row in deduplicated
            if not any(item in row.text for item in benchmark_items)
        }
        != set(deduplicated)
    )

    tokens_by_lang = Counter()
    for row in resampled:
        tokens_by_lang[row.lang] += len(vocabulary.encode(row.text)) + 1
    assert set(resampled) < set(decontaminated)
    assert [
        tokens_by_lang[lang] / tokens_by_lang.total()
        for lang in ("en", "de", "es", "fr")
    ] == pytest.approx([0.4] + [0.2] * 3, abs=0.04)
    assert sum(row.n_tokens for row in shard_index) == tokens_by_lang.total()
    assert {doc_id for row in shard_index for doc_id in row.doc_ids} == {
        row.doc_id for row in resampled
    }


def test_pipeline_handles_edge_case_and_empty_tables(spark, awkward_corpus, tmp_path):
    written_ids = {
        doc_id
        for row in corpus_pipeline.run(spark, awkward_corpus).collect()
        for doc_id in row.doc_ids
    }
    contaminated_id = 2 * len(EDGE_CASE_TEXTS) - 3
    near_duplicate_id = 2 * len(EDGE_CASE_TEXTS) - 1
    assert written_ids and not written_ids & {contaminated_id, near_duplicate_id}
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
