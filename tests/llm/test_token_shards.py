"""Round-trip tests that write token shards, read them back and decode them."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm.feistel import FeistelPermutation
from hearthline.llm.shard_files import read_layout, read_sequences, write_shard
from hearthline.llm.token_shards import write_token_shards
from tests.llm.support import EDGE_CASE_TEXTS, corpus, make_numbered_corpus, random_text
from tests.support import configured

DOCUMENT_ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            random_text(0, 40_000),
            *(random_text(seed, seed) for seed in range(80)),
        ]
    ),
    (None, "no id"),
    *[(500, "a repeated row")] * 30,
    (500, "another text under that id"),
]


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "with a space"
    index_df = write_token_shards(
        corpus(spark, DOCUMENT_ROWS).coalesce(3),
        vocabulary,
        str(shard_dir),
        "key",
        128,
        100,
    )
    return shard_dir, index_df.orderBy("slot").collect()


@settings(max_examples=100, deadline=None)
@given(size=st.integers(0, 3000), key=st.text())
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == list(permutation.numbers(slots)) == list(range(size))


def test_permutation_decorrelates_consecutive_inputs_in_large_domain():
    slots = FeistelPermutation(10**13, "key").slots(np.arange(5000))
    assert (
        abs(slots.mean() / 10**13 - 0.5) < 0.02
        and abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.05
    )


def test_all_documents_round_trip_exactly(written, vocabulary):
    shard_dir, index = written
    layout = read_layout(str(shard_dir))
    sequences = list(read_sequences(str(shard_dir)))
    assert all(
        (sequences[row.slot][row.n_tokens :] == layout.end_id).all() for row in index
    )
    assert sum(row.n_tokens < 128 for row in index) <= 3
    slots = FeistelPermutation(layout.sequences, layout.key).slots(
        np.arange(layout.sequences)
    )
    token_stream = np.concatenate(
        [sequences[slot][: index[slot].n_tokens] for slot in slots]
    )
    assert len(token_stream) == layout.tokens and token_stream[-1] == layout.end_id
    documents = np.split(
        token_stream, np.flatnonzero(token_stream[:-1] == layout.end_id) + 1
    )
    assert Counter(
        vocabulary.decode(token_ids[:-1].tolist()) for token_ids in documents
    ) == Counter(text or "" for _, text in DOCUMENT_ROWS)


def test_index_locates_each_sequence_at_a_fixed_stride(written):
    shard_dir, index = written
    assert (
        [row.slot for row in index]
        == sorted(row.sequence_no for row in index)
        == list(range(len(index)))
    )
    assert {len(data) for data in read_shard_bytes(shard_dir)[:-1]} == {100 * 128 * 2}
    for row in index:
        assert (
            zlib.crc32(
                (shard_dir / row.shard).read_bytes()[
                    row.byte_offset : row.byte_offset + 256
                ]
            )
            == row.crc32
        )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in DOCUMENT_ROWS
    }
    for row, token_ids in zip(index, read_sequences(str(shard_dir)), strict=True):
        assert (
            len(row.doc_ids)
            == np.count_nonzero(
                token_ids[: row.n_tokens - 1] == read_layout(str(shard_dir)).end_id
            )
            + 1
        )


def test_reading_resumes_at_any_slot(written):
    shard_dir, index = written
    for slot in (0, 1, 99, 100, 250, len(index) - 1, len(index), len(index) + 500):
        assert [
            zlib.crc32(token_ids) for token_ids in read_sequences(str(shard_dir), slot)
        ] == [row.crc32 for row in index[slot:]]


def test_shards_depend_on_key_but_not_on_execution_plan(
    spark, vocabulary, written, tmp_path, tiny_limits
):
    for key in ("key", "other"):
        write_token_shards(
            corpus(spark, DOCUMENT_ROWS).coalesce(3),
            vocabulary,
            str(tmp_path / key),
            key,
            128,
            100,
        )
    assert (
        read_shard_bytes(tmp_path / "key")
        == read_shard_bytes(written[0])
        != read_shard_bytes(tmp_path / "other")
    )


def test_adjacent_duplicates_are_spread_across_sequences(spark, vocabulary, tmp_path):
    index_df = write_token_shards(
        corpus(spark, DOCUMENT_ROWS).coalesce(1),
        vocabulary,
        str(tmp_path / "out"),
        "key",
        128,
        100,
    )
    assert sum(500 in row.doc_ids for row in index_df.collect()) > 10


def test_sequences_are_packed_across_arrow_batches(spark, vocabulary, tmp_path):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        index_df = write_token_shards(
            corpus(spark, DOCUMENT_ROWS).coalesce(1),
            vocabulary,
            str(tmp_path / "out"),
            "key",
            128,
            100,
        )
    rows = index_df.orderBy("sequence_no").collect()
    assert {row.n_tokens for row in rows[:-1]} == {128}
    assert sum(row.n_tokens for row in rows) == sum(
        len(vocabulary.encode(text or "")) + 1 for _, text in DOCUMENT_ROWS
    )
    assert {doc_id for row in rows for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in DOCUMENT_ROWS
    }


def test_shard_write_is_idempotent_on_task_retry(tmp_path):
    for _ in range(2):
        write_shard(str(tmp_path), 3, np.arange(6, dtype="<u2").reshape(2, 3))
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [
        np.arange(6, dtype="<u2").tobytes()
    ]


def test_empty_table_writes_only_a_manifest_and_existing_output_raises(
    spark, vocabulary, tmp_path
):
    assert (
        write_token_shards(
            make_numbered_corpus(spark, []), vocabulary, str(tmp_path / "empty")
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path / "empty"))) == []
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_numbered_corpus(spark, []), vocabulary, str(tmp_path / "empty")
        )
