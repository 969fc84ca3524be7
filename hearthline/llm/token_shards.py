"""Write a corpus as shards of token ids, pre-shuffled into training order.

Each task concatenates its documents, appending ``end_id`` to each, and packs them into fixed-length sequences. Once
these are staged and counted, a Feistel permutation assigns each sequence a slot, and each range of slots becomes one
shard. Texts are encoded once, and the compressed ids reach their target shard in a single shuffle.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    expr,
    lit,
    octet_length,
    spark_partition_id,
)

from hearthline.llm.arrays import lengths_to_offsets, concat_ranges
from hearthline.llm.feistel import FeistelPermutation
from hearthline.llm.shard_files import (
    MANIFEST_FILE,
    ShardLayout,
    shard_file_name,
    write_shard,
)
from hearthline.llm.tables import doc_id
from hearthline.llm.texts import MEDIUM_BLOCK_BYTES, iter_text_blocks, sanitize_text
from hearthline.llm.vocabulary import Vocabulary
from hearthline.scaling.joins import join_dimension
from hearthline.scaling.ordering import with_running_sum
from hearthline.sources import filesystem
from hearthline.storage.scratch import scratch_table

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096

_RANKING_TEXTS, _RANKING_TEXT_BYTES = 500, 1 << 15
_SEQUENCE_SCHEMA = "number long, n_tokens long, doc_ids array<long>, ids binary"
_INDEX_SCHEMA = "slot long, sequence_no long, n_tokens long, doc_ids array<long>, shard string, byte_offset long, crc32 long"


def write_token_shards(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    key: str = "epoch-1",
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write shards, ``index.parquet`` and a manifest to the new directory ``output_dir``, and return the index.

    The index has one row per sequence: ``slot``, ``sequence_no`` (its position before the permutation), ``n_tokens``,
    ``doc_ids``, ``shard``, ``byte_offset`` and ``crc32``. Only the last sequence of each input partition is padded,
    with ``end_id``. Output is deterministic given the same input partitions and ``key``.

    A long text spans as many sequences as needed, and a null or empty text is written as just ``end_id``. Rows are
    not deduplicated, and a null ``doc_id`` is preserved. Empty input produces a manifest and no shards.
    Executors write through Arrow, which must support the file system of ``output_dir``.
    """
    spark = documents_df.sparkSession
    uri = filesystem.qualify_path(spark, filesystem.OwnedFolder(spark, output_dir).path)
    texts_df = documents_df.select(doc_id(), sanitize_text())
    codec = _SequenceCodec(_rank_ids_by_frequency(texts_df, vocabulary))

    def pack_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_number = 0
        for chunk in _iter_token_chunks(batches, vocabulary, key, sequence_tokens):
            yield (
                sequences := _split_into_sequences(
                    chunk, next_number, sequence_tokens, codec
                )
            )
            next_number += len(sequences)

    with scratch_table(
        texts_df.mapInArrow(pack_sequences, _SEQUENCE_SCHEMA).withColumn(
            "part", spark_partition_id()
        )
    ) as staged_df:
        n_sequences, n_tokens = staged_df.agg(
            count("*"), coalesce(F.sum("n_tokens"), lit(0))
        ).first()
        sizes = n_sequences, n_tokens, sequence_tokens, shard_sequences
        layout = ShardLayout(*sizes, vocabulary.dtype.str, vocabulary.end_id, key)

        def write_group(sequences: pa.Table) -> pa.Table:
            return _write_shard(sequences, layout, codec, uri)

        sharded_df = _assign_slots(staged_df, layout).repartitionById(
            max(layout.shards, 1), "shard"
        )
        sharded_df.groupBy("shard").applyInArrow(
            write_group, _INDEX_SCHEMA
        ).write.parquet(f"{output_dir}/index.parquet")
    filesystem.write_text_atomic(
        spark, f"{output_dir}/{MANIFEST_FILE}", json.dumps(asdict(layout))
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir}/index.parquet")


class _SequenceCodec:
    """Compresses sequences to about half their size for staging and the shuffle.

    Ids are mapped to frequency ranks first, so that nearly all high bytes are zero.
    """

    def __init__(self, ids_by_frequency: np.ndarray) -> None:
        self._ids = ids_by_frequency
        self._ranks = np.argsort(ids_by_frequency).astype(ids_by_frequency.dtype)

    def compress(self, ids: np.ndarray) -> bytes:
        byte_planes = self._ranks[ids].view(np.uint8).reshape(len(ids), -1).T
        return b"".join(
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in byte_planes
        )

    def decompress(self, data: bytes, n_tokens: int) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.decompress(data, n_tokens * self._ids.itemsize, "zstd"), np.uint8
        ).reshape(-1, n_tokens)
        return self._ids[byte_planes.T.ravel().view(self._ids.dtype)]


class _TokenChunk(NamedTuple):
    """Concatenated token ``ids``, with the end offset of each of the ``doc_ids`` in ``ends``."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray


def _rank_ids_by_frequency(texts_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Sort all token ids by descending frequency in a small sample. The order affects only the compression ratio."""
    sample_rows = texts_df.filter(octet_length("text") <= _RANKING_TEXT_BYTES).take(
        _RANKING_TEXTS
    )
    ids, _ = vocabulary.encode_block(
        pa.array([row.text for row in sample_rows], pa.string())
    )
    return np.argsort(
        -np.bincount(ids, minlength=vocabulary.size), kind="stable"
    ).astype(vocabulary.dtype)


def _iter_token_chunks(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, key: str, seq_len: int
) -> Iterator[_TokenChunk]:
    """Yield a partition's tokens in non-empty chunks, each a multiple of ``seq_len`` long except the last."""
    ids = np.empty(0, vocabulary.dtype)
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    for block, texts in iter_text_blocks(batches, MEDIUM_BLOCK_BYTES):
        # Permute the block: duplicates of a document arrive adjacent and should not share a sequence.
        order = FeistelPermutation(len(texts), key).slots(np.arange(len(texts)))
        block_ids, offsets = vocabulary.encode_block(texts.take(order))
        ends = np.append(ends, len(ids) + np.cumsum(np.diff(offsets) + 1))
        ids = np.append(ids, np.insert(block_ids, offsets[1:], vocabulary.end_id))
        doc_ids = pa.concat_arrays([doc_ids, block["doc_id"].take(order)])
        if aligned_len := len(ids) // seq_len * seq_len:
            yield _TokenChunk(ids[:aligned_len], doc_ids, ends)
            n_finished_docs = np.searchsorted(ends, aligned_len, "right")
            ids = ids[aligned_len:]
            doc_ids = doc_ids[n_finished_docs:]
            ends = ends[n_finished_docs:] - aligned_len
    if len(ids):
        yield _TokenChunk(ids, doc_ids, ends)


def _split_into_sequences(
    chunk: _TokenChunk, first_number: int, seq_len: int, codec: _SequenceCodec
) -> pa.RecordBatch:
    starts = np.arange(0, len(chunk.ids), seq_len)
    stops = np.minimum(starts + seq_len, len(chunk.ids))
    first_docs = np.searchsorted(chunk.ends, starts, "right")
    doc_counts = np.searchsorted(chunk.ends, stops) - first_docs + 1
    return pa.record_batch(
        {
            "number": first_number + np.arange(len(starts)),
            "n_tokens": stops - starts,
            "doc_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(doc_counts),
                chunk.doc_ids.take(concat_ranges(first_docs, doc_counts)),
            ),
            "ids": [codec.compress(ids) for ids in np.split(chunk.ids, starts[1:])],
        }
    )


def _assign_slots(staged_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Number the sequences globally across partitions, then add each one's permuted ``slot`` and its ``shard``."""
    partition_counts_df = with_running_sum(
        staged_df.groupBy("part").count(), ["part"], "count", "so_far"
    )
    with_offsets_df = join_dimension(
        staged_df,
        partition_counts_df.selectExpr("part", "so_far - count AS earlier"),
        ["part"],
    )
    permutation = FeistelPermutation(layout.sequences, layout.key)
    slot_udf = arrow_udf(
        lambda sequence_nos: pa.array(permutation.slots(sequence_nos.to_numpy())),
        "long",
    )
    return (
        with_offsets_df.selectExpr(
            "earlier + number AS sequence_no", "n_tokens", "doc_ids", "ids"
        )
        .withColumn("slot", slot_udf("sequence_no"))
        .withColumn("shard", expr(f"int(slot div {layout.shard_sequences})"))
    )


def _write_shard(
    sequences: pa.Table, layout: ShardLayout, codec: _SequenceCodec, output_dir: str
) -> pa.Table:
    """Write one shard's sequences in slot order and return their index rows."""
    sequences, shard = sequences.sort_by("slot"), sequences["shard"][0].as_py()
    tokens = np.full(
        (len(sequences), layout.sequence_tokens), layout.end_id, layout.dtype
    )
    for row, data, n_tokens in zip(
        tokens,
        sequences["ids"].to_pylist(),
        sequences["n_tokens"].to_pylist(),
        strict=True,
    ):
        row[:n_tokens] = codec.decompress(data, n_tokens)
    write_shard(output_dir, shard, tokens)
    file_columns = {
        "shard": [shard_file_name(shard)] * len(tokens),
        "byte_offset": np.arange(len(tokens)) * layout.stride,
        "crc32": [zlib.crc32(row) for row in tokens],
    }
    return pa.table(
        {
            name: sequences[name]
            for name in ("slot", "sequence_no", "n_tokens", "doc_ids")
        }
        | file_columns
    )
