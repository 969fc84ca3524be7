"""Word shingle sets, and an exact prefilter for documents with too many unique shingles to have a near-duplicate."""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from hearthline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from hearthline.llm.texts import (
    split_lowercase_words,
    pack_segments,
    iter_text_blocks,
    to_utf8_buffers,
    hash_words,
)

_BLOCK_BYTES = 2 << 20
_BYTES_PER_WORD = 6
_SHINGLES_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 48
_SHUFFLE_PAYLOAD_FIELDS = ("keys", "owners", "owned", "shared", "sized", "sizes")


def hash_shingles(texts: pa.StringArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``n``-word shingles as sorted 64-bit hashes in a flat array, plus per-text offsets.

    A text with fewer than ``n`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words, word_offsets = split_lowercase_words(texts)
    word_counts = np.diff(word_offsets)
    padded_hashes = np.insert(hash_words(words), np.repeat(word_offsets[1:], n - 1), 0)
    window_hashes = np.zeros(max(len(padded_hashes) - n + 1, 0), np.uint64)
    for position, multiplier in enumerate(mix64(np.arange(n)) | np.uint64(1)):
        window_hashes += (
            padded_hashes[position : position + len(window_hashes)] * multiplier
        )

    shingle_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    hashes = mix64(
        window_hashes[
            concat_ranges(
                word_offsets[:-1] + (n - 1) * np.arange(len(texts)), shingle_counts
            )
        ]
    ).view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def build_shingle_sets(documents: DataFrame, n: int) -> DataFrame:
    """Return ``doc_id``, ``size``, the sorted ``shingles`` and their SHA-256 ``digest`` for each document."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            hashes, offsets = hash_shingles(texts, n)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "size": np.diff(offsets),
                    "shingles": pa.ListArray.from_arrays(offsets, hashes),
                    "digest": [
                        hashlib.sha256(doc_hashes).digest()
                        for doc_hashes in np.split(hashes, offsets[1:-1])
                    ],
                }
            )

    return documents.mapInArrow(
        shingle_batches, "doc_id long, size long, shingles array<long>, digest binary"
    )


def flag_singletons(documents: DataFrame, n: int, threshold_percent: int) -> DataFrame:
    """Return the shingle set ``size`` per ``doc_id``, with ``is_loner`` set if it provably has no near-duplicate.

    To reach the similarity threshold, a set must share at least ``threshold_percent`` of its shingles, so it can be
    ruled out when too many of them occur nowhere else. Shingles are shuffled as packed arrays, four bytes each, into
    buckets whose number scales with the corpus. Documents that cannot be ruled out go on to the full comparison.
    """
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(text_bytes / _BYTES_PER_WORD / _SHINGLES_PER_BUCKET), _MIN_BUCKETS
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            yield _pack_bucket_payloads(
                block["doc_id"].to_numpy(), *hash_shingles(texts, n), num_buckets
            )

    payloads = documents.mapInArrow(
        pack_batches,
        "bucket int, "
        + ", ".join(f"{name} binary" for name in _SHUFFLE_PAYLOAD_FIELDS),
    )
    by_bucket = payloads.repartitionById(num_buckets, "bucket").groupBy("bucket")
    counts = by_bucket.applyInArrow(
        _count_unshared_shingles, "doc_id long, size long, unshared long"
    )
    is_below_threshold = 100 * (
        F.max("size") - F.sum("unshared")
    ) < threshold_percent * F.max("size")
    is_singleton = (F.max("size") == 0) | (is_below_threshold & (count("size") == 1))
    return counts.groupBy("doc_id").agg(
        F.max("size").alias("size"), is_singleton.alias("is_loner")
    )


def _pack_bucket_payloads(
    doc_ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack a block of documents into one row of shuffle payload arrays per non-empty bucket.

    ``keys`` holds shingles that occur once in the block, grouped by document, with the document IDs in ``owners``
    and the run lengths in ``owned``. Repeated shingles are deduplicated into ``shared``, so a frequent shingle costs
    no more than a rare one. Each document's size is sent to exactly one bucket. Hashes are truncated to 32 bits
    within a bucket; at worst, a collision leaves a singleton unflagged.
    """
    order = np.argsort(hashes)
    hash_runs = run_offsets(hashes[order])
    is_unique = np.diff(hash_runs) == 1

    def sort_by_bucket(
        indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids = (values[indices] >> 32) % num_buckets
        return np.divmod(np.sort(bucket_ids << 32 | indices), 1 << 32)

    unique_buckets, unique_indices = sort_by_bucket(
        order[hash_runs[:-1][is_unique]], hashes
    )
    shared_buckets, shared_indices = sort_by_bucket(
        order[hash_runs[:-1][~is_unique]], hashes
    )
    size_buckets, size_indices = sort_by_bucket(
        np.arange(len(doc_ids)), mix64(doc_ids).view(np.int64)
    )
    doc_indices = offsets_to_segment_ids(offsets)[unique_indices]
    doc_runs = run_offsets(unique_buckets << 32 | doc_indices)
    doc_run_buckets = unique_buckets[doc_runs[:-1]]
    fields = [
        (hashes[unique_indices].astype(np.uint32), unique_buckets),
        (doc_ids[doc_indices[doc_runs[:-1]]], doc_run_buckets),
        (np.diff(doc_runs).astype(np.uint32), doc_run_buckets),
        (hashes[shared_indices].astype(np.uint32), shared_buckets),
        (doc_ids[size_indices], size_buckets),
        (np.diff(offsets)[size_indices], size_buckets),
    ]
    used_buckets = np.unique(
        np.concatenate([doc_run_buckets, shared_buckets, size_buckets])
    )
    columns = [
        pack_segments(
            values,
            np.append(np.searchsorted(bucket_ids, used_buckets), len(bucket_ids)),
        )
        for values, bucket_ids in fields
    ]
    return pa.record_batch(
        [used_buckets.astype(np.int32), *columns],
        names=["bucket", *_SHUFFLE_PAYLOAD_FIELDS],
    )


def _count_unshared_shingles(payloads: pa.Table) -> pa.Table:
    """Count each document's shingles in one bucket that occur nowhere else, and pass through the document sizes."""

    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return to_utf8_buffers(payloads[name].combine_chunks().cast(pa.binary()))[
            0
        ].view(dtype)

    keys = unpack_column("keys", np.uint32)
    all_keys = np.concatenate([keys, unpack_column("shared", np.uint32)])
    _, inverse, counts = np.unique(all_keys, return_inverse=True, return_counts=True)
    unshared = segment_sums(
        counts[inverse[: len(keys)]] == 1,
        lengths_to_offsets(unpack_column("owned", np.uint32)),
        np.int64,
    )
    sizes = unpack_column("sizes", np.int64)
    return pa.table(
        {
            "doc_id": np.concatenate(
                [
                    unpack_column("sized", np.int64),
                    unpack_column("owners", np.int64)[unshared > 0],
                ]
            ),
            "size": pa.concat_arrays(
                [pa.array(sizes), pa.nulls(np.count_nonzero(unshared), pa.int64())]
            ),
            "unshared": np.concatenate([np.zeros_like(sizes), unshared[unshared > 0]]),
        }
    )
