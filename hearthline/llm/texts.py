"""Vectorized text utilities for Spark tasks, operating on Arrow string arrays in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from hearthline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)

# Target amount of text a task processes at once. A longer text is never split; it just makes its block larger.
BLOCK_BYTES = 1 << 20
# Larger blocks amortize work done once per distinct word, at about 15 bytes of memory per input byte.
MEDIUM_BLOCK_BYTES = 2 << 20
LARGE_BLOCK_BYTES = 8 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64

_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


class Words(NamedTuple):
    """The flattened words of multiple texts, with the start offset of each text."""

    values: pa.StringArray
    offsets: np.ndarray


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the replacement character."""
    return make_valid_utf8(coalesce(text, lit(""))).alias("text")


def make_text_udf(
    block_fn: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``block_fn``, which returns one value per text in a block, as an Arrow UDF over a text column."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                block_fn(texts[rows].cast(pa.string()))
                for rows in split_into_blocks(texts, block_bytes)
            ]
        )

    return lambda text: arrow_udf(apply_in_blocks, return_type)(sanitize_text(text))


def split_into_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split ``texts`` into similarly sized slices of whole texts, none much larger than ``block_bytes``."""
    starts = lengths_to_offsets(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )
    n_blocks = -(-starts[-1] // block_bytes)
    boundaries = run_offsets(starts[:-1] * n_blocks // max(starts[-1], 1)).tolist()
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Split ``batches`` into blocks and yield each block with its ``text`` column."""
    for batch in batches:
        for rows in split_into_blocks(batch["text"], block_bytes):
            yield batch[rows], batch["text"][rows].cast(pa.string())


def to_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``texts`` and each text's offset into it."""
    _, offset_buffer, data_buffer = texts.buffers()
    if not len(texts) or data_buffer is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. The inverse of :func:`to_utf8_buffers`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` into one binary value, which Spark transfers much faster than an array."""
    return from_utf8_buffers(
        np.ascontiguousarray(values), offsets * values.itemsize
    ).view(pa.binary())


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    if is_word.all():
        return Words(tokens.values, offsets)
    return Words(
        tokens.values.filter(is_word),
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
    )


def split_lowercase_words(texts: pa.StringArray) -> Words:
    """Lowercase ASCII letters, then apply :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))


def split_alphanumeric_words(texts: pa.StringArray) -> Words:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    data, offsets = to_utf8_buffers(lowered)
    return split_words(
        from_utf8_buffers(data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets)
    )


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit multilinear hash over all bytes of each word."""
    data, offsets = to_utf8_buffers(words)
    lengths = np.diff(offsets)
    terms = mix64(np.arange(lengths.max(initial=0)))[
        concat_ranges(np.zeros_like(lengths), lengths)
    ]
    terms *= data
    return mix64(segment_sums(terms, offsets) + lengths.astype(np.uint64))


class WordIndex:
    """A hash index of distinct ``words``, built once so that Arrow need not rebuild a lookup for every block.

    On a hash collision the slot keeps the earliest word, so a few later words are treated as not indexed.
    """

    def __init__(self, words: pa.StringArray) -> None:
        self.words = words
        self._slots = np.full(4 << len(words).bit_length(), -1, np.int32)
        self._slots[self._slot_of(words)[::-1]] = np.arange(len(words))[::-1]

    def coded(self, words: pa.StringArray) -> pa.DictionaryArray:
        """Dictionary-encode ``words``, with the indexed words first in the dictionary."""
        encoded = words.dictionary_encode()
        indices = self._slots[self._slot_of(encoded.dictionary)]
        candidates = self.words.take(pa.array(indices, mask=indices < 0))
        is_unmatched = np.asarray(
            pc.not_equal(candidates, encoded.dictionary).fill_null(True)
        )
        indices[is_unmatched] = len(self.words) + np.arange(
            np.count_nonzero(is_unmatched)
        )
        dictionary = pa.concat_arrays(
            [self.words, encoded.dictionary.filter(is_unmatched)]
        )
        return pa.DictionaryArray.from_arrays(
            indices.take(encoded.indices.to_numpy()), dictionary
        )

    def _slot_of(self, words: pa.StringArray) -> np.ndarray:
        return hash_words(words).view(np.int64) & (len(self._slots) - 1)
