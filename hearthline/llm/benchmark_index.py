"""Index a size-bounded block of benchmark items and find their approximate matches in a batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from hearthline.llm.edit_distance import (
    WalkHasher,
    find_best_alignment,
    calibrate_hasher,
    hash_to_symbols,
)
from hearthline.llm.texts import Words, split_alphanumeric_words

MAX_WINDOW_WORDS = 64

_NGRAM_SIZES = (3, 2)
# Maximum number of symbols embedded at once, summed over all walks.
_MAX_EMBEDDED_SYMBOLS = 1 << 21


class Match(NamedTuple):
    """The best match of a benchmark item in a text. ``text`` and ``item`` are positional indices."""

    text: int
    item: int
    edit_distance: int
    first_word: int
    last_word: int


class _KeyPrefilter:
    """Approximate membership filter for 64-bit keys. Allows false positives but no false negatives."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length() + 4
        self._shift = np.uint64(64 - bits)
        self._seen = np.zeros(1 << bits, bool)
        self._seen[keys >> self._shift] = True

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return self._seen.take((keys >> self._shift).view(np.int64))


class _EditDistanceBucket(NamedTuple):
    """Items or item segments with the same edit budget, sorted by key. The shortest sets the window length."""

    hasher: WalkHasher
    edits: int
    keys: np.ndarray
    items: np.ndarray
    sieve: _KeyPrefilter


class BenchmarkIndex:
    """Finds occurrences of an n-word item within an edit distance of ``n * max_edit_percent // 100`` words.

    Random walks rarely stay aligned over long windows, so items longer than ``MAX_WINDOW_WORDS`` are indexed as
    equal-length segments. By the pigeonhole principle, at least one segment has no more than its share of the edits,
    and a hit on that segment triggers verification of the whole item.
    """

    def __init__(
        self, items: pa.StringArray, max_edit_percent: int, recall: float
    ) -> None:
        words, self._offsets = _split_casefolded_words(items)
        encoded = words.dictionary_encode()
        self._dictionary = encoded.dictionary
        self._ids = encoded.indices.to_numpy()
        self._symbols = hash_to_symbols(np.arange(len(self._dictionary) + 1))
        self.sizes = np.diff(self._offsets)
        self._edits = self.sizes * max_edit_percent // 100
        self._grams = {
            size: _KeyPrefilter(_grams(self._symbols[self._ids], size))
            for size in _NGRAM_SIZES
        }

        n_segments = -(-self.sizes // MAX_WINDOW_WORDS)
        item_ids = offsets_to_segment_ids(lengths_to_offsets(n_segments))
        segment_indices = concat_ranges(np.zeros_like(n_segments), n_segments)
        sizes = self.sizes[item_ids] // n_segments[item_ids]
        edits = self._edits[item_ids] // n_segments[item_ids]
        starts = self._offsets[item_ids] + segment_indices * sizes
        bucket_ids = np.where(edits > 0, -edits, sizes)
        self._classes = []
        for in_bucket in (
            bucket_ids == bucket_id for bucket_id in np.unique(bucket_ids)
        ):
            hasher = calibrate_hasher(
                int(sizes[in_bucket].min()),
                max_edits := int(edits[in_bucket][0]),
                recall,
            )
            self._classes.append(
                self._size_class(
                    hasher, max_edits, starts[in_bucket], item_ids[in_bucket]
                )
            )

    def search(self, texts: pa.StringArray) -> list[Match]:
        """Return the verified matches, sorted by text and item."""
        words, offsets = _split_casefolded_words(texts)
        word_ids = (
            pc.index_in(words, self._dictionary)
            .fill_null(len(self._dictionary))
            .to_numpy()
        )
        best_matches: dict[tuple[int, int], Match] = {}
        for text, item, start, end in self._suspected_regions(word_ids, offsets):
            pattern = self._ids[self._offsets[item] : self._offsets[item + 1]]
            distance, match_start, match_end = find_best_alignment(
                pattern.tolist(), word_ids[start:end].tolist()
            )
            if distance <= self._edits[item]:
                region_offset = start - int(offsets[text])
                match = Match(
                    text,
                    item,
                    distance,
                    region_offset + match_start,
                    region_offset + match_end - 1,
                )
                best_matches[text, item] = min(
                    match, best_matches.get((text, item), match)
                )
        return sorted(best_matches.values())

    def _size_class(
        self, hasher: WalkHasher, max_edits: int, starts: np.ndarray, items: np.ndarray
    ) -> _EditDistanceBucket:
        keys, item_ids = [], []
        for chunk, windows in _iter_window_chunks(
            self._symbols[self._ids], starts, hasher
        ):
            is_informative = hasher.is_telling(windows)
            keys.append(hasher.keys(windows)[is_informative])
            item_ids.append(items[chunk][is_informative.nonzero()[1]].astype(np.int32))
        keys = np.concatenate(keys)
        item_ids = np.concatenate(item_ids)
        order = np.argsort(keys)
        return _EditDistanceBucket(
            hasher, max_edits, keys[order], item_ids[order], _KeyPrefilter(keys)
        )

    def _collisions(self, word_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the windows that share a key with an item, encoded as ``item * len(word_ids) + start``.

        A window starts at every word. One edit changes at most n of its n-grams, so a window with too few benchmark
        n-grams cannot match any item and is pruned before embedding.
        """
        symbols = np.pad(
            self._symbols[word_ids],
            (0, self.sizes.max(initial=0) + max(_NGRAM_SIZES)),
            constant_values=1,
        )
        ngram_hits = {
            size: lengths_to_offsets(prefilter.passes(_grams(symbols, size)))
            for size, prefilter in self._grams.items()
        }
        for hasher, max_edits, keys, items, prefilter in self._classes:
            is_candidate = np.ones(len(word_ids), bool)
            for size, prefix_sums in ngram_hits.items():
                n_ngrams = max(hasher.length - size + 1, 0)
                is_candidate &= (
                    prefix_sums[n_ngrams : n_ngrams + len(word_ids)]
                    - prefix_sums[: len(word_ids)]
                    >= n_ngrams - size * max_edits
                )
            starts = np.flatnonzero(is_candidate)
            for chunk, windows in _iter_window_chunks(symbols, starts, hasher):
                probes = hasher.keys(windows)
                hits = prefilter.passes(probes).nonzero()
                first = np.searchsorted(keys, probes[hits])
                counts = np.searchsorted(keys, probes[hits], "right") - first
                colliding_items = items[concat_ranges(first, counts)].astype(np.int64)
                yield np.unique(
                    colliding_items * len(word_ids)
                    + np.repeat(starts[chunk][hits[1]], counts)
                )

    def _suspected_regions(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return ``(text, item, start, end)`` candidate regions around key collisions, merging overlaps per item."""
        collisions = np.sort(
            np.concatenate([np.empty(0, np.int64), *self._collisions(word_ids)])
        )
        items, starts = np.divmod(collisions, max(len(word_ids), 1))
        texts = np.searchsorted(offsets, starts, "right") - 1
        region_starts = np.maximum(starts - 2 * self._edits[items], offsets[texts])
        region_ends = np.minimum(
            starts + self.sizes[items] + 2 * self._edits[items], offsets[texts + 1]
        )
        is_boundary = np.ones(len(items) + 1, bool)
        is_boundary[1:-1] = (items[1:] != items[:-1]) | (
            region_starts[1:] >= region_ends[:-1]
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return zip(
            texts[is_first].tolist(),
            items[is_first].tolist(),
            region_starts[is_first].tolist(),
            region_ends[is_last].tolist(),
        )


def _split_casefolded_words(texts: pa.StringArray) -> Words:
    """Split texts into words, ignoring case and punctuation. Sharp s expands to "ss", as it does in upper case."""
    return split_alphanumeric_words(pc.replace_substring(texts, "ß", "ss"))


def _grams(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``size`` symbols."""
    hashes = np.zeros(max(len(symbols) - size + 1, 0), np.uint64)
    for offset in range(size):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _iter_window_chunks(
    symbols: np.ndarray, starts: np.ndarray, hasher: WalkHasher
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the windows at ``starts`` in chunks, to bound the memory used by their embeddings."""
    chunk_size = max(
        4 * _MAX_EMBEDDED_SYMBOLS // (hasher.length * hasher.keys_per_window), 1
    )
    for chunk_start in range(0, len(starts), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        yield chunk, symbols[starts[chunk, None] + np.arange(hasher.length)]
