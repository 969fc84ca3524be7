"""A tokenizer for a public byte-level BPE vocabulary, with batch encoding of text blocks."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from hearthline.llm.arrays import lengths_to_offsets, segment_sums
from hearthline.llm.texts import from_utf8_buffers, pack_segments, to_utf8_buffers

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokens: contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No piece contains a space after an ASCII symbol, so this safely delimits pieces that are encoded in one call.
_SEPARATOR = "\x7f \x7f"
# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xC2))


class Vocabulary:
    """Encodes text as token ids. ``end_id``, the first id after the BPE ranks, is the end-of-document token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.end_id = max(ranks.values()) + 1
        self.size = self.end_id + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self.end_id},
        )
        self._token_bytes = np.zeros(self.size, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.starts_word = np.zeros(self.size, bool)
        self.starts_word[
            [self.end_id, *(rank for token, rank in ranks.items() if token[:1] == b" ")]
        ] = True

    def encode(self, text: str) -> list[int]:
        """Encode a single text as token ids."""
        return self._encoding.encode_ordinary(text)

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text. ``ids`` must not contain ``end_id``."""
        return self._encoding.decode(ids)

    def count_block(self, texts: pa.StringArray) -> np.ndarray:
        """Count the tokens in each text."""
        pieces, offsets = _pieces(texts)
        _, id_offsets = self.encode_pieces(pieces.dictionary)
        return segment_sums(np.diff(id_offsets)[pieces.indices.to_numpy()], offsets)

    def encode_block(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids from :meth:`encode` and each text's offset, encoding each distinct word once."""
        pieces, offsets = _pieces(texts)
        return self.assemble(
            pack_segments(*self.encode_pieces(pieces.dictionary)),
            pieces.indices,
            offsets,
        )

    def assemble(
        self, encoded: pa.BinaryArray, indices: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets of texts, each given as a segment of ``indices`` into the ``encoded`` pieces."""
        data, byte_offsets = to_utf8_buffers(encoded.take(indices))
        return data.view(self.dtype), byte_offsets[offsets] // self.dtype.itemsize

    def encode_pieces(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets of ``pieces``, which must be non-empty and have no space after an ASCII symbol."""
        data, offsets = to_utf8_buffers(pieces)
        inner_offsets = offsets[1:-1]
        separator = np.frombuffer(_SEPARATOR.encode(), np.uint8)
        # Insert a separator only where adjacent pieces could merge into one pre-token or form a spurious separator.
        insert_at = inner_offsets[
            ~_is_boundary(data, inner_offsets)
            | (data[inner_offsets - 1] == separator[0])
        ]
        joined = np.insert(
            data,
            np.repeat(insert_at, len(separator)),
            np.tile(separator, len(insert_at)),
        )
        ids = self._encoding.encode_to_numpy(
            joined.tobytes().decode() + _SEPARATOR, allowed_special="all"
        )
        ids = ids[ids != self.end_id].astype(self.dtype)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a BPE rank file, by default from ``TOKENIZER_DIR``. Only the driver needs access to the file."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Give a rank file's path, or set TOKENIZER_DIR to the folder of {DEFAULT_RANK_FILE}."
        )
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def _pieces(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at each :func:`_is_boundary` and return the dictionary-encoded pieces and each text's offset."""
    data, offsets = to_utf8_buffers(texts)
    space_positions = np.flatnonzero(data == 32)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[space_positions] = _is_boundary(data, space_positions)
    is_split[offsets] = True
    piece_offsets = np.flatnonzero(is_split)
    return from_utf8_buffers(data, piece_offsets).dictionary_encode(), np.searchsorted(
        piece_offsets, offsets
    )


def _is_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position is a space preceded by non-whitespace. No pre-token spans such a boundary."""
    prev_byte = data.take(positions - 1, mode="clip")
    second_prev_byte = data.take(positions - 2, mode="clip")
    return (
        (data[positions] == 32)
        & (prev_byte > 32)
        & ((prev_byte < 128) | ~_IS_UNICODE_SPACE_BYTE[second_prev_byte])
    )
