"""Shard file format for a tokenised corpus, with a reader that training jobs can use without a Spark session.

A shard is a plain concatenation of fixed-length sequences of little-endian token IDs. The byte offset of a sequence
can be computed from its global index (its *slot*), so a reader only needs the next slot to resume.
"""

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem

MANIFEST_FILE = "manifest.json"

_SEQUENCES_PER_READ = 256


@dataclass(frozen=True)
class ShardLayout:
    """Contents of the manifest. The manifest is written last, so a directory without one is incomplete."""

    sequences: int
    tokens: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def shards(self) -> int:
        """Number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    def slots_of(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        return range(
            shard * self.shard_sequences,
            min((shard + 1) * self.shard_sequences, self.sequences),
        )


def shard_file_name(shard: int) -> str:
    """Return a shard's file name. Names sort in training order."""
    return f"shard-{shard:08d}.bin"


def write_shard(directory: str, shard: int, sequences: np.ndarray) -> None:
    """Write a shard to a temporary file and rename it, so task retries are idempotent and leave a complete shard."""
    filesystem, path = _resolve_filesystem(directory)
    temp_path = f"{path}/.{shard_file_name(shard)}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(sequences.data)
    filesystem.move(temp_path, f"{path}/{shard_file_name(shard)}")


def read_layout(directory: str) -> ShardLayout:
    """Read the manifest of a fully written shard directory."""
    filesystem, path = _resolve_filesystem(directory)
    with filesystem.open_input_stream(f"{path}/{MANIFEST_FILE}") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(directory: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order by seeking to ``first_slot`` and then reading sequentially."""
    layout, (filesystem, path) = read_layout(directory), _resolve_filesystem(directory)
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        slots = layout.slots_of(shard)
        with filesystem.open_input_file(f"{path}/{shard_file_name(shard)}") as file:
            file.seek(min(max(first_slot - slots.start, 0), len(slots)) * layout.stride)
            while data := file.read(_SEQUENCES_PER_READ * layout.stride):
                yield from np.frombuffer(data, layout.dtype).reshape(
                    -1, layout.sequence_tokens
                )


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI to an Arrow filesystem and path, mapping Hadoop's s3a scheme to s3."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", directory))
