"""Signature trees over token sets, with a dual-tree traversal to find all pairs meeting a Jaccard threshold."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hearthline.llm.arrays import offsets_to_segment_ids

FAN_OUT = 4

# Maximum number of 64-bit bitmap words compared at once.
_CHUNK_WORDS = 1 << 19
_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)


class TreeLevel(NamedTuple):
    """One tree level. Each node stores the bitwise OR of its sets' ``bitmaps`` and their minimum and maximum size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit for every token that occurs in at least two sets.

    The popcount of the bitwise AND of two rows is therefore the exact size of the sets' intersection.
    """
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    bit_indices = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    bitmaps = np.zeros(
        (len(offsets) - 1, bit_indices.max(initial=0) // 64 + 1), np.uint64
    )
    word_indices = (
        offsets_to_segment_ids(offsets)[is_shared] * bitmaps.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitmaps.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps


def build_signature_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build the tree levels from the leaves up to the root. The children of node n start at ``FAN_OUT * n``."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len(levels[-1].bitmaps) > 1:
        child_offsets = np.arange(0, len(levels[-1].bitmaps), FAN_OUT)
        reductions = zip(
            (np.bitwise_or, np.minimum, np.maximum), levels[-1], strict=True
        )
        levels.append(
            TreeLevel(
                *(ufunc.reduceat(values, child_offsets) for ufunc, values in reductions)
            )
        )
    return levels


def find_similar_pairs(
    left: list[TreeLevel], right: list[TreeLevel], threshold_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (left, right) set indices whose Jaccard similarity is at least ``threshold_percent``.

    Both trees are traversed together, and a node pair is pruned with its subtrees when the upper bound on their
    overlap is too small. The bound is exact at the leaves. A self-join yields each pair of distinct sets once.
    """
    chunk_size = max(_CHUNK_WORDS // left[0].bitmaps.shape[1], 1)
    root = np.zeros(1, np.int64)
    stack = [(max(len(left), len(right)) - 1, root, root)]
    while stack:
        height, left_nodes, right_nodes = stack.pop()
        left_level = left[min(height, len(left) - 1)]
        right_level = right[min(height, len(right) - 1)]
        is_valid = (left_nodes < len(left_level.bitmaps)) & (
            right_nodes < len(right_level.bitmaps)
        )
        if left is right:
            is_valid &= (
                left_nodes <= right_nodes if height else left_nodes < right_nodes
            )
        left_nodes, right_nodes = left_nodes[is_valid], right_nodes[is_valid]

        overlap = np.bitwise_count(
            left_level.bitmaps[left_nodes] & right_level.bitmaps[right_nodes]
        ).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(
            overlap,
            np.minimum(
                left_level.largest[left_nodes], right_level.largest[right_nodes]
            ),
        )
        union = (
            np.maximum(left_level.smallest[left_nodes], overlap)
            + np.maximum(right_level.smallest[right_nodes], overlap)
            - overlap
        )
        is_candidate = 100 * overlap >= threshold_percent * union
        left_nodes, right_nodes = left_nodes[is_candidate], right_nodes[is_candidate]
        if not height:
            yield left_nodes, right_nodes
            continue
        left_nodes = (FAN_OUT * left_nodes[:, None] + _LEFT_CHILD).ravel()
        right_nodes = (FAN_OUT * right_nodes[:, None] + _RIGHT_CHILD).ravel()
        stack += [
            (
                height - 1,
                left_nodes[start : start + chunk_size],
                right_nodes[start : start + chunk_size],
            )
            for start in range(0, len(left_nodes), chunk_size)
        ]
