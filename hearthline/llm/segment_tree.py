"""Segment tree that maintains a document's token count incrementally, re-encoding only the text around each edit."""

import re
from collections.abc import Callable

LEAF_CHARACTERS = 256

# A pre-token never spans the start of whitespace or a transition from a letter or digit to punctuation. Each such
# boundary depends only on the two adjacent characters, so the leaves between them can be tokenised independently.
_BOUNDARY_PATTERN = r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;:!?、。，])"
_LEAF_PATTERN = re.compile(
    rf".{{{LEAF_CHARACTERS}}}.*?(?:{_BOUNDARY_PATTERN})|.+", re.DOTALL
)
# Number of extra leaves' worth of text that a leaf can absorb before it is split.
_SLACK_LEAVES = 2


def split_into_leaves(text: str) -> list[str]:
    """Split ``text`` at pre-token boundaries into chunks of at least ``LEAF_CHARACTERS``; the last may be shorter."""
    return _LEAF_PATTERN.findall(text)


def build_subtree_sums(leaves: list[int]) -> list[int]:
    """Build a complete binary tree of sums over ``leaves``. Node 1 is the root; node n has children 2n and 2n + 1."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


class SegmentTree:
    """A text and the :func:`build_subtree_sums` trees of its per-leaf character and token counts."""

    def __init__(self, text: str, characters: list[int], tokens: list[int]) -> None:
        self.text = text
        self.characters = characters
        self.tokens = tokens

    def edit(
        self,
        start: int,
        length: int,
        replacement: str,
        count_tokens: Callable[[str], int],
    ) -> int:
        """Replace ``length`` characters at ``start``, clamped to the text. Return the re-encoded character count."""
        text_length = len(self.text)
        end = min(max(start + max(length, 0), 0), text_length)
        start = min(max(start, 0), text_length)
        # Include one unchanged character of context on each side so that the region's outer boundaries stay valid.
        first_node, region_start = self._leaf_at(max(start - 1, 0))
        last_node, last_start = self._leaf_at(max(min(end, text_length - 1), 0))
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_start + self.characters[last_node]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        leaves, num_slots = split_into_leaves(region), last_node - first_node + 1
        if len(leaves) > num_slots + _SLACK_LEAVES:
            self.characters = self._regrown(
                self.characters, first_node, last_node, [len(leaf) for leaf in leaves]
            )
            self.tokens = self._regrown(
                self.tokens,
                first_node,
                last_node,
                [count_tokens(leaf) for leaf in leaves],
            )
        else:
            leaves += [""] * num_slots
            for node, leaf in enumerate(
                [*leaves[: num_slots - 1], "".join(leaves[num_slots - 1 :])], first_node
            ):
                self._update(node, len(leaf), count_tokens(leaf))
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.characters):
            node *= 2
            if position >= start + self.characters[node]:
                node, start = node + 1, start + self.characters[node]
        return node, start

    def _update(self, node: int, characters: int, tokens: int) -> None:
        character_delta = characters - self.characters[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.characters[node] += character_delta
            self.tokens[node] += token_delta
            node //= 2

    @staticmethod
    def _regrown(
        sums: list[int], first: int, last: int, leaves: list[int]
    ) -> list[int]:
        """Rebuild the tree, replacing nodes ``first`` through ``last`` with ``leaves`` and dropping empty leaves."""
        return build_subtree_sums(
            [
                leaf
                for leaf in sums[len(sums) // 2 : first] + leaves + sums[last + 1 :]
                if leaf
            ]
        )
