"""A segment tree over a text's pre-tokens that updates the token count incrementally on edits."""

from array import array
from bisect import bisect_left
from itertools import accumulate, pairwise
from operator import add
from typing import Self

from riskloom.llm.vocabularies import ID_BYTES, BytePairEncoder


class SegmentTree:
    """A tree whose leaves are runs of whole pre-tokens and whose nodes store subtree character and token counts.

    Nodes are stored in arrays: the root is at index 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
    """

    def __init__(self, segments: list[str], chars: array, tokens: array) -> None:
        self._segments = segments
        self._chars = chars
        self._tokens = tokens

    @classmethod
    def build(cls, text: str, encoder: BytePairEncoder, leaf_chars: int) -> Self:
        """Build a tree by encoding the full text."""
        return cls(*_build_tree(*_encode_segments(text, encoder, leaf_chars)))

    @classmethod
    def load(cls, text: str, nodes: bytes) -> Self:
        """Restore a tree from its text and serialized ``nodes`` without re-encoding."""
        sums = array("I", nodes)
        chars = sums[: len(sums) // 2]
        tokens = sums[len(sums) // 2 :]
        bounds = accumulate(chars[len(chars) // 2 :], initial=0)
        return cls(
            [text[start:stop] for start, stop in pairwise(bounds)], chars, tokens
        )

    @property
    def nodes(self) -> bytes:
        return (self._chars + self._tokens).tobytes()

    @property
    def text(self) -> str:
        return "".join(self._segments)

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def replace(
        self,
        start: int,
        delete_count: int,
        replacement: str,
        encoder: BytePairEncoder,
        leaf_chars: int,
    ) -> int:
        """Replace ``delete_count`` characters at ``start`` and return the number of characters re-encoded.

        The range is clamped to the text. A leaf boundary remains valid while the characters on both
        sides are unchanged, so only leaves within one character of the edit need to be re-encoded.
        """
        start = min(max(start, 0), self._chars[1])
        stop = min(start + max(delete_count, 0), self._chars[1])
        (first_leaf, region_start), (last_leaf, _) = self._leaf_at(
            start - 1
        ), self._leaf_at(stop)
        region = "".join(self._segments[first_leaf : last_leaf + 1])
        region = (
            region[: start - region_start] + replacement + region[stop - region_start :]
        )

        num_leaves = last_leaf - first_leaf + 1
        target_chars = max(leaf_chars, -(-len(region) // num_leaves))
        segments, token_counts = _encode_segments(
            region,
            encoder,
            target_chars if target_chars <= 2 * leaf_chars else leaf_chars,
        )
        if (padding := num_leaves - len(segments)) >= 0:
            for leaf, (segment, token_count) in enumerate(
                zip(segments + [""] * padding, token_counts + [0] * padding), first_leaf
            ):
                self._set_leaf(leaf, segment, token_count)
        else:
            self._splice(slice(first_leaf, last_leaf + 1), segments, token_counts)
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text."""
        position = max(min(position, self._chars[1] - 1), 0)
        node, offset = 1, 0
        while node < len(self._segments):
            node *= 2
            if position >= offset + self._chars[node]:
                offset += self._chars[node]
                node += 1
        return node - len(self._segments), offset

    def _set_leaf(self, leaf: int, segment: str, token_count: int) -> None:
        node = leaf + len(self._segments)
        char_delta = len(segment) - self._chars[node]
        token_delta = token_count - self._tokens[node]
        self._segments[leaf] = segment
        while node:
            self._chars[node] += char_delta
            self._tokens[node] += token_delta
            node //= 2

    def _splice(
        self, leaf_range: slice, segments: list[str], token_counts: list[int]
    ) -> None:
        """Replace a range of leaves with a longer one and rebuild the tree from the known token counts."""
        leaves = list(zip(self._segments, self._tokens[len(self._segments) :]))
        leaves[leaf_range] = zip(segments, token_counts)
        segments, token_counts = map(list, zip(*(leaf for leaf in leaves if leaf[0])))
        self._segments, self._chars, self._tokens = _build_tree(segments, token_counts)


def _encode_segments(
    text: str, encoder: BytePairEncoder, min_chars: int
) -> tuple[list[str], list[int]]:
    """Split text into segments of at least ``min_chars`` characters (except the last) and count their tokens."""
    chunks = encoder.chunks(text)
    char_offsets = list(accumulate(map(len, chunks), initial=0))
    id_byte_offsets = list(
        accumulate(map(len, encoder.encode_chunks(chunks)), initial=0)
    )
    bounds = [0]
    while bounds[-1] < len(chunks):
        bounds.append(
            min(
                bisect_left(char_offsets, char_offsets[bounds[-1]] + min_chars),
                len(chunks),
            )
        )
    segments = [
        text[char_offsets[start] : char_offsets[stop]]
        for start, stop in pairwise(bounds)
    ]
    return segments, [
        (id_byte_offsets[stop] - id_byte_offsets[start]) // ID_BYTES
        for start, stop in pairwise(bounds)
    ]


def _build_tree(
    segments: list[str], token_counts: list[int]
) -> tuple[list[str], array, array]:
    """Pad the leaves to a power of two and compute the character and token counts of each subtree."""
    padding = (1 << max(len(segments) - 1, 0).bit_length()) - len(segments)
    segments = segments + [""] * padding
    return (
        segments,
        _subtree_sums(list(map(len, segments))),
        _subtree_sums(token_counts + [0] * padding),
    )


def _subtree_sums(level: list[int]) -> array:
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return array("I", [0, *nodes])
