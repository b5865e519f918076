"""Build one subtree of a word-level suffix tree from its sorted leaves.

A leaf is a text in which every word is followed by one space.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import xxhash


class Node(NamedTuple):
    """An internal node whose descendant leaves, such as ``first``, share a ``depth``-word prefix."""

    depth: int
    first: int
    leaves: list[int]
    children: list["Node"]


def common_words(one: bytes, other: bytes) -> int:
    """Return the length in words of the longest common prefix (LCP) of two leaves."""
    length = min(len(one), len(other))
    difference = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return one.count(b" ", 0, length - (difference.bit_length() + 7) // 8)


def build_subtree(
    leaves: Sequence[bytes], counts: Sequence[int], root_depth: int
) -> Node:
    """Build a subtree from sorted ``leaves`` under a root that is ``root_depth`` words deep.

    Each leaf branches off the path to the previous one, so only that path is traversed. A leaf that
    occurs more than once gets an internal node at its full depth.
    """
    path = [Node(root_depth, 0, [], [])]
    lcp_lengths = [*map(common_words, leaves, leaves[1:]), root_depth]
    for index, (leaf, next_lcp) in enumerate(zip(leaves, lcp_lengths)):
        depth = leaf.count(b" ") if counts[index] > 1 else next_lcp
        if depth > path[-1].depth:
            path.append(Node(depth, index, [], []))
        path[-1].leaves.append(index)
        while path[-1].depth > max(next_lcp, root_depth):
            child = path.pop()
            if path[-1].depth < next_lcp:
                path.append(Node(next_lcp, child.first, [], []))
            path[-1].children.append(child)
    return path[0]


def deepest_nodes(
    leaves: Sequence[bytes], counts: Sequence[int], root_depth: int, min_depth: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (leaf index, parent depth, prefix hash) where the parent is at least ``min_depth`` deep."""
    stack = [build_subtree(leaves, counts, root_depth)]
    while stack:
        node = stack.pop()
        stack += node.children
        if node.depth >= min_depth and node.leaves:
            prefix = b" ".join(leaves[node.first].split(b" ", node.depth)[: node.depth])
            prefix_hash = xxhash.xxh3_64_intdigest(prefix) - 2**63
            yield from ((index, node.depth, prefix_hash) for index in node.leaves)
