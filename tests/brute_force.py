"""Brute-force reference implementations of the library's optimized algorithms."""

from collections.abc import Hashable, Iterable
from fractions import Fraction


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def jaccard_similarity(text_a: str, text_b: str) -> Fraction:
    """Return the Jaccard similarity of two strings' character trigram sets."""
    left, right = (
        {text[i : i + 3] for i in range(max(len(text) - 2, 1))}
        for text in (text_a, text_b)
    )
    return Fraction(len(left & right), len(left | right))


def is_one_edit_apart(text_a: str, text_b: str) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is exactly 1."""
    shorter, longer = sorted((text_a, text_b), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
