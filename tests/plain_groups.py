"""Brute-force reference implementations for testing the distributed grouping algorithms."""

from collections.abc import Iterable


def reference_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the graph as sets of nodes."""
    components: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return components


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
