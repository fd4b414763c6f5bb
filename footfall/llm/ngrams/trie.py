"""A trie with Elias-Fano encoded levels that stores one shard of the n-gram model.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets",
SIGIR 2017. A *path* is a reversed n-gram: a word followed by the words that precede it. Each level
lists its nodes in parent order. Child ids are offset by the last value stored for the previous
parent, so a whole level forms one increasing sequence, as do the pointers to each parent's
children.
"""

from collections.abc import Sequence

import numpy as np

from footfall.llm.batches import lengths_to_offsets, run_offsets
from footfall.llm.ngrams.elias_fano import EliasFano

MISSING = -1


class Trie:
    """A view over the arrays returned by ``encode``, which may be memory-mapped."""

    def __init__(self, arrays: Sequence[np.ndarray]) -> None:
        sequences = [
            EliasFano(*arrays[start : start + 3]) for start in range(0, len(arrays), 3)
        ]
        self._levels = list(zip(sequences[::2], sequences[1::2], strict=True))

    @staticmethod
    def encode(paths: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Encode one or more sorted, distinct paths, given as one column of ids per level."""
        arrays = []
        parent_offsets = np.array([0, len(paths[0])])
        for ids, node_offsets in zip(paths, path_nodes(paths), strict=True):
            pointers = np.searchsorted(node_offsets, parent_offsets)
            children = ids[node_offsets[:-1]] + 1
            bases = lengths_to_offsets(children[pointers[1:] - 1])[:-1]
            children += np.repeat(bases, np.diff(pointers))
            arrays += EliasFano.encode(pointers) + EliasFano.encode(
                np.append(0, children)
            )
            parent_offsets = node_offsets
        return arrays

    def walk(self, paths: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each path's node index at every level, or ``MISSING`` where there is no match.

        Adjacent paths with a common prefix share its lookup, so sorted input is fastest.
        """
        nodes_by_level = []
        parents = np.zeros(len(paths[0]), np.int64)
        for ids, prefix_offsets, (pointers, children) in zip(
            paths, path_nodes(paths), self._levels
        ):
            active = np.flatnonzero(parents[prefix_offsets[:-1]] != MISSING)
            active_parents = parents[prefix_offsets[active]]
            group_offsets = run_offsets(active_parents)
            group_parents = active_parents[group_offsets[:-1]]
            group_sizes = np.diff(group_offsets)
            bases = np.repeat(children[pointers[group_parents]], group_sizes)
            positions, found = children.successor(
                bases + ids[prefix_offsets[active]] + 1
            )
            found &= positions <= np.repeat(pointers[group_parents + 1], group_sizes)

            nodes = np.full(len(prefix_offsets) - 1, MISSING)
            nodes[active[found]] = positions[found] - 1
            nodes_by_level.append(parents := np.repeat(nodes, np.diff(prefix_offsets)))
        return nodes_by_level


def path_nodes(paths: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return, per level, the offsets of the runs of paths that share a prefix up to that level."""
    is_boundary = np.zeros(len(paths[0]) + 1, bool)
    offsets_by_level = []
    for ids in paths:
        is_boundary[run_offsets(ids)] = True
        offsets_by_level.append(np.flatnonzero(is_boundary))
    return offsets_by_level


def path_order(paths: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort paths. Sorting packed keys is much faster than ``lexsort``."""
    keys = paths[0]
    for ids in paths[1:]:
        width = int(ids.max()).bit_length()
        if int(keys.max()).bit_length() + width > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << width | ids
    return np.argsort(keys)
