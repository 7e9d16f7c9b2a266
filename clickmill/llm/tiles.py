"""Exact comparison of the sets in one tile: two blocks of bounded size, or one block with itself."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clickmill.llm.ragged import Ragged

RESULT_SCHEMA = "set_id long, root long, links long"

_LISTS_PER_PRODUCT = 2048


def count_overlaps(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the intersection size of each row in ``left`` with every other row in ``right``.

    The tile's inverted lists form the columns of a binary matrix, so one matrix product processes many lists at once.
    """
    order = np.argsort(sets.values)
    values = sets.values[order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = sets.rows[order[is_shared]]
    list_ids = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)))
    bounds = np.flatnonzero(
        np.diff(list_ids // _LISTS_PER_PRODUCT, prepend=-1, append=-1)
    )
    for start, end in pairwise(bounds):
        columns = list_ids[start:end] - list_ids[start]
        matrix = np.zeros((len(sets), columns[-1] + 1), np.float32)
        matrix[rows[start:end], columns] = 1
        overlaps += matrix[left] @ matrix[right].T
    return overlaps.astype(np.int64)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one row per linked set (not per pair) with its tile-local ``root`` and its count of document ``links``.

    A pair can occur in several groups, so its link is counted only in the first, where the sets have no
    ``earlier_groups`` in common. Links between sets in the same ``clique`` are not counted.
    """
    ids, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    overlaps = count_overlaps(
        Ragged.from_arrow(tile["tokens"].combine_chunks()), left, right
    )
    is_linked = (
        overlaps * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * threshold.numerator
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if low == high else is_linked
    )
    src, dst = left[left_idx], right[right_idx]
    is_first = (
        count_overlaps(
            Ragged.from_arrow(tile["earlier_groups"].combine_chunks()), left, right
        )[left_idx, right_idx]
        == 0
    )
    cliques = tile["clique"].fill_null(-1).to_numpy()
    should_count = is_first & ((cliques[src] != cliques[dst]) | (cliques[src] < 0))
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, src, copies[dst] * should_count)
    np.add.at(links, dst, copies[src] * should_count)
    linked_rows = np.flatnonzero(np.bincount(np.concatenate([src, dst]), minlength=1))
    roots = ids[_find_component_roots(len(ids), src, dst)]
    return pa.table(
        {
            "set_id": ids[linked_rows],
            "root": roots[linked_rows],
            "links": links[linked_rows],
        }
    )
