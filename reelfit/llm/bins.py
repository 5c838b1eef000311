"""Scalable bin packing, planned from a histogram of item sizes.

Items of equal size are interchangeable, as are bins with the same contents. A plan is therefore a
short list of patterns, each with a bin count. Items are never collected to the driver: they are
sorted by size on the cluster and assigned to bins by row number.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelfit.llm.ragged import lengths_to_offsets
from reelfit.operators.ordering import with_row_number


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins, each holding ``contents`` as (item size, item count) pairs."""

    n_bins: int
    contents: list[tuple[int, int]]

    @property
    def load(self) -> int:
        """Total size of the items in each bin."""
        return sum(size * n_items for size, n_items in self.contents)


def size_histogram(items_df: DataFrame, size_col: str) -> dict[int, int]:
    """Count items by size and collect the counts to the driver. ``size_col`` must have low cardinality."""
    return dict(items_df.groupBy(size_col).count().collect())


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack items in descending size order, each into the fullest bin that fits it, or else into a new bin.

    An item larger than ``capacity`` gets its own bin. Open bins are stored in a balanced tree keyed
    by remaining capacity. The best bin for an item is also the best for the next item of that size
    as long as it fits, so runs of equal-size items are placed in one step.
    """
    closed_bins = []
    open_bins = AVLTree()
    tiebreaker = count()

    def add_open_bins(free_space: int, n_bins: int, contents: list) -> None:
        open_bins.insert((free_space, next(tiebreaker)), BinPattern(n_bins, contents))

    for size, n_items in sorted(histogram.items(), reverse=True):
        if size > capacity and n_items:
            closed_bins.append(BinPattern(n_items, [(size, 1)]))
        while size <= capacity and n_items:
            if best_fit := open_bins.pop_ceiling((size, 0)):
                (free_space, _), (n_bins, contents) = best_fit
            else:
                free_space, n_bins, contents = (
                    capacity,
                    -(-n_items // (capacity // size)),
                    [],
                )
            items_per_bin = min(free_space // size, n_items)
            n_bins_used = min(n_bins, n_items // items_per_bin)
            if n_bins_used < n_bins:
                add_open_bins(free_space, n_bins - n_bins_used, contents.copy())
            contents.append((size, items_per_bin))
            add_open_bins(free_space - items_per_bin * size, n_bins_used, contents)
            n_items -= n_bins_used * items_per_bin
    while entry := open_bins.pop_ceiling((0, 0)):
        closed_bins.append(entry[1])
    return closed_bins


def assign(
    items_df: DataFrame,
    size_col: str,
    tiebreak_cols: Sequence[str],
    plan: Sequence[BinPattern],
) -> DataFrame:
    """Add each item's zero-based ``bin`` and its ``offset`` within that bin, according to ``plan``.

    The plan must have been built for exactly these items. ``tiebreak_cols`` order items of equal size.
    """
    runs, first_bin = [], 0
    for n_bins, contents in plan:
        offset = 0
        for item_size, n_items in contents:
            runs.append((item_size, first_bin, offset, n_items, n_bins))
            offset += item_size * n_items
        first_bin += n_bins
    sizes, first_bins, offsets, items_per_bin, n_bins = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = lengths_to_offsets(items_per_bin * n_bins)

    @arrow_udf("bin bigint, offset bigint")
    def lookup_bin(position: pa.Array) -> pa.Array:
        row_idx = position.to_numpy() - 1
        run_idx = np.searchsorted(run_starts, row_idx, "right") - 1
        bin_idx, item_idx = np.divmod(
            row_idx - run_starts[run_idx], items_per_bin[run_idx]
        )
        columns = {
            "bin": first_bins[run_idx] + bin_idx,
            "offset": offsets[run_idx] + item_idx * sizes[run_idx],
        }
        return pa.record_batch(columns).to_struct_array()

    assigned_df = with_row_number(
        items_df, [size_col, *tiebreak_cols], "position"
    ).withColumn("place", lookup_bin("position"))
    return assigned_df.select(*items_df.columns, "place.*")


class AVLTree:
    """An AVL tree of key-value entries with unique keys."""

    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """Number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def insert(self, key: tuple, value: object) -> None:
        """Insert a key-value entry."""
        self._root = _insert(self._root, _Node(key, value, [None, None]))

    def pop_ceiling(self, key: tuple) -> tuple | None:
        """Remove and return the (key, value) entry with the smallest key >= ``key``, or None if there is none."""
        self._root, found = _pop_ceiling(self._root, key)
        return found and (found.key, found.value)


@dataclass(slots=True)
class _Node:
    key: tuple
    value: object
    children: list[Self | None]
    height: int = 1


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _insert(node: _Node | None, new_node: _Node) -> _Node:
    if node is None:
        return new_node
    go_right = new_node.key > node.key
    node.children[go_right] = _insert(node.children[go_right], new_node)
    return _rebalance(node)


def _pop_ceiling(node: _Node | None, key: tuple) -> tuple[_Node | None, _Node | None]:
    """Remove the node with the smallest key >= ``key``. Return the new subtree root and the removed node."""
    if node is None:
        return None, None
    go_right = node.key < key
    node.children[go_right], found = _pop_ceiling(node.children[go_right], key)
    if found or go_right:
        return _rebalance(node), found
    right_subtree, successor = _pop_ceiling(node.children[1], key)
    if successor is None:
        return node.children[0], node
    successor.children = [node.children[0], right_subtree]
    return _rebalance(successor), node


def _rebalance(node: _Node) -> _Node:
    left_height, right_height = map(_height, node.children)
    node.height = 1 + max(left_height, right_height)
    if abs(left_height - right_height) < 2:
        return node
    heavy_side = right_height > left_height
    child = node.children[heavy_side]
    if _height(child.children[not heavy_side]) > _height(child.children[heavy_side]):
        node.children[heavy_side] = _rotate(child, not heavy_side)
    return _rotate(node, heavy_side)


def _rotate(node: _Node, side: bool) -> _Node:
    """Rotate the subtree so that the child on ``side`` becomes its root, and return that child."""
    child = node.children[side]
    node.children[side], child.children[not side] = child.children[not side], node
    for rotated_node in (node, child):
        rotated_node.height = 1 + max(map(_height, rotated_node.children))
    return child
