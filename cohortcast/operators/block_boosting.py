"""Gradient boosting with log loss for large tables, following the algorithm of MLlib's ``GBTClassifier``.

MLlib scans every term of every row at each tree level and caches hundreds of bytes per row. Here a row is stored as
a few packed bin codes and its margin. Tasks build histograms only for the smaller child of each split, the sibling's
are derived by subtraction from the parent's, and the driver collects only histograms. Residuals are summed as
fixed-point integers, so summation order cannot affect the chosen splits.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortcast.operators.binning import Binning, to_term_matrix
from cohortcast.operators.block_sums import MAX_COLLECT_BYTES, FAN_IN
from cohortcast.runtime import checkpoint

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_ROWS = 30_000
MAX_ROWS_PER_TASK = 8_000_000
TREES_PER_CHECKPOINT = 20

# A block of training rows: packed bin codes, labels as -1 or 1, and margins (the summed output of the trees so far).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class Node(NamedTuple):
    """A leaf or split node. A split routes bins up to ``last_bin`` to node ``left`` and the rest to ``left + 1``."""

    value: float
    left: int | None = None
    term: int = 0
    last_bin: int = 0


Tree = list[Node]


class BinnedTrees(NamedTuple):
    """A tree ensemble whose leaf values sum to half the log-odds of class 1."""

    binning: Binning
    trees: list[Tree]

    def probability(self, terms: Column) -> Column:
        """Return the probability of class 1 for a column of design matrix rows."""
        binning = self.binning
        routers = [_TreeLookup(tree, self.binning) for tree in self.trees]

        def predict_batch(rows: pa.Array) -> pa.Array:
            codes = binning.encode(to_term_matrix(rows, len(binning.digits)))
            margins = sum(router.values(codes) for router in routers)
            return pa.array(np.exp(-np.logaddexp(0, -2 * margins)))

        return F.arrow_udf(predict_batch, "double")(terms)


def fit_block_boosted_trees(
    df: DataFrame,
    n_rows: int,
    binning: Binning,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    min_leaf_rows: int,
) -> BinnedTrees:
    """Fit boosted trees on all rows of a two-column DataFrame: an array of terms and a 0/1 label.

    The first tree fits the labels with weight 1. Later trees fit the pseudo-residuals with weight ``learning_rate``.
    """
    blocks = _blocks(df, n_rows, binning)
    trees = []
    root_counts = None
    # Fixed-point scale: residuals never exceed 4 in magnitude, so their sums fit in 64 bits.
    unit = 2.0 ** (n_rows.bit_length() - 60)
    for iteration in range(n_trees):
        previous_blocks = blocks
        if previous_blocks.isCheckpointed():
            # Drop the cached copy so that cache locality no longer keeps tasks from spreading evenly over executors.
            previous_blocks.unpersist()
        if trees:
            blocks = previous_blocks.map(
                partial(_update_margins, router=_TreeLookup(trees[-1], binning))
            )
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if iteration % TREES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        histogram_fn = partial(_compute_histograms, blocks, binning, unit, not trees)
        # Every root contains all rows, so the counts are computed for the first tree and then reused.
        root_histograms = histogram_fn([Node(0.0)], [0], with_counts=not trees)
        if trees:
            root_histograms[:, 0] = root_counts
        root_counts = root_histograms[:, 0]
        tree = _grow_tree(
            root_histograms, histogram_fn, binning, max_depth, min_leaf_rows, unit
        )
        trees.append(
            [node._replace(value=node.value * learning_rate) for node in tree]
            if trees
            else tree
        )
        if previous_blocks is not blocks:
            previous_blocks.unpersist()
    blocks.unpersist()
    return BinnedTrees(binning, trees)


class _TreeLookup:
    """Lookup tables for vectorised tree traversal: the code each node tests, and the next node per code value."""

    def __init__(self, tree: Tree, binning: Binning):
        self._values = np.array([node.value for node in tree])
        self._reads = np.array([binning.digits[node.term].code for node in tree])
        self._next = np.empty((len(tree), binning.width), np.min_scalar_type(len(tree)))
        depths = [0] * len(tree)
        for node_id, node in enumerate(tree):
            if node.left is None:
                self._next[node_id] = node_id
            else:
                self._next[node_id] = node.left + (
                    binning.bins(node.term) > node.last_bin
                )
                depths[node.left] = depths[node.left + 1] = depths[node_id] + 1
        self._depth = max(depths)

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        row_indices = np.arange(codes.shape[1])
        offsets = self._reads * codes.shape[1]
        nodes = self._next[0].take(codes[self._reads[0]]).astype(np.intp)
        for _ in range(1, self._depth):
            flat_indices = offsets.take(nodes)
            flat_indices += row_indices
            nodes *= self._next.shape[1]
            nodes += codes.take(flat_indices)
            nodes[:] = self._next.take(nodes)
        return nodes

    def values(self, codes: np.ndarray) -> np.ndarray:
        return self._values.take(self.leaves(codes))


def _blocks(df: DataFrame, n_rows: int, binning: Binning) -> RDD:
    """Pack rows into an RDD of blocks, partitioned to fill whole task waves when there are enough blocks."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        -(-n_rows // BLOCK_ROWS), n_cores * -(-n_rows // (n_cores * MAX_ROWS_PER_TASK))
    )
    packed_df = checkpoint(
        df.mapInArrow(
            partial(_pack_blocks, binning=binning), "codes binary, signs binary"
        )
    )
    return packed_df.repartition(n_partitions).rdd.mapPartitions(
        partial(_unpack_blocks, dtype=binning.dtype)
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], binning: Binning
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = to_term_matrix(batch.column(0), len(binning.digits))
        if not np.isfinite(terms).all():
            raise ValueError(
                "Cannot fit the model: an input is infinite, or missing without a fill value"
            )
        signs = np.where(
            batch.column(1).to_numpy(zero_copy_only=False) == 1, 1, -1
        ).astype(np.int8)
        for start in range(0, len(terms), BLOCK_ROWS):
            rows = slice(start, start + BLOCK_ROWS)
            yield pa.record_batch(
                {
                    "codes": [binning.encode(terms[rows]).T.tobytes()],
                    "signs": [signs[rows].tobytes()],
                }
            )


def _unpack_blocks(packed: Iterable[Row], dtype: np.dtype) -> Iterator[Block]:
    def decode_block(codes: bytes, signs: bytes) -> Block:
        row_major_codes = np.frombuffer(codes, dtype).reshape(len(signs), -1)
        return (
            np.ascontiguousarray(row_major_codes.T),
            np.frombuffer(signs, np.int8),
            np.zeros(len(signs)),
        )

    codes = signs = b""
    for row in packed:
        codes, signs = codes + row.codes, signs + row.signs
        if len(signs) >= BLOCK_ROWS:
            yield decode_block(codes, signs)
            codes = signs = b""
    if signs:
        yield decode_block(codes, signs)


def _update_margins(block: Block, router: _TreeLookup) -> Block:
    codes, signs, margins = block
    return codes, signs, margins + router.values(codes)


def _compute_histograms(
    blocks: RDD,
    binning: Binning,
    unit: float,
    is_first: bool,
    tree: Tree,
    nodes: Sequence[int],
    with_counts: bool = True,
) -> np.ndarray:
    """Compute row counts and residual sums per value of each code for the leaves in ``nodes``, in a single pass."""
    slots = np.full(len(tree), -1)
    slots[nodes] = np.arange(len(nodes)) * binning.width
    router = _TreeLookup(tree, binning)
    shape = (2, binning.n_codes, len(nodes) * binning.width)
    partition_fn = partial(
        _compute_partition_histograms,
        router=router,
        slots=slots,
        shape=shape,
        unit=unit,
        is_first=is_first,
        with_counts=with_counts,
    )
    fan_in = min(FAN_IN, MAX_COLLECT_BYTES // (8 * prod(shape)))
    sums = blocks.mapPartitions(partition_fn).treeReduce(
        np.add, depth=1 if blocks.getNumPartitions() <= fan_in else 2
    )
    return sums.reshape(2, binning.n_codes, len(nodes), -1).transpose(2, 0, 1, 3)


def _grow_tree(
    root_histograms: np.ndarray,
    histogram_fn: Callable,
    binning: Binning,
    max_depth: int,
    min_leaf_rows: int,
    unit: float,
) -> Tree:
    """Grow a least-squares regression tree on the residuals, with one pass per level below the root."""
    level_nodes, histograms = [0], root_histograms
    n_rows, residual_sum = histograms[0, :, 0].sum(axis=1).tolist()
    tree = [Node(residual_sum * unit / n_rows)]
    for depth in range(1, max_depth + 1):
        parent_slots = []
        smaller_children = []
        larger_children = []
        for slot, term, last_bin, child_stats in _find_best_splits(
            histograms, binning, min_leaf_rows
        ):
            left, (n_left, n_right) = len(tree), (n for n, _ in child_stats)
            tree[level_nodes[slot]] = tree[level_nodes[slot]]._replace(
                left=left, term=term, last_bin=last_bin
            )
            tree += [Node(residual_sum * unit / n) for n, residual_sum in child_stats]
            parent_slots.append(slot)
            smaller_children.append(left + (n_left > n_right))
            larger_children.append(left + (n_left <= n_right))
        if depth == max_depth or not parent_slots:
            break
        computed = histogram_fn(tree, smaller_children)
        level_nodes = smaller_children + larger_children
        histograms = np.concatenate([computed, histograms[parent_slots] - computed])
    return tree


def _compute_partition_histograms(
    blocks: Iterable[Block],
    router: _TreeLookup,
    slots: np.ndarray,
    shape: tuple[int, ...],
    unit: float,
    is_first: bool,
    with_counts: bool,
) -> Iterator[np.ndarray]:
    """Yield one partition's row counts and residual sums per value of each code, for leaves assigned a slot."""
    histograms = np.zeros(shape, np.int64)
    for codes, signs, margins in blocks:
        offsets = 0
        if len(slots) > 1:
            offsets = slots.take(router.leaves(codes))
            active_rows = np.flatnonzero(offsets >= 0)
            offsets, codes, signs, margins = (
                arr.take(active_rows, axis=-1)
                for arr in (offsets, codes, signs, margins)
            )
        residuals = signs if is_first else 4 * signs / (1 + np.exp(2 * signs * margins))
        quantized_residuals = np.rint(residuals / unit).astype(np.int64)
        for code_values, counts, residual_sums in zip(codes, *histograms, strict=True):
            indices = np.add(code_values, offsets, dtype=np.intp)
            if with_counts:
                np.add.at(counts, indices, 1)
            np.add.at(residual_sums, indices, quantized_residuals)
    yield histograms


def _find_best_splits(
    histograms: np.ndarray, binning: Binning, min_leaf_rows: int
) -> Iterator[tuple[int, int, int, list]]:
    """Yield ``(slot, term, last_bin, child_stats)`` for the best split of each node that has one with positive gain.

    ``child_stats`` holds the row count and residual sum of each child. Ties are broken by taking the first candidate.
    """
    candidates, left_stats = [], []
    for term, digit in enumerate(binning.digits):
        bins = binning.bins(term)
        order = np.argsort(bins, kind="stable")
        bin_starts = np.searchsorted(bins[order], np.arange(digit.n_bins))
        left_stats.append(
            np.add.reduceat(
                histograms[:, :, digit.code][..., order], bin_starts, axis=2
            ).cumsum(axis=2)[..., :-1]
        )
        candidates += [(term, last_bin) for last_bin in range(digit.n_bins - 1)]
    for slot, left in enumerate(np.concatenate(left_stats, axis=2)):
        right = histograms[slot, :, 0].sum(axis=1, keepdims=True) - left
        valid = np.flatnonzero(np.minimum(left[0], right[0]) >= max(min_leaf_rows, 1))
        (n_left, left_sum), (n_right, right_sum) = left[:, valid].astype(float), right[
            :, valid
        ].astype(float)
        gains = n_left * n_right * (left_sum / n_left - right_sum / n_right) ** 2
        if gains.any():
            best = valid[gains.argmax()]
            yield slot, *candidates[best], [
                left[:, best].tolist(),
                right[:, best].tolist(),
            ]
