"""Task-level tree training: aggregate binned rows into histograms and select splits from the merged histograms.

A histogram has one cell per node, feature and bin. Each cell is a complex number, so a single addition updates both the
row count (real part) and the target sum (imaginary part).
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql.types import BinaryType, StructField, StructType

from apothecast.models.ensemble import Tree, take_unchecked

BLOCK_SCHEMA = StructType(
    [StructField(name, BinaryType()) for name in ("bins", "draws", "targets")]
)
CELLS_SCHEMA = StructType(
    [StructField(name, BinaryType()) for name in ("filled", "counts", "sums")]
)

# Up to this many non-empty nodes, one full-column comparison per node is faster than a per-row split lookup.
_COMPARED_NODES = 20
_LEVELS_PER_BYTE = 8
_NODE_BATCH_SIZE = 64
_BUNDLE_CELLS = 1_024
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_POISSON_QUANTILES = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_OUT_OF_BAG_THRESHOLD = int((_POISSON_QUANTILES == 0).sum()) << 16


@dataclass(frozen=True)
class Block:
    """A block of training rows: bin indices as a features-by-rows array, row key hashes and targets."""

    bins: np.ndarray
    draws: np.ndarray
    targets: np.ndarray
    _joint_bins: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    @property
    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The underlying arrays, which a worker can deserialise without this package installed."""
        return self.bins, self.draws, self.targets

    def bundled(self, bundles: Sequence[dict[int, int]]) -> tuple[np.ndarray, ...]:
        """Return ``arrays`` followed by the joint bin indices of each feature bundle."""
        return *self.arrays, *map(self.joint_bins, bundles)

    @classmethod
    def from_bundled(
        cls, bundles: Sequence[dict[int, int]], arrays: Sequence[np.ndarray]
    ) -> Block:
        """Rebuild a block from the output of ``bundled``. Missing joint bins are computed lazily."""
        bins, row_hashes, targets, *joint_bins = arrays
        return cls(
            bins, row_hashes, targets, dict(zip(map(tuple, bundles), joint_bins))
        )

    def packed(self) -> pa.RecordBatch:
        """Serialise the block as one ``BLOCK_SCHEMA`` row."""
        return pa.record_batch(
            {
                name: [values.tobytes()]
                for name, values in zip(BLOCK_SCHEMA.names, self.arrays)
            }
        )

    def joint_bins(self, bundle: dict[int, int]) -> np.ndarray:
        """Encode the bins of a bundle's features as one joint index per row. The result is cached."""
        first, *others = features = tuple(bundle)
        if features not in self._joint_bins:
            joint_indices = self.bins[first].astype(
                np.min_scalar_type(math.prod(bundle.values()))
            )
            for feature in others:
                joint_indices *= bundle[feature]
                joint_indices += self.bins[feature]
            self._joint_bins[features] = joint_indices
        return self._joint_bins[features]

    def take(self, row: np.ndarray) -> Block:
        """Return a block of the rows at the indices in ``row``."""
        return Block(*(values.take(row, axis=-1) for values in self.arrays))

    def pieces(self, max_rows: int) -> Iterator[Block]:
        """Split the block into evenly sized chunks of at most ``max_rows`` rows."""
        num_chunks = math.ceil(len(self.draws) / max_rows)
        for arrays in zip(
            *(np.array_split(values, num_chunks, axis=-1) for values in self.arrays)
        ):
            yield Block(*map(np.ascontiguousarray, arrays))


@dataclass(frozen=True)
class BinGrid:
    """Per-feature bin thresholds and the power-of-two ``unit`` used to quantise targets.

    Sums of quantised targets are exact, so training is independent of row order and partitioning.
    """

    thresholds: Sequence[np.ndarray]
    unit: float

    @classmethod
    def of(cls, columns: np.ndarray, max_bins: int, abs_target_sum: float) -> BinGrid:
        """Build quantile bins from ``columns`` and derive the quantisation unit from ``abs_target_sum``."""
        if max_bins < 2:
            raise ValueError(f"max_bins must be at least 2, not {max_bins}")
        return cls(
            [_bin_thresholds(column, max_bins) for column in columns],
            16 * math.ulp(abs_target_sum or 1.0),
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The ``(features, bins)`` shape of one node's histogram."""
        return len(self.thresholds), max(map(len, self.thresholds)) + 1

    def bundles(self) -> list[dict[int, int]]:
        """Group features into ``{feature: bin count}`` bundles small enough for a joint histogram."""
        bundles: list[dict[int, int]] = []
        for feature, edges in sorted(
            enumerate(self.thresholds), key=lambda entry: -len(entry[1])
        ):
            num_bins = len(edges) + 1
            candidates = [
                bundle
                for bundle in bundles
                if math.prod(bundle.values()) * num_bins <= _BUNDLE_CELLS
            ]
            if candidates:
                candidates[0][feature] = num_bins
            else:
                bundles.append({feature: num_bins})
        return bundles

    @property
    def _bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.shape[1])

    def block(
        self, columns: np.ndarray, row_hashes: np.ndarray, targets: np.ndarray
    ) -> Block:
        """Bin a batch of training rows into a block."""
        bins = np.array(
            list(map(np.searchsorted, self.thresholds, columns)), self._bin_type
        )
        return Block(bins, row_hashes.astype(np.uint32), targets)

    def unpacked(self, bins: bytes, row_hashes: bytes, targets: bytes) -> Block:
        """Deserialise a block from one ``BLOCK_SCHEMA`` row."""
        return Block(
            np.frombuffer(bins, self._bin_type).reshape(len(self.thresholds), -1),
            np.frombuffer(row_hashes, np.uint32),
            np.frombuffer(targets, np.float64),
        )

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        """Deserialise the blocks in ``batches``."""
        for batch in batches:
            for packed in zip(*(batch.column(name) for name in BLOCK_SCHEMA.names)):
                yield self.unpacked(*(values.as_buffer() for values in packed))

    def unbinned(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to raw feature values."""
        is_split = tree.is_split
        threshold = tree.threshold.astype(np.float64)
        offsets = np.cumsum([0, *map(len, self.thresholds)])
        indices = offsets[tree.feature[is_split]] + threshold[is_split].astype(np.intp)
        threshold[is_split] = np.concatenate(self.thresholds)[indices]
        return replace(tree, threshold=threshold)


def _bin_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(column, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.arange(1, max_bins) * len(column) / max_bins
    )
    return midpoints[np.unique(np.minimum(quantile_indices, len(midpoints) - 1))]


@dataclass(frozen=True)
class TreeBuilder:
    """Training state for a tree that splits on bin indices.

    ``share`` is the fraction of rows sampled without replacement, or None for a bootstrap sample; sampling is
    determined by ``salt`` and the row hash. Only the smaller of two new siblings is listed in ``counted``, as the
    other's histogram is derived by subtraction from the parent's.
    """

    tree: Tree
    counted: np.ndarray
    salt: np.uint32
    share: float | None
    max_depth: int
    min_leaf_rows: int

    @classmethod
    def root(
        cls,
        seed: int,
        tree_id: int,
        subsample: float | None,
        max_depth: int,
        min_leaf_rows: int = 1,
    ) -> TreeBuilder:
        """Create an untrained, root-only builder for tree ``tree_id`` of an ensemble."""
        if (
            max_depth < 0
            or min_leaf_rows < 1
            or not (subsample is None or 0 < subsample <= 1)
        ):
            raise ValueError(
                "a tree needs a depth of 0 or more, a row per leaf and a share of the rows in (0, 1]"
            )
        salt = np.random.SeedSequence([seed % 2**64, tree_id]).generate_state(1)[
            0
        ] | np.uint32(1)
        return cls(
            Tree(*_make_leaves(0, np.zeros(1)), 0),
            np.zeros(1, np.intp),
            salt,
            subsample,
            max_depth,
            min_leaf_rows,
        )

    @classmethod
    def unpacked(cls, packed: bytes) -> TreeBuilder:
        """Deserialise a builder from the output of ``packed``."""
        fields = pickle.loads(packed)
        return cls(**fields | {"tree": Tree(**fields["tree"])})

    def packed(self) -> bytes:
        """Serialise the builder's fields as plain values to pass between jobs."""
        return pickle.dumps(vars(self) | {"tree": vars(self.tree)})

    @property
    def is_growing(self) -> bool:
        """Whether the tree needs another pass over the data."""
        return len(self.counted) > 0

    def histogram(self, blocks: Iterable[Block], grid: BinGrid) -> np.ndarray:
        """Build the histogram of the ``counted`` nodes from this tree's sampled rows in ``blocks``.

        When rows outnumber cells, each row is accumulated once per feature bundle instead of once per feature.
        """
        num_nodes, (num_features, num_bins) = len(self.counted), grid.shape
        cells = np.zeros((num_nodes, num_features, num_bins), np.complex128)
        joint_hists = []
        for block in blocks:
            row_indices, slots, increments = self._drawn(block, grid.unit)
            if len(block.draws) < num_nodes * _BUNDLE_CELLS or num_bins > _BUNDLE_CELLS:
                offsets = slots * (num_features * num_bins)
                for feature, column in enumerate(block.bins):
                    np.add.at(
                        cells.ravel()[feature * num_bins :],
                        offsets + take_unchecked(column, row_indices),
                        increments,
                    )
                continue
            joint_hists = joint_hists or list(
                zip(
                    grid.bundles(),
                    np.zeros((len(grid.bundles()), num_nodes, _BUNDLE_CELLS), complex),
                )
            )
            offsets = slots * _BUNDLE_CELLS
            for bundle, joint_cells in joint_hists:
                np.add.at(
                    joint_cells.ravel(),
                    offsets + take_unchecked(block.joint_bins(bundle), row_indices),
                    increments,
                )
        _add_marginals(cells, joint_hists)
        return cells

    def _drawn(
        self, block: Block, unit: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, slot in ``counted`` and histogram increment of each sampled row in a counted node."""
        slot_by_node = np.full(len(self.tree.left), -1)
        slot_by_node[self.counted] = np.arange(len(self.counted))
        salted_hashes = block.draws * self.salt
        sample_mask = salted_hashes >= (
            _OUT_OF_BAG_THRESHOLD
            if self.share is None
            else int((1 - self.share) * 2**32)
        )
        traversal = _traverse_upper_levels(self.tree, block.bins)
        if traversal.depth == self.tree.depth:
            for node, row_mask in traversal.nodes.values():
                if slot_by_node[node] < 0:
                    sample_mask &= ~row_mask
        row_indices = np.flatnonzero(sample_mask)
        slots = traversal.leaf_labels(slot_by_node, row_indices)
        if traversal.depth < self.tree.depth:
            selected = np.flatnonzero(slots >= 0)
            row_indices = take_unchecked(row_indices, selected)
            slots = take_unchecked(slots, selected)
        increments = np.empty(len(row_indices), np.complex128)
        increments.real = sample_weights = (
            take_unchecked(
                _POISSON_QUANTILES, take_unchecked(salted_hashes, row_indices) >> 16
            )
            if self.share is None
            else 1
        )
        increments.imag = np.rint(take_unchecked(block.targets, row_indices) / unit) * (
            unit * sample_weights
        )
        return row_indices, slots, increments

    def grown(
        self, node_hist: np.ndarray, parent_hist: np.ndarray | None
    ) -> tuple[TreeBuilder, np.ndarray]:
        """Split the deepest level using global histograms. Return the new builder and the next ``parent_hist``."""
        tree, level_hist = self.tree, node_hist
        first_node = len(tree.left) - 2 * len(node_hist) if tree.depth else 0
        if tree.depth:
            level_hist = np.repeat(parent_hist - node_hist, 2, axis=0)
            level_hist[self.counted - first_node] = node_hist
        chunks = (
            level_hist[start : start + _NODE_BATCH_SIZE]
            for start in range(0, len(level_hist), _NODE_BATCH_SIZE)
        )
        candidates = [
            np.concatenate(values)
            for values in zip(
                *(_best_splits(chunk, self.min_leaf_rows) for chunk in chunks)
            )
        ]
        split_indices = np.flatnonzero(
            (candidates[0] > 0) & (tree.depth < self.max_depth)
        )
        gain, best_feature, best_bin, left_stats, right_stats = (
            values[split_indices] for values in candidates
        )

        child_stats = np.column_stack([left_stats, right_stats]).ravel()
        existing_nodes = (
            tree.feature,
            tree.threshold,
            tree.left,
            tree.value,
            tree.error_removed,
        )
        new_leaves = _make_leaves(len(tree.left), child_stats.imag / child_stats.real)
        feature, threshold, left, value, error_removed = map(
            np.concatenate, zip(existing_nodes, new_leaves)
        )
        node_ids = first_node + split_indices
        left_ids = len(tree.left) + 2 * np.arange(len(split_indices))
        (
            feature[node_ids],
            threshold[node_ids],
            left[node_ids],
            error_removed[node_ids],
        ) = (best_feature, best_bin, left_ids, gain)
        if not tree.depth:
            root_stats = level_hist[0, 0].sum()
            value[0] = root_stats.imag / root_stats.real if root_stats.real else np.nan
        tree = Tree(
            feature,
            threshold,
            left,
            value,
            error_removed,
            tree.depth + bool(len(split_indices)),
        )
        active_slice = slice(None if tree.depth < self.max_depth else 0)
        return (
            replace(
                self,
                tree=tree,
                counted=(left_ids + (right_stats.real < left_stats.real))[active_slice],
            ),
            level_hist[split_indices[active_slice]],
        )

    def finished(self, fallback: float) -> Tree:
        """Return the trained tree. It predicts ``fallback`` if its sample was empty, as can happen on tiny datasets."""
        return replace(self.tree, value=np.nan_to_num(self.tree.value, nan=fallback))


def _add_marginals(
    cells: np.ndarray, joint_hists: Sequence[tuple[dict[int, int], np.ndarray]]
) -> None:
    """Marginalise each bundle's joint histogram and add the per-feature results to ``cells`` in place."""
    if not joint_hists:
        return
    nonempty_nodes = np.flatnonzero(joint_hists[0][1].real.any(axis=1))
    for bundle, joint_cells in joint_hists:
        remaining = joint_cells[nonempty_nodes, : math.prod(bundle.values())]
        for feature, num_bins in bundle.items():
            table = remaining.reshape(
                len(nonempty_nodes), num_bins, remaining.shape[1] // num_bins
            )
            cells[nonempty_nodes, feature, :num_bins] += table.sum(axis=2)
            remaining = table.sum(axis=1)


def _make_leaves(first_node: int, values: np.ndarray) -> tuple[np.ndarray, ...]:
    size = len(values)
    return (
        np.zeros(size, np.int32),
        np.full(size, np.inf, np.float32),
        first_node + np.arange(size),
        values,
        np.zeros(size),
    )


def _best_splits(level_hist: np.ndarray, min_leaf_rows: int) -> tuple[np.ndarray, ...]:
    """Return each node's best split: gain (squared error reduction), feature, bin, and left and right statistics."""
    left_stats = level_hist.cumsum(axis=2)
    right_stats = left_stats[:, :, -1:] - left_stats
    with np.errstate(all="ignore"):
        mean_diff = (
            left_stats.imag / left_stats.real - right_stats.imag / right_stats.real
        )
        gain = (
            mean_diff
            * mean_diff
            * (
                left_stats.real
                * right_stats.real
                / (left_stats.real + right_stats.real)
            )
        )
    gain[np.minimum(left_stats.real, right_stats.real) < min_leaf_rows] = 0
    best = np.arange(len(level_hist)), *np.unravel_index(
        gain.reshape(len(level_hist), -1).argmax(axis=1), level_hist.shape[1:]
    )
    return gain[best], *best[1:], left_stats[best], right_stats[best]


def leaf_labels(
    tree: Tree, labels: np.ndarray, bins: np.ndarray, row: np.ndarray | None = None
) -> np.ndarray:
    """Look up each row's leaf in the per-node ``labels``, for the indices in ``row`` or all rows if None."""
    return _traverse_upper_levels(tree, bins).leaf_labels(labels, row)


@dataclass(frozen=True)
class _TreeTraversal:
    """Traversal state after ``depth`` levels: each row's bit-encoded ``path``, and each path's node and row mask."""

    tree: Tree
    bins: np.ndarray
    depth: int
    path: np.ndarray
    nodes: dict[int, tuple[int, np.ndarray]]

    def leaf_labels(self, labels: np.ndarray, row: np.ndarray | None) -> np.ndarray:
        """Finish the traversal and return the leaf labels for the indices in ``row``, or all rows if None."""
        tree = self.tree
        bins = self.bins
        node_by_path = np.zeros(2**self.depth, np.intp)
        node_by_path[list(self.nodes)] = [node for node, _ in self.nodes.values()]
        path = self.path if row is None else take_unchecked(self.path, row)
        if self.depth == tree.depth:
            return take_unchecked(labels.take(node_by_path), path)
        tree = replace(
            tree,
            threshold=np.minimum(tree.threshold, np.iinfo(bins.dtype).max).astype(
                bins.dtype
            ),
        )
        row = np.arange(len(path)) if row is None else row
        return take_unchecked(
            labels,
            tree.descend(
                bins, row, take_unchecked(node_by_path, path), tree.depth - self.depth
            ),
        )


def _traverse_upper_levels(tree: Tree, bins: np.ndarray) -> _TreeTraversal:
    path, frontier, depth = (
        np.zeros(bins.shape[1], np.uint8),
        {0: (0, np.ones(bins.shape[1], bool))},
        0,
    )
    while depth < min(tree.depth, _LEVELS_PER_BYTE):
        parents = [
            (path_bits, node, row_mask)
            for path_bits, (node, row_mask) in frontier.items()
            if row_mask[row_mask.argmax()]
        ]
        if len(parents) > _COMPARED_NODES:
            break
        path, frontier, depth = path + path, {}, depth + 1
        for path_bits, node, row_mask in parents:
            left = int(tree.left[node])
            frontier[2 * path_bits] = left, row_mask
            if left != node:
                right_mask = bins[tree.feature[node]] > int(tree.threshold[node])
                right_mask &= row_mask
                row_mask ^= right_mask
                path += right_mask.view(np.uint8)
                frontier[2 * path_bits + 1] = left + 1, right_mask
    return _TreeTraversal(tree, bins, depth, path, frontier)


def residuals(
    blocks: Iterable[Block], fitted_trees: Sequence[tuple[Tree, float]]
) -> Iterator[Block]:
    """Yield each block with the weighted tree predictions subtracted from its targets."""
    for block in blocks:
        targets = block.targets
        for tree, weight in fitted_trees:
            targets = targets - leaf_labels(tree, weight * tree.value, block.bins)
        yield replace(block, targets=targets)


def pack_cells(histogram: np.ndarray) -> dict[str, list[bytes]]:
    """Serialise the non-empty histogram cells as one ``CELLS_SCHEMA`` row."""
    nonempty_mask = histogram.real.ravel() > 0
    cells = histogram.take(np.flatnonzero(nonempty_mask))
    counts = cells.real.astype(np.min_scalar_type(int(cells.real.max(initial=0))))
    return {
        "filled": [np.packbits(nonempty_mask).tobytes()],
        "counts": [counts.tobytes()],
        "sums": [cells.imag.tobytes()],
    }


def add_cells(histogram: np.ndarray, filled: bytes, counts: bytes, sums: bytes) -> None:
    """Add packed cells in place to a histogram of the same shape."""
    if sums:
        cells = np.empty(len(sums) // 8, np.complex128)
        cells.real, cells.imag = np.frombuffer(
            counts, f"u{len(counts) // len(cells)}"
        ), np.frombuffer(sums)
        np.add.at(
            histogram.ravel(),
            np.flatnonzero(np.unpackbits(np.frombuffer(filled, np.uint8)).view(bool)),
            cells,
        )
