"""The two steps of histogram-based tree training: building a block's histograms, and finding splits from them.

Histogram sums are integers, so they merge exactly across blocks. Sampling for bins and trees hashes each window's
number within its region. A tree is therefore identical however its region is partitioned. Nodes are numbered from 1,
and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np

from wattloom.functions.hashing import hash_to_uniform
from wattloom.models.specs import SEED, TREE_BINS, RandomForestSpec, TreeSpec

# Approximate number of windows sampled per region to compute its quantile bins.
_BINNING_SAMPLE_SIZE = 20_000

# Loads are quantized in steps of about 2 ** -27 times the region's maximum load.
_LOAD_BITS = 27

# A tally packs a count (low bits) and a sum into one int64. Rows are batched by _SLAB if the count would overflow.
_SLAB, _COUNT_BITS = 8192, 16
_MAX_COUNT = (1 << _COUNT_BITS) - 1

# Tallies are accumulated for this many codes at a time, so that the working set fits in the CPU cache.
_CHUNK_SIZE = 16_384

# A feature is added to a bundle only if that adds at most one code per this many windows.
_WINDOWS_PER_CODE = 8

# For a node with over this fraction of the windows, a segmented sum over all windows beats a scatter-add of its own.
_SWEPT_SHARE = 0.5

# Poisson(1) CDF: the probability that a bootstrap sample contains a window at most 0, 1, ... 6 times.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(7)])


@dataclass(frozen=True)
class Bins:
    """A region's quantile bins, indexed consecutively across all features.

    ``edges`` holds the upper bin edges, ``firsts`` each feature's bin offset, and ``unit`` the load quantization step.
    """

    edges: np.ndarray
    firsts: np.ndarray
    unit: float

    @staticmethod
    def samples(window_numbers: np.ndarray, windows: int) -> np.ndarray:
        """Return a mask of the windows sampled to compute a region's bins."""
        return hash_to_uniform(window_numbers, SEED) * windows < _BINNING_SAMPLE_SIZE

    @classmethod
    def of(cls, sample: np.ndarray, max_load: float) -> "Bins":
        ranks = np.arange(1, TREE_BINS) * (len(sample) - 1) // TREE_BINS
        quantiles = (
            np.unique(np.sort(values)[np.append(ranks, -1)]) for values in sample.T
        )
        edges = [np.append(upper_edges[:-1], np.inf) for upper_edges in quantiles]
        bin_offsets = np.cumsum([0, *map(len, edges[:-1])])
        return cls(
            np.concatenate(edges),
            bin_offsets,
            math.ldexp(1, math.frexp(max(max_load, 1))[1] - _LOAD_BITS),
        )

    def codes(self, inputs: np.ndarray) -> np.ndarray:
        """Return each value's bin index (code). With so few edges, comparing against all beats a binary search."""
        feature_codes = np.empty(
            inputs.shape[::-1], np.min_scalar_type(len(self.edges))
        )
        for feature, upper_edges in enumerate(np.split(self.edges, self.firsts[1:])):
            is_above = np.ascontiguousarray(inputs[:, feature]) > upper_edges[:-1, None]
            feature_codes[feature] = self.firsts[feature] + is_above.view(np.uint8).sum(
                axis=0, dtype=np.uint8
            )
        return feature_codes.T.copy()

    def in_loads(self, tree: dict) -> dict:
        """Convert a tree's bin thresholds and quantized values back to the original feature and load units."""
        return tree | {
            "threshold": self.edges[tree["threshold"]],
            "value": tree["value"] * self.unit,
        }


class Split(NamedTuple):
    """A node's best split, with the window count and residual sum of the node and of its left child."""

    gain: float
    input: int
    bin: int
    size: float
    total: float
    left_size: float
    left_total: float


class TreeSample:
    """One block's windows sampled for tree ``number``, assigned to nodes by the ``splits`` found so far."""

    def __init__(
        self,
        codes: np.ndarray,
        window_numbers: np.ndarray,
        residuals: np.ndarray,
        spec: TreeSpec,
        number: int,
    ):
        draws = hash_to_uniform(window_numbers, SEED, number)
        weights = (
            _POISSON_CDF.searchsorted(draws)
            if isinstance(spec, RandomForestSpec)
            else draws < spec.row_share
        )
        self.codes, self.splits = codes, {}
        self.tallies = weights * (
            (np.rint(residuals).astype(np.int64) << _COUNT_BITS) + 1
        )
        self._rows = {1: np.flatnonzero(weights)}

    def rows(self, node: int) -> np.ndarray:
        if node not in self._rows:
            parent_rows = self.rows(node // 2)
            split = self.splits[node // 2]
            goes_left = self.codes[:, split.input].take(parent_rows) <= split.bin
            self._rows |= {
                node & ~1: parent_rows.compress(goes_left),
                node | 1: parent_rows.compress(~goes_left),
            }
        return self._rows[node]

    def values(self, tree: dict) -> np.ndarray:
        """Run :func:`predict_tree` for the tree built from these splits. Only out-of-bag windows start at the root."""
        predictions = np.empty(len(self.codes))
        oob_rows = np.flatnonzero(self.tallies == 0)
        queue = [(1, 0)]
        predictions[oob_rows] = predict_tree(tree, self.codes, oob_rows)
        for node, index in queue:
            if tree["left"][index] == index:
                predictions[self.rows(node)] = tree["value"][index]
            else:
                queue += (2 * node, tree["left"][index]), (
                    2 * node + 1,
                    tree["right"][index],
                )
        return predictions


@dataclass(frozen=True)
class Bundles:
    """Bundles of correlated features, such as the hours of a window's rows, encoded by their combination of bins.

    Each window is then accumulated once per bundle instead of once per feature. ``members`` lists the combinations
    that contain each bin, starting at the bin's offset in ``starts``; their tallies sum exactly to the bin's tally.
    For each bundle, ``runs`` holds the window indices sorted by combination and the start offset of each combination.

    A feature whose bin is determined by another feature's, such as the sine of the hour, is not bundled. The two rows
    of ``derived`` map each bin of the source feature to the derived bin that its tally is added to.
    """

    codes: np.ndarray
    combinations: int
    members: np.ndarray
    starts: np.ndarray
    runs: list[tuple[np.ndarray, np.ndarray]]
    derived: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, num_bins: int, order: np.ndarray) -> "Bundles":
        """Bundle features that are adjacent in ``order``, as long as the number of combinations stays small.

        Features with few bins are bundled first. Otherwise they would join a large bundle one at a time, and each
        would add all of that bundle's combinations to ``members``.
        """
        column_major = np.asfortranarray(codes)
        base_features, derived = _select_histogram_features(
            column_major, num_bins, order
        )
        # Combination 0 has no windows. It is the placeholder member of empty bins.
        bundle_codes = []
        member_bins = []
        members = []
        runs = []
        num_combinations = 1
        for features, combination_ids, count in _bundle_features(
            column_major, base_features
        ):
            sorted_rows = combination_ids.astype(np.min_scalar_type(count)).argsort(
                kind="stable"
            )
            run_starts = combination_ids[sorted_rows].searchsorted(np.arange(count))
            runs.append((sorted_rows, run_starts))
            bundle_codes.append(num_combinations + combination_ids)
            member_bins.append(codes[np.ix_(sorted_rows[run_starts], features)].ravel())
            members.append(
                np.arange(num_combinations, num_combinations + count).repeat(
                    len(features)
                )
            )
            num_combinations += count
        empty_bins = np.flatnonzero(
            np.bincount(np.concatenate(member_bins), minlength=num_bins) == 0
        )
        member_bins = np.concatenate([*member_bins, empty_bins.astype(codes.dtype)])
        members = np.concatenate([*members, 0 * empty_bins])
        bin_order = member_bins.argsort(kind="stable")
        bundle_codes = np.array(
            bundle_codes, np.min_scalar_type(num_combinations)
        ).T.copy()
        return cls(
            bundle_codes,
            num_combinations,
            members[bin_order],
            member_bins[bin_order].searchsorted(np.arange(num_bins)),
            runs,
            derived,
        )

    def tally(self, rows: np.ndarray, tallies: np.ndarray) -> np.ndarray:
        is_large = len(rows) > _SWEPT_SHARE * len(self.codes)
        combination_sums = (
            self._sweep(rows, tallies)
            if is_large
            else _tally(self.codes, rows, tallies, self.combinations)
        )
        packed = np.add.reduceat(
            combination_sums.take(self.members, mode="wrap"), self.starts
        )
        np.add.at(packed, self.derived[1], packed.take(self.derived[0]))
        return packed

    def _sweep(self, rows: np.ndarray, tallies: np.ndarray) -> np.ndarray:
        """Compute each combination's tally as a segmented sum over its run. Windows outside ``rows`` count as 0."""
        dense_tallies = np.zeros(len(self.codes), np.int64)
        dense_tallies[rows] = tallies
        sums = (
            np.add.reduceat(dense_tallies.take(sorted_rows, mode="wrap"), run_starts)
            for sorted_rows, run_starts in self.runs
        )
        return np.concatenate([[0], *sums])


def cumulative_histogram(
    codes: np.ndarray,
    tallies: np.ndarray,
    rows: np.ndarray,
    bin_offsets: np.ndarray,
    num_bins: int,
    bundles: Bundles | None = None,
) -> np.ndarray:
    """Return, for every bin, the count and sum of the ``rows`` that a split after that bin sends left.

    ``bundles`` give the same result, and are used when there are enough rows to outweigh the cost of unbundling.
    """
    row_tallies = tallies[rows]
    histogram = np.empty((2, num_bins))
    if len(rows) > _SLAB and (row_tallies & _MAX_COUNT).sum() > _MAX_COUNT:
        batches = np.array_split(rows, math.ceil(len(rows) / _SLAB))
        return sum(
            cumulative_histogram(codes, tallies, batch, bin_offsets, num_bins, bundles)
            for batch in batches
        )
    use_bundles = bundles and len(rows) * (
        len(bin_offsets) - bundles.codes.shape[1]
    ) > len(bundles.members)
    packed = (
        bundles.tally(rows, row_tallies)
        if use_bundles
        else _tally(codes, rows, row_tallies, num_bins)
    )
    packed[bin_offsets[1:]] -= row_tallies.sum()
    packed = packed.cumsum()
    histogram[0], histogram[1] = packed & _MAX_COUNT, packed >> _COUNT_BITS
    return histogram


def get_excluded_bins(
    spec: TreeSpec, number: int, bin_offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the bins of the features that column subsampling excludes from tree ``number``."""
    is_excluded = np.random.default_rng([SEED, number]).permutation(
        len(bin_offsets)
    ) >= spec.input_share * len(bin_offsets)
    return np.flatnonzero(is_excluded.repeat(np.diff(bin_offsets, append=num_bins)))


def find_best_split(
    histogram: np.ndarray,
    bin_offsets: np.ndarray,
    excluded_bins: np.ndarray,
    min_leaf: int,
) -> Split:
    """Return the split that reduces a node's squared error most. Ties go to the first bin, and the gain may be 0."""
    left_counts, left_totals = histogram
    size, total = histogram[:, -1].tolist()
    denominators = size - left_counts
    gains = left_totals * size
    denominators *= left_counts
    np.putmask(
        denominators,
        denominators < max(min_leaf * (size - min_leaf), min_leaf**2),
        np.inf,
    )
    gains -= left_counts * total
    gains *= gains
    gains /= denominators
    gains[excluded_bins] = 0
    best_bin = int(gains.argmax())
    gain = gains.item(best_bin) / max(size, 1)
    feature = int(bin_offsets.searchsorted(best_bin, "right")) - 1
    return Split(
        gain,
        feature,
        best_bin,
        size,
        total,
        left_counts.item(best_bin),
        left_totals.item(best_bin),
    )


def build_tree(spec: TreeSpec, get_split: Callable[[int], Split | None]) -> dict:
    """Build a tree in bin and quantized units from each node's best split. A node with no known split stays a leaf."""
    node_stats = {1: (0, 0)}
    splits = {}
    candidates = []

    def push_candidate(node: int) -> None:
        if split := get_split(node):
            node_stats[node] = split.size, split.total
            if split.gain > 0:
                heapq.heappush(
                    candidates, (-split.gain if spec.leaves else 0, -node, split)
                )

    push_candidate(1)
    while candidates:
        _, negated_node, split = heapq.heappop(candidates)
        node = -negated_node
        splits[node] = split
        node_stats[2 * node] = split.left_size, split.left_total
        node_stats[2 * node + 1] = (
            split.size - split.left_size,
            split.total - split.left_total,
        )
        if len(splits) + 1 == spec.leaves:
            break
        for child in (2 * node, 2 * node + 1):
            if (
                node.bit_length() != spec.depth
                and node_stats[child][0] >= 2 * spec.min_leaf
            ):
                push_candidate(child)
    return _tree_to_arrays(node_stats, splits, spec.rate)


def predict_tree(
    tree: dict, inputs: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf value for each input row, or only for ``rows``. A leaf's child pointers refer to itself."""
    rows = np.arange(len(inputs)) if rows is None else rows
    node = np.zeros(len(rows), np.intp)
    while ((left := tree["left"][node]) != node).any():
        goes_left = inputs[rows, tree["input"][node]] <= tree["threshold"][node]
        node = np.where(goes_left, left, tree["right"][node])
    return tree["value"][node]


def _tally(
    codes: np.ndarray, rows: np.ndarray, tallies: np.ndarray, size: int
) -> np.ndarray:
    """Sum the tallies of ``rows`` by code, into an array of length ``size``."""
    packed = np.zeros(size, np.int64)
    width = codes.shape[1]
    chunk_rows = max(_CHUNK_SIZE // width, 1)
    for start in range(0, len(rows), chunk_rows):
        indices = (
            codes.take(rows[start : start + chunk_rows], axis=0).ravel().astype(np.intp)
        )
        np.add.at(packed, indices, tallies[start : start + chunk_rows].repeat(width))
    return packed


def _select_histogram_features(
    codes: np.ndarray, num_bins: int, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that need a histogram, sorted by bin count and then ``order``, and bin pairs for the rest.

    A few probe windows rule out most candidate sources for a feature. The remaining ones are checked on every window.
    """
    row_by_bin = np.full(num_bins, -1)
    for column in codes.T:
        row_by_bin[column.astype(np.intp)] = np.arange(len(codes))
    nonempty_bins = np.flatnonzero(row_by_bin >= 0)
    feature_bins = np.split(
        nonempty_bins, nonempty_bins.searchsorted(codes.min(axis=0)[1:])
    )
    sample_rows = np.linspace(0, len(codes) - 1, TREE_BINS, dtype=int)
    base_features = []
    derived = [np.empty((2, 0), np.intp)]
    for feature in reversed(
        sorted(order.tolist(), key=lambda feature: len(feature_bins[feature]))
    ):
        column = codes[:, feature]
        probe_rows = np.append(sample_rows, row_by_bin[feature_bins[feature]])
        bin_mapping = column.take(row_by_bin)
        is_candidate = (
            bin_mapping.take(codes[np.ix_(probe_rows, base_features)])
            == column[probe_rows, None]
        ).all(axis=0)
        for source in compress(base_features, is_candidate):
            if np.array_equal(bin_mapping.take(codes[:, source]), column):
                derived.append(
                    [feature_bins[source], bin_mapping[feature_bins[source]]]
                )
                break
        else:
            base_features.append(feature)
    return np.array(base_features[::-1]), np.hstack(derived)


def _bundle_features(
    codes: np.ndarray, order: np.ndarray
) -> Iterator[tuple[list[int], np.ndarray, int]]:
    """Yield each bundle's features, the combination ID of every window, and the number of combinations."""

    def factorize(keys: np.ndarray) -> tuple[np.ndarray, int]:
        is_present = np.zeros(keys.max() + 1, bool)
        is_present[keys] = True
        distinct = np.flatnonzero(is_present)
        ranks = np.empty(len(is_present), np.intp)
        ranks[distinct] = np.arange(len(distinct))
        return ranks.take(keys, mode="clip"), len(distinct)

    features, combination_ids, count = [], 0, 0
    for feature in order.tolist():
        column = codes[:, feature].astype(np.intp)
        column -= column.min()
        new_ids, new_count = factorize(combination_ids * (column.max() + 1) + column)
        if features and (
            new_count * (len(features) + 1) - count * len(features)
        ) * _WINDOWS_PER_CODE > len(codes):
            yield features, combination_ids, count
            features, (new_ids, new_count) = [], factorize(column)
        features = [*features, feature]
        combination_ids = new_ids
        count = new_count
    yield features, combination_ids, count


def _tree_to_arrays(
    node_stats: Mapping[int, tuple[float, float]],
    splits: Mapping[int, Split],
    rate: float,
) -> dict:
    node_index = {node: index for index, node in enumerate(node_stats)}
    node_records = [
        (
            (
                splits[node].input,
                splits[node].bin,
                node_index[2 * node],
                node_index[2 * node + 1],
            )
            if node in splits
            else (0, 0, index, index)
        )
        for node, index in node_index.items()
    ]
    values = np.array(
        [rate * total / max(size, 1) for size, total in node_stats.values()]
    )
    return dict(
        zip(("input", "threshold", "left", "right"), np.array(node_records).T.copy()),
        value=values,
    )
