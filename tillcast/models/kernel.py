"""Gaussian kernel (Nadaraya-Watson) regression without a pairwise join of rows.

Training rows are aggregated onto grid nodes: binary and integer values map directly to a node, and
fractional values are linearly binned between the two adjacent nodes. The grid is partitioned into
wide tiles along one axis and narrow slabs along the others. Each group computes the contribution of
one slab's nodes to one tile's query points, one predictor at a time, since the kernel is separable.
Group size depends only on the bandwidths, regardless of row count or duplicate rows.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillcast.frames import create_local_df
from tillcast.functions.predicates import all_not_null
from tillcast.operators.joins import lookup_join
from tillcast.schema import ACTIVITY, LABEL, LAGS
from tillcast.session import checkpoint, get_shuffle_partitions

# A point with less total weight is treated as having no neighbours; smaller estimates round to 0.
NEGLIGIBLE_WEIGHT = 1e-6

# A row 13 bandwidths away has weight 2e-37. Even 1e14 such rows cannot change a double that is at
# least NEGLIGIBLE_WEIGHT, so truncating the kernel here loses no precision.
_CUTOFF_RADIUS = 13
# At this grid density, linear binning error is under 0.01 wherever the total weight is at least 20.
_NODES_PER_BANDWIDTH = 20
# That tolerance allows a smaller cutoff: 1e14 rows at this distance have total weight under 0.001.
_SHARED_CUTOFF_RADIUS = 9
# Tile width on the first non-binary axis, and slab width on each remaining non-binary axis.
_TILE_NODES = 256
_SLAB_NODES = 32

# Bandwidths and query point offsets, both per predictor and in grid units.
_KernelConfig = tuple[Sequence[float], Sequence[int]]


@dataclass(frozen=True)
class _Grid:
    """Grid with one axis per predictor. ``steps`` holds the node spacing of fractional axes."""

    predictors: list[str]
    flags: Collection[str]
    steps: Mapping[str, float]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        bandwidths: Mapping[str, float],
        binary_cols: Collection[str],
    ):
        if min(bandwidths.values()) <= 0:
            raise ValueError("bandwidths must be positive")
        steps = {
            name: bandwidth / _NODES_PER_BANDWIDTH
            for name, bandwidth in bandwidths.items()
            if name not in binary_cols
            and not isinstance(df.schema[name].dataType, IntegralType)
        }
        return cls(list(bandwidths), binary_cols, steps)

    @property
    def axes(self) -> list[str]:
        return [f"_node_{name}" for name in self.predictors]

    @property
    def reach(self) -> int:
        """Kernel cutoff radius, in bandwidths."""
        return _SHARED_CUTOFF_RADIUS if self.steps else _CUTOFF_RADIUS

    def in_nodes(self, bandwidths: Mapping[str, float]) -> list[float]:
        """Convert the bandwidths to grid units, in axis order."""
        return [bandwidths[name] / self.steps.get(name, 1) for name in self.predictors]

    def lower_node(self) -> dict[str, Column]:
        """Return an expression per axis for the grid node at or just below a row's value."""
        return {
            axis: (
                F.rint(F.col(name) / self.steps[name] - 0.5)
                if name in self.steps
                else F.col(name).cast("double")
            )
            for name, axis in zip(self.predictors, self.axes)
        }

    def corners(self) -> dict[tuple[int, ...], Column]:
        """Return the interpolation weights of a row's nodes, keyed by offset from its lower node."""
        axis_weights = []
        for name, axis in zip(self.predictors, self.axes):
            if name in self.steps:
                fraction = F.col(name) / self.steps[name] - F.col(axis)
                axis_weights.append([(0, 1 - fraction), (1, fraction)])
            else:
                axis_weights.append([(0, 1)])
        return {
            tuple(offset for offset, _ in corner): F.lit(
                prod(weight for _, weight in corner)
            )
            for corner in product(*axis_weights)
        }


def add_kernel_estimates(
    train_df: DataFrame,
    query_df: DataFrame,
    bandwidths: Mapping[str, float],
    binary_cols: Collection[str] = LAGS,
    label_col: str = LABEL,
) -> DataFrame:
    """Add the kernel-weighted mean label of ``train_df`` to ``query_df`` as ``estimate``.

    The keys of ``bandwidths`` are the predictors, and ``binary_cols`` lists those that are 0 or 1.
    The estimate is exact unless a predictor has a fractional type. It is null for rows with a null
    predictor or no neighbours.
    """
    grid = _Grid.of(train_df, bandwidths, binary_cols)
    corners = grid.corners()
    binned_df = query_df.withColumns(grid.lower_node())
    points_df = binned_df.select(*grid.axes).filter(all_not_null(*grid.axes)).distinct()
    probes = [(grid.in_nodes(bandwidths), offsets) for offsets in corners]
    sums_df = _add_kernel_sums(
        _aggregate_by_node(train_df, grid, label_col), points_df, grid, probes
    )
    weight, label_sum = (
        sum(
            corner_weight * F.col(name)[index]
            for index, corner_weight in enumerate(corners.values())
        )
        for name in ("_weights", "_masses")
    )
    mean = F.when(
        weight >= NEGLIGIBLE_WEIGHT,
        F.least(F.try_divide(label_sum, weight), F.lit(1.0)),
    )
    estimate = F.when(mean < NEGLIGIBLE_WEIGHT, 0.0).otherwise(mean)
    joined_df = lookup_join(binned_df, checkpoint(sums_df), grid.axes, "left")
    return joined_df.select(*query_df.columns, estimate.alias("estimate"))


def compute_leave_one_out_errors(
    train_df: DataFrame,
    candidates: Sequence[Mapping[str, float]],
    binary_cols: Collection[str] = LAGS,
    label_col: str = LABEL,
) -> list[float | None]:
    """Return the leave-one-out mean squared error for each candidate set of bandwidths.

    A row has weight exactly 1 at its own position, so it can be excluded by subtraction. Rows with
    no neighbours fall back to the global mean. Non-binary predictors must have an integer type.
    """
    grid = _Grid.of(train_df, candidates[0], binary_cols)
    if grid.steps:
        raise ValueError(f"not whole numbers: {', '.join(grid.steps)}")
    nodes_df = checkpoint(_aggregate_by_node(train_df, grid, label_col))
    probes = [
        (grid.in_nodes(bandwidths), [0] * len(grid.axes)) for bandwidths in candidates
    ]
    trials = F.col("_trials")
    events = F.col("_events")
    global_mean = F.lit(nodes_df.agg(F.sum(events) / F.sum(trials)).first()[0])

    def squared_error(index: int, label: int) -> Column:
        weight = F.col("_weights")[index] - 1
        label_sum = F.col("_masses")[index] - label
        return F.pow(
            F.when(weight < NEGLIGIBLE_WEIGHT, global_mean).otherwise(
                label_sum / weight
            )
            - label,
            2,
        )

    errors = [
        F.sum(
            events * squared_error(index, 1)
            + (trials - events) * squared_error(index, 0)
        )
        / F.sum(trials)
        for index in range(len(candidates))
    ]
    return list(_add_kernel_sums(nodes_df, nodes_df, grid, probes).agg(*errors).first())


def build_bandwidths(lag_bandwidth: float, count_bandwidth: float) -> dict[str, float]:
    """Map each term of the final formula to its bandwidth, using the same value for all lags."""
    return {**dict.fromkeys(LAGS, lag_bandwidth), ACTIVITY: count_bandwidth}


def search_bandwidths(
    train_df: DataFrame,
    lag_bandwidths: Sequence[float] = (0.3, 0.6),
    count_bandwidths: Sequence[int] = (10, 30, 100, 300),
) -> DataFrame:
    """Grid-search the lag and line count bandwidths, breaking ties in favour of smaller values."""
    param_grid = sorted(product(lag_bandwidths, count_bandwidths))
    errors = compute_leave_one_out_errors(
        train_df, [build_bandwidths(*pair) for pair in param_grid]
    )
    best_index = min(range(len(param_grid)), key=lambda index: errors[index] or 0.0)
    return create_local_df(
        train_df.sparkSession,
        [
            (*pair, errors[index], index == best_index)
            for index, pair in enumerate(param_grid)
        ],
        "lag_bandwidth double, count_bandwidth int, loo_error double, is_best boolean",
    )


def _aggregate_by_node(train_df: DataFrame, grid: _Grid, label_col: str) -> DataFrame:
    """Return weighted counts of rows (``_trials``) and positive labels (``_events``) per node."""
    corners = [
        F.struct(
            *(
                (F.col(axis) + offset).alias(axis)
                for axis, offset in zip(grid.axes, offsets)
            ),
            weight.cast("double").alias("_share"),
        )
        for offsets, weight in grid.corners().items()
    ]
    return (
        train_df.filter(all_not_null(label_col, *grid.predictors))
        .withColumns(grid.lower_node())
        .select(label_col, F.inline(F.array(*corners)))
        .groupBy(*grid.axes)
        .agg(
            F.sum("_share").alias("_trials"),
            F.sum(F.col("_share") * F.col(label_col)).alias("_events"),
        )
    )


def _add_kernel_sums(
    nodes_df: DataFrame,
    points_df: DataFrame,
    grid: _Grid,
    probes: Sequence[_KernelConfig],
) -> DataFrame:
    """Add kernel-weighted sums of trials (``_weights``) and events (``_masses``) to each point.

    Both columns are arrays with one element per kernel configuration in ``probes``.
    """
    axes, point_columns = grid.axes, points_df.columns
    schema = (
        f"{points_df.schema.toDDL()}, _weights array<double>, _masses array<double>"
    )
    combined_df = nodes_df.withColumn("_is_point", F.lit(False)).unionByName(
        points_df.withColumn("_is_point", F.lit(True)), allowMissingColumns=True
    )
    tile_cols = []
    for index, (name, axis) in enumerate(zip(grid.predictors, axes)):
        if name not in grid.flags:
            # Replicate nodes to every tile, and points to every slab, within the cutoff radius.
            should_replicate = F.col("_is_point") == bool(tile_cols)
            width = _SLAB_NODES if tile_cols else _TILE_NODES
            max_bandwidth = max(bandwidths[index] for bandwidths, _ in probes)
            radius = F.when(should_replicate, grid.reach * max_bandwidth + 1).otherwise(
                0.0
            )
            first, last = (
                F.floor((F.col(axis) + offset) / width) for offset in (-radius, radius)
            )
            tile_cols.append(f"_tile_{name}")
            combined_df = combined_df.withColumn(
                tile_cols[-1], F.explode(F.sequence(first, last))
            )

    def smooth_tile(tile: pa.Table) -> pa.Table:
        is_point = tile["_is_point"].to_numpy()
        targets = tile.filter(is_point)
        sources = tile.filter(~is_point)
        sums = _apply_kernel(sources, targets, axes, probes)
        result = targets.select(point_columns)
        offsets = np.arange(targets.num_rows + 1, dtype=np.int32) * len(probes)
        for position, name in enumerate(("_weights", "_masses")):
            list_array = pa.ListArray.from_arrays(offsets, sums[:, :, position].ravel())
            result = result.append_column(name, list_array)
        return result

    def sum_over_slabs(name: str) -> Column:
        return F.array(
            *(F.sum(F.col(name)[index]) for index in range(len(probes)))
        ).alias(name)

    if tile_cols:
        # Fix the partition count: AQE coalesces by byte size, which underestimates this CPU cost.
        combined_df = combined_df.repartition(
            get_shuffle_partitions(points_df.sparkSession), *tile_cols
        )
    smoothed_df = combined_df.groupBy(*tile_cols).applyInArrow(smooth_tile, schema)
    if len(tile_cols) < 2:
        return smoothed_df
    return smoothed_df.groupBy(*point_columns).agg(
        sum_over_slabs("_weights"), sum_over_slabs("_masses")
    )


def _apply_kernel(
    sources: pa.Table,
    targets: pa.Table,
    axes: Sequence[str],
    probes: Sequence[_KernelConfig],
) -> np.ndarray:
    """Sum the kernel-weighted trials and events of ``sources`` per target and configuration."""
    sums = np.zeros((targets.num_rows, len(probes), 2))
    if not (sources.num_rows and targets.num_rows):
        return sums
    source_coords, source_indices = zip(
        *(_factorize_positions(sources[axis]) for axis in axes)
    )
    target_coords, target_indices = zip(
        *(_factorize_positions(targets[axis]) for axis in axes)
    )
    totals = np.zeros([*map(len, source_coords), 2])
    totals[source_indices] = np.column_stack(
        [sources[name].to_numpy() for name in ("_trials", "_events")]
    )
    for index, (bandwidths, offsets) in enumerate(probes):
        smoothed = totals
        for axis, bandwidth in enumerate(bandwidths):
            distances = (
                target_coords[axis][:, None] + offsets[axis] - source_coords[axis]
            ) / bandwidth
            kernel = np.exp(-0.5 * distances**2)
            smoothed = np.moveaxis(np.tensordot(kernel, smoothed, (1, axis)), 0, axis)
        sums[:, index] = smoothed[target_indices]
    return sums


def _factorize_positions(positions: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions on an axis and each row's index into them."""
    encoded = positions.combine_chunks().dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
