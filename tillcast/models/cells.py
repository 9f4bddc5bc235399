"""Pre-aggregated training data, optimized for repeated passes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.frames import require_columns
from tillcast.models.design import INTERCEPT, Design, Feature, filter_complete_rows
from tillcast.models.formula import Formula
from tillcast.models.newton import Block
from tillcast.session import checkpoint, materialize

COPIES = "_copies"

# Partial sums are combined by tree aggregation, so that no task or collect receives more than FAN_IN
# of them. The fan-in is reduced if their total size would exceed _GATHERED_BYTES.
FAN_IN = 64
_GATHERED_BYTES = 256 * 1024 * 1024

# Maps a block and the ``part`` values of its cells to the arrays to be summed.
BlockAggregator = Callable[[Block, np.ndarray], Iterable[np.ndarray]]

_MAX_MAGNITUDE = 1e140
_PACKED_SCHEMA = "block binary, levels array<array<string>>"
_SUMS_SCHEMA = "sums binary"


def compress_rows(
    rows: DataFrame, formulas: Iterable[Formula], *keys: str
) -> DataFrame:
    """Materialize the distinct rows over ``keys`` and the formulas' columns, counted in ``COPIES``.

    Fitting with ``COPIES`` as the weight gives the same models, so one scan of the panel serves all
    formulas. Nulls are kept because each formula drops its own incomplete rows.
    """
    formula_columns = (
        name for formula in formulas for name in (formula.label, *formula.terms)
    )
    columns = list(dict.fromkeys([*keys, *formula_columns]))
    require_columns(rows, columns)
    return materialize(rows.groupBy(*columns).agg(F.count("*").alias(COPIES)))


class CellCounts:
    """Trial and event counts per predictor combination (cell), over a formula's complete rows.

    Identical rows are combined map-side, so a household or value that dominates the panel does not
    cause skew. The cells are checkpointed as Arrow blocks, which each pass converts to NumPy without
    per-row processing.

    ``part`` names an integer column, such as a fold or a week, that is kept with each cell.
    ``weight`` names a frequency weight column: the number of observations each row represents.
    """

    def __init__(
        self,
        rows: DataFrame,
        formula: Formula,
        part: str | None = None,
        weight: str | None = None,
    ):
        trials = F.col(weight) if weight else F.lit(1)
        label = F.col(formula.label)
        invalid_label_error = F.raise_error(f"the label {formula.label} must be 0 or 1")
        events = (
            F.when(label == 1, trials)
            .when(label == 0, 0)
            .otherwise(invalid_label_error)
        )
        dtypes = {
            term: "string" if term in formula.factors else "double"
            for term in formula.terms
        }
        cells = (
            filter_complete_rows(rows, formula)
            .groupBy(*formula.terms, (F.col(part) if part else F.lit(0)).alias("_part"))
            .agg(F.sum(trials).alias("_trials"), F.sum(events).alias("_events"))
            .withColumns(
                {term: F.col(term).cast(dtype) for term, dtype in dtypes.items()}
            )
        )
        serialize = partial(_serialize_batches, factors=formula.factor_terms)
        self._blocks = checkpoint(cells.mapInArrow(serialize, _PACKED_SCHEMA))
        self._partitions = self._blocks.rdd.getNumPartitions()
        levels_by_factor = self._blocks.select(
            F.posexplode("levels").alias("factor", "levels")
        )
        levels = levels_by_factor.select("factor", F.explode("levels"))
        self.features = [
            Feature(INTERCEPT),
            *Design.with_levels(formula, levels).features,
        ]

    def total(
        self, aggregator: BlockAggregator, shapes: Sequence[tuple]
    ) -> list[np.ndarray]:
        """Sum the arrays returned by ``aggregator``, of the given shapes, over all blocks in one pass."""
        features = self.features
        sizes = [prod(shape) for shape in shapes]
        total_size = sum(sizes)

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_sums = (
                aggregator(*_deserialize_block(buffer, features))
                for buffer in _iter_buffers(batches)
            )
            vectors = (
                np.concatenate([*map(np.ravel, arrays)]) for arrays in block_sums
            )
            yield pa.record_batch(
                {"sums": [sum(vectors, np.zeros(total_size)).tobytes()]}
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vectors = map(np.frombuffer, _iter_buffers(batches))
            yield pa.record_batch(
                {"sums": [sum(vectors, np.zeros(total_size)).tobytes()]}
            )

        partial_sums = self._blocks.select("block").mapInArrow(sum_blocks, _SUMS_SCHEMA)
        n_partitions = self._partitions
        fan_in = min(FAN_IN, max(2, _GATHERED_BYTES // (8 * total_size)))
        while n_partitions > fan_in:
            n_partitions = ceil(n_partitions / fan_in)
            partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
                merge_partial_sums, _SUMS_SCHEMA
            )
        total = sum(
            (np.frombuffer(row.sums) for row in partial_sums.collect()),
            np.zeros(total_size),
        )
        flat_arrays = np.split(total, np.cumsum(sizes)[:-1])
        return [
            flat_array.reshape(shape) for flat_array, shape in zip(flat_arrays, shapes)
        ]


def _iter_buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (value.as_py() for batch in batches for value in batch.column(0))


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], factors: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Convert each batch of cells to one row containing the serialized batch and its factor levels."""
    for batch in batches:
        if batch.num_rows:
            encoded_factors = {
                name: batch[name].dictionary_encode() for name in factors
            }
            block = pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | encoded_factors
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as writer:
                writer.write_batch(block)
            levels = [
                column.dictionary.to_pylist() for column in encoded_factors.values()
            ]
            yield pa.record_batch(
                {
                    "block": [sink.getvalue().to_pybytes()],
                    "levels": pa.array([levels], pa.list_(pa.list_(pa.string()))),
                }
            )


def _deserialize_block(
    buffer: bytes, features: Sequence[Feature]
) -> tuple[Block, np.ndarray]:
    cells = pa.ipc.open_stream(buffer).read_next_batch()
    x = np.ones((cells.num_rows, len(features)), order="F")
    for index, (name, level) in enumerate(features[1:], start=1):
        values = cells[name]
        if level is not None:
            values = pc.equal(values.dictionary, level).take(values.indices)
        x[:, index] = values.to_numpy(zero_copy_only=False)
    if not (np.abs(x) < _MAX_MAGNITUDE).all():
        raise ValueError(
            "a predictor is NaN or too large to square; a missing value must be null"
        )
    trials, events = (
        cells[name].to_numpy().astype(float) for name in ("_trials", "_events")
    )
    return Block(x, trials, events), cells["_part"].to_numpy()
