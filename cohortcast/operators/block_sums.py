"""Block-wise aggregation for iterative fits: each task sums small matrices, then the partial sums are merged."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortcast.functions.sql import quoted
from cohortcast.runtime import checkpoint, get_partition_count

# Small enough for a block's design matrix to fit in the CPU cache.
BLOCK_ROWS = 2500
# Maximum number of partial sums to collect. Above this, they are first merged in this many partitions.
FAN_IN = 128
# The fan-in is reduced further if the collected partial sums would exceed this size.
MAX_COLLECT_BYTES = 128 << 20

_SUMS_SCHEMA = StructType().add("sums", "binary")

Kernel = Callable[[dict[str, np.ndarray]], np.ndarray]
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BlockAggregator:
    """Aggregates numeric columns that are packed once into compressed row blocks and checkpointed for reuse.

    Serialising individual rows to Python on every pass would cost several times more than the computation. Tasks
    are stateless between passes, so losing an executor only causes a retry.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], fan_in: int = FAN_IN):
        self._columns = list(columns)
        array_df = df.selectExpr(
            f"array({', '.join(f'CAST({quoted(name)} AS DOUBLE)' for name in columns)}) AS row"
        )
        self._blocks = checkpoint(
            array_df.mapInArrow(
                partial(_pack_blocks, width=len(columns)), "n_rows bigint, block binary"
            )
        )
        self._fan_in, self._n_tasks = fan_in, get_partition_count(self._blocks)

    def total(
        self,
        kernel: Kernel,
        shape: tuple[int, ...],
        combine: CombineFn = np.add,
        zero_value: float = 0,
    ) -> np.ndarray:
        """Sum ``kernel(block)`` over all blocks. A block maps column names to arrays, with NaN representing null.

        ``combine`` can be any associative and commutative operation, with ``zero_value`` as its identity element.
        """

        def fold(partials: Iterator[np.ndarray]) -> np.ndarray:
            return reduce(
                combine,
                (np.reshape(arr, shape) for arr in partials),
                np.full(shape, float(zero_value)),
            )

        sums_df = self._blocks.mapInArrow(
            partial(_aggregate_blocks, columns=self._columns, kernel=kernel, fold=fold),
            _SUMS_SCHEMA,
        )
        fan_in = max(1, min(self._fan_in, MAX_COLLECT_BYTES // (8 * prod(shape))))
        if self._n_tasks > fan_in:
            sums_df = sums_df.repartition(fan_in).mapInArrow(
                partial(_merge_partial_sums, fold=fold), _SUMS_SCHEMA
            )
        return fold(np.frombuffer(row.sums) for row in sums_df.collect())


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["row"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        for start in range(0, len(rows), BLOCK_ROWS):
            block = rows[start : start + BLOCK_ROWS]
            yield pa.record_batch(
                {
                    "n_rows": [len(block)],
                    "block": [pa.compress(block.T.tobytes(), asbytes=True)],
                }
            )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for n_rows, block in zip(
            batch["n_rows"].to_pylist(), batch["block"], strict=True
        ):
            values = np.frombuffer(
                pa.decompress(block.as_buffer(), 8 * n_rows * len(columns))
            )
            yield dict(zip(columns, values.reshape(-1, n_rows), strict=True))


def _aggregate_blocks(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    kernel: Kernel,
    fold: Callable,
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"sums": [fold(map(kernel, _unpack_blocks(batches, columns))).tobytes()]}
    )


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], fold: Callable
) -> Iterator[pa.RecordBatch]:
    partial_sums = (
        np.frombuffer(serialized.as_py())
        for batch in batches
        for serialized in batch["sums"]
    )
    yield pa.record_batch({"sums": [fold(partial_sums).tobytes()]})
