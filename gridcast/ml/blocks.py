"""Training rows as cached NumPy blocks.

Learners never access rows directly. They aggregate a statistic, such as a gradient or a histogram,
over all blocks and compute their next update from it. The aggregate's size depends only on the
model, and its value is independent of how rows are split into blocks, so a fit takes the same steps
at any scale and on any cluster. The blocks are an RDD because a fit makes around a thousand passes,
and planning a DataFrame query for each would take longer than the pass itself.
"""

import math
import operator
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridcast.session import ensure_checkpoint_dir

ROW_HASH = "_row_hash"

# Fold id for rows that are never held out.
NO_FOLD = -1

# Rows are spread over all cores, as long as the partition size stays within these bounds.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 1_000_000

# Trees cost far less per row than networks, so more rows are needed to amortize sending a histogram.
TREE_PARTITION_ROWS = 200_000

# Rows per task per mini-batch, to amortize the full gradient that each task sends for every batch.
BATCH_PARTITION_ROWS = 25_000

# Approximate number of partial sums that each task merges during tree aggregation.
_FAN_IN = 32

# If a pass's partial sums exceed this size, executors merge them at the cost of an extra stage.
_DRIVER_BYTES = 384 << 10

# Small results accumulate over a thousand passes. Once a fit has sent this many bytes to the
# driver, executors merge those too, unless there are so few tasks that it would save little.
_FIT_BYTES = 32 << 20
_FEW_TASKS = 4


class Block(NamedTuple):
    """One Arrow batch of training rows."""

    features: np.ndarray
    labels: np.ndarray
    fold: np.ndarray
    row_hash: np.ndarray


# Takes a block (or a learner's transformed block) plus any extra arguments.
Statistic = Callable[..., Sequence[np.ndarray]]
Addition = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix, converting nulls to NaN."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.column_stack(arrays).astype(np.float64, copy=False)


def to_block(
    rows: pa.RecordBatch | pa.Table, features: Sequence[str], labels: Sequence[str]
) -> Block:
    """Build a :class:`Block` from rows with a row hash and an optional ``fold`` column."""
    has_folds = "fold" in rows.column_names
    return Block(
        features=to_matrix(rows[name] for name in features),
        labels=to_matrix(rows[name] for name in labels),
        fold=(
            rows["fold"].to_numpy() if has_folds else np.full(len(rows), NO_FOLD)
        ).astype("i1"),
        row_hash=rows[ROW_HASH].to_numpy().view(np.uint64),
    )


def with_row_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the hash that orders training rows and seeds their random draws."""
    return rows.withColumn(ROW_HASH, F.xxhash64(*key))


def uniform_per_row(row_hash: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Draw a value in [0, 1) from each row's hash, the seed and the step, regardless of partition."""
    multiplier = np.random.default_rng([seed, step]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    return ((row_hash * multiplier) >> np.uint64(11)) / 2.0**53


def sum_partials(
    partials: Iterable[Sequence | None], add: Addition = operator.add
) -> Sequence | None:
    """Sum partial results element-wise, skipping the None returned by empty partitions."""

    def add_lists(acc: Sequence | None, partial: Sequence | None) -> Sequence | None:
        return list(map(add, acc, partial)) if acc and partial else acc or partial

    return reduce(add_lists, partials, None)


def _compress_sums(sums: Sequence | None) -> bytes:
    """Compress sums losslessly, byte-shuffling the doubles first because most bytes are zero."""
    pickled = pickle.dumps(sums)
    doubles = np.frombuffer(pickled + bytes(-len(pickled) % 8), np.uint8).reshape(-1, 8)
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return compressor.compress(doubles.T.tobytes()) + compressor.flush()


def _decompress_sums(data: bytes) -> Sequence | None:
    return pickle.loads(
        np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.tobytes()
    )


@dataclass
class _DriverTraffic:
    """Bytes a fit has sent to the driver: the total, and each statistic's largest compressed sum."""

    received: int = 0
    largest: dict[Statistic, int] = field(default_factory=dict)

    def admits(self, statistic: Statistic, num_tasks: int) -> bool:
        """Check whether ``num_tasks`` sums can be collected directly. Unknown sizes may be large."""
        has_budget = self.received < _FIT_BYTES and statistic in self.largest
        max_tasks = _FAN_IN if has_budget else min(_FEW_TASKS, _FAN_IN)
        is_small = num_tasks * self.largest.get(statistic, 0) <= _DRIVER_BYTES
        return num_tasks == 1 or (num_tasks <= max_tasks and is_small)

    def record(self, statistic: Statistic, sizes: Sequence[int]) -> None:
        """Record the sizes of the partial sums collected in one pass."""
        self.received += sum(sizes)
        self.largest[statistic] = max(self.largest.get(statistic, 0), *sizes)


class Blocks:
    """Blocks cached across the cluster. Lost partitions are recomputed from their lineage."""

    def __init__(self, blocks: RDD, traffic: _DriverTraffic | None = None):
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._partitions = blocks.getNumPartitions()
        # Shared with all parent and derived instances.
        self._traffic = traffic or _DriverTraffic()

    def total(
        self, statistic: Statistic, *args: object, add: Addition = operator.add
    ) -> Sequence[np.ndarray]:
        """Aggregate a statistic over all blocks. ``args`` carries the latest model updates."""

        def sum_partition(index: int, blocks: Iterable) -> list[tuple[int, bytes]]:
            return [
                (
                    index,
                    _compress_sums(
                        sum_partials((statistic(block, *args) for block in blocks), add)
                    ),
                )
            ]

        def merge(partials: Iterable[tuple[int, bytes]]) -> Sequence | None:
            return sum_partials(
                (_decompress_sums(partial) for _, partial in sorted(partials)), add
            )

        sums = self._blocks.mapPartitionsWithIndex(sum_partition)
        num_tasks = self._partitions
        while not self._traffic.admits(statistic, num_tasks):
            num_tasks = math.ceil(num_tasks / _FAN_IN)
            sums = sums.partitionBy(num_tasks, lambda index: index // _FAN_IN)
            sums = sums.mapPartitionsWithIndex(
                lambda index, partition: [(index, _compress_sums(merge(partition)))]
            )
        partials = sums.collect()
        self._traffic.record(statistic, [len(partial) for _, partial in partials])
        return merge(partials)

    def changed(self, transform: Callable[[Any], Any]) -> "Blocks":
        """Return a cached copy with ``transform`` applied to every block."""
        return Blocks(self._blocks.map(transform), self._traffic)

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()


class NotTrainableError(ValueError):
    """Raised when a model cannot be fitted on the given rows."""


def partition_count(
    rows: int, num_cores: int, rows_per_task: float = MIN_PARTITION_ROWS
) -> int:
    """Return the number of partitions per pass. It affects the speed of a fit, never its result."""
    parallelism = min(num_cores, math.ceil(rows / rows_per_task))
    return max(2, parallelism, math.ceil(rows / MAX_PARTITION_ROWS))


@contextmanager
def training_blocks(
    rows: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    key: Sequence[str],
    validate: bool = False,
    trees: int = 0,
    batches: int = 1,
) -> Iterator[Blocks]:
    """Hash-partition rows by ``key`` and cache them as blocks for the duration of a fit.

    The ``fold`` column is kept if ``validate`` is set. ``trees`` is the number of trees grown in
    parallel and ``batches`` the number of mini-batches. Both are used to size partitions so that
    every task has enough work per pass.
    """
    num_rows = rows.count()
    if num_rows == 0:
        raise NotTrainableError("There are no rows to train on.")
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_task = max(MIN_PARTITION_ROWS, TREE_PARTITION_ROWS / trees if trees else 0)
    if batches > 1:
        rows_per_task = BATCH_PARTITION_ROWS * batches
    num_partitions = partition_count(num_rows, num_cores, rows_per_task)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = to_block(batch, features, labels)._asdict()
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def deserialize_block(row: Row) -> Block:
        fold = np.frombuffer(row.fold, "i1")
        row_hash = np.frombuffer(row.row_hash, np.uint64)
        matrices = [
            np.frombuffer(buf).reshape(len(fold), -1)
            for buf in (row.features, row.labels)
        ]
        return Block(*matrices, fold, row_hash)

    columns = dict.fromkeys([*features, *labels, *(["fold"] if validate else [])])
    serialized = (
        with_row_hash(rows, key)
        .select(ROW_HASH, *columns)
        .repartition(num_partitions, ROW_HASH)
        .sortWithinPartitions(ROW_HASH)
        .mapInArrow(
            serialize_blocks, ", ".join(f"{name} binary" for name in Block._fields)
        )
    )
    block_rdd = serialized.rdd.map(deserialize_block)
    # Checkpoint to truncate the lineage, or every task of every pass would resend the query's metrics.
    ensure_checkpoint_dir(rows.sparkSession)
    block_rdd.checkpoint()
    blocks = Blocks(block_rdd)
    try:
        yield blocks
    finally:
        blocks.release()
