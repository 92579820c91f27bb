"""Shuffle large numbers of small records as compressed blocks instead of individual rows.

An index has one record for every few bytes of text. As Spark rows, these would take several times
the space, and per-row sorting would dominate the runtime.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallymart.llm.arrays import find_runs

BLOCK_SCHEMA = "shard bigint, block array<binary>"
# Higher levels compress only slightly better at several times the CPU cost.
COMPRESSION_LEVEL = 5


@dataclass
class Records:
    """A columnar batch of equal-length arrays.

    Subclasses declare the arrays as fields and their dtypes in ``TYPES``. The last array must hold
    one scalar per record; the others may hold a fixed-width row of bytes instead.
    """

    TYPES: ClassVar[tuple[type, ...]]
    COMPRESSION: ClassVar[int] = COMPRESSION_LEVEL

    def __post_init__(self):
        for (name, values), dtype in zip(vars(self).items(), self.TYPES):
            setattr(self, name, np.asarray(values, dtype))

    def __len__(self) -> int:
        return len(next(iter(vars(self).values())))

    def __getitem__(self, index: slice | np.ndarray) -> Self:
        if isinstance(index, slice):
            return type(self)(*(values[index] for values in vars(self).values()))
        indices = np.flatnonzero(index) if index.dtype == bool else index
        return type(self)(
            *(values.take(indices, axis=0) for values in vars(self).values())
        )

    @classmethod
    def concat(cls, parts: Iterable[Self]) -> Self:
        """Concatenate one or more record batches."""
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    @classmethod
    def batched(cls, parts: Iterable[Self], min_size: int) -> Iterator[Self]:
        """Combine consecutive parts into batches of ``min_size`` or more; the last may be short."""
        pending, count = [], 0
        for part in parts:
            pending.append(part)
            count += len(part)
            if count >= min_size:
                batch, pending, count = cls.concat(pending), [], 0
                yield batch
        if count:
            yield cls.concat(pending)

    def pack(self) -> list[bytes]:
        """Compress each array. Numbers are byte-shuffled, as most byte planes are near-constant."""
        compressor = zstandard.ZstdCompressor(self.COMPRESSION)
        compressed = []
        for values in vars(self).values():
            if values.ndim == 1:
                values = (
                    np.ascontiguousarray(values)
                    .view(np.uint8)
                    .reshape(len(values), -1)
                    .T
                )
            compressed.append(
                compressor.compress(np.ascontiguousarray(values).tobytes())
            )
        return compressed

    @classmethod
    def unpack(cls, block: pa.ListScalar) -> Self:
        """Deserialise a block produced by ``pack``."""
        decompressor = zstandard.ZstdDecompressor()
        buffers = [
            np.frombuffer(decompressor.decompress(part), np.uint8)
            for part in block.as_py()
        ]
        count = len(buffers[-1]) // np.dtype(cls.TYPES[-1]).itemsize
        arrays = (
            (
                buffer.reshape(-1, count).T.copy().view(dtype).ravel()
                if len(buffer) == count * np.dtype(dtype).itemsize
                else buffer.reshape(count, -1)
            )
            for buffer, dtype in zip(buffers, cls.TYPES)
        )
        return cls(*arrays)

    def route(self) -> np.ndarray:
        """Return a 64-bit partition hash per record, equal for records that must be co-located."""
        raise NotImplementedError


@dataclass(frozen=True)
class ShardPartitioner:
    """Partitions record batches into one block per shard.

    With more shards than ``fan_out``, per-shard blocks would be tiny. In that case each block
    covers a range of shards, and blocks are merged and repartitioned in an additional shuffle.
    """

    kind: type[Records]
    shards: int
    fan_out: int = 8192

    def deal(self, records: Records) -> pa.RecordBatch:
        """Partition records into ``BLOCK_SCHEMA`` rows for ``settle``, keeping order per block."""
        return self._cut(records, self._range_sizes()[0])

    def settle(self, blocks_df: DataFrame) -> DataFrame:
        """Repartition the blocks from ``deal`` until each belongs to a single shard."""
        sizes = self._range_sizes()
        for size, next_size in zip(sizes, sizes[1:]):
            salted_df = blocks_df.withColumn("lane", pmod(xxhash64("block"), lit(size)))
            blocks_df = salted_df.groupBy("shard", "lane").applyInArrow(
                self._recut(next_size), BLOCK_SCHEMA
            )
        return blocks_df

    def _range_sizes(self) -> list[int]:
        sizes = [1]
        while sizes[0] * self.fan_out < self.shards:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    def _recut(self, range_size: int):
        def repartition_blocks(blocks: pa.Table) -> pa.Table:
            records = self.kind.concat(map(self.kind.unpack, blocks["block"]))
            return pa.Table.from_batches([self._cut(records, range_size)])

        return repartition_blocks

    def _cut(self, records: Records, range_size: int) -> pa.RecordBatch:
        shard_ids = records.route() % self.shards // range_size
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        starts, lengths = find_runs(shard_ids[order])
        blocks = [
            records[order[start : start + length]].pack()
            for start, length in zip(starts, lengths)
        ]
        return pa.record_batch(
            {
                "shard": shard_ids[order[starts]].astype(np.int64),
                "block": pa.array(blocks, pa.list_(pa.binary())),
            }
        )
