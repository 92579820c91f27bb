"""Deterministic shuffling into balanced shards via a seeded permutation of global row numbers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id, xxhash64

from tallymart.llm.arrays import mix64
from tallymart.llm.corpus import unwrap_row, wrap_row
from tallymart.operators.numbering import add_row_numbers

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes the integers below the next power of four. Reapplying it until the
    result is below ``size`` (cycle walking; Black and Rogaway, 2002) restricts the permutation to
    that range and takes at most four iterations on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, range(FEISTEL_ROUNDS))

    def numbers(self, positions) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, range(FEISTEL_ROUNDS)[::-1])

    def _walk(self, values, rounds: range) -> np.ndarray:
        values = np.array(values, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"the permutation covers the numbers below {self.size}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_idx in rounds:
                left, right = right, left ^ (
                    mix64(right ^ mix64(mix64(self.seed) + round_idx)) & mask
                )
            # The final swap lets the same network compute the inverse with its rounds reversed.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Shuffle ``df`` into shards whose row counts differ by at most one.

    Adds ``row_number`` (zero-based, ordered by ``key``), ``shard`` and ``slot`` (zero-based and
    contiguous within each shard). A row's position in ``Permutation(row_count, seed)`` is
    ``slot * num_shards + shard``, so the mapping can be computed either way without the data.

    The result is independent of input partitioning, and the other columns may be null. Null keys
    sort first. Ties on the key are broken by a content hash, and identical rows each get their own
    slot. Empty input gives empty output. Other columns pass through unless they collide with an
    output column.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = wrap_row(df, key=col(key)).withColumns(
        {
            "content": xxhash64(col("row").cast("string")),
            # Only used as a salt to spread many identical rows across range partitions.
            "origin": spark_partition_id(),
        }
    )
    numbered, row_count = add_row_numbers(keyed, ["key", "content", "origin"], "number")
    permutation = Permutation(row_count, seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    return unwrap_row(
        numbered.withColumn("position", permute("number")),
        {
            "row_number": col("number"),
            "shard": (col("position") % num_shards).cast("int"),
            "slot": expr(f"position div {num_shards}"),
        },
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
