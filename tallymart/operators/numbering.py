"""Generate surrogate keys and row numbers without shuffling to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tallymart.runtime import materialize

KEY_BUCKETS = 65_536


def surrogate_key(natural_key: str, after: Column | int = 0) -> Column:
    """Generate a unique integer greater than ``after`` per row, given a unique ``natural_key``.

    Rows are hashed into buckets, and each bucket assigns ids from its own residue class modulo
    ``KEY_BUCKETS``. This leaves gaps but needs no coordination, and is deterministic for the same
    input, including across task retries.
    """
    bucket = pmod(xxhash64(natural_key), lit(KEY_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
    )
    return (row_number - 1) * KEY_BUCKETS + bucket + 1 + after


def add_row_numbers(
    df: DataFrame, order_by: str | list[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in ``order_by`` order, and also return the row count.

    The sorted rows are materialized, since a second sort could sample different range boundaries.
    Only one count per partition is collected to the driver.
    """
    # The lower 33 bits of monotonically_increasing_id are the row's index within its partition.
    index_in_partition = monotonically_increasing_id() % 2**33
    position_columns = {
        "_partition": spark_partition_id(),
        "_within": index_in_partition,
    }
    sorted_df = materialize(df.orderBy(order_by).withColumns(position_columns))

    counts = dict(sorted_df.groupBy("_partition").count().collect())
    partition_sizes = [
        counts.get(partition, 0) for partition in range(max(counts, default=0) + 1)
    ]
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(partition_sizes, initial=0)
    )
    numbered_df = sorted_df.withColumn(
        output_column, expr(f"array({offsets_sql})[_partition] + _within")
    )
    return numbered_df.drop(*position_columns), sum(partition_sizes)
