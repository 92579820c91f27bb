"""Many-to-many joins whose cost scales with output size, even with key skew on both sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from tallymart.operators.joins import lookup_join
from tallymart.runtime import materialize

COPIES_PER_CHUNK = 100_000
ROWS_PER_BLOCK = 250


def join_with_duplicates(
    rows: DataFrame,
    other: DataFrame,
    on: str,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Inner or left join to a DataFrame that has many rows per key but few distinct ones.

    ``other`` is deduplicated before the join. Duplicates are restored after the ``where`` filter.
    """
    deduplicated = materialize(
        other.groupBy(*other.columns).agg(count("*").alias("_copies"))
    )
    joined = lookup_join(rows, deduplicated, on, how)
    if where is not None:
        joined = joined.filter(where)
    needs_repartition = not deduplicated.filter(
        f"_copies > {COPIES_PER_CHUNK}"
    ).isEmpty()
    return _replicate_rows(joined.fillna({"_copies": 1}), share_out=needs_repartition)


def join_less_than(
    left: DataFrame, right: DataFrame, on: Sequence[str], lower: str, upper: str
) -> DataFrame:
    """Join on equal keys where ``lower`` in ``left`` is less than ``upper`` in ``right``.

    Both sides may have any number of distinct rows per key, but those two columns must have low
    cardinality. The inequality is evaluated on their values only. For each ``upper`` value, its
    right rows and the left rows below it are then split into blocks that are joined in separate
    tasks, so only pairs that belong in the result are generated.
    """
    grid = _build_block_grid(left, right, on, lower, upper)
    left_matches = lookup_join(left, grid, on, "inner", where=col(lower) < col(upper))
    right_matches = lookup_join(right, grid, [*on, upper], "inner")
    pairs = _assign_blocks(left_matches, "_left_block", "_right_block").join(
        _assign_blocks(right_matches, "_right_block", "_left_block").hint("merge"),
        [*on, upper, "_left_block", "_right_block"],
    )
    return pairs.select(*left.columns, *right.drop(*on).columns)


def _replicate_rows(rows: DataFrame, share_out: bool) -> DataFrame:
    """Repeat each row ``_copies`` times, in chunks that are repartitioned if ``share_out``."""
    chunk_offsets = expr(f"explode(sequence(0, _copies - 1, {COPIES_PER_CHUNK}))")
    copy_numbers = expr(
        f"explode(sequence(1, least(_copies - _start, {COPIES_PER_CHUNK})))"
    )
    chunks = rows.withColumn("_start", chunk_offsets)
    if share_out:
        # Chunks are tiny until exploded, so AQE would coalesce them without an explicit count.
        chunks = chunks.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return chunks.withColumn("_copy", copy_numbers).drop("_copies", "_start", "_copy")


def _build_block_grid(
    left: DataFrame, right: DataFrame, on: Sequence[str], lower: str, upper: str
) -> DataFrame:
    """Return the left and right block counts for each key and ``upper`` value with a match."""
    left_values = left.selectExpr(*on, f"`{lower}` AS `{upper}`", "true AS _is_left")
    values = left_values.union(right.selectExpr(*on, upper, "false")).dropna()
    counts = values.groupBy(*on, upper).agg(
        expr("count_if(_is_left) AS _lefts"), expr("count_if(NOT _is_left) AS _rights")
    )
    lower_window = (
        Window.partitionBy(*on)
        .orderBy(upper)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    grid = counts.select(
        *on,
        upper,
        ceil(F.sum("_lefts").over(lower_window) / ROWS_PER_BLOCK).alias("_left_blocks"),
        ceil(col("_rights") / ROWS_PER_BLOCK).alias("_right_blocks"),
    )
    return grid.filter("_left_blocks > 0 AND _right_blocks > 0")


def _assign_blocks(rows: DataFrame, block_col: str, other: str) -> DataFrame:
    """Hash each row to a block in ``block_col`` and replicate it for every ``other`` block."""
    block_id = pmod(xxhash64(*rows.columns), col(f"{block_col}s"))
    other_block_ids = expr(f"explode(sequence(0, {other}s - 1))")
    assigned = rows.withColumn(block_col, block_id).withColumn(other, other_block_ids)
    return assigned.drop(f"{block_col}s", f"{other}s")
