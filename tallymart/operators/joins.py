"""Many-to-one joins that are robust to key skew.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle and nothing downstream reuses the partitioning. ``lookup_join`` allows that reuse and salts
hot keys itself, which takes an extra scan of the keys. ``adaptive_lookup_join`` gives up the reuse
and avoids the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from tallymart.operators.frames import quote_columns
from tallymart.runtime import fits_broadcast, get_shuffle_partitions

# Skew is measured per hash bucket. A bucket is hot if it holds more than half of an average task's
# rows, and is then salted into splits of a quarter of a task each.
BUCKETS_PER_TASK = 32
MAX_BUCKETS = 2**17
HOT_TASK_SHARE = 0.5
SPLIT_TASK_SHARE = 0.25


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
    is_even: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one or a few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted across many
    tasks, and only the lookup rows they need are replicated. If ``df`` is the small side, the
    lookup table is first semi-joined to its keys to avoid shuffling unmatched rows.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: an additional join condition. The sides must share no column name outside ``on``.
        match_nulls: whether to compare join keys with null-safe equality.
        keys_from: a DataFrame with the same keys that is cheaper to scan for hot keys.
        is_even: set if the keys are known not to be skewed, to skip hot key detection.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), keys, how, match_nulls, where)
    if fits_broadcast(df):
        distinct_keys_df = broadcast(df.select(*keys).distinct())
        lookup_df = _join(lookup_df, distinct_keys_df, keys, "left_semi", match_nulls)
    if not is_even and (
        salt_count := _salt_count_expr(df if keys_from is None else keys_from, keys)
    ):
        # Salt by input partition id. Unlike a row hash, it separates identical rows. Unlike a
        # random number, it is stable across task retries.
        df = df.withColumn("_salt", expr(f"spark_partition_id() % {salt_count}"))
        lookup_df = lookup_df.withColumn(
            "_salt", expr(f"explode(sequence(0, {salt_count} - 1))")
        )
        keys.append("_salt")
    return _join(df, lookup_df.hint("merge"), keys, how, match_nulls, where).drop(
        "_salt"
    )


def adaptive_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join like ``lookup_join``, but scan ``df`` only once and let AQE split hot keys.

    Adding a hash to the join keys gives the join a partitioning that no adjacent operator shares.
    """
    if fits_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), on, how, match_nulls, where)
    key_hash = xxhash64(lit(how), *(col(key).cast("string") for key in on))
    df = df.withColumn("_route", key_hash)
    lookup_df = lookup_df.withColumn("_route", key_hash).hint("merge")
    return _join(df, lookup_df, ["_route", *on], how, match_nulls, where).drop("_route")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``, whose rows should be distinct."""
    return adaptive_lookup_join(df, keys, keys.columns, "left_semi")


def find_unmatched(df: DataFrame, other_df: DataFrame, on: str) -> DataFrame:
    """Return the rows whose join key is null or has no match in ``other_df``."""
    return adaptive_lookup_join(df, other_df.select(on).distinct(), [on], "left_anti")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a plain inner, left or anti join on shared column names using null-safe equality."""
    return _join(left_df, right_df, on, how, match_nulls=True)


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    where: Column | None = None,
) -> DataFrame:
    """Join on shared column names, preserving the position of the left side's key columns."""
    aliases = {key: f"_matched_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    condition = expr(
        " AND ".join(f"`{key}` {equality_op} `{aliases[key]}`" for key in keys)
    )
    if where is not None:
        condition &= where
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salt_count_expr(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL expression for the number of salt values per key, or None if no key is hot.

    Scans the key columns once. Only hot buckets are collected, at most two per shuffle partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_expr = f"int(pmod(xxhash64({quote_columns(keys)}), {min(num_partitions * BUCKETS_PER_TASK, MAX_BUCKETS)}))"
    counts_df = df.groupBy(expr(f"{bucket_expr} AS bucket")).count()
    with_total_df = counts_df.withColumn(
        "total", counts_df.agg(F.sum("count")).scalar()
    )
    task_share_expr = f"count / total * {num_partitions}"
    hot_buckets_df = with_total_df.filter(
        f"{task_share_expr} > {HOT_TASK_SHARE}"
    ).selectExpr(
        "bucket", f"least(ceil({task_share_expr} / {SPLIT_TASK_SHARE}), count)"
    )
    map_entries = ", ".join(
        f"{bucket}, {salt_count}"
        for bucket, salt_count in sorted(hot_buckets_df.collect())
    )
    return f"coalesce(map({map_entries})[{bucket_expr}], 1)" if map_entries else None
