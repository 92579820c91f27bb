"""Cluster rows by key and build range predicates that enable Parquet data skipping.

Parquet stores min/max statistics for every row group and page. If rows are sorted by key, a filter
on a few key ranges reads only the matching pages, whereas a join alone scans them all.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallymart.operators.frames import sort_with_salt
from tallymart.runtime import fits_broadcast

# A page is the smallest unit that can be skipped, and holds 20,000 rows by default.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
MAX_RANGES = 32
MAX_PREFIX_LENGTH = 24
MAX_PREFIXES = 2_000


class KeyRange(NamedTuple):
    """An inclusive range of keys from ``low`` to ``high``."""

    low: Any
    high: Any


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Sort rows by key. Inputs that fill only a few small files are sorted within partitions."""
    return (
        rows.sortWithinPartitions(key)
        if fits_broadcast(rows)
        else sort_with_salt(rows, key)
    )


def compute_key_ranges(keys: DataFrame, column: str) -> list[KeyRange]:
    """Return up to ``MAX_RANGES`` ascending ranges that tightly cover all non-null keys.

    Keys are grouped by prefixes of every length, and a bounded number of the shortest prefixes is
    collected. Ranges are split where the prefixes diverge earliest, as those gaps are the widest.
    """
    lengths_expr = f"explode(sequence(0, least(length(string(key)), {MAX_PREFIX_LENGTH}))) AS length"
    exploded_df = (
        keys.select(col(column).alias("key")).dropna().selectExpr("key", lengths_expr)
    )
    prefix_stats_df = exploded_df.groupBy(
        "length", expr("left(string(key), length) AS prefix")
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        expr("min(key) FILTER (WHERE length(string(key)) = length) AS whole"),
    )
    groups = prefix_stats_df.orderBy("length").take(MAX_PREFIXES)
    if not groups:
        return []
    max_length = groups[-1].length - (len(groups) == MAX_PREFIXES)
    prefix_ranges = [
        KeyRange(group.low, group.high)
        for group in groups
        if group.length == max_length
    ]
    short_keys = [
        group.whole
        for group in groups
        if group.length < max_length and group.whole is not None
    ]

    split_depths = {group.low: group.length for group in reversed(groups)}
    split_points = set(
        sorted(split_depths, key=lambda low: (split_depths[low], low))[:MAX_RANGES]
    )
    ranges: list[KeyRange] = []
    for low, high in sorted([*prefix_ranges, *zip(short_keys, short_keys)]):
        if not ranges or (low in split_points and low > ranges[-1].high):
            ranges.append(KeyRange(low, high))
        else:
            ranges[-1] = KeyRange(ranges[-1].low, max(ranges[-1].high, high))
    return ranges


def in_key_ranges(column: str, ranges: Sequence[KeyRange]) -> Column:
    """Return a binary-search predicate for whether ``column`` is in one of the ascending ranges."""
    key = col(column)

    def exclude_gaps(subranges: Sequence[KeyRange]) -> Column:
        if len(subranges) == 1:
            return lit(True)
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        is_lower = key <= lower[-1].high
        is_upper = key >= upper[0].low
        return (is_lower & exclude_gaps(lower)) | (is_upper & exclude_gaps(upper))

    if not ranges:
        return lit(False)
    return key.between(ranges[0].low, ranges[-1].high) & exclude_gaps(ranges)
