"""Merge-on-read updates and deletes for append-only tables.

A patch contains new rows and marks the keys whose earlier rows are superseded. Its write cost is
proportional to the change, whereas a plain Parquet table would need a full rewrite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymart.operators.frames import union_all
from tallymart.operators.joins import adaptive_lookup_join

# ``_patch`` is the patch number, starting at 1. A row with ``_replaces`` supersedes rows with the
# same key in the base table and earlier patches. A ``_deleted`` row is a tombstone: it adds no data.
PATCH_COLUMNS = {"_patch": "int", "_replaces": "boolean", "_deleted": "boolean"}


def make_insert_patch(df: DataFrame) -> DataFrame:
    """Build a patch that inserts the rows of ``df``."""
    return df.selectExpr("*", "false AS _replaces", "false AS _deleted")


def make_upsert_patch(df: DataFrame, delete_if: str = "false") -> DataFrame:
    """Build a patch that upserts or deletes each key. ``df`` must have one row per key."""
    return df.selectExpr("*", "true AS _replaces", f"{delete_if} AS _deleted")


def make_replace_patch(keys: DataFrame, df: DataFrame) -> DataFrame:
    """Build a patch that deletes all rows for the distinct ``keys`` and then inserts ``df``."""
    return union_all([make_insert_patch(df), make_upsert_patch(keys, delete_if="true")])


def apply_patches(
    all_rows: DataFrame, patches: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop tombstones and superseded rows from ``all_rows``, the base table plus its patches."""
    replaced_keys = patches.filter("_replaces").selectExpr(
        *key_cols, "_patch AS _replaced_in"
    )
    is_older = expr("coalesce(_patch, 0) < _replaced_in")
    df = all_rows.filter("_deleted IS NOT TRUE")
    return adaptive_lookup_join(
        df, replaced_keys, key_cols, "left_anti", where=is_older, match_nulls=True
    )
