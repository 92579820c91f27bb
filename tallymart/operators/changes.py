"""Operators for CDC feeds with ``change_id``, ``change_type`` (INSERT or DELETE) and ``is_update``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallymart.operators.frames import union_all
from tallymart.operators.joins import null_safe_join, adaptive_lookup_join
from tallymart.operators.ranking import max_row_per_key

# An update's DELETE row is only the pre-image; its INSERT row determines the result.
IS_EFFECTIVE_CHANGE = (
    "change_type = 'INSERT' OR (change_type = 'DELETE' AND NOT is_update)"
)


def latest_change_per_key(changes_df: DataFrame, key: str) -> DataFrame:
    """Return the latest insert, update or delete for each non-null key."""
    return max_row_per_key(changes_df.filter(IS_EFFECTIVE_CHANGE), key, "change_id")


def apply_changes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply one change per key: an INSERT upserts the key's only row, a DELETE removes its rows.

    Columns missing from ``changes_df`` are null in the upserted rows.
    """
    unchanged_df = adaptive_lookup_join(
        target_df, changes_df.select(key), [key], "left_anti"
    )
    return union_all(
        [unchanged_df, changes_df.filter("change_type = 'INSERT'")]
    ).select(*target_df.columns)


def net_changes(
    changes_df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Compact a change log to the diff between each key's first pre-image and last post-image."""
    change = struct("change_id", "change_type", struct(*value_columns).alias("image"))
    by_key = changes_df.filter(col(key).isNotNull()).groupBy(key)
    first_last_df = by_key.agg(
        F.min(change).alias("first"), F.max(change).alias("last")
    )
    images_df = first_last_df.selectExpr(
        key,
        "if(first.change_type = 'DELETE', first.image, NULL) AS _old",
        "if(last.change_type = 'INSERT', last.image, NULL) AS _new",
    )
    return _images_to_changes(images_df, key)


def snapshot_diff(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the changes from ``old_df`` to ``new_df``. Both must have unique, non-null keys."""
    image = struct(*(name for name in old_df.columns if name != key))
    before_df = old_df.select(key, image.alias("_old"))
    after_df = new_df.select(key, image.alias("_new"))
    return _images_to_changes(before_df.join(after_df, key, "full"), key)


def differing_rows(
    source_df: DataFrame, target_df: DataFrame, key: str, carry: str
) -> DataFrame:
    """Return new or changed source rows with the target's ``carry`` column (null for new rows).

    Both sides must have one row per key. Keys are compared null-safely.
    """
    values = struct(*(name for name in target_df.columns if name not in (key, carry)))
    joined_df = null_safe_join(
        source_df, target_df.select(key, carry, values.alias("_old")), [key], "left"
    )
    return joined_df.filter(~values.eqNullSafe(col("_old"))).drop("_old")


def _images_to_changes(images_df: DataFrame, key: str) -> DataFrame:
    changes_df = images_df.filter("NOT (_old <=> _new)").selectExpr(
        key,
        "_old IS NOT NULL AND _new IS NOT NULL AS is_update",
        "stack(2, 'DELETE', _old, 'INSERT', _new) AS (change_type, image)",
    )
    return changes_df.filter("image IS NOT NULL").select(
        key, "change_type", "is_update", "image.*"
    )
