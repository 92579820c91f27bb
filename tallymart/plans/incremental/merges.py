"""Merge change logs into the stored staging tables.

Each entity has a ledger of the changes applied to it. A change only takes effect if it is newer
than every ledger entry for its id, so changes may be duplicated, late or out of order: a stale one
never overwrites a newer one or restores a deleted row, and merging a batch is idempotent.

A batch reads each staging table at most once, and only the rows of the affected orders and
products. The post-merge state of those rows is derived from that slice rather than read back.
"""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallymart.operators.changes import (
    IS_EFFECTIVE_CHANGE,
    apply_changes,
    latest_change_per_key,
)
from tallymart.operators.frames import union_all
from tallymart.operators.joins import lookup_join, filter_by_keys
from tallymart.operators.ranking import max_row_per_key
from tallymart.plans.staging.entities import ORDERS, SHIPMENTS, Entity, flag_shipments
from tallymart.plans.staging.load import Staging
from tallymart.runtime import fits_broadcast, map_concurrently, materialize
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

# Changes per entity, as validated by ``Entity.judge``. An entity without changes may be absent.
Changes = Mapping[Entity, DataFrame]


class MergedStaging(Staging):
    """A view of the staging tables with the landing folder's full change logs applied."""

    def accepted(self, entity: Entity) -> DataFrame:
        """Return the cleaned rows with the latest change for each id applied."""
        accepted_df = super().accepted(entity)
        if entity.log is None:
            return accepted_df
        changes = entity.accept(self.landing.read(entity.log))
        return apply_changes(
            accepted_df, latest_change_per_key(changes, entity.id), entity.id
        )


def read_changes(landing: Landing, entities: Iterable[Entity]) -> Changes:
    """Read and validate the full change logs of ``entities``."""
    return {entity: entity.judge(landing.read(entity.log)) for entity in entities}


def convert_invalid_to_deletes(changes: DataFrame) -> DataFrame:
    """Convert changes that violate a staging rule into deletes for their ids.

    Merging the result keeps a staging table consistent with a full load of the source, at the cost
    of losing a record's last valid values.
    """
    change_type = expr("if(broken_rule IS NULL, change_type, 'DELETE')")
    is_update = expr("is_update AND broken_rule IS NULL")
    return changes.filter(IS_EFFECTIVE_CHANGE).withColumns(
        {
            "change_type": change_type,
            "is_update": is_update,
            "broken_rule": expr("string(NULL)"),
        }
    )


class MergeBatch:
    """Merges one batch of changes into the staging tables and exposes the affected rows.

    Call ``apply`` and ``focus`` in any order; ``focus`` scopes the batch to the given orders or
    products. Then ``judge_shipments`` completes the merge, and ``before`` and ``after`` return the
    rows in scope.
    """

    def __init__(self, warehouse: Warehouse, changes: Changes):
        self.warehouse, self.changes = warehouse, changes
        # The changes that took effect, one per id.
        self.applied: dict[Entity, DataFrame] = {}
        self._stored = warehouse.snapshot()
        entities_with_ledger = [
            entity for entity in changes if entity.ledger in warehouse
        ]
        self._latest = map_concurrently(
            warehouse.spark, entities_with_ledger, self._read_ledger
        )
        self._focus: dict[str, DataFrame] = {}
        self._slices: dict[Entity, DataFrame] = {}
        self._judged: DataFrame | None = None

    @property
    def affects_verdicts(self) -> bool:
        """Whether shipments need revalidation because they or their orders may have changed."""
        has_shipments = t.STG_SHIPMENTS in self.warehouse
        return has_shipments and (SHIPMENTS in self.changes or ORDERS in self.changes)

    def aimed_at(self, entity: Entity) -> DataFrame:
        """Return the pre-merge key and parent id of the staged rows targeted by the changes."""
        return self._shipments_aimed_at if entity is SHIPMENTS else self._locate(entity)

    def apply(self, entity: Entity) -> None:
        """Record each id's latest change in the ledger and upsert it into the staging table.

        Shipments are written later, by ``judge_shipments``. A change that violates a staging rule
        is ignored, even a delete.
        """
        latest_changes = latest_change_per_key(
            self.changes[entity].filter("broken_rule IS NULL"), entity.id
        )
        if entity in self._latest:
            last_applied = self._latest[entity].selectExpr(
                entity.id, "change_id AS _applied"
            )
            latest_changes = latest_changes.join(
                last_applied.hint("merge"), entity.id, "left"
            )
            latest_changes = latest_changes.filter(
                "_applied IS NULL OR change_id > _applied"
            )
        versioned_changes = latest_changes.withColumn(
            "applied_in", lit(self.warehouse.next_version)
        )
        self.applied[entity] = applied = self.warehouse.upsert(
            entity.ledger, versioned_changes
        )
        if entity is not SHIPMENTS:
            self.warehouse.upsert(
                entity.staged, applied, delete_if="change_type = 'DELETE'"
            )

    def focus(self, parent_ids: DataFrame) -> None:
        """Scope the batch to the given order or product ids.

        The ids must be distinct and materialized, and include every parent that gets new rows.
        """
        self._focus[parent_ids.columns[0]] = parent_ids.select(parent_ids.columns[0])

    def before(self, entity: Entity) -> DataFrame:
        """Return the pre-merge state of the staged rows in scope."""
        if entity not in self._slices:
            self._slices[entity] = materialize_rows_for_keys(
                self._stored, entity.staged, self._focus[entity.parent]
            )
        return self._slices[entity]

    def after(self, entity: Entity) -> DataFrame:
        """Return the post-merge state of the staged rows in scope."""
        if entity is SHIPMENTS:
            return self.before(entity) if self._judged is None else self._judged
        return self._with_changes(entity, self.before(entity))

    def judge_shipments(self) -> None:
        """Write the changed shipments and any others whose validity flips after an order change."""
        if not self.affects_verdicts:
            return
        table = t.STG_SHIPMENTS
        existing_df = map_concurrently(
            self.warehouse.spark, (SHIPMENTS, ORDERS), self.before
        )[SHIPMENTS]
        merged_df = self._with_changes(SHIPMENTS, existing_df).withColumnRenamed(
            "is_valid", "_was_valid"
        )
        validated_df = materialize(flag_shipments(merged_df, self.after(ORDERS)))
        stale_df = upserts_df = validated_df.filter("NOT (is_valid <=> _was_valid)")
        if SHIPMENTS in self.applied:
            changed_ids = self.applied[SHIPMENTS].select("shipment_id")
            stale_df = union_all(
                [upserts_df, filter_by_keys(self._shipments_aimed_at, changed_ids)]
            )
        self.warehouse.replace_keys(
            table, stale_df.select(*table.key).distinct(), upserts_df
        )
        self._judged = table.conform(validated_df)

    @cached_property
    def _shipments_aimed_at(self) -> DataFrame:
        return materialize(self._locate(SHIPMENTS))

    def _locate(self, entity: Entity) -> DataFrame:
        table = entity.locator if entity.locator in self._stored else entity.staged
        index_df = entity.locator.conform(
            self._stored.read(table, among=self._named_ids(entity))
        )
        if entity not in self._latest:
            return index_df
        return apply_changes(index_df, self._latest[entity], entity.id)

    def _read_ledger(self, entity: Entity) -> DataFrame:
        entries = self._stored.read_versions(
            entity.ledger, among=self._named_ids(entity)
        )
        return materialize(max_row_per_key(entries, entity.id, "change_id"))

    def _named_ids(self, entity: Entity) -> DataFrame:
        return self.changes[entity].select(entity.id).distinct()

    def _with_changes(self, entity: Entity, df: DataFrame) -> DataFrame:
        if entity not in self.applied:
            return df
        return apply_changes(df, self.applied[entity], entity.id)


def materialize_rows_for_keys(
    warehouse: Warehouse, table: t.Table, keys: DataFrame
) -> DataFrame:
    """Materialize the stored rows for the given distinct keys, so the table is read only once."""
    df = warehouse.read(table, among=keys)
    # Without a rebalance, the few matching rows would be written as one small file per partition.
    return materialize(df if fits_broadcast(df) else df.hint("rebalance"))


def merge_changes(warehouse: Warehouse, changes: Changes) -> None:
    """Apply changes to the staging tables, validating shipments against the merged orders."""
    batch = MergeBatch(warehouse, changes)
    map_concurrently(warehouse.spark, changes, batch.apply)
    if batch.affects_verdicts:
        applied_changes = (
            batch.applied[entity] for entity in (ORDERS, SHIPMENTS) if entity in changes
        )
        batch.focus(
            materialize(union_all(applied_changes).select("order_id").distinct())
        )
        batch.judge_shipments()


def ensure_lookup_indexes(warehouse: Warehouse, entities: Iterable[Entity]) -> None:
    """Write any missing lookup indexes, so later batches avoid scanning the staging tables."""

    def write_index(entity: Entity) -> None:
        if entity.parent != entity.id and entity.locator not in warehouse:
            warehouse.write(entity.locator, warehouse.read(entity.staged))

    map_concurrently(warehouse.spark, entities, write_index)


def with_applied_version(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return a staging table with ``applied_in``, the version that merged each row, or null."""
    versions = warehouse.read(entity.ledger).select(entity.id, "applied_in")
    return lookup_join(warehouse.read(entity.staged), versions, entity.id)
