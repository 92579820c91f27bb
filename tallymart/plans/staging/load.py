"""Load the staging layer from the landing folder."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.joins import filter_by_keys
from tallymart.plans.staging.entities import (
    ENTITIES,
    LOGGED_ENTITIES,
    Entity,
    flag_shipments,
)
from tallymart.plans.staging.order_lines import (
    Catalogue,
    explode_order_lines,
    build_catalogue,
    split_into_lines,
    deduplicate_orders,
    deduplicate_products,
    with_line_count,
)
from tallymart.runtime import (
    fits_broadcast,
    map_concurrently,
    materialize,
    releasing_scratch,
    run_concurrently,
)
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

_ENTITY_BY_STAGED_TABLE = {entity.staged: entity for entity in ENTITIES}
_ORDER_TABLES = {t.STG_ORDERS, t.STG_SHIPMENTS, t.STG_ORDER_ITEMS}


class Staging:
    """Reads staged tables from ``warehouse``, computing any missing ones from a landing folder.

    Pass ``verdicts=False`` to skip shipment validation and the join with orders that it requires.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Landing,
        warehouse: Warehouse | None = None,
        verdicts: bool = True,
    ):
        self.spark = spark
        self.landing = source if isinstance(source, Landing) else Landing(spark, source)
        self._warehouse = warehouse
        self._verdicts = verdicts

    @cached_property
    def catalogue(self) -> Catalogue:
        """The numbered product catalogue used to assign products to order lines."""
        if self._is_stored(t.CATALOGUE):
            return read_catalogue(self._warehouse)
        return build_catalogue(deduplicate_products(self.read(t.STG_PRODUCTS)))

    def read(self, table: t.Table, among: DataFrame | None = None) -> DataFrame:
        """Read a staged table, optionally filtered to the distinct keys in ``among``."""
        if self._is_stored(table):
            return self._warehouse.read(table, among)
        df = self._compute(table)
        return df if among is None else filter_by_keys(df, among)

    def accepted(self, entity: Entity) -> DataFrame:
        """Return the cleaned, valid rows that the entity's staged table is computed from."""
        return entity.accept(self.landing.read(entity.raw))

    def store_missing(self, tables: Iterable[t.Table]) -> None:
        """Load any ``tables`` missing from the warehouse, resetting their changes to pending."""
        missing = {table for table in tables if not self._is_stored(table)}
        run_concurrently(
            self.spark,
            lambda: self._store(missing - _ORDER_TABLES),
            lambda: self._store_order_tables(missing & _ORDER_TABLES),
        )
        for entity in LOGGED_ENTITIES:
            if entity.staged in missing:
                self._warehouse.drop(entity.ledger, entity.locator)
                self._warehouse.rewind_streams()

    def _store_order_tables(self, tables: set[t.Table]) -> None:
        """Write orders and build the catalogue concurrently, then write the dependent tables."""
        tasks = [lambda: self._store(tables & {t.STG_ORDERS})]
        dependent_tables = tables - {t.STG_ORDERS}
        if t.STG_ORDER_ITEMS in tables:
            self._warehouse.drop(t.CATALOGUE)
            tasks.append(lambda: self.catalogue)
            dependent_tables.add(t.CATALOGUE)
        run_concurrently(self.spark, *tasks)
        self._store(dependent_tables)

    def _store(self, tables: set[t.Table]) -> None:
        map_concurrently(self.spark, tables, self._store_one)

    def _store_one(self, table: t.Table) -> None:
        df = self._compute(table)
        with releasing_scratch(self.spark):
            # Sorting a large table samples it first; materialize to avoid parsing the JSON twice.
            if table == t.STG_EVENTS and not fits_broadcast(df):
                df = materialize(df)
            self._warehouse.write(table, df)

    def _is_stored(self, table: t.Table) -> bool:
        return self._warehouse is not None and table in self._warehouse

    def _compute(self, table: t.Table) -> DataFrame:
        if table == t.CATALOGUE:
            return self.catalogue.products
        if table == t.STG_ORDER_ITEMS:
            lines = split_into_lines(
                deduplicate_orders(self.read(t.STG_ORDERS)), self.catalogue
            )
            return table.conform(lines)
        df = self.accepted(_ENTITY_BY_STAGED_TABLE[table])
        if table == t.STG_SHIPMENTS and self._verdicts:
            return flag_shipments(df, self.read(t.STG_ORDERS))
        return df


def read_catalogue(warehouse: Warehouse) -> Catalogue:
    """Read the product catalogue that was used to generate the stored order lines."""
    products = warehouse.read(t.CATALOGUE)
    return Catalogue(products, products.count())


def ensure_staged(
    spark: SparkSession, source: str, target: str | None, tables: Iterable[t.Table]
) -> Warehouse:
    """Return the warehouse after loading any of the staged ``tables`` that are missing."""
    with Warehouse(spark, target) as warehouse:
        Staging(spark, source, warehouse).store_missing(tables)
    return warehouse


def stg_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage all customers, with state, region and segment normalized."""
    return _load_staged_table(spark, source, target, t.STG_CUSTOMERS)


def stg_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the orders that have a valid date, a positive amount and a known status."""
    return _load_staged_table(spark, source, target, t.STG_ORDERS)


def stg_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage all products, with names and categories trimmed."""
    return _load_staged_table(spark, source, target, t.STG_PRODUCTS)


def stg_shipments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage all shipments, flagging those whose dates are unparseable or out of sequence."""
    return _load_staged_table(spark, source, target, t.STG_SHIPMENTS)


def stg_inventory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the inventory records that have a product_id and non-negative quantities."""
    return _load_staged_table(spark, source, target, t.STG_INVENTORY)


def stg_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Flatten JSON events and stage those with both ids, a valid timestamp and a known status."""
    return _load_staged_table(spark, source, target, t.STG_EVENTS)


def stg_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage one to three lines per order, prorating the order amount by unit price."""
    return _load_staged_table(spark, source, target, t.STG_ORDER_ITEMS)


def order_item_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Generate one to three numbered lines per order, without assigning products."""
    orders = deduplicate_orders(Staging(spark, source).read(t.STG_ORDERS))
    lines = explode_order_lines(with_line_count(orders))
    return lines.select(
        "order_item_id", "order_id", "line_number", "line_count", "total_amount"
    )


def _load_staged_table(
    spark: SparkSession, source: str, target: str | None, table: t.Table
) -> DataFrame:
    """Reload a staged table. Reloading orders also reloads stored tables that depend on them."""
    with Warehouse(spark, target) as warehouse:
        tables = {table}
        if table == t.STG_ORDERS:
            tables |= {
                order_table for order_table in _ORDER_TABLES if order_table in warehouse
            }
        warehouse.drop(*tables)
        Staging(spark, source, warehouse).store_missing(tables)
    return warehouse.read(table)
