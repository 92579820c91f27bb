"""The customer, date, product and warehouse dimensions."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    dayname,
    dayofmonth,
    expr,
    lit,
    month,
    monthname,
    quarter,
    when,
    year,
    zeroifnull,
)

from tallymart.functions.dates import date_key, is_weekend
from tallymart.functions.numbers import divide_half_up, money_sum
from tallymart.operators.changes import differing_rows
from tallymart.operators.numbering import surrogate_key
from tallymart.operators.ranking import max_row_per_key
from tallymart.plans.staging.load import Staging
from tallymart.plans.staging.order_lines import deduplicate_orders, deduplicate_products
from tallymart.runtime import run_concurrently
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

# Name and region of each known site, hardcoded because the source has no warehouse table.
WAREHOUSE_SITES = {
    "W1": ("North Hub", "NORTH"),
    "W2": ("South Hub", "SOUTH"),
    "W3": ("East Hub", "EAST"),
}
UNKNOWN_SITE = ("Unknown", "UNKNOWN")

# Stock above this multiple of the reorder level is overstock.
OVERSTOCK_FACTOR = 3


@dataclass(frozen=True)
class Calendar:
    """The reporting period that the date dimension covers."""

    first_day: date = date(2025, 1, 1)
    days: int = 90

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a calendar needs at least one day")

    @property
    def last_day(self) -> date:
        return self.first_day + timedelta(self.days - 1)

    def covers(self, date_column: str) -> Column:
        """Return a condition that is true when ``date_column`` falls within the period."""
        return col(date_column).between(self.first_day, self.last_day)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Generate the date dimension, with one row per day."""
        day = date_add(lit(self.first_day), col("id").cast("int"))
        return spark.range(self.days, numPartitions=1).select(
            date_key(day).alias("date_key"),
            day.alias("full_date"),
            dayofmonth(day).alias("day"),
            month(day).alias("month"),
            monthname(day).alias("month_name"),
            quarter(day).alias("quarter"),
            year(day).alias("year"),
            dayname(day).alias("day_of_week"),
            is_weekend(day).alias("is_weekend"),
        )


DEFAULT_CALENDAR = Calendar()


def customer_members(customers: DataFrame) -> DataFrame:
    """Return one row per non-null customer_id, keeping the greatest row for determinism."""
    return max_row_per_key(customers, "customer_id")


def product_members(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per non-null product_id, with stock metrics across all warehouses."""
    stock = F.sum("stock_quantity")
    reorder_level = F.sum("reorder_level")
    metrics = {
        "total_stock_quantity": (stock, 0),
        "avg_reorder_level": (divide_half_up(reorder_level, count("*")), 0),
        "warehouse_count": (count_distinct("warehouse_id"), 0),
        "is_low_stock": (stock <= reorder_level, False),
        "is_overstock": (stock > reorder_level * OVERSTOCK_FACTOR, False),
    }
    stock_by_product = inventory.groupBy("product_id").agg(
        *(metric.alias(name) for name, (metric, _) in metrics.items())
    )
    members = deduplicate_products(products)
    defaults = {name: default for name, (_, default) in metrics.items()}
    return members.join(stock_by_product.hint("merge"), "product_id", "left").fillna(
        defaults
    )


def warehouse_members(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per warehouse_id in shipments or inventory, including null."""
    warehouse_ids = shipments.select("warehouse_id").union(
        inventory.select("warehouse_id")
    )
    return with_warehouse_site(warehouse_ids.distinct())


def with_warehouse_site(df: DataFrame) -> DataFrame:
    """Add warehouse_name and region based on each row's warehouse_id."""
    site_cases = [
        when(col("warehouse_id") == warehouse_id, lit(list(site)))
        for warehouse_id, site in WAREHOUSE_SITES.items()
    ]
    site = coalesce(*site_cases, lit(list(UNKNOWN_SITE)))
    return df.withColumns({"warehouse_name": site[0], "region": site[1]})


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension with surrogate keys: attributes are overwritten without history."""

    table: t.Table
    fact_key: str
    inputs: tuple[t.Table, ...]
    derive: Callable[..., DataFrame]

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return self.table.first_column

    @property
    def id(self) -> str:
        """The natural key column."""
        return self.table.key[0]

    def members(self, staging: Staging | Warehouse) -> DataFrame:
        """Derive the dimension members from the staged tables, without surrogate keys."""
        return self.derive(*(staging.read(table) for table in self.inputs))

    def ensure(self, warehouse: Warehouse, source: str) -> DataFrame:
        """Read the stored dimension, loading it first if it is missing from the warehouse."""
        if self.table not in warehouse:
            self.load(warehouse, source)
        return warehouse.read(self.table)

    def load(self, warehouse: Warehouse, source: str | Landing) -> None:
        """Upsert members from the staged tables, computing any missing tables from landing."""
        staging = Staging(warehouse.spark, source, warehouse, verdicts=False)
        self.upsert(warehouse, self.members(staging))

    def upsert(self, warehouse: Warehouse, members: DataFrame) -> None:
        """Upsert new and changed members. Surrogate keys are stable and rows are never deleted."""
        if self.table not in warehouse:
            warehouse.write(
                self.table, members.withColumn(self.key, surrogate_key(self.id))
            )
            return
        existing = warehouse.read(self.table)
        max_key = existing.agg(zeroifnull(F.max(self.key))).scalar()
        key = coalesce(self.key, surrogate_key(self.id, after=max_key))
        changed = differing_rows(members, existing, self.id, carry=self.key)
        warehouse.upsert(self.table, changed.withColumn(self.key, key))

    def update(
        self, warehouse: Warehouse, members: DataFrame, existing: DataFrame
    ) -> None:
        """Like ``upsert``, but compare against the given ``existing`` rows to avoid a read."""
        warehouse.upsert(
            self.table, differing_rows(members, existing, self.id, carry=self.key)
        )

    def keys(self, dimension_df: DataFrame) -> DataFrame:
        """Select the natural key and the surrogate key, aliased to its fact table column name."""
        return dimension_df.select(self.id, col(self.key).alias(self.fact_key))


CUSTOMER = Dimension(
    t.DIM_CUSTOMER, "customer_key", (t.STG_CUSTOMERS,), customer_members
)
PRODUCT = Dimension(
    t.DIM_PRODUCT, "product_key", (t.STG_PRODUCTS, t.STG_INVENTORY), product_members
)
WAREHOUSE = Dimension(
    t.DIM_WAREHOUSE,
    "warehouse_key",
    (t.STG_SHIPMENTS, t.STG_INVENTORY),
    warehouse_members,
)
DIMENSIONS = (CUSTOMER, PRODUCT, WAREHOUSE)


def load_dimensions(warehouse: Warehouse, landing: Landing, calendar: Calendar) -> None:
    """Load all four dimensions, preserving existing surrogate keys and any stored dim_date."""
    tasks = [partial(dimension.load, warehouse, landing) for dimension in DIMENSIONS]
    if t.DIM_DATE not in warehouse:
        tasks.append(
            lambda: warehouse.write(t.DIM_DATE, calendar.rows(warehouse.spark))
        )
    run_concurrently(warehouse.spark, *tasks)


def dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension: one row and one surrogate key per customer."""
    return _build_dimension(spark, source, target, CUSTOMER)


def dim_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension with stock totals and flags for low stock and overstock."""
    return _build_dimension(spark, source, target, PRODUCT)


def dim_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the warehouse dimension from the distinct ids in shipments and inventory."""
    return _build_dimension(spark, source, target, WAREHOUSE)


def dim_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build the date dimension and return it with daily order counts and revenue."""
    with Warehouse(spark, target) as warehouse:
        dates = warehouse.write(t.DIM_DATE, calendar.rows(spark))
    orders = deduplicate_orders(Staging(spark, source).read(t.STG_ORDERS))
    daily_sales = orders.groupBy("order_date").agg(
        count("*").alias("order_count"), money_sum("total_amount").alias("revenue")
    )
    dates_with_sales = dates.join(
        daily_sales, expr("full_date = order_date"), "left"
    ).drop("order_date")
    return dates_with_sales.fillna(0, ["order_count", "revenue"])


def _build_dimension(
    spark: SparkSession, source: str, target: str | None, dimension: Dimension
) -> DataFrame:
    with Warehouse(spark, target) as warehouse:
        dimension.load(warehouse, source)
    return warehouse.read(dimension.table)
