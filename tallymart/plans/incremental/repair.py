"""Backfill customer keys in stored facts for late-arriving customers.

A refresh only rebuilds changed orders, so without this step the key would stay null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallymart.operators.joins import adaptive_lookup_join, find_unmatched
from tallymart.plans.staging.entities import CUSTOMERS
from tallymart.plans.star.dimensions import CUSTOMER
from tallymart.plans.star.facts import drop_surrogate_keys
from tallymart.plans.star.load import run_full_load
from tallymart.runtime import materialize, releasing_scratch, shuffle_cleanup
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

IS_UNLINKED = "customer_key IS NULL AND customer_id IS NOT NULL"


def add_late_arriving_customers(warehouse: Warehouse, extract: DataFrame) -> None:
    """Insert a raw extract's new customers into the dimension, leaving existing rows unchanged."""
    late_customers = find_unmatched(
        CUSTOMERS.accept(extract), warehouse.read(t.DIM_CUSTOMER), CUSTOMER.id
    )
    CUSTOMER.upsert(warehouse, CUSTOMER.derive(late_customers))


def repair_customer_keys(warehouse: Warehouse) -> None:
    """Backfill ``customer_key`` for facts whose customer has since arrived; nothing else changes.

    Fact rows retain the natural key used for the lookup, so no staging table is needed. All
    unlinked rows are replaced together, so that later reads of the table need no shuffle.
    """
    unlinked_facts = (
        warehouse.read(t.FACT_ORDER).filter(IS_UNLINKED).drop("customer_key")
    )
    customer_keys = CUSTOMER.keys(warehouse.read(t.DIM_CUSTOMER))
    with releasing_scratch(warehouse.spark), shuffle_cleanup(warehouse.spark):
        joined_facts = materialize(
            adaptive_lookup_join(unlinked_facts, customer_keys, [CUSTOMER.id], "left")
        )
        if not joined_facts.filter("customer_key IS NOT NULL").isEmpty():
            warehouse.replace_where(t.FACT_ORDER, IS_UNLINKED, joined_facts)


def late_customer_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load with the latest customer extract, add customers from the older one, and backfill keys.

    Returns the full stored fact table; ``is_repaired`` flags rows whose key was backfilled.
    """
    landing = Landing(spark, source)
    latest_landing = landing.substitute(
        {t.RAW_CUSTOMERS: landing.read(t.NEXT_CUSTOMERS)}
    )
    with run_full_load(latest_landing, target) as warehouse:
        initial_snapshot = warehouse.snapshot()
        add_late_arriving_customers(warehouse, landing.read(t.RAW_CUSTOMERS))
        repair_customer_keys(warehouse)
    facts = warehouse.read_marked(t.FACT_ORDER, "is_repaired", since=initial_snapshot)
    is_repaired = col("is_repaired") & isnotnull("customer_key")
    return drop_surrogate_keys(facts.withColumn("is_repaired", is_repaired))
