"""Role-based access control for the warehouse: layer permissions and column masking.

This policy applies to code that serves data to users. It doesn't replace storage permissions:
anyone with access to the files can read them unmasked.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallymart.functions.text import mask_email_local_part
from tallymart.operators.frames import create_literal_df, union_with_label, union_all
from tallymart.operators.profiling import aggregate_metrics
from tallymart.plans.staging.load import Staging
from tallymart.plans.star.dimensions import CUSTOMER
from tallymart.plans.star.reconciliation import (
    VIEW_INPUTS,
    VIEW_NAME,
    build_reconciliation_view,
)
from tallymart.runtime import run_concurrently
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse

# Reports and job state contain raw rows, so they are as restricted as the raw layer.
READABLE_LAYERS = {
    "admin": (t.RAW, t.STAGED, t.CURATED, t.REPORTS, t.STATE),
    "operations": (t.STAGED, t.CURATED),
    "analyst": (t.CURATED,),
}
# "other" represents any unknown role.
AUDITED_ROLES = (*READABLE_LAYERS, "other")
CUSTOMER_TABLES = (t.RAW_CUSTOMERS, t.STG_CUSTOMERS, t.DIM_CUSTOMER)

# Placeholders for fully masked values.
MASKED_EMAIL = "********"
MASKED_PHONE = "XXX-XXX-XXXX"

_SQL_ON_FILES = "spark.sql.runSQLOnFiles"
_EXTERNAL_CODE_PATTERN = re.compile(
    r'\.(CallMethodViaReflection|TryReflect|ScriptTransformation)"'
)


class AccessDeniedError(PermissionError):
    """Raised when a role requests a table in a layer or environment it is not allowed to read."""


def can_read(role: str, layer: str, environment: str) -> bool:
    """Return whether ``role`` can read ``layer`` in ``environment``.

    Global roles such as ``analyst`` apply in every environment. Environment-scoped roles such as
    ``prod_analyst`` apply only in their own.
    """
    return layer in READABLE_LAYERS.get(role.removeprefix(f"{environment}_"), ())


def get_column_masks(table: t.Table, role: str) -> dict[str, Column]:
    """Return the masking expressions for ``role`` by column. Only the customer dimension is masked.

    Only the three global roles see any part of an email; environment-scoped roles get a full mask.
    """
    if table.name != t.DIM_CUSTOMER.name or role == "admin":
        return {}
    email = (
        mask_email_local_part("email") if role in READABLE_LAYERS else lit(MASKED_EMAIL)
    )
    return {"email": email, "phone": lit(MASKED_PHONE)}


def read_as(warehouse: Warehouse, name: str, role: str) -> DataFrame:
    """Read a table or the reconciliation view with the permissions and column masks of ``role``."""
    layer = t.CURATED if name == VIEW_NAME else warehouse.table(name).layer
    if not can_read(role, layer, warehouse.environment):
        raise AccessDeniedError(
            f"{role} may not read the {layer} layer of {warehouse.environment}"
        )
    if name == VIEW_NAME:
        return build_reconciliation_view(warehouse)
    table = warehouse.table(name)
    return warehouse.read(table).withColumns(get_column_masks(table, role))


def register_views(
    warehouse: Warehouse, role: str, only: Iterable[str] | None = None
) -> None:
    """Register a temp view for each table that ``role`` can read, and drop the views of the rest.

    Opening a table triggers a file listing, so pass the required tables in ``only``. SQL can access
    files without these views, so run user-supplied statements through ``query_as``.
    """
    names = {table.name for table in warehouse.tables}
    if all(table in warehouse for table in VIEW_INPUTS):
        names.add(VIEW_NAME)
    for name in names if only is None else names.intersection(only):
        try:
            read_as(warehouse, name, role).createOrReplaceTempView(name)
        except AccessDeniedError:
            warehouse.spark.catalog.dropTempView(name)


def query_as(warehouse: Warehouse, sql: str, role: str) -> DataFrame:
    """Run a query against the tables that ``role`` can read.

    Rejects non-query statements, and queries that read files directly or call external code.
    """
    spark = warehouse.spark
    spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    register_views(warehouse, role, only=re.findall(r"\w+", sql.lower()))
    previous_setting = spark.conf.get(_SQL_ON_FILES, "true")
    spark.conf.set(_SQL_ON_FILES, "false")
    try:
        result = spark.sql(sql)
    finally:
        spark.conf.set(_SQL_ON_FILES, previous_setting)
    if _EXTERNAL_CODE_PATTERN.search(result._jdf.queryExecution().analyzed().toJSON()):
        raise AccessDeniedError(f"{role} may not call code outside of SQL")
    return result


def ensure_customers(spark: SparkSession, source: str, target: str | None) -> Warehouse:
    """Open a warehouse and load any missing raw, staged or curated customer table."""
    with Warehouse(spark, target) as warehouse:
        staging = Staging(spark, source, warehouse)
        if t.RAW_CUSTOMERS not in warehouse:
            warehouse.attach(t.RAW_CUSTOMERS, staging.landing.path(t.RAW_CUSTOMERS))
        run_concurrently(
            spark,
            lambda: staging.store_missing([t.STG_CUSTOMERS]),
            lambda: CUSTOMER.ensure(warehouse, source),
        )
    return warehouse


def audit_access(warehouse: Warehouse, roles: Sequence[str]) -> DataFrame:
    """Report can_read per role and customer table, with row and unmasked email counts if true."""
    audits = {
        table.name: _audit_table_access(warehouse, table, roles)
        for table in CUSTOMER_TABLES
    }
    return union_with_label("table_name", audits).select(
        "role_name", "table_name", "can_read", "row_count", "clear_email_count"
    )


def masked_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    roles: Sequence[str] = AUDITED_ROLES,
) -> DataFrame:
    """Return the stored customer dimension once per role, with that role's masks applied."""
    with Warehouse(spark, target) as warehouse:
        customers = CUSTOMER.ensure(warehouse, source).drop(CUSTOMER.key)
    masked_dfs = {
        role: customers.withColumns(get_column_masks(t.DIM_CUSTOMER, role))
        for role in roles
    }
    return union_with_label("role_name", masked_dfs)


def role_layer_access(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Audit which customer tables each role can read, and how many emails it sees unmasked."""
    return audit_access(ensure_customers(spark, source, target), AUDITED_ROLES)


def _audit_table_access(
    warehouse: Warehouse, table: t.Table, roles: Sequence[str]
) -> DataFrame:
    """Try to read the table as each role, and compute counts for all allowed roles in one scan."""
    metrics_by_role, denied_rows = {}, []
    for role in roles:
        try:
            read_as(warehouse, table.name, role)
        except AccessDeniedError:
            denied_rows.append((role, False, None, None))
            continue
        visible_email = get_column_masks(table, role).get("email", col("email"))
        metrics_by_role[role] = {
            "can_read": lit(True),
            "row_count": count("*"),
            "clear_email_count": count_if(visible_email == col("email")),
        }
    count_fields = dict.fromkeys(("row_count", "clear_email_count"), "bigint")
    schema = {"role_name": "string", "can_read": "boolean", **count_fields}
    audit_dfs = [create_literal_df(warehouse.spark, denied_rows, schema)]
    if metrics_by_role:
        audit_dfs.append(
            aggregate_metrics(warehouse.read(table), "role_name", metrics_by_role)
        )
    return union_all(audit_dfs)
