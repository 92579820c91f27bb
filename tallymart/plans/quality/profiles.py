"""Column profiles of the raw tables: nulls, distinct values, ranges and summary statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from tallymart.functions.dates import parse_date, parse_timestamp
from tallymart.operators.frames import create_literal_df, union_with_label, union_all
from tallymart.operators.profiling import (
    approx_column_profile,
    column_profile,
    aggregate_metrics,
    sample_rows,
)
from tallymart.operators.statistics import QUARTILES, exact_summary
from tallymart.plans.staging.entities import (
    SHIPMENT_DATES,
    with_order_date,
    with_shipment_dates,
)
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

SAMPLE_SIZE = 10
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

NUMERIC_COLUMNS = {
    "total_amount": t.RAW_ORDERS,
    "price": t.RAW_PRODUCTS,
    "stock_quantity": t.RAW_INVENTORY,
    "reorder_level": t.RAW_INVENTORY,
}


def source_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count rows, nulls and distinct values in every column of the six raw tables.

    Sample rows of each table are written to the source_samples report.
    """
    landing = Landing(spark, source)
    samples = sample_rows(
        {table.name: landing.read(table) for table in t.RAW_TABLES}, SAMPLE_SIZE
    )
    with Warehouse(spark, target) as warehouse:
        warehouse.write_report("source_samples", samples)
    profiles = {
        table.name: column_profile(landing.flat(table)) for table in t.RAW_TABLES
    }
    return union_with_label("table_name", profiles)


def combined_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every raw column in one pass, with counts and numeric or date ranges.

    Values are pre-aggregated, so each distinct string is parsed only once.
    """
    landing = Landing(spark, source)
    name = col("column_name")
    value = col("column_value")
    numeric_value = when(name.isin(*NUMERIC_COLUMNS), value.try_cast("decimal(12,2)"))
    date_value = coalesce(
        when(name.isin("order_date", *SHIPMENT_DATES), parse_date(value)),
        when(
            name.isin("last_updated", "event_timestamp"),
            parse_timestamp(value).cast("date"),
        ),
    )
    weighted_sum = F.sum(numeric_value * col("row_count")).cast("double")
    range_aggs = (
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        (weighted_sum / F.sum(when(numeric_value.isNotNull(), col("row_count")))).alias(
            "avg_value"
        ),
        F.min(date_value).alias("earliest_date"),
        F.max(date_value).alias("latest_date"),
    )
    profiles = {
        table.name: column_profile(landing.flat(table), *range_aggs)
        for table in t.RAW_TABLES
    }
    return union_with_label("table_name", profiles)


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of every raw column in one scan that shuffles only sketches."""
    landing = Landing(spark, source)
    profiles = {
        table.name: approx_column_profile(landing.flat(table)) for table in t.RAW_TABLES
    }
    return union_with_label("table_name", profiles)


def numeric_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact statistics and quartiles for amounts, prices, stock and reorder levels."""
    values = union_with_label(
        "column_name", _read_numeric_values(Landing(spark, source))
    )
    placeholders = create_literal_df(
        spark, [(name,) for name in NUMERIC_COLUMNS], {"column_name": "string"}
    )
    summary = exact_summary(
        union_all([values, placeholders]), ["column_name"], "value", QUARTILES
    )
    return summary.drop("row_count")


def approx_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles of amounts, prices, stock and delivery times from small sketches."""
    landing = Landing(spark, source)
    shipments = with_shipment_dates(landing.read(t.RAW_SHIPMENTS))
    delivery_days = shipments.selectExpr(
        "datediff(delivery_date, shipment_date) AS value"
    )
    approx_quartiles = percentile_approx(
        "value", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    quartiles_col = approx_quartiles.cast("array<decimal(12,2)>").alias("found")
    summaries = {
        name: values.agg(count("value").alias("value_count"), quartiles_col)
        for name, values in {
            **_read_numeric_values(landing),
            "delivery_days": delivery_days,
        }.items()
    }
    percentiles = lit([round(quantile * 100) for quantile in QUARTILES.values()])
    quartiles = union_with_label("measure", summaries).select(
        "*", posexplode(percentiles)
    )
    return quartiles.selectExpr(
        "measure", "col AS percentile", "value_count", "get(found, pos) AS approx_value"
    )


def phone_and_name_stats(spark: SparkSession, source: str) -> DataFrame:
    """Profile phone numbers and name lengths to detect truncated and placeholder values."""
    is_numeric = col("phone").rlike(r"\A[0-9]{1,18}\z")
    customers = Landing(spark, source).read(t.RAW_CUSTOMERS)
    parsed_df = customers.withColumn(
        "number", when(is_numeric, col("phone").try_cast("bigint"))
    )
    return parsed_df.selectExpr(
        "count(number) AS numeric_phone_count",
        "min(number) AS min_phone",
        "max(number) AS max_phone",
        "avg(number) AS avg_phone",
        "min(length(phone)) AS min_phone_length",
        "max(length(phone)) AS max_phone_length",
        "min(length(customer_name)) AS min_name_length",
        "max(length(customer_name)) AS max_name_length",
        "avg(length(customer_name)) AS avg_name_length",
    )


def date_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Compute the min and max date, span and missing count of each date or timestamp column."""
    landing = Landing(spark, source)
    event_date = parse_timestamp("event_timestamp").cast("date")
    date_dfs = [
        with_order_date(landing.read(t.RAW_ORDERS)).select("order_date"),
        with_shipment_dates(landing.read(t.RAW_SHIPMENTS)).select(*SHIPMENT_DATES),
        landing.read(t.RAW_INVENTORY).select(col("last_updated").cast("date")),
        landing.events.select(event_date.alias("event_timestamp")),
    ]

    def build_metrics(column: str) -> dict[str, Column]:
        return {
            "earliest_date": F.min(column),
            "latest_date": F.max(column),
            "span_days": datediff(F.max(column), F.min(column)),
            "missing_count": count_if(isnull(column)),
        }

    return union_all(
        aggregate_metrics(
            df, "column_name", {name: build_metrics(name) for name in df.columns}
        )
        for df in date_dfs
    )


def _read_numeric_values(landing: Landing) -> dict[str, DataFrame]:
    return {
        name: landing.read(table).selectExpr(f"CAST({name} AS decimal(12,2)) AS value")
        for name, table in NUMERIC_COLUMNS.items()
    }
