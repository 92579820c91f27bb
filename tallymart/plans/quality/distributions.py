"""Value distributions of the raw tables.

Values are case- and whitespace-sensitive, and null is counted as its own value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from tallymart.functions.dates import parse_date
from tallymart.functions.rules import first_matching_label
from tallymart.operators.frames import union_with_label
from tallymart.operators.profiling import count_by, value_distribution
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing

CATEGORICAL_COLUMNS = {
    t.RAW_CUSTOMERS: ("customer_segment", "region", "state"),
    t.RAW_PRODUCTS: ("category", "sub_category"),
    t.RAW_ORDERS: ("order_status", "payment_method", "channel"),
    t.RAW_SHIPMENTS: ("shipment_status", "warehouse_id"),
}
RELATED_COLUMNS = {
    t.RAW_CUSTOMERS: ("region", "customer_segment"),
    t.RAW_PRODUCTS: ("category", "sub_category"),
    t.RAW_ORDERS: ("channel", "order_status"),
    t.RAW_SHIPMENTS: ("warehouse_id", "shipment_status"),
    t.RAW_EVENTS: ("event_type", "event_status"),
}
# Business-defined histogram buckets: column -> (table, labelled ranges, default label).
# The default bucket includes nulls and values between two ranges, such as an amount of 499.50.
BUCKETS = {
    "stock_quantity": (
        t.RAW_INVENTORY,
        {
            "0-50": "BETWEEN 0 AND 50",
            "51-100": "BETWEEN 51 AND 100",
            "101-200": "BETWEEN 101 AND 200",
            "201-500": "BETWEEN 201 AND 500",
        },
        "500+",
    ),
    "total_amount": (
        t.RAW_ORDERS,
        {
            "Under 100": "< 100",
            "100-499": "BETWEEN 100 AND 499",
            "500-999": "BETWEEN 500 AND 999",
            "1000-4999": "BETWEEN 1000 AND 4999",
        },
        "5000+",
    ),
    "price": (
        t.RAW_PRODUCTS,
        {
            "Under 50": "< 50",
            "50-99": "BETWEEN 50 AND 99",
            "100-249": "BETWEEN 100 AND 249",
            "250-499": "BETWEEN 250 AND 499",
            "500-999": "BETWEEN 500 AND 999",
        },
        "1000+",
    ),
}


def value_distributions(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and share of table rows for each value of the categorical columns."""
    landing = Landing(spark, source)
    distributions = {
        table.name: value_distribution(landing.read(table), columns)
        for table, columns in CATEGORICAL_COLUMNS.items()
    }
    return union_with_label("table_name", distributions)


def crosstabs(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows per pair of values of each table's two related columns."""
    landing = Landing(spark, source)
    pairs = {
        table.name: landing.flat(table)
        .select(*columns)
        .toDF("first_value", "second_value")
        for table, columns in RELATED_COLUMNS.items()
    }
    return count_by(
        union_with_label("table_name", pairs),
        "table_name",
        "first_value",
        "second_value",
    )


def value_histograms(
    spark: SparkSession, source: str, half_open: bool = False
) -> DataFrame:
    """Count stock levels, order amounts and prices in the fixed business buckets.

    With ``half_open``, each range extends to the start of the next, and nulls and negative stock
    go to a null bucket, so the last bucket contains only high values.
    """
    landing = Landing(spark, source)
    bucketed = {}
    for column, (table, ranges, default_label) in BUCKETS.items():
        value_expr = f"floor({column})" if half_open else column
        conditions = {
            label: expr(f"{value_expr} {predicate}")
            for label, predicate in ranges.items()
        }
        conditions[default_label] = expr(f"{column} > 0" if half_open else "true")
        bucketed[column] = landing.read(table).select(
            first_matching_label(conditions).alias("bucket")
        )
    return count_by(union_with_label("column_name", bucketed), "column_name", "bucket")


def activity_trends(spark: SparkSession, source: str) -> DataFrame:
    """Count shipments per month and inventory updates per day."""
    landing = Landing(spark, source)
    # Pre-aggregate by date string so only a few hundred values are parsed instead of every row.
    shipments = count_by(landing.read(t.RAW_SHIPMENTS), "shipment_date")
    month = trunc(parse_date("shipment_date"), "month").alias("period_start")
    day = col("last_updated").cast("date").alias("period_start")
    series = {
        "shipments_by_month": shipments.groupBy(month).agg(
            F.sum("row_count").alias("row_count")
        ),
        "inventory_updates_by_day": count_by(landing.read(t.RAW_INVENTORY), day),
    }
    return union_with_label("series", series)
