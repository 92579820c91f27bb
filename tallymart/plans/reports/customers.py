"""Customer reports: top cities, top email domains and duplicate account groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lower, trim

from tallymart.functions.text import email_domain, looks_like_email
from tallymart.operators.components import connected_components
from tallymart.operators.frames import union_with_label
from tallymart.operators.joins import lookup_join
from tallymart.operators.ranking import top_n
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing


def top_cities_and_domains(
    spark: SparkSession, source: str, cities: int = 15, domains: int = 10
) -> DataFrame:
    """Find the cities and the email domains with the most customer rows."""
    customers = Landing(spark, source).read(t.RAW_CUSTOMERS)

    def get_top_values(column: Column, limit: int) -> DataFrame:
        by_value = customers.groupBy(column.alias("ranked_value"))
        counts = by_value.agg(count("*").alias("customer_count"))
        return top_n(counts, limit, desc("customer_count"), ties=["ranked_value"])

    rankings = {
        "CITY": get_top_values(col("city"), cities),
        "EMAIL_DOMAIN": get_top_values(email_domain("email"), domains),
    }
    return union_with_label("ranking", rankings)


def group_by_shared_email(customers: DataFrame) -> DataFrame:
    """Return customer_id, group_id and group_size for ids transitively linked by shared emails.

    Each id is linked only to the lowest id with the same email. This yields the same connected
    components as linking all pairs, with one edge per row even when thousands of customers share a
    placeholder address.
    """
    valid_customers = customers.filter(
        isnotnull("customer_id") & looks_like_email("email")
    )
    emails = valid_customers.select("customer_id", lower(trim("email")).alias("email"))
    id_ranges = emails.groupBy("email").agg(
        F.min("customer_id").alias("first_id"), F.max("customer_id").alias("last_id")
    )
    edges = lookup_join(
        emails, id_ranges.filter("first_id < last_id"), "email", "inner"
    )
    components = connected_components(edges.select("customer_id", "first_id"))
    component_sizes = components.groupBy("component").count()
    return lookup_join(components, component_sizes, "component").toDF(
        "customer_id", "group_id", "group_size"
    )


def duplicate_customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the accounts from both extracts that share an email, directly or transitively."""
    landing = Landing(spark, source)
    customers = landing.read(t.RAW_CUSTOMERS).union(landing.read(t.NEXT_CUSTOMERS))
    return group_by_shared_email(customers)
