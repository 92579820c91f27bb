"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    lit,
    spark_partition_id,
    struct,
)


def quote_columns(names: Iterable[str]) -> str:
    """Format column names as a backtick-quoted, comma-separated list for use in SQL."""
    return ", ".join(f"`{name}`" for name in names)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def union_with_label(
    label_column: str, parts: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds each one's key in ``parts``."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in parts.items()
    )


def struct_array(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array of structs with the same fields, which ``F.inline`` can explode into rows."""
    structs = [
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return array(*structs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from Python rows that can be evaluated without a Python worker."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows])
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in schema.items()
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        inline(from_json(lit(rows_json), f"array<struct<{fields_ddl}>>"))
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    Predicate pushdown inlines a column's expression into every filter pushed below it, which
    would parse the same text several times. A generator acts as a barrier to that pushdown.
    """
    return df.withColumn(name, explode(array(value)))


def sort_with_salt(df: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Sort globally, salting by input partition so that a hot sort key can span partitions."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.orderBy(*sort_columns, "_origin").drop("_origin")
