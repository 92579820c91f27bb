"""Table profiling: row counts, samples, cardinality, value frequencies and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
)

from tallymart.functions.numbers import percent
from tallymart.operators.frames import create_literal_df, struct_array, union_with_label
from tallymart.runtime import map_concurrently

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def row_counts(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name in ``label_col`` and its row_count, including empty tables."""
    row_count = count("*").alias("row_count")
    return union_with_label(
        label_col, {name: df.agg(row_count) for name, df in tables.items()}
    )


def count_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the row_count of each group."""
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"))


def sample_rows(tables: Mapping[str, DataFrame], n: int) -> DataFrame:
    """Return table_name and sample_row (JSON) for the first ``n`` rows found in each table."""
    spark = next(iter(tables.values())).sparkSession
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    # ``take`` stops scanning once it has enough rows; writing a ``limit`` opens every partition.
    collected = map_concurrently(
        spark, tables, lambda name: tables[name].select(row_json).take(n)
    )
    samples = [(name, row[0]) for name, rows in collected.items() for row in rows]
    return create_literal_df(
        spark, samples, {"table_name": "string", "sample_row": "string"}
    )


def aggregate_metrics(
    df: DataFrame, label_col: str, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of aggregates per ``metrics`` entry, named in ``label_col``, in one scan."""
    results = struct_array(
        {label_col: lit(name), **aggregates} for name, aggregates in metrics.items()
    )
    return df.agg(results.alias("results")).select(inline("results"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return column_name, column_value (as a string) and row_count per value, including null."""
    values = array(*(col(name).cast("string") for name in columns))
    unpivoted = df.select(posexplode(values).alias("position", "column_value"))
    name = lit(list(columns))[col("position")].alias("column_name")
    return count_by(unpivoted, "position", "column_value").select(
        name, "column_value", "row_count"
    )


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's percentage of all rows in ``pct``."""
    total = df.agg(count("*")).scalar()
    counts = value_counts(df, columns).withColumn("_total", total)
    return counts.withColumn("pct", percent(col("row_count"), col("_total"))).drop(
        "_total"
    )


def column_profile(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return column_name, row_count, null_count and the exact distinct_count of every column.

    ``extra_aggregates`` are evaluated over each column's ``value_counts``.
    """
    counts = value_counts(df, df.columns)
    zero_counts = [(name, None, 0) for name in df.columns]
    counts = counts.union(
        create_literal_df(df.sparkSession, zero_counts, dict(counts.dtypes))
    )
    return counts.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        expr("sum(if(column_value IS NULL, row_count, 0))").alias("null_count"),
        count("column_value").alias("distinct_count"),
        *extra_aggregates,
    )


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Return column_name, the exact value_count and approx_distinct (HyperLogLog) per column."""

    def build_metrics(name: str) -> dict[str, Column]:
        # Hash the values first: the sketch supports few types and ignores empty strings.
        hashed = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        estimate = expr(f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))")
        return {"value_count": count(name), "approx_distinct": estimate}

    return aggregate_metrics(
        df, "column_name", {name: build_metrics(name) for name in df.columns}
    )
