"""Shared Spark helpers for the operators: reading texts and joining results back to input rows."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallymart.llm.arrays import chunk_slices, flatten_bytes
from tallymart.operators.joins import lookup_join
from tallymart.runtime import (
    materialize,
    shuffle_cleanup,
    session_settings,
    get_shuffle_partitions,
)

# Bytes of text per NumPy chunk. Temporary arrays are tens of times larger than the chunk.
CHUNK_BYTES = 2**20
# Each Arrow batch is held off-heap twice: while the JVM builds it and in the Python worker.
BATCH_BYTES = 2 * CHUNK_BYTES

Batches = Iterator[pa.RecordBatch]


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that passes whole texts to ``func`` as bytes, in size-bounded chunks."""

    def apply_in_chunks(texts: pa.Array, *args: pa.Array) -> pa.Array:
        chunks = chunk_slices(flatten_bytes(texts)[1], chunk_bytes)
        return pa.concat_arrays(
            [func(texts[chunk], *(arg[chunk] for arg in args)) for chunk in chunks]
        )

    udf = arrow_udf(apply_in_chunks, return_type)
    return lambda text, *args: udf(text_bytes(text), *args)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` within the context, regardless of row size."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow``, releasing unused worker memory before and after each task."""

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(run_with_cleanup, schema)


def map_groups(
    rows: DataFrame,
    group_col: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Run ``applyInArrow``, releasing unused worker memory after each group."""

    def run_with_cleanup(group: pa.Table) -> pa.Table:
        result = func(group)
        release_memory()
        return result

    return rows.groupBy(group_col).applyInArrow(run_with_cleanup, schema)


def release_memory() -> None:
    """Return freed memory to the operating system.

    Python workers are reused across tasks. Without this, the Arrow memory pool and each malloc
    arena would stay at their peak size, and a worker would hold the sum of all those peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def wrap_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns``, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_row(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by ``wrap_row``, replacing or appending those in ``results``."""
    input_cols = rows.schema["row"].dataType.names
    new_cols = [name for name in results if name not in map(str.lower, input_cols)]
    return rows.select(
        *(
            results.get(name.lower(), col("row")[name]).alias(name)
            for name in [*input_cols, *new_cols]
        )
    )


def store_step(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory and clean up their shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def compute_group_count(rows: DataFrame, total_size: int, group_size: int) -> int:
    """Return enough groups to stay within ``group_size``, at least one per shuffle partition."""
    return max(-(-total_size // group_size), get_shuffle_partitions(rows.sparkSession))


class KeyedTexts:
    """The deduplicated texts of documents with a non-null id, each with a unique key.

    ``rows`` has ``doc_id``, ``variant`` and ``text`` as bytes. If any id is duplicated, ``variant``
    is a hash of the text. Otherwise it is a constant zero, which adds no shuffle cost.
    """

    KEY = ("doc_id", "variant")

    def __init__(self, documents: DataFrame):
        self._documents = documents
        docs_with_id = documents.filter(col("doc_id").isNotNull())
        num_duplicates, self.size = docs_with_id.agg(
            count("*") - count_distinct("doc_id"),
            coalesce(F.sum(octet_length("text")), lit(0)),
        ).first()
        self._key = {
            "doc_id": col("doc_id").cast("bigint"),
            "variant": (
                xxhash64(text_bytes()) if num_duplicates else lit(0).cast("bigint")
            ),
        }
        texts = wrap_row(docs_with_id, **self._key, text=text_bytes()).drop("row")
        self.rows = texts.distinct() if num_duplicates else texts
        # When variant is constant, a join with the texts is partitioned by doc_id only.
        self._varying = self.KEY if num_duplicates else ("doc_id",)

    def grouped(self, results: DataFrame) -> GroupedData:
        """Group ``results`` by key, partitioned to match a later join with the texts."""
        return results.repartition(*self._varying).groupBy(*self.KEY)

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join the wrapped documents to ``results``, which has at most one row per key."""
        return lookup_join(wrap_row(self._documents, **self._key), results, self.KEY)
