"""Nearest-neighbour search by inner product, using one vantage-point tree per shard of vectors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from tallymart.llm.vantage_tree import LEAF_SIZE, VantageTree
from tallymart.runtime import materialize, get_shuffle_partitions

# 16 MB of doubles.
VALUES_PER_SHARD = 2**21
# Every tree is replicated to each query block, so blocks should not be much smaller than shards.
QUERIES_PER_BLOCK = 8192


@dataclass(frozen=True)
class VectorIndex:
    """A sharded index whose materialized ``trees`` have one row per shard and dimensionality.

    Input needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are null,
    empty or all zero, contain a null or non-finite component, or have a null id are excluded both
    as queries and as neighbours. Duplicate ids are resolved by keeping the maximum embedding.
    """

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        values_per_shard: int = VALUES_PER_SHARD,
        leaf_size: int = LEAF_SIZE,
    ) -> "VectorIndex":
        """Index all valid vectors, sharding by id so that duplicate embeddings don't cause skew."""
        num_values = vectors.agg(F.sum(array_size("embedding"))).first()[0] or 1
        num_shards = math.ceil(num_values / values_per_shard)

        def build_tree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            ids, matrix = _unpack_vectors(shard.to_struct_array().combine_chunks())
            tree = VantageTree.build(ids, matrix, leaf_size).to_bytes()
            return pa.table({"dimensions": [key[0]], "shard": [key[1]], "tree": [tree]})

        grouped = (
            _filter_valid_vectors(vectors)
            .withColumn("shard", _hash_partition_id(num_shards))
            .groupBy("dimensions", "shard")
        )
        trees = grouped.applyInArrow(
            build_tree, "dimensions int, shard bigint, tree binary"
        )
        return cls(materialize(trees), num_shards)

    def search(
        self,
        queries: DataFrame,
        count: int,
        factor: float = 1.0,
        block_size: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the ``count`` nearest neighbours of each query, excluding the query itself.

        Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
        the exact inner product in double precision, and ties go to the smaller id. If there are
        fewer than ``count`` other vectors of the same dimensionality, all are returned. The result
        is empty if there are no queries or no vectors.

        With ``factor`` 1 the search is exact. Larger values prune more aggressively, and may miss
        neighbours, in shards whose vectors all have the same norm. Other shards are always searched
        exactly.

        Queries are grouped into blocks, and each block is joined to each shard's tree once.
        """
        if count < 1 or factor < 1:
            raise ValueError("count and factor must be at least 1")
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        query_blocks = _filter_valid_vectors(queries).groupBy(
            "dimensions", _hash_partition_id(num_blocks).alias("block")
        )
        query_blocks = query_blocks.agg(
            collect_list(struct("vec_id", "embedding")).alias("queries")
        )

        def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree_bytes, block in zip(batch["tree"], batch["queries"]):
                    tree = VantageTree.from_bytes(tree_bytes.as_py())
                    neighbours = tree.search(
                        *_unpack_vectors(block.values), count, factor
                    )
                    yield pa.record_batch(
                        list(neighbours), ["query_id", "vec_id", "score"]
                    )

        join_keys = ["dimensions", "shard", "block"]
        num_partitions = min(
            num_blocks * self.shards, get_shuffle_partitions(queries.sparkSession)
        )
        trees = self.trees.withColumn(
            "block", _explode_partition_ids(num_blocks)
        ).repartition(num_partitions, *join_keys)
        query_blocks = query_blocks.withColumn(
            "shard", _explode_partition_ids(self.shards)
        ).repartition(num_partitions, *join_keys)
        candidates = trees.join(query_blocks.hint("merge"), join_keys).mapInArrow(
            search_trees, "query_id bigint, vec_id bigint, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= count).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid = typed.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    deduplicated = valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return explode(expr(f"sequence(0L, {parts - 1}L)"))


def _unpack_vectors(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    matrix = rows.field("embedding").flatten().to_numpy().reshape(len(rows), -1)
    return rows.field("vec_id").to_numpy(), matrix
