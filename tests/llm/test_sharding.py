import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymart.llm.queries import shuffled_shards
from tallymart.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    count_value_combinations,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_invertible_for_any_size(size):
    permutation = Permutation(size, seed=-3)
    row_numbers = np.arange(size)
    positions = permutation.positions(row_numbers)
    assert (
        sorted(positions) == list(row_numbers) == list(permutation.numbers(positions))
    )


def test_permutation_is_pseudorandom_and_seed_dependent():
    row_numbers = np.arange(20_000)
    first, second = (
        Permutation(len(row_numbers), seed).positions(row_numbers) for seed in (0, 1)
    )
    for other in (row_numbers, second, np.roll(first, 1)):
        assert abs(np.corrcoef(first, other)[0, 1]) < 0.03


def test_large_permutation_supports_random_access():
    permutation = Permutation(10**13)
    row_numbers = [0, 10**13 - 1]
    assert (
        permutation.numbers(permutation.positions(row_numbers)).tolist() == row_numbers
    )
    with pytest.raises(ValueError, match="below"):
        permutation.positions([10**13])


def test_sample_shards_and_slots_are_derived_from_row_numbers(spark, sample):
    rows = sorted((doc_id, text.encode()) for doc_id, text in read_sample_rows(sample))
    positions = Permutation(len(rows)).positions(range(len(rows))).tolist()
    assert count_value_combinations(shuffled_shards(spark, sample)) == Counter(
        (
            doc_id,
            len(text) + 16,
            zlib.crc32(text),
            "rows",
            position % 40,
            position // 40,
            None,
        )
        for (doc_id, text), position in zip(rows, positions)
    )


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(odd):
    first_df, second_df = (
        assign_shards(
            with_conflicting_columns(odd, "shard").repartition(num_partitions), 4
        )
        for num_partitions in (1, 5)
    )
    assert count_value_combinations(first_df) == count_value_combinations(second_df)
    assert count_value_combinations(first_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    )
    assert count_value_combinations(first_df, "slot", "shard") == Counter(
        divmod(position, 4) for position in range(len(EDGE_CASE_ROWS))
    )
    assert_conflicting_columns_preserved(first_df)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(90), 3, key="id"), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_assign_shards_handles_empty_input(nothing):
    assert assign_shards(nothing, 3).collect() == []
