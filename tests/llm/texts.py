"""Synthetic test documents and helpers for checking results."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.spark import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ña ßo".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds produce no shared phrases."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(words).rstrip()


EDGE_CASE_ROWS = [
    (-5, generate_prose(1, 120)),
    (0, None),
    (1, ""),
    (2, " \t\n"),
    (3, "One"),
    (4, "two WORDS"),
    (5, generate_prose(1, 120)),
    (6, generate_prose(2, 80)),
    (6, generate_prose(2, 80)),
    (7, generate_prose(3, 70)),
    (7, generate_prose(4, 30) + " " + generate_prose(2, 80)),
    (None, generate_prose(3, 70)),
    (None, None),
    (8, "\U0001f600 世界 é İ ▁ \x00\x00  x y <s> <|endoftext|>"),
    (9, "a" * 3000),
    (10, "ab " * 2000),
    (11, "ab " * 70 + "a" * 60),
    (2**62, generate_prose(5, 30_000) + " " + generate_prose(3, 70)),
]

# Column names that the operators use internally, plus one that requires backtick quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "variant",
    "number",
    "spans",
    "cut",
    "copy",
    "satisfies",
    "_salt",
    "a.b",
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Append ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that ``CONFLICTING_COLUMNS`` are unchanged and all column names are unique."""
    assert len(set(df.columns)) == len(df.columns)
    assert set(
        count_value_combinations(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {tuple(CONFLICTING_COLUMNS)}


def count_value_combinations(df: DataFrame, *columns) -> Counter:
    """Count the rows for each distinct combination of ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_sample_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample Parquet table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))
