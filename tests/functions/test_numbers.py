import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from tallymart.functions.numbers import divide_half_up, percent, prorate
from tests.support.compare import collect_sorted
from tests.support.spark import make_df

MAX_CENTS = 10**10 - 1


def exact_share(amount: Decimal, part: Decimal, total: Decimal) -> Decimal | None:
    if not total:
        return None
    cents = Fraction(amount) * Fraction(part) / Fraction(total) * 100
    rounded = int(abs(cents) + Fraction(1, 2))
    return (
        None
        if rounded > MAX_CENTS
        else Decimal(rounded if cents > 0 else -rounded) / 100
    )


def test_prorate_matches_exact_fraction_rounded_once(spark):
    rng = random.Random(1)
    tie_cases = [
        (1, 1, 2),
        (1, -1, 2),
        (3, 1, -2),
        (MAX_CENTS, MAX_CENTS, 2 * MAX_CENTS),
    ]
    boundary_cases = [
        (5, 5, 0),
        (MAX_CENTS, 2, 1),
        (MAX_CENTS, MAX_CENTS, 1),
        (MAX_CENTS, 1, 1),
    ]
    random_cases = [
        [rng.randrange(-9, 10 ** rng.randint(1, 10)) for _ in range(3)]
        for _ in range(500)
    ]
    df = make_df(
        spark,
        "amount decimal(10,2), part decimal(10,2), whole decimal(12,2)",
        [
            [Decimal(cents) / 100 for cents in row]
            for row in tie_cases + boundary_cases + random_cases
        ],
    )
    for *operands, share in collect_sorted(
        df.withColumn("share", prorate(*map(col, df.columns)))
    ):
        assert share == exact_share(*operands), operands


def test_divide_half_up_is_exact_beyond_double_precision(spark):
    df = make_df(spark, "a bigint, b bigint", [(0, 3), (4, 3), (5, 2), (2**62 + 1, 2)])
    quotients_df = df.select(divide_half_up(col("a"), col("b")))
    assert collect_sorted(quotients_df) == [(0,), (1,), (3,), (2**61 + 1,)]


def test_percent_rounds_half_up(spark):
    df = make_df(
        spark, "a bigint, b bigint", [(1, 20_001), (1, 20_000), (2, 3), (2**62, 2**62)]
    )
    formatted = [
        str(value)
        for (value,) in collect_sorted(df.select(percent(col("a"), col("b"))))
    ]
    assert formatted == ["0.00", "0.01", "66.67", "100.00"]
