import random
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from tallymart.operators.statistics import QUARTILES, exact_summary
from tests.support.spark import make_df


def closely(number: Decimal | float):
    return pytest.approx(float(number), rel=1e-12)


def make_grouped_values() -> dict[str | None, list[Decimal | None]]:
    rng = random.Random(3)
    cents_by_group = {
        "long tail": [int(rng.lognormvariate(9, 2)) for _ in range(1_001)],
        "around zero": [rng.randint(-300, 300) for _ in range(400)],
        "one hot value": [4_999] * 700 + [rng.randrange(10**6) for _ in range(300)],
        "far apart": [-(10**12) + 1, 10**12 - 1],
        "large and close": [10**12 - rng.randint(1, 3) for _ in range(50)],
        "single": [5],
        "only nulls": [],
        None: [1, 2, 3, 10],
    }
    return {
        name: [None, *(Decimal(cents) / 100 for cents in group)]
        for name, group in cents_by_group.items()
    }


@pytest.mark.parametrize("is_weighted", [False, True])
def test_exact_summary_matches_in_memory_reference(spark, is_weighted):
    groups = make_grouped_values()
    pairs = [(name, value) for name, values in groups.items() for value in values]
    pair_counts = (
        Counter(pairs).items() if is_weighted else [(pair, 1) for pair in pairs]
    )
    schema = "name string, value decimal(12,2), copies bigint"
    df = make_df(spark, schema, [(*pair, count) for pair, count in pair_counts])

    weight_col = "copies" if is_weighted else None
    summaries = exact_summary(df, ["name"], "value", QUARTILES, weight_col).collect()

    assert Counter(summary.name for summary in summaries) == Counter(groups.keys())
    for (
        name,
        row_count,
        value_count,
        min_value,
        max_value,
        total,
        *float_stats,
    ) in summaries:
        values = groups[name][1:]
        assert (row_count, value_count) == (len(values) + 1, len(values))
        if not values:
            assert {min_value, max_value, total, *float_stats} == {None}
            continue
        assert (min_value, max_value, total) == (min(values), max(values), sum(values))
        mean, stddev, *quartiles = float_stats
        assert mean == closely(statistics.mean(values))
        assert stddev == (
            closely(statistics.stdev(values)) if len(values) > 1 else None
        )
        expected_quartiles = np.quantile(
            np.array(values, float), list(QUARTILES.values())
        )
        assert quartiles == list(map(closely, expected_quartiles))
