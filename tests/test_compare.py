"""Verify that ``assert_same_rows``, which most other tests rely on, detects mismatches."""

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows

ROWS = {"name": ["a", "a", None], "mean": [0.3, 0.3, 2.0]}


def test_ignores_row_order_and_floating_point_error():
    reordered = {"name": [None, "a", "a"], "mean": [2.0, 0.1 + 0.2, 0.3]}
    assert_same_rows(pa.table(ROWS), pa.table(reordered))


@pytest.mark.parametrize(
    "other",
    [
        pytest.param({"name": ["a", None], "mean": [0.3, 2.0]}, id="one copy fewer"),
        pytest.param(ROWS | {"name": ["a", "a", ""]}, id="empty text for null"),
        pytest.param(ROWS | {"mean": [0.3, 0.3, 2.000001]}, id="more than rounding"),
        pytest.param(
            ROWS | {"name": pa.array(ROWS["name"], pa.large_string())}, id="other type"
        ),
        pytest.param(dict(reversed(ROWS.items())), id="other column order"),
    ],
)
def test_detects_data_and_schema_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS), pa.table(other))
