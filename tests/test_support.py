"""Tests that assert_same_rows, which most tests rely on, detects value and schema mismatches."""

import pytest

from tests.support import create_arrow_table, assert_same_rows

SCHEMA = "key int, value double, cells array<double>"
ROWS = [(1, 0.5, [1.0, None]), (2, None, [])]


def test_ignores_row_order_and_rounding_error(spark):
    assert_same_rows(
        create_arrow_table([ROWS[1], (1, 0.5 + 1e-12, [1.0, None])], SCHEMA),
        create_arrow_table(ROWS, SCHEMA),
    )


@pytest.mark.parametrize(
    ("first_row", "columns"),
    [
        ((0, 0.5, [1.0, None]), SCHEMA),
        ((1, 0.50001, [1.0, None]), SCHEMA),
        ((1, float("nan"), [1.0, None]), SCHEMA),
        ((1, 0.5, [1.0, 0.0]), SCHEMA),
        ((1, 0.5, [1.0]), SCHEMA),
        (ROWS[0], SCHEMA.replace("key int", "key bigint")),
        (ROWS[0], SCHEMA.replace("value", "other")),
    ],
)
def test_fails_on_value_or_schema_mismatch(spark, first_row, columns):
    with pytest.raises(AssertionError):
        assert_same_rows(
            create_arrow_table([first_row, ROWS[1]], columns),
            create_arrow_table(ROWS, SCHEMA),
        )
