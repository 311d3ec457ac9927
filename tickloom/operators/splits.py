"""Chronological train, validation and test splits for each series."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tickloom.functions.periods import UNIT_SECONDS
from tickloom.functions.text import literal
from tickloom.operators.columns import with_formulas

SPLITS = ("train", "val", "test")
DAYS_PER_MONTH = 30
ROWS_PER_DAY = {"15min": 96, "h": 24, "3h": 8, "d": 1}


@dataclass(frozen=True)
class RatioSplit:
    """Split by ratio: the first `train` fraction of a series' rows, the last `test` fraction, and validation in between."""

    train: float = 0.7
    test: float = 0.2

    def knowing(self, periods: Mapping[str, tuple[int, str]]) -> "RatioSplit":
        """Return this rule unchanged, since ratios do not depend on the frequency."""
        return self

    @property
    def ends(self) -> dict[str, str]:
        """SQL expressions for each split's exclusive end row, based on the series' `row_count`.

        The products use double arithmetic, so 70% of 720 rows is 503.
        """
        return {
            "train_end": f"floor(row_count * {self.train!r}D)",
            "val_end": f"row_count - floor(row_count * {self.test!r}D)",
            "test_end": "row_count",
        }


@dataclass(frozen=True)
class FixedSplit:
    """Split into fixed numbers of 30-day months, for the frequencies in `rows_per_day`.

    Rows after the test split are unused. A short series fills the splits in order until it runs out of rows.
    """

    train: int = 12
    val: int = 4
    test: int = 4
    rows_per_day: Mapping[str, int] = field(default_factory=ROWS_PER_DAY.copy)

    def knowing(self, periods: Mapping[str, tuple[int, str]]) -> "FixedSplit":
        """Return a copy that also supports each frequency in `periods` that divides a day evenly."""
        day_seconds = UNIT_SECONDS["d"]
        period_seconds = {
            name: count * UNIT_SECONDS[unit]
            for name, (count, unit) in periods.items()
            if unit in UNIT_SECONDS
        }
        extra_freqs = {
            name: day_seconds // seconds
            for name, seconds in period_seconds.items()
            if day_seconds % seconds == 0
        }
        return replace(self, rows_per_day={**extra_freqs, **self.rows_per_day})

    @property
    def ends(self) -> dict[str, str]:
        """SQL expressions for each split's exclusive end row, based on the series' `freq`."""
        when_clauses = " ".join(
            f"WHEN {literal(name)} THEN {rows}L"
            for name, rows in self.rows_per_day.items()
        )
        rows_per_month = f"{DAYS_PER_MONTH} * CASE freq {when_clauses} END"
        cumulative_months = (
            self.train,
            self.train + self.val,
            self.train + self.val + self.test,
        )
        return {
            f"{split}_end": f"{months} * {rows_per_month}"
            for split, months in zip(SPLITS, cumulative_months)
        }


SplitRule = RatioSplit | FixedSplit


def with_split_ranges(df: DataFrame, overlap: int) -> DataFrame:
    """Repeat each row for every `split`, adding the half-open row number range `[split_start, split_end)`.

    Validation and test start `overlap` rows early, so that their first target row has a full input window.
    """
    range_structs = ", ".join(
        f"struct({literal(split)} AS split, {start} AS split_start, {split}_end AS split_end)"
        for split, start in _split_start_exprs(overlap).items()
    )
    return df.selectExpr("*", f"inline(array({range_structs}))")


def explode_by_split(numbered_df: DataFrame, overlap: int) -> DataFrame:
    """Emit each row once per split that contains it, with its zero-based `position` in that split."""
    in_range_df = with_split_ranges(numbered_df, overlap).filter(
        "row_no >= split_start AND row_no < split_end"
    )
    return in_range_df.selectExpr(
        "* EXCEPT (split_start, split_end)", "row_no - split_start AS position"
    )


def filter_to_split(numbered_df: DataFrame, split: str, overlap: int) -> DataFrame:
    """Filter to the rows of one split, making `row_no` and the split boundaries relative to its start."""
    start = _split_start_exprs(overlap)[split]
    split_df = numbered_df.filter(f"row_no >= {start} AND row_no < {split}_end")
    index_columns = ["row_no", *(f"{name}_end" for name in SPLITS)]
    return with_formulas(
        split_df, {column: f"{column} - {start}" for column in index_columns}
    )


def _split_start_exprs(overlap: int) -> dict[str, str]:
    return dict(
        zip(
            SPLITS,
            [
                "0L",
                *(f"greatest({split}_end - {overlap}, 0L)" for split in SPLITS[:-1]),
            ],
        )
    )
