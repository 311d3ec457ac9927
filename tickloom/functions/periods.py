"""SQL expressions for the calendar features and future timestamps of a time series, based on its frequency.

Timestamps are timezone-naive and are used without conversion.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from tickloom.functions.text import literal

_DAILY_CALENDAR_FIELDS = ("month({ts})", "dayofmonth({ts})", "weekday({ts})")

# Integer calendar features per unit: year, month, week, day, business day, hour and minute. Monday is weekday 0.
CALENDAR_FIELDS = {
    "y": (),
    "m": ("month({ts})",),
    "w": ("month({ts})",),
    "d": _DAILY_CALENDAR_FIELDS,
    "b": _DAILY_CALENDAR_FIELDS,
    "h": (*_DAILY_CALENDAR_FIELDS, "hour({ts})"),
    "t": (*_DAILY_CALENDAR_FIELDS, "hour({ts})", "int(minute({ts}) div 15)"),
}

_DAILY_SCALED_FIELDS = (
    "weekday({ts}) / 6",
    "(dayofmonth({ts}) - 1) / 30",
    "(dayofyear({ts}) - 1) / 365",
)

# Calendar features per unit, scaled to [0, 1]. Quarters and seconds have no integer equivalent.
SCALED_FIELDS = {
    "y": (),
    "q": ("(month({ts}) - 1) / 11",),
    "m": ("(month({ts}) - 1) / 11",),
    "w": ("(dayofmonth({ts}) - 1) / 30", "(weekofyear({ts}) - 1) / 52"),
    "d": _DAILY_SCALED_FIELDS,
    "b": _DAILY_SCALED_FIELDS,
    "h": ("hour({ts}) / 23", *_DAILY_SCALED_FIELDS),
    "t": ("minute({ts}) / 59", "hour({ts}) / 23", *_DAILY_SCALED_FIELDS),
    "s": (
        "second({ts}) / 59",
        "minute({ts}) / 59",
        "hour({ts}) / 23",
        *_DAILY_SCALED_FIELDS,
    ),
}

UNIT_SECONDS = {"s": 1, "t": 60, "h": 3600, "d": 86400}
# Units anchored to the last day of a calendar period, mapped to (period name, length in months).
PERIOD_END_UNITS = {"m": ("month", 1), "q": ("quarter", 3), "y": ("year", 12)}

COMMON_FREQUENCIES = {
    **{unit: (1, unit) for unit in SCALED_FIELDS},
    "15min": (15, "t"),
    "3h": (3, "h"),
}


@dataclass(frozen=True)
class Frequencies:
    """Maps a catalog's frequency names to (multiple, unit) and builds frequency-dependent SQL expressions.

    The expressions read the frequency name from the `freq` column and evaluate to null if it is unknown.
    """

    periods: Mapping[str, tuple[int, str]] = field(
        default_factory=COMMON_FREQUENCIES.copy
    )

    def including(self, names: Sequence[str]) -> "Frequencies":
        """Return a copy with extra frequencies, each a unit with an optional multiple, e.g. `30min`, `6h` or `2w`."""
        return Frequencies(
            {**self.periods, **{name: _parse_frequency(name) for name in names}}
        )

    def with_fields(self, scaled: bool = True) -> list[str]:
        """Return the frequency names that support scaled calendar features, or integer ones if `scaled` is false."""
        return [
            name
            for name, (_, unit) in self.periods.items()
            if scaled or unit in CALENDAR_FIELDS
        ]

    def fields(self, ts: str, scaled: bool = True) -> str:
        """Build an array of calendar features, either scaled to [-0.5, 0.5] or as integers."""

        def build_features_expr(_: int, unit: str) -> str:
            if scaled:
                return _build_array_expr(
                    [f"{fraction} - 0.5D" for fraction in SCALED_FIELDS[unit]],
                    ts,
                    "double",
                )
            return (
                _build_array_expr(CALENDAR_FIELDS[unit], ts, "int")
                if unit in CALENDAR_FIELDS
                else "NULL"
            )

        return self._by_name(build_features_expr)

    def fields_or_none(self, ts: str) -> str:
        """Return the scaled calendar features, or an empty array if the frequency is unknown."""
        return f"coalesce({self.fields(ts)}, array())"

    def later(self, ts: str, steps: str) -> str:
        """Advance `ts` by `steps` (at least 1) periods, preserving the time of day for periods of a day or longer.

        If `ts` falls between anchor dates (e.g. a Saturday for business days), the first unit rolls to the next anchor.
        """

        def build_offset_expr(multiple: int, unit: str) -> str:
            num_units = f"({multiple} * {steps})"
            if unit in UNIT_SECONDS:
                return (
                    f"timestampadd(SECOND, {UNIT_SECONDS[unit]}L * {num_units}, {ts})"
                )
            return (
                f"timestampadd(DAY, {_days_to_period_end(ts, num_units, unit)}, {ts})"
            )

        return self._by_name(build_offset_expr)

    def _by_name(self, build_expr: Callable[[int, str], str]) -> str:
        branches = " ".join(
            f"WHEN {literal(name)} THEN {build_expr(*period)}"
            for name, period in self.periods.items()
        )
        return f"(CASE freq {branches} END)"


def _parse_frequency(name: str) -> tuple[int, str]:
    if not (
        match := re.fullmatch(
            rf"([1-9][0-9]*)?(min|{'|'.join(SCALED_FIELDS)})", name.lower()
        )
    ):
        raise ValueError(
            f"{name!r} is not a multiple of min, {', '.join(SCALED_FIELDS)}."
        )
    return int(match[1] or 1), "t" if match[2] == "min" else match[2]


def _build_array_expr(
    field_templates: Sequence[str], ts: str, element_type: str
) -> str:
    return f"cast(array({', '.join(field_templates).format(ts=ts)}) AS array<{element_type}>)"


def _days_to_period_end(ts: str, num_units: str, unit: str) -> str:
    if unit == "b":
        business_days = f"(least(weekday({ts}), 4) + {num_units})"
        return f"({business_days} div 5) * 7 + {business_days} % 5 - weekday({ts})"
    if unit == "w":
        return f"7 * {num_units} - (weekday({ts}) + 1) % 7"
    period, months = PERIOD_END_UNITS[unit]
    next_day = f"date_add(date({ts}), 1)"
    return f"datediff(add_months(trunc({next_day}, '{period}'), {months} * {num_units}), {next_day})"
