"""Edge-case input rows. All data, including the corrupted text, is synthetic."""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_arrow_table
from tickloom.plans.market import COMMON_SHARE, NO_PAR, STOCK_CERTIFICATE
from tickloom.sources.inputs import CHANNELS, SCHEMAS, input_path


def make_listing(day: date, symbol: str, **overrides) -> dict:
    defaults = {
        "name": f"Stock {symbol}",
        "par": "500",
        "shares": 1000,
        "listing_date": date(2001, 1, 2),
    }
    classification = {
        "market": "KOSPI",
        "security_type": STOCK_CERTIFICATE,
        "share_class": COMMON_SHARE,
    }
    return {"trade_date": day, "symbol": symbol} | defaults | classification | overrides


def make_bar(day: date, symbol: str, close: float, **overrides) -> dict:
    prices = {
        "open": close - 1,
        "high": close + 2,
        "low": close - 2,
        "close": close,
        "change": 1.0,
        "ret": 0.1,
    }
    activity = {"volume": 10, "traded_value": int(close * 10), "cap": int(close * 1000)}
    return {"trade_date": day, "symbol": symbol} | prices | activity | overrides


def make_seasonal_readings(
    series_id: int, timestamps: Sequence[datetime], **overrides: float | None
) -> list[dict]:
    """Generate noisy sinusoidal readings with a 24-step period; channels in `overrides` are held constant."""
    rng = np.random.default_rng(abs(series_id))
    phases = np.arange(len(timestamps))[:, None] * 2 * np.pi / 24 + rng.uniform(
        0, 6, len(CHANNELS)
    )
    values = 20 + 5 * np.sin(phases) + rng.normal(size=phases.shape)
    return [
        {"series_id": series_id, "ts": ts} | dict(zip(CHANNELS, row)) | overrides
        for ts, row in zip(timestamps, values)
    ]


def write_edge_case_inputs(sample_dir: str, output_dir: Path) -> str:
    listings, prices = _stocks()
    catalog, readings = _make_series()
    edge_case_rows = {
        "listings": listings,
        "prices": prices,
        "market_index": [
            {
                "version_ts": datetime(2030, 1, 1),
                "trade_date": date(2023, 3, 2),
                "index_name": "코스피",
            }
        ]
        * 2,
        "price_revisions": _make_revisions(),
        "statement_lines": _make_statement_lines(),
        "series_catalog": catalog,
        "series_readings": readings,
        "series_csv_lines": _make_csv_lines(),
        "forecast_points": _make_forecast_points(),
    }
    for name, schema in SCHEMAS.items():
        edge_case_table = create_arrow_table(edge_case_rows.get(name, []), schema)
        table = pa.concat_tables(
            [
                pq.read_table(input_path(sample_dir, name)).cast(
                    edge_case_table.schema
                ),
                edge_case_table,
            ]
        )
        pq.write_table(
            table.take(np.random.default_rng(0).permutation(len(table))),
            input_path(str(output_dir), name),
        )
    return str(output_dir)


def _stocks() -> tuple[list[dict], list[dict]]:
    days = list(pd.bdate_range("2023-02-01", periods=90).date)
    edge_case_pars = [
        "500\n",
        " 500",
        "+500",
        "５００",
        "0",
        "000",
        "",
        "1" * 19,
        "007",
        None,
    ]
    listings, prices = [], []
    for day_index, day in enumerate(days):
        price = 100.0 + 30 * np.sin(day_index / 4)
        listings += [
            make_listing(
                day, "FLAT", name='O\'Neil "&" Sons', par="3" if day_index < 80 else "1"
            ),
            make_listing(day, "RUINED", market="KOSDAQ" if day_index > 40 else "KOSPI"),
            make_listing(
                day,
                "HUGE",
                par="7" if day_index < 45 else "999",
                shares=(2**63 - 1) * (-1) ** day_index,
            ),
            make_listing(
                day, "ODDPAR", par=edge_case_pars[day_index % len(edge_case_pars)]
            ),
            make_listing(day, "NOPAR", par="0.5" if day_index else NO_PAR),
            make_listing(
                day, "flat ", share_class=COMMON_SHARE + " " * (day_index % 2)
            ),
            make_listing(day, "", section=""),
            make_listing(day, "NOBARS", listing_date=date(2023, 3, 15)),
        ]
        prices += [
            make_bar(
                day, "FLAT", 0.1, open=0.1, high=0.1, low=0.1, volume=0, traded_value=0
            ),
            make_bar(
                day,
                "RUINED",
                -price - 200 * (day_index == 50),
                ret={30: -100.0, 60: -150.0}.get(day_index, price / 100),
            ),
            make_bar(day, "HUGE", price, cap=0),
            make_bar(day, "ODDPAR", price),
            make_bar(day, "NOPAR", price),
            make_bar(day, "flat ", price, volume=-5, change=-0.0),
            (
                make_bar(day, "", price)
                if day_index % 37 > 3
                else {"trade_date": day, "symbol": ""}
            ),
            make_bar(day, "UNLISTED", price),
        ]
    return listings, prices


def _make_revisions() -> list[dict]:
    day = date(2023, 2, 1)
    version_ts = datetime(2024, 3, 10, 2, 30)
    return [
        {"revision_id": -1, "version_ts": version_ts}
        | make_bar(day, "flat ", 100.0, volume=-5, change=0.0),
        {"revision_id": -2, "version_ts": version_ts, "trade_date": day, "symbol": ""},
        {
            "revision_id": -3,
            "version_ts": version_ts,
            "trade_date": day,
            "symbol": "HUGE",
        },
        {"revision_id": -4, "version_ts": version_ts} | make_bar(day, "HUGE", 7.0),
        *[
            {"revision_id": -5, "version_ts": version_ts}
            | make_bar(date(1999, 12, 31), "OLD", 7.0)
        ]
        * 3,
    ]


def _make_statement_lines() -> list[tuple]:
    filing = ("made-up", "F1", "2021", "FY", "x", "y", "id")
    return [
        (datetime(2022, 1, load_day), *filing, name, detail, order, 2**63 - 1, None)
        for load_day in (1, 1, 2)
        for name, detail in (
            ("a", None),
            (None, "a"),
            ("a", ""),
            ("a", "null"),
            ("a ", ""),
            ("A", ""),
            ("", "a"),
        )
        for order in (1, None)
    ]


def _make_series() -> tuple[list[tuple], list[dict]]:
    def make_daily_range(end: str) -> pd.DatetimeIndex:
        return pd.date_range(end=end, periods=200, freq="D")

    hourly = pd.date_range(end="2024-03-09 20:00", periods=720, freq="h")
    series_by_id = {
        -1: ("y", make_seasonal_readings(-1, make_daily_range("2023-12-31 08:00"))),
        -2: ("q", make_seasonal_readings(-2, make_daily_range("2023-11-15"))),
        -3: (
            "m",
            make_seasonal_readings(-3, make_daily_range("2024-01-31 23:59:59.5")),
        ),
        -4: ("b", make_seasonal_readings(-4, make_daily_range("2024-03-09 02:30"))),
        -5: ("w", make_seasonal_readings(-5, make_daily_range("2021-01-03"))),
        -6: ("h", make_seasonal_readings(-6, hourly, load_1=0.1, load_2=None)),
        -7: ("H", make_seasonal_readings(-7, hourly[:300], temperature=0.1)),
        -8: ("h", make_seasonal_readings(-8, hourly[:96]) * 2),
        -9: ("h", make_seasonal_readings(-9, hourly[:120])),
        -10: ("h", make_seasonal_readings(-10, hourly[:1]) * 200),
        -11: (
            "h",
            make_seasonal_readings(-11, hourly[:250])
            + make_seasonal_readings(-11, hourly[250:251], temperature=None),
        ),
    }
    catalog = [(series_id, None, freq) for series_id, (freq, _) in series_by_id.items()]
    return catalog, [
        row for _, rows in series_by_id.values() for row in rows
    ] + make_seasonal_readings(-99, hourly[:200])


def _make_csv_lines() -> list[tuple]:
    files = {
        -1: [
            " date , a ,target, b\r",
            "2024-03-10 02:30:00,1,.5,-2.e+3",
            "2024-03-10 01:00:00, NaN ,,\r",
            "2024-03-10 02:30:00,9,9,9",
            "2024-03-10 03:00:00,1e999,1,1",
            "2024-03-10 03:00:00,1d,1,1",
            "2024-03-10 03:00:00,nan,1,1",
            "2024-03-10 03:00:00,\t1,1,1",
            "2024-03-10 03:00:00,1\r2,1,1",
            "2024-03-10 03:00:00,１,1,1",
            "2024-03-10 03:00:00,7,7,7\n2024-03-10 04:00:00,7,7,7",
            "2024-03-10 03:00:00,+0,1e-999,3",
            "2023-02-29 00:00:00,1,1,1",
            "2024-03-10 24:00:00,1,1,1",
            "2024-3-10 05:00:00,1,1,1",
            "2024-03-10 05:00:00,1,1,1,",
            None,
            " date , a ,target, b\r",
        ],
        -2: ["date,target", "2024-01-01 00:00:00,4"],
        -3: ["date,Target", "2024-01-01 00:00:00,4"],
        -4: ["date,target,a,a", "2024-01-01 00:00:00,4,4,4"],
        -5: ["date,target,", "2024-01-01 00:00:00,4,4"],
        -6: [None, "date,target", "2024-01-01 00:00:00,4"],
        -7: ["date,target"],
        -9: ["date,target", "2024-01-01 00:00:00,4"],
        -10: ["\ufeffdate,target", "2024-01-01 00:00:00,4"],
    }
    rows = [
        (file_id, line_number, line)
        for file_id, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    out_of_sequence_rows = [
        (-9, 0, "2024-01-01 00:00:00,5"),
        (-9, -20_000, "junk"),
        (-9, 10_000, "\ufeff2024-01-02 00:00:00,6"),
    ]
    return [
        *rows,
        *out_of_sequence_rows,
        (-8, 2, "date,target"),
        (-8, 3, "2024-01-01 00:00:00,4"),
    ]


def _make_forecast_points() -> list[tuple]:
    return [
        (
            run_id,
            series_id,
            split,
            datetime(2024, 3, 10, hour, 30),
            step,
            channel,
            pred,
            actual,
        )
        for run_id in ("run", "Run", "run ", "", "007", "a/b=c%20*", "가" * 300)
        for series_id, split, channel in (
            (-6, "val", "load_1"),
            (-6, "Test", "load_2"),
            (-500, "val", "unknown"),
        )
        for hour in range(3)
        for step, pred, actual in (
            (1, hour + 1.0, hour + 1.0),
            (3, 0.1, float(hour)),
            (7, None, 1.0),
        )
    ]
