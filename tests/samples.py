"""Synthetic input tables for the tests."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
FIRST_FRIDAY = date(2020, 12, 4)
BIG_ID = 2**53 + 1

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}

# Synthetic CSV files, deliberately malformed for testing.
EDGE_CASE_FILES = [
    (
        1,
        "train",
        "Store,Dept,Date,Weekly_Sales,IsHoliday\r1,2,2021-01-01,10.5,TRUE\r1,2,,NA,false",
    ),
    (
        2,
        "train",
        "\ufeff\n\rIsHoliday,Date,Weekly_Sales,Dept,Store\r\ntrue,2021-01-01,-3,2,1\r\n",
    ),
    (
        3,
        "train",
        'Store, Dept ,"Date",Weekly_Sales,IsHoliday,Note,Store\n'
        '"1"," 3 ",2021-01-08T23:59:00+09:00,+.5,False,"a, ""b"" 棚",x\n'
        "1,3,2021-01-08 00:00:00,.5,True\n"
        "1,3,2021-02-30,1,false\n1,3,06/11/2020,1,false\n1,3,0000-01-01,1,false\n"
        "1,3,2021-1-8,1,false\n1,3,2021-01-15,1e999,false\n1,3,2021-01-15,inf,false\n"
        "1,3,2021-01-15,1.5d,false\n1,3,2021-01-15,1e3,false\n1.0,3,2021-01-15,1,false\n"
        "9223372036854775808,3,2021-01-15,1,false\n+9223372036854775807,-3,2021-01-15,1,false\n"
        '1,3,2021-01-22,1,yes\n1,3,2021-01-22,1,"false\n1,3,2021-01-22,1,false,a"b\n'
        '1,3,2021-01-22,1,false,"a"b\n1,3,2021-01-29,1,false,,,\n1,3\n \n,\n\n'
        'Store, Dept ,"Date",Weekly_Sales,IsHoliday,Note,Store\n'
        f'1,4,2021-01-29,7,false,"{"long, ""x"" " * 20_000}"',
    ),
    (
        4,
        "train",
        "Store,Dept,Date,Weekly_Sales,IsHoliday\r1,2,2021-01-01,10.5,TRUE\r1,2,,NA,false",
    ),
    (
        5,
        "test",
        "Store,Dept,Date,Weekly_Sales,IsHoliday\r1,2,2021-01-01,10.5,TRUE\r1,2,,NA,false",
    ),
    (
        6,
        "stores",
        'Store,Type,Size\n1," A ",2147483647\n2,N/A,2147483648\n3,"Ｂ,""",null\n4,nan',
    ),
    (7, "stores", "Type\nType\nType"),
    (8, "features", "store,Date,CPI\n1,NaN,1.\n1,N/A,x"),
    (9, "features", None),
    (10, "features", ""),
    (11, "features", ""),
    (12, "test", "Store,Dept,Date,IsHoliday"),
    (13, "test", "\ufeff"),
    (14, "Train", "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,2,2021-01-01,99,true"),
    (15, "9-train", "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,2,2021-01-01,98,true"),
    (16, "", "Store\n5"),
    (-17, "../a b+c%41*:é", "Store\n6"),
    (BIG_ID, "quarantine", 'Store,"Date\n7'),
]


def friday(week: int) -> date:
    """Return the date ``week`` weeks after ``FIRST_FRIDAY``."""
    return FIRST_FRIDAY + timedelta(weeks=week)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after midnight UTC on ``FIRST_FRIDAY``."""
    return datetime(2020, 12, 4, tzinfo=UTC) + timedelta(hours=hours)


def arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in the column order of the named input table."""
    fields = [field.split() for field in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, name: str, rows=()):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many nulls, ties, duplicates and unmatched join keys."""
    choice = random.Random(seed).choice
    stores = [2, 10, 10, 33, BIG_ID, -5, None]
    depts = [1, 2, 10, 10, BIG_ID, None]
    past_dates = [
        *map(friday, (-52, -51, 0, 1, 4, 5, 9)),
        friday(1) + timedelta(days=3),
        None,
    ]
    future_dates = [*map(friday, (9, 10, 11, 12, 70)), None]
    holiday_flags = [False] * 7 + [True, None]
    amounts = [*(n * 12.25 for n in range(-2, 20)), 0.0, 1e9, NAN, INF, -INF, None]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rows[::7]

    def sample_key(store_ids, dept_ids, dates) -> tuple:
        return choice(store_ids), choice(dept_ids), choice(dates)

    new_stores = [*stores[1:], 77]
    new_depts = [*depts, 5]
    return {
        "stores": [
            (2, "A+", 900),
            (10, "a", 300),
            (BIG_ID, "Ｂ", None),
            (-5, "", 0),
            (77, "0", 999),
        ],
        "sales_history": add_duplicates(
            [
                (
                    *sample_key(stores, depts, past_dates),
                    choice(amounts),
                    choice(holiday_flags),
                )
                for _ in range(220)
            ]
        ),
        "forecast_requests": add_duplicates(
            [
                (
                    *sample_key(new_stores, new_depts, future_dates),
                    choice(holiday_flags),
                )
                for _ in range(70)
            ]
        ),
        "store_covariates": add_duplicates(
            [
                (
                    choice(stores),
                    choice(past_dates + future_dates),
                    *(choice(amounts) for _ in range(4)),
                    choice(holiday_flags),
                )
                for _ in range(150)
            ]
        ),
        "sales_reports": add_duplicates(
            [
                (
                    report_id,
                    *sample_key(
                        new_stores, new_depts, past_dates[3:] + future_dates[:2]
                    ),
                    choice(amounts),
                    choice(holiday_flags),
                    timestamp_at(choice([-500_000.5, 0, 23.9, 24, 900, 1700])),
                )
                for report_id in range(150)
            ]
        ),
        "issued_forecasts": add_duplicates(
            [
                (
                    *sample_key(stores[:-1], depts[:-1], past_dates[2:-1]),
                    choice(holiday_flags[:-1]),
                    choice([friday(-2), friday(0), friday(3) + timedelta(days=3)]),
                    choice(amounts),
                    choice(amounts),
                )
                for _ in range(200)
            ]
        ),
        "tuning_trials": add_duplicates(
            [
                (
                    run_id,
                    family,
                    trial_no,
                    3,
                    0.05,
                    4,
                    choice([10, None]),
                    0.9,
                    0.8,
                    score,
                )
                for run_id, scores in (
                    (1, [3.0, 3.0, 5.0, NAN, None]),
                    (BIG_ID, [NAN, -INF, None]),
                )
                for family in ("depthwise", "leaf_budget", "Depthwise")
                for trial_no in (-1, 0, 1, 2, 7, 49, 50, 20_000, 40_000)
                for score in [choice(scores)]
            ]
        ),
        "csv_files": EDGE_CASE_FILES,
    }


def synthetic_sales_amount(store: int, dept: int, day: date) -> float:
    """Return the noise-free sales amount used by :func:`synthetic_tables`."""
    seasonality = 300 * math.sin(2 * math.pi * day.isocalendar().week / 52)
    return 1000 * store + 400 * dept + 2000 * _is_holiday(day) + seasonality


def _is_holiday(day: date) -> bool:
    return day.isocalendar().week in (6, 36, 47, 52)


def synthetic_tables(n_weeks: int = 104) -> dict[str, list[tuple]]:
    """Generate deterministic sales for 6 stores x 4 departments and a 26-week forecast horizon."""
    week_dates = [friday(week) for week in range(n_weeks + 26)]
    series_keys = [(store, dept) for store in range(1, 7) for dept in range(1, 5)]
    return {
        "stores": [(store, "ABC"[store % 3], 30_000 * store) for store in range(1, 7)],
        "sales_history": [
            (
                store,
                dept,
                day,
                synthetic_sales_amount(store, dept, day),
                _is_holiday(day),
            )
            for store, dept in series_keys
            for day in week_dates[:n_weeks]
        ],
        "forecast_requests": [
            (store, dept, day, _is_holiday(day))
            for store, dept in series_keys
            for day in week_dates[n_weeks:]
        ],
        "store_covariates": [
            (
                store,
                day,
                40.0 + day.month,
                3.0,
                200.0 if week % 9 else None,
                None,
                _is_holiday(day),
            )
            for store in range(1, 7)
            for week, day in enumerate(week_dates)
        ],
    }
