"""A small synthetic dataset of edge-case values and malformed CSV lines.

Values are drawn from short lists to force duplicate keys and ties across multiple sort columns.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tests.support.tables import UNLISTED, ZONES, raw_rows
from tripflow.feeds import FEEDS, FHV, GREEN, YELLOW
from tripflow.sources.csv_lines import VALUE_COLUMNS

MONTHS = [
    date(*month, 1)
    for month in [
        (2019, 1),
        (2019, 2),
        (2019, 3),
        (2019, 11),
        (2020, 1),
        (2021, 1),
        (2021, 2),
    ]
]

# Day, month and year boundaries, both DST transitions, and implausible timestamps.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in [
        "2019-01-01 00:00:00",
        "2019-01-15 23:59:59",
        "2019-01-31 23:45:00",
        "2019-02-28 23:59:59",
        "2019-03-10 01:55:00",
        "2019-03-10 02:30:00",
        "2019-03-31 23:59:59",
        "2019-11-03 01:30:00",
        "2019-12-31 23:59:59",
        "2020-01-17 23:55:00",
        "2021-01-31 23:55:00",
        "1969-12-31 23:55:00",
        "2041-06-17 12:00:00",
        "0001-01-01 00:01:00",
        "1582-10-10 12:00:00",
        "9999-12-28 00:00:00",
    ]
]
OFFSETS = [0, 0, 1, 299, 300, 301, 601, 1800, 2401, 4202, 6002]
DURATIONS = [1, 90, 300, 450, 900, 21_600, 21_601, 0, -60, 200_000]

TYPICAL_NUMBERS = [0.0, 0.5, 2.0, 2.5, 10.0, 12.3, 0.1 + 0.2]
EDGE_CASE_NUMBERS = [
    *(math.nan, math.inf, -math.inf, 1e30, -0.0, -10.0, -2.5),
    *(0.1234567895, 2.000000001, 4e-10, 200.0, 200.000000001, 123456789012.345),
]
BASES = [
    "B1",
    "b1",
    " B1 ",
    "B2",
    "B03",
    "C4",
    "D5",
    "",
    "N/A",
    "Ｂ1",
    "B1 ",
    'x,"y"',
    "ß1",
]
VALUES_BY_COLUMN = {
    "vendorid": [1, 1, 2, 2, 4, 5, 6, -1],
    "ratecodeid": [1, 1, 1, 2, 99],
    "pickup_locationid": [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, UNLISTED, 2**53 + 1],
    "dropoff_locationid": [1, 1, 2, 2, 2, 2, 2, 3, 4, 5, 6, 7, 8] * 4 + [UNLISTED],
    "passenger_count": [0, 1, 2, 3, -999_999],
    "trip_type": [1, 2],
    "payment_type": [1, 1, 1, 1, 2, 3, 4, 5, 6, 0, 7],
    "sr_flag": [0, 1, 2, None, None],
    "store_and_fwd_flag": ["N", "Y", "n", " N", "", "￮", "\U0001f695"],
    "dispatching_base_num": BASES,
    "affiliated_base_num": [*BASES, "remark " * 300],
}
EDGE_CASE_FIELDS = [
    *(
        "2.5",
        "2.",
        ".0",
        "-.50",
        "+007",
        "1e3",
        "NaN",
        " 1",
        "1 ",
        ".",
        "-",
        "١",
        "1 ",
        '""',
    ),
    *(
        "9223372036854775808",
        "0" * 50 + "1",
        "3." + "0" * 50,
        "1.2.3",
        'a"b',
        '"open',
        '"a"b',
    ),
    *(
        "2019-02-30 00:00:00",
        "2019-01-01 24:00:00",
        "2019-01-01 00:00:60",
        "2019-1-1 0:0:0",
    ),
    *(
        "0000-01-01 00:00:00",
        "2019-01-01T00:00:00",
        "2019-01-01",
        "2020-02-29 23:59:59",
    ),
]


def awkward_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        feed.table: raw_rows(feed, generate_edge_case_trips(rng, 500)) for feed in FEEDS
    }
    files, lines = _deliveries(rng)
    return {**tables, "taxi_zones": ZONES, "csv_files": files, "csv_lines": lines}


def generate_edge_case_trips(rng: random.Random, count: int) -> list[dict]:
    """Generate random trips, including reversals and exact, cross-file and near duplicates."""
    trips = [_random_trip(rng)]
    while len(trips) < count:
        new = _random_trip(rng)
        existing = rng.choice(trips)
        column = rng.choice(list(new))
        reversal = {"total_amount": -(existing["total_amount"] or 0)}
        overrides = [
            {},
            reversal,
            {"file_month": new["file_month"]},
            {column: new[column]},
        ]
        trips.append(new if rng.random() < 0.6 else existing | rng.choice(overrides))
    return trips


def _random_trip(rng: random.Random) -> dict:
    pickup = rng.choice(TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSETS))
    values = {
        name: rng.choice(choices) for name, choices in VALUES_BY_COLUMN.items()
    } | {
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(seconds=rng.choice(DURATIONS)),
    }
    for name, data_type in VALUE_COLUMNS.items():
        if data_type == "double":
            values[name] = rng.choice(
                TYPICAL_NUMBERS if rng.random() < 0.8 else EDGE_CASE_NUMBERS
            )
    with_nulls = {
        name: None if rng.random() < 0.05 else value for name, value in values.items()
    }
    return with_nulls | {"file_month": rng.choice(MONTHS)}


def _deliveries(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate file and line rows, including redeliveries (one empty) and an orphaned line."""
    file_specs = [
        *[(GREEN, MONTHS[0], 60), (GREEN, MONTHS[0], 80), (GREEN, MONTHS[1], 0)],
        *[(YELLOW, MONTHS[5], 50), (YELLOW, MONTHS[5], 260), (YELLOW, MONTHS[2], 70)],
        *[
            (FHV, MONTHS[0], 90),
            (FHV, MONTHS[1], 40),
            (FHV, MONTHS[1], 0),
            (FHV, MONTHS[4], 30),
        ],
    ]
    trips = generate_edge_case_trips(rng, 150)
    files, lines = [], [(404, "1,2,3")]
    for file_id, (feed, month, count) in enumerate(file_specs, start=-2):
        names = rng.sample([*feed.columns, "remark"], len(feed.columns) + file_id % 2)
        header = ",".join(rng.choice([name, name.upper()]) for name in names)
        suffix = rng.choice([".csv", ".csv.gz"])
        files.append(
            (file_id, f"{feed.name} {month:%Y-%m}{suffix}", feed.name, month, header)
        )
        for _ in range(count):
            record = rng.choice(trips)
            fields = [
                _format_csv_field(rng, record.get(feed.standard_name(name), "x"))
                for name in names
            ]
            lines.append((file_id, _make_corrupt_line(rng, fields, header)))
    line_ids = rng.sample(range(-(2**40), 2**40), len(lines))
    return files, [(line_id, *line) for line_id, line in zip(line_ids, lines)]


def _format_csv_field(rng: random.Random, value) -> str:
    if value is None or (isinstance(value, float) and not math.isfinite(value)):
        text = ""
    elif isinstance(value, float):
        text = f"{value:.12f}".rstrip("0").removeprefix("0" if value else "")
    elif isinstance(value, int):
        text = rng.choice([f"{value}", f"{value}.0"])
    else:
        text = str(value)
    needs_quotes = "," in text or '"' in text or rng.random() < 0.03
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _make_corrupt_line(rng: random.Random, fields: list[str], header: str) -> str:
    if rng.random() < 0.25:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    line = ",".join(fields)
    if rng.random() < 0.1:
        blank = "," * (len(fields) - 1)
        return rng.choice(
            ["", " ", header, header.swapcase(), blank, line[:30], line * 100]
        )
    return line
