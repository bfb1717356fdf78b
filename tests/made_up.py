"""Synthetic input tables for tests. Malformed values are intentional."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ticketlake.schema import (
    HOUSING_AGENCY,
    LAKE_SCHEMA,
    LANDED_TYPES,
    RAW_SCHEMA,
    TICKET_COLUMNS,
    UPDATE_SCHEMA,
    X,
    Y,
)


def _texts(*names: str) -> pa.Schema:
    return pa.schema([(name, pa.string()) for name in names])


_LINES_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
)

ARROW_SCHEMAS = {
    "source_requests": to_arrow_schema(RAW_SCHEMA),
    "landed_requests": to_arrow_schema(LAKE_SCHEMA),
    "request_updates": to_arrow_schema(UPDATE_SCHEMA),
    "extract_lines": _LINES_SCHEMA,
    "lookup_lines": _LINES_SCHEMA,
    "agency_complaint_details": _texts(
        "agency", "complaint_type", "descriptor", "public_view", "location_type"
    ),
    "housing_complaint_details": _texts("complaint_type", "descriptor", "bmp"),
    "dashboard_selections": pa.schema(
        [
            ("selection_id", pa.int64()),
            ("report_level", pa.string()),
            ("agencies", pa.list_(pa.string())),
            ("start_date", pa.date32()),
            ("end_date", pa.date32()),
        ]
    ),
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing columns default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_line_rows(file_name: str, text: str) -> list[dict]:
    """Split text into one row per line, with the file name and a 1-based line number."""
    numbered_lines = enumerate(text.split("\n"), 1)
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    ]


def landed(
    unique_key: str | None,
    created: str | None = "2024-05-17 08:30",
    closed: str | None = None,
    **overrides,
) -> dict:
    """Build a lake row. All rows describe the same incident unless changed by `created` or `overrides`."""
    created_date, closed_date = (
        text and datetime.fromisoformat(text) for text in (created, closed)
    )
    return {
        "unique_key": unique_key,
        "created_date": created_date,
        "closed_date": closed_date,
        "agency": "ROAD",
        "complaint_type": "Pothole",
        "descriptor": "Deep",
        "borough": "NORTH",
        "file_month": (created_date or datetime(2024, 5, 1)).date().replace(day=1),
        **overrides,
    }


AGENCIES = [
    "ROAD",
    "ROAD",
    "ROAD",
    "HSNG",
    HOUSING_AGENCY,
    HOUSING_AGENCY,
    "road",
    "",
    None,
]
PROBLEMS = ["COLD FLAT"] * 4 + ["Loud Neighbors"] * 3
PROBLEMS += [
    " cold flat",
    "COLD\t FLAT ",
    "Caf\u00e9",
    "CAF\u00c9",
    "\U0001f6a7",
    "\uffee",
    None,
]
DESCRIPTORS = ["Deep", "Deep", "Deep", "deep ", 'The "big" one', "", None]
STATUSES = ["Closed", "Closed", "Closed", "Open", "Open", "closed", "Pending", None]
BOROUGHS = ["CORVANE", "CORVANE", "CORVANE", "NORTH", "NORTH", "Unspecified", "", None]
RESOLUTION_DESCRIPTIONS = [
    "The crew fixed it. Thank you.",
    "The crew fixed it",
    'Nothing was found, so "no action"\nwas taken.\n\nCall again.',
    "Passed on to another desk\\",
    " padded\t",
    ".",
    "\u4fee\u7406\u6e08\u307f",
    "x" * 20_000 + '"' * 3000,
    "n/a",
    "",
    None,
]
POINTS = [
    "POINT (-41.5 38.25)",
    " point( -41.5  38.25 ) ",
    "POINT(38.25 -41.5)",
    "Point (+1e2 -.5)",
    "POINT (200. 90)",
    "POINT (10 95)",
    "POINT (1e999 5)",
    "POINT (-41.5 38.25)\n",
    "POINT (-41.5\t38.25)",
    "POINT (1 2 3)",
    "POINT EMPTY",
    "",
    None,
]
DEGREES = [
    38.25,
    38.25,
    -41.5,
    -41.5,
    -73.0000000005,
    0.0000000025,
    1e30,
    float("nan"),
    float("-inf"),
    None,
]
BAD_CELLS = [
    "NA",
    "N/A",
    "",
    " ",
    "07",
    "7.0",
    " 7 ",
    "+7",
    "-0",
    "1,007",
    "1e3",
    "7\n",
    "\t7",
    "x",
    "\u0667",
    "9" * 20,
    "-9223372036854775808",
    "9223372036854775808",
    ".5",
    "5.",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "2024-02-30T00:00:00.000",
    "2024-02-29T24:00:00.000",
    "2026-01-05T10:00:60.000",
    "2026-01-05T10:00:00.12",
    "2026-01-05 10:00:00.000",
    "2026-01-05T10:00:00.000Z",
    "2026-01-05T10:00:00.000\n",
    "2026-01-",
    "2026-13-01T00:00:00.000",
    "0000-01-01T00:00:00.000",
    "2019-12-31T23:59:59.999",
    "2026-04-01T00:00:00.000",
]
# Covers month and year boundaries, a leap day, "today", and daylight saving time gaps and overlaps.
BASE_TIMESTAMPS = [
    "2019-12-31 23:00",
    "2022-12-31 23:30",
    "2024-02-29 23:00",
    "2024-03-10 01:30",
    "2024-11-03 00:30",
    "2024-12-31 23:00",
    "2025-01-31 23:00",
    "2025-01-31 23:00",
    "2025-03-09 01:00",
    "2025-12-31 23:00",
    "2026-03-14 23:00",
]
PULL_TIMESTAMPS = [
    "2025-07-31 23:00",
    "2025-08-25 00:00",
    "2025-11-02 00:30",
    "2026-03-01 00:00",
]
OUTCOME_COLUMNS = ("unique_key", "closed_date", "status", "borough")
OFFSETS_SECONDS = [
    0,
    0,
    0,
    0.001,
    1,
    1799.5,
    1800,
    3599,
    3600,
    3600.001,
    5400,
    7200,
    86400,
    86401,
    2 * 86400,
    30 * 86400,
]
DURATIONS_SECONDS = [
    0,
    -5400,
    -1,
    3599,
    3600,
    7200,
    86400,
    86401,
    7 * 86400,
    30 * 86400,
    400 * 86400,
    -120 * 365 * 86400,
]
OFFSETS_FEET = [
    0,
    0,
    0,
    0,
    1,
    180,
    199,
    240,
    300,
    301,
    480,
    599,
    600,
    900,
    1500,
    2100,
    12_000,
    31_000,
]


def _generate_ticket(rng: random.Random, num_ids: int) -> dict:
    choice = rng.choice

    def add_random_offset(
        start: datetime, offsets_seconds: list[float], null_rate: float
    ) -> datetime | None:
        return (
            None
            if rng.random() < null_rate
            else start + timedelta(seconds=choice(offsets_seconds))
        )

    def generate_coordinate() -> int | None:
        return (
            choice([None, 0, -5])
            if rng.random() < 0.05
            else 600_000 + choice(OFFSETS_FEET)
        )

    created = add_random_offset(
        datetime.fromisoformat(choice(BASE_TIMESTAMPS)), OFFSETS_SECONDS, 0
    )
    return {
        "unique_key": (
            choice([None, "", " 7", "NA", "7", "7"])
            if rng.random() < 0.12
            else str(rng.randrange(num_ids))
        ),
        "created_date": None if rng.random() < 0.05 else created,
        "closed_date": add_random_offset(created, DURATIONS_SECONDS, 0.3),
        "due_date": add_random_offset(created, DURATIONS_SECONDS[:-1], 0.3),
        "resolution_action_updated_date": add_random_offset(
            datetime(2025, 1, 1), [0, 1], 0.4
        ),
        "agency": choice(AGENCIES),
        "agency_name": choice([HOUSING_AGENCY, "Road Office", None]),
        "complaint_type": choice(PROBLEMS),
        "descriptor": choice(DESCRIPTORS),
        "descriptor_2": choice([None, None, None, "", "a", "A"]),
        "incident_zip": choice(
            [
                "00245",
                "00245",
                "00246",
                "00247",
                "00248",
                "00249",
                "245",
                "00245\n",
                None,
            ]
        ),
        "incident_address": choice(
            ["1 MAIN ST"] * 4 + ["1  main st", "2 SIDE ST", "", None]
        ),
        "bbl": choice(["10", "10", "11", "", None]),
        "status": choice(STATUSES),
        "borough": choice(BOROUGHS),
        "resolution_description": choice(RESOLUTION_DESCRIPTIONS),
        "council_district": choice([1, -2, None]),
        "open_data_channel_type": choice(["PHONE", "ONLINE", "MOBILE", "phone", None]),
        X: generate_coordinate(),
        Y: generate_coordinate(),
        "latitude": choice(DEGREES),
        "longitude": choice(DEGREES),
        "location": choice(POINTS),
    }


def _generate_tickets(rng: random.Random, count: int, num_ids: int) -> list[dict]:
    """Generate random tickets, including exact duplicates and near-duplicates that differ only in `OUTCOME_COLUMNS`."""
    rows = [_generate_ticket(rng, num_ids)]
    while len(rows) < count:
        new_row, existing_row, draw = (
            _generate_ticket(rng, num_ids),
            rng.choice(rows[:3] if rng.random() < 0.3 else rows),
            rng.random(),
        )
        overrides = {
            name: new_row[name] for name in OUTCOME_COLUMNS if rng.random() < 0.7
        }
        rows.append(
            existing_row
            if draw < 0.05
            else existing_row | overrides if draw < 0.3 else new_row
        )
    return rows


def _to_raw_record(rng: random.Random, ticket: dict) -> dict:
    def to_raw_value(name: str, value) -> str | None:
        if rng.random() < (0.12 if name in LANDED_TYPES else 0.02):
            return rng.choice(BAD_CELLS)
        if isinstance(value, datetime):
            return value.isoformat(timespec="milliseconds")
        return None if value is None else str(value)

    return {name: to_raw_value(name, value) for name, value in ticket.items()}


def _to_delimited_text(rng: random.Random, records: list[list], delimiter: str) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    csv.writer(
        buffer, delimiter=delimiter, quoting=quoting, lineterminator="\n"
    ).writerows(records)
    return buffer.getvalue()


def generate_csv_downloads(seed: int) -> dict[str, str]:
    """Generate CSV contents by file name, with shuffled and unknown columns, ragged records, blank lines and a truncated file."""
    rng = random.Random(seed)
    files = {
        "header_only.csv": ",".join(TICKET_COLUMNS),
        "cut_off.csv": 'unique_key,status\n1,Open\n2,"Clo\nse',
    }
    for index in range(5):
        header = rng.sample(
            [*TICKET_COLUMNS, "Agency", "extra, odd", ""], rng.choice([3, 30, 47])
        )
        records = [
            [row.get(name) for name in header]
            for row in (_to_raw_record(rng, t) for t in _generate_tickets(rng, 30, 50))
        ]
        ragged_records = [
            rng.choice([record] * 7 + [record[:2], [*record, "surplus"], []])
            for record in records
        ]
        files[f"download_{index}.csv"] = _to_delimited_text(
            rng, [header, *ragged_records], ","
        )
    return files


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables from small value pools so that ties, duplicates, nulls and boundary cases are common."""
    rng = random.Random(seed)
    choice = rng.choice

    lake_rows = []
    for ticket in _generate_tickets(rng, 900, 2500):
        month = (ticket["created_date"] or datetime(2025, 1, 1)).date().replace(day=1)
        in_wrong_partition = month == date(2024, 11, 1) or rng.random() < 0.05
        lake_rows.append(
            ticket | {"file_month": date(2025, 2, 1) if in_wrong_partition else month}
        )

    updates = []
    for index, ticket in enumerate(_generate_tickets(rng, 600, 90)):
        start = datetime.fromisoformat(choice(PULL_TIMESTAMPS))
        pulled_at = start + timedelta(
            minutes=choice([0, 0, 10, 60, 70, 1440, 10080, 10090])
        )
        updates += [
            ticket | {"update_id": index * 1000 - 5000, "pulled_at": pulled_at}
        ] * choice([1] * 9 + [3])
    rng.shuffle(updates)

    def generate_agency_records() -> list[list]:
        pools = (
            AGENCIES,
            PROBLEMS,
            DESCRIPTORS,
            ["Yes", "Yes", "No", None],
            ["a|b", "c", None],
        )
        return [[choice(pool) for pool in pools] for _ in range(40)]

    def generate_housing_records() -> list[list]:
        return [
            [
                choice(PROBLEMS),
                choice(DESCRIPTORS),
                choice(["Warm Homes", "Pilot | 2", None]),
            ]
            for _ in range(20)
        ]

    def to_rows(table_name: str, records: list[list]) -> list[dict]:
        return [
            dict(zip(ARROW_SCHEMAS[table_name].names, record)) for record in records
        ]

    agency_file = [
        ["Agency", "Complaint Type", "Descriptor", "Public View", "Location_Type"]
    ]
    agency_file += [*generate_agency_records(), [], ["ROAD"]]
    housing_file = [["BMP", "Complaint Type"]]
    housing_file += [
        [program, complaint_type, "surplus"]
        for complaint_type, _, program in generate_housing_records()
    ]
    date_bounds = [None, date(2024, 3, 1), date(2025, 1, 15), date(2026, 1, 1)]
    agency_filters = [
        None,
        [],
        [None],
        [""],
        ["ROAD", "ROAD", "HSNG"],
        ["nobody"],
        ["road", None],
    ]
    return {
        "landed_requests": lake_rows,
        "request_updates": updates,
        "source_requests": [
            _to_raw_record(rng, ticket) for ticket in _generate_tickets(rng, 900, 2500)
        ],
        "extract_lines": [
            line
            for name, text in generate_csv_downloads(seed).items()
            for line in make_line_rows(name, text)
        ],
        "agency_complaint_details": to_rows(
            "agency_complaint_details", generate_agency_records()
        ),
        "housing_complaint_details": to_rows(
            "housing_complaint_details", generate_housing_records()
        ),
        "lookup_lines": [
            *make_line_rows(
                "agency_details.csv", _to_delimited_text(rng, agency_file, "|")
            ),
            *make_line_rows(
                "housing_details.csv", _to_delimited_text(rng, housing_file, "|")
            ),
            *make_line_rows("notes.csv", "Agency\nignored"),
        ],
        "dashboard_selections": to_rows(
            "dashboard_selections",
            [
                [
                    n,
                    choice(["Monthly", "Yearly"]),
                    agency_filters[n % 7],
                    choice(date_bounds),
                    choice(date_bounds),
                ]
                for n in range(42)
            ],
        ),
    }
