"""A small edge-case dataset. All invalid values are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from kerbline.schema import LENGTH_LIMITS, STAGING_COLUMNS
from tests.support import rows

EDGE_CASE_KEYS = [
    *(
        None,
        "",
        "  ",
        "0",
        "00",
        "007",
        "+7",
        "-7",
        "7.0",
        "7\t",
        "7\n",
        "７",
        "X7",
        "1e3",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "09223372036854775807",
        "9" * 40,
        "😀",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "02/29/2024 12:00:00 AM",
        "02/29/2023 12:00:00 PM",
        "02/29/1900 01:00:00 AM",
    ),
    *("04/31/2024 01:00:00 PM", "03/10/2024 02:30:00 AM", " 11/03/2024 01:30:00 am  "),
    *("1/2/2024 3:4:5 pM", "2/30/2024 3:04:05 PM", "01/02/2024 13:00:00 PM"),
    *("01/02/2024 00:00:00 AM", "01/02/2024 01:00:60 AM", "01/02/2024 01:00:00 AM\n"),
    *("01/02/0999 01:00:00 AM", "01/02/0000 01:00:00 AM", "10/10/1582 01:00:00 AM"),
    *(
        "2024-01-02 03:04:05",
        "01/02/2024",
        "13/01/2024 01:00:00 AM",
        "3/10/2024 2:30:00 AM",
    ),
]
EDGE_CASE_COORDINATES = [
    *(
        None,
        "",
        " ",
        "90",
        "-90.0",
        "90.00000000000000000001",
        "180",
        "-180.0000000001",
        "999",
    ),
    *(
        " +38.5 ",
        "038.50",
        "38.",
        ".5",
        "-.5",
        "3.85e1",
        "1e3",
        "NaN",
        "38,5",
        "38.5\n",
        "-0",
    ),
    *(
        "38.4999999995",
        "38.50000000049",
        "-0.0000000005",
        "38." + "1" * 21,
        "999.9999999995",
    ),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    'say "hi", \\ ok',
    "two\nlines",
    "a\n\nb",
    "太吵了 🙉",
    "cr\r",
]

_AGENCIES = [
    *(
        ("PARKS", "Parks Office"),
        (" parks ", "PARKS OFFICE "),
        ("CAFÉ", "Café Registry"),
    ),
    *(("cafe", "Café registry"), ("DHS", "Shelter Desk"), ("dhs", "Another Name")),
    *(
        ("NEW", "New Office"),
        ("new", "NEW OFFICE"),
        ("TWO", "First Name"),
        ("TWO", "Second Name"),
    ),
    *(("ROADS", "Roads Office"), ("ROADS", "Highways Office")),
]
_PROBLEMS = [
    "Fallen Tree",
    "FALLEN TREE ",
    "Façade",
    "FACADE",
    "Noise",
    "noise",
    "Rats",
    "Leak",
]
_DETAILS = [None, "", "Loud", "LOUD ", "Fête", "n"]
_ADDRESSES = [
    None,
    "",
    "1 ELM STREET",
    "1 Elm Street ",
    "2 PRÉ ALLÉE",
    "2 PRE ALLEE",
    "3 OAK RD",
]
_BOROUGHS = [
    None,
    "",
    "QUEENS",
    "Queens ",
    " QUEENS",
    "BRÓNX",
    "BRONX",
    "unknown",
    "Not Stated",
]
_CHANNELS = [None, "", " ", "CALL", " call ", "UNKNOWN", "Télé", "TELE"]
_ZIPS = [None, " ", "00101", "00101 ", " 00101", "00202"]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all source tables with duplicates, orphans, spelling variants and invalid values."""
    rng = random.Random(seed)
    staging = [_make_raw_row(rng, key) for key in range(1, 260)]
    staging += [
        _make_raw_row(rng, key)
        for key in [*EDGE_CASE_KEYS, None, "", "X7", 30, " 31 ", 95, 95]
    ]
    overrides = [
        *(
            (name, value)
            for name in ("created_date", "closed_date")
            for value in EDGE_CASE_DATES
        ),
        *(
            (name, value)
            for name in ("latitude", "longitude")
            for value in EDGE_CASE_COORDINATES
        ),
        *(
            (name, value)
            for name in ("agency", "agency_name", "problem")
            for value in EDGE_CASE_TEXTS
        ),
        *(
            (
                (name, " " + "é" * (limit // 2) + "." * extra + " ")
                if limit > 255
                else (name, " " + "😀" * (limit + extra - 1) + " ")
            )
            for name, limit in LENGTH_LIMITS.items()
            for extra in (1, 2)
        ),
    ]
    staging += [
        rows.raw(key, **{name: value})
        for key, (name, value) in enumerate(overrides, 500)
    ]
    staging += [rows.raw(900, agency="DHS", agency_name=name) for name in (None, " ")]
    staging += staging[40:43]

    repair = [
        _make_raw_row(rng, key) for key in [5, " 6", "06", 1000, 1000, 1001, None, " "]
    ]
    return {
        "staging_request": staging,
        "staging_repair": repair + repair[-4:],
        "export_record": _make_export_records(rng, staging[::2] + repair),
        "request_feed": _make_feed_rows(
            rng, staging + [_make_raw_row(rng, key) for key in range(1, 90)]
        ),
        "load_progress": [rows.progress("2", 11, 7), rows.progress("8", load_id=2)],
        "agency": [
            *(
                rows.make_agency(),
                rows.make_agency("Café", "CAFE REGISTRY"),
                rows.make_agency("IDLE", "Idle"),
            ),
            *(
                rows.make_agency("dhs ", "Old Name"),
                rows.make_agency("ROADS", "Roads Office"),
            ),
        ],
        "problem_category": [
            rows.make_category(3 * i, rng.choice(_PROBLEMS[:-1]), rng.choice(_DETAILS))
            for i in range(1, 25)
        ],
        "incident_location": _make_locations(rng),
        "service_request": [
            _make_request(rng, request_id) for request_id in range(-3, 1500, 3)
        ],
    }


def _make_raw_row(rng: random.Random, key: object) -> dict:
    code, name = rng.choice(_AGENCIES)
    location = {
        "incident_address": rng.choice(_ADDRESSES),
        "city": "Oakton",
        "borough": rng.choice(_BOROUGHS),
        "incident_zip": rng.choice(_ZIPS),
        "latitude": rng.choice(["38.5", "38.5000000004", "38.6", ""]),
        "longitude": "-41.5",
    }
    return rows.raw(
        key,
        created_date=f"{rng.choice([1, 2, 5]):02d}/15/2024 {rng.randint(1, 12):02d}:30:00 PM",
        closed_date=rng.choice(
            ["", "03/01/2024 12:00:59 AM", "01/01/1900 12:00:00 AM"]
        ),
        agency=code,
        agency_name=name,
        problem=rng.choice(_PROBLEMS),
        problem_detail=rng.choice(_DETAILS),
        status=rng.choice([None, "", "Closed", " CLOSED", "Open"]),
        channel_type=rng.choice(_CHANNELS),
        resolution_description=rng.choice(EDGE_CASE_TEXTS),
        map_tile=rng.choice(EDGE_CASE_TEXTS),
        **(dict.fromkeys(location, " ") if rng.random() < 0.1 else location),
    )


def _make_export_records(rng: random.Random, staged: list[dict]) -> list[dict]:
    header = rows.format_csv_record(STAGING_COLUMNS)
    csv_records = [
        rows.format_csv_record(row.values(), quote_all=rng.random() < 0.3)
        for row in staged
    ]
    files = {
        "plain.csv": [
            header,
            *csv_records[:8],
            "end of export",
            csv_records[0] + ",",
            csv_records[0],
        ],
        "Plain.csv": [
            rows.format_csv_record(STAGING_COLUMNS, quote_all=True),
            *csv_records[8:120],
            "",
            "  ",
        ],
        "_é [1]+%20/*.csv": [
            header.replace("problem", "topic"),
            *csv_records[120:],
            '"a\nb",c',
        ],
        "no header.csv": [None, *csv_records[:2]],
        "header only.csv": [header],
        "": ["", csv_records[3]],
    }
    records = [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, lines in files.items()
        for record_no, text in enumerate(lines)
        if text is not None
    ]
    rng.shuffle(records)
    return [
        {"record_id": record_id, **record} for record_id, record in enumerate(records)
    ]


def _make_feed_rows(rng: random.Random, staged: list[dict]) -> list[dict]:
    start = datetime(2024, 1, 16, 9, 30)
    return [
        {
            **row,
            "arrival_id": arrival_id,
            "arrived_at": start + timedelta(hours=rng.randint(-3, 60)),
        }
        for arrival_id, row in zip(rng.sample(range(10_000), len(staged)), staged)
    ]


def _make_locations(rng: random.Random) -> list[dict]:
    locations = [
        rows.make_location(
            2 * i,
            rng.choice(["38.5", "38.55", "38.550000001", f"-0.{i}", f"38.{i}", None]),
            rng.choice(["-41.5", "-41.5", f"-41.{i}", None]),
            incident_address=rng.choice([*_ADDRESSES, f"{i} ASH LANE"]),
            borough=rng.choice(_BOROUGHS),
            incident_zip=rng.choice(_ZIPS),
        )
        for i in range(1, 60)
    ]
    duplicates = [
        {**row, "location_id": row["location_id"] + 1} for row in locations[:14]
    ]
    return [
        *locations,
        *duplicates,
        rows.make_location(200),
        {"location_id": 201},
        {"location_id": 202},
    ]


def _make_request(rng: random.Random, request_id: int) -> dict:
    month = rng.choice(
        ["2019-12", "2020-01", "2020-02", "2020-03", "2020-05", "2021-01"]
    )
    created = datetime.fromisoformat(f"{month}-08 02:30") + timedelta(
        hours=rng.choice([0, 0, 24, 48, 72]), seconds=rng.choice([0, 0, 1])
    )
    seconds = rng.choice([None, -86_401, -1, 0, 59, 60, 5400, rng.randrange(10**7)])
    return {
        "request_id": request_id,
        "agency_code": rng.choice(
            ["PARKS", "PARKS", "parks ", " PARKS", "CAFE", "DHS", "GONE"]
        ),
        "category_id": rng.choice([3, 3, rng.randint(1, 5), 3 * rng.randint(1, 25)]),
        "location_id": rng.choice([None, 200, 200, 202, rng.randint(1, 130)]),
        "created_date": created,
        "closed_date": (
            None if seconds is None else created + timedelta(seconds=seconds)
        ),
        "status": rng.choice([None, "", "Closed", "closed ", "Réglé"]),
        "submission_channel": rng.choice(_CHANNELS),
    }
