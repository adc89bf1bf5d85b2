"""Gazetteers that the tests build. All places, lines and faults here are made up for the tests."""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from placemill.operators.small_tables import BROADCAST_LIMIT_CONFIG_KEY
from placemill.sources.tables import SCHEMAS

LARGE_INPUT_SETTINGS = {
    BROADCAST_LIMIT_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

HEADER = "Country,City,AccentCity,Region,Population,Latitude,Longitude"
CITY_LINES = [
    HEADER,
    "aa,alpha,Alpha,01,1000,1.0,2.0",
    "aa,beta,Béta,01,1000,10.5,0.5",
    "aa,beta,Béta,02,1000,9.0,1.0",
    "aa,gamma,Gamma,99,100,3.0,4.0",
    "bb,delta,Delta,a4,9,1.0,1.0",
    "bb,,Noname,01,50,1.0,1.0",
    "bb,epsilon,Epsilon,01,,1.0,1.0",
    "cc,zeta,Zeta,01,0,1.0,1.0",
    "cc,eta,Eta,,-5,1.0,1.0",
    "cc,theta,Theta,01,abc,1.0,1.0",
    "cc,iota,Iota,01,7,,",
]
REGION_LINES = [
    "AA,01,North",
    "AA,02,South",
    "AA,02,South bis",
    "BB,A4,Coast",
    "cc,01,Lower",
    "CC,,Blank",
    "DD,01,Empty",
]

_BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

_COUNTRIES = ["aa", "AA", "bb", "Bb", " bb", "cc", "ß", "ss", "é", "", None]
_CODES = ["01", "1", "a4", "A4", "02 ", "99", "", None]
_NAMES = [None, "", " ", "alpha", "Alpha", 'a,"b"\tc', "x\r\ny", "é", "é", "￿", "𐐨"]
_POPULATIONS = [None, None, -5, -1, 0, 1, 2, 99, 100, 1000, 10**6, 10**9, 2**31, 10**12]
_COORDINATES = [
    None,
    nan,
    inf,
    -inf,
    -999.0,
    0.0,
    -0.0,
    -1e-9,
    -0.5,
    90.0,
    -90.0,
    180.0,
    1e15,
]
_NUMERIC_STRINGS = [
    *[
        "",
        "0",
        "-0",
        "-1",
        "+4100",
        "007",
        " 4100",
        "4100 ",
        "4100.5",
        "4100e1",
        ".5",
        "5.",
    ],
    *[
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "12.5N",
        "1d",
        "0x1p3",
        "١٢",
        "\t7",
        "1_000",
        "-",
        ".",
    ],
]
_MALFORMED_LINES = [
    "",
    ",,,,,,",
    HEADER,
    "a,b,c,Region",
    "aa;x;X;01;5;1;2",
    "aa,x,X,01,7,,",
    " ",
]


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(
    directory: Path, rows_by_table: dict[str, list[tuple]], num_files: int = 3
) -> str:
    """Write every gazetteer table, distributing its rows round-robin across ``num_files`` files."""
    for table_name in SCHEMAS:
        for part in range(num_files):
            path = directory / f"{table_name}.parquet" / f"part-{part}.parquet"
            write_rows(
                path, table_name, rows_by_table.get(table_name, [])[part::num_files]
            )
    return str(directory)


def generate_edge_case_rows(
    seed: int = 1, num_cities: int = 600
) -> dict[str, list[tuple]]:
    """Generate unordered rows with data quality issues. About a third of the places are identical."""
    rng = random.Random(seed)
    ids = rng.sample(range(-num_cities, 2 * num_cities), num_cities)
    regions = [
        (
            rng.choice(_COUNTRIES),
            rng.choice(_CODES),
            rng.choice([None, "", "North", '"Far, Off"']),
        )
        for _ in range(60)
    ] + [
        ("AA", "01", "Hot"),
        ("AA", "01", "Hot"),
        ("ZZ", "07", "Unused"),
        ("", None, "Blank"),
    ]
    region_lines = [",".join(field or "" for field in region) for region in regions] + [
        "",
        "AA",
    ]
    updates = [
        _random_update(rng, update_id, ids) for update_id in range(num_cities // 2)
    ]
    points = [(0.6, 0.8), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (nan, 0.0), (inf, 0.0)]
    points += [(rng.random(), rng.random()) for _ in range(50)]
    centers_by_model = {
        "coarse": [600.0, 1400.0, 1400.0, nan, inf, 0.0, -0.0, 3e6, -1e9],
        "fine": [round(rng.lognormvariate(8, 3), 1) for _ in range(150)],
        "single": [50.0],
        "unusable": [nan, -inf],
    }
    return {
        "cities": [(row_id, *_random_place(rng)) for row_id in ids],
        "city_lines": [
            (i, f"cities-{max(i // 300, 0)}", _random_line(rng)) for i in ids
        ],
        "city_updates": updates
        + rng.choices(updates, k=num_cities // 10)
        + updates[:1] * (num_cities // 4),
        "regions": regions,
        "region_lines": list(enumerate(region_lines)),
        "source_files": [
            (file_id, f"a b/{file_id % 7}", _random_file_text(rng))
            for file_id in ids[:60]
        ],
        "points": [(i % 3, i // 3 + 1, x, y) for i, (x, y) in enumerate(points)],
        "centers": [
            (name, center)
            for name, centers in centers_by_model.items()
            for center in centers
        ],
    }


def _random_place(rng: random.Random) -> tuple:
    if rng.random() < 1 / 3:
        return "aa", "copy", "Copy", "01", 10**12, 10.25, 20.5

    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.3 else default

    name = maybe_edge_case(_NAMES, f"town {rng.randrange(200)}")
    population = maybe_edge_case(_POPULATIONS, int(rng.lognormvariate(9, 3)))
    location = [
        maybe_edge_case(_COORDINATES, round(rng.gauss(mean, 0.7), 4))
        for mean in (10, 20)
    ]
    return rng.choice(_COUNTRIES), name, name, rng.choice(_CODES), population, *location


def _random_line(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(_MALFORMED_LINES)
    fields = ["" if value is None else str(value) for value in _random_place(rng)]
    if rng.random() < 0.3:
        fields[rng.randrange(4, 7)] = rng.choice(_NUMERIC_STRINGS)
    return ",".join(fields).replace("\r\n", "") + rng.choice(
        ["", "", "", "", ",", ",extra"]
    )


def _random_file_text(rng: random.Random) -> str:
    line_endings = ["\n", "\n", "\r\n", "\r"]
    body = "".join(
        _random_line(rng) + rng.choice(line_endings) for _ in range(rng.randrange(6))
    )
    return body + rng.choice(["", "", "\n", "a last line without an end"])


def _random_update(rng: random.Random, update_id: int, row_ids: list[int]) -> tuple:
    event_time = _BASE_TIMESTAMP + timedelta(hours=6 * rng.randrange(-2, 12))
    delay = rng.choice(
        [timedelta(0), timedelta(1), timedelta(1, microseconds=1), timedelta(40)]
    )
    row_id = rng.choice(
        [row_ids[0], rng.choice(row_ids[:80]), 10_000 + rng.randrange(20)]
    )
    changed_at = None if rng.random() < 0.1 else event_time
    return (
        update_id,
        row_id,
        rng.random() < 0.25,
        changed_at,
        event_time + delay,
        *_random_place(rng),
    )
