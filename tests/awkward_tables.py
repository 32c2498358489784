"""Generate edge-case and empty variants of the sample tables.

All values are synthetic test data, including the addresses, phone numbers and corrupted text.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowproof.queries.tables import CONTACT_COLUMNS, MEASURES

RULE_TABLES = ("dq_rules", "draft_rules", "domain_terms")
DATA_TABLES = (
    "contacts shipments contact_feed csv_files model_replies catalog_columns review_labels "
    "customer supplier part orders lineitem events"
).split()

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "NaN",
        "n/a",
        "???",
        "a\\b",
        'say "hi"',
        "it's",
        "tab\there",
        "two\nlines",
        "\x0b",
    ),
    *(
        "a.b@c.example",
        "a.b@c.example\n",
        "A.B@C.EXAMPLE",
        "none@example.com",
        "NONE@example.com",
        "@",
    ),
    *(
        "100.555.0100x7",
        "100-555-0100X7",
        "(100) 555-0100",
        "000-000-0000",
        "+1 100 555 0100",
        "١٢٣",
        "x",
    ),
    *("Zoë", "Zoe\u0308", "李雷", "😀", "\uffff", "İ", "\u212a"),
    *("12", "-5.00", "+0", "12d", " 12", "1e3", "12,50"),
    *(
        "2025-02-29",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2025-1-1",
        "2025-01-01 ",
        "9999-12-31",
    ),
    "word " * 4000 + "reach 100-555-0100 or a.b@c.example",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.5, 5e-324, 1e12]

_HEADER = ",".join(CONTACT_COLUMNS)
EDGE_CASE_FILES = [
    "",
    "\n  \r\n",
    _HEADER,
    f'\n   \n{_HEADER}\r\n\r\nC1,Ann,,"","Ash, Elm"," ",NULL,NaN\r\n  \r\nC1,,,,,,,,,,,extra\r\n{_HEADER}',
    "CUSTOMER_ID,email,Email,,id,Sales.Region (EU),Work Phone\n"
    'C2,a.b@c.example,other,x,1,"say \\"hi\\", ok",n/a\n,\n\t\n',
    "product_id,list price\n1,2\n1,3\n",
    "customer_id\n" + "C3\n" * 40,
]


def _read(source_dir: str, name: str) -> tuple[list[dict], pa.Schema]:
    table = pq.read_table(Path(source_dir) / f"{name}.parquet")
    return table.to_pylist(), table.schema


def _make_edge_case_contact(rng: random.Random, template: dict) -> dict:
    return {
        **template,
        **{
            name: rng.choice(EDGE_CASE_STRINGS)
            for name in CONTACT_COLUMNS
            if rng.random() < 0.6
        },
    }


def _add_contact_edge_cases(rng: random.Random, rows: list[dict]) -> list[dict]:
    edge_rows = [_make_edge_case_contact(rng, rng.choice(rows)) for _ in range(300)]
    edge_rows += [{**rows[0], **dict.fromkeys(CONTACT_COLUMNS)}] * 3
    edge_rows += [
        {**row, "customer_id": "HOT", "company": "Hot Ltd", "source_id": 1}
        for row in rows[:500]
    ]
    boundary_timestamps = [
        dt.datetime(2025, 1, 31, 23, 59, 59, 999999),
        dt.datetime(2025, 2, 1),
        dt.datetime(2025, 11, 2, 1, 30),
    ]
    edge_rows += [{**rows[1], "loaded_at": ts} for ts in boundary_timestamps]
    return rows + [{**row, "row_id": -n} for n, row in enumerate(edge_rows, start=1)]


def _add_shipment_edge_cases(rng: random.Random, rows: list[dict]) -> list[dict]:
    edge_rows = [dict.fromkeys(rows[0]) | {"shipment_id": 1}] * 2
    for row in rows[:200]:
        numeric_overrides = {
            name: rng.choice(EDGE_CASE_NUMBERS)
            for name in MEASURES[2:]
            if rng.random() < 0.15
        }
        nested_overrides = {
            "destination": rng.choice(
                [
                    None,
                    dict.fromkeys(("city", "postcode", "country")),
                    row["destination"],
                ]
            ),
            "tags": rng.choice([None, [], [None], ["a", None], [None, "a"], [""]]),
        }
        edge_rows.append(
            {
                **row,
                **numeric_overrides,
                **nested_overrides,
                "product_code": "P-HOT",
                "contact_row_id": 1,
            }
        )
    return rows + edge_rows + edge_rows[:20]


def _add_feed_edge_cases(rng: random.Random, rows: list[dict]) -> list[dict]:
    start = dt.datetime(2025, 7, 20, 23, 40)
    minute = dt.timedelta(minutes=1)
    microsecond = dt.timedelta(microseconds=1)
    invalid_event = {**rows[0], "source_id": 999, "customer_id": None}
    timestamps = (
        [start + n * 10 * minute for n in range(3)]
        + [start + 30 * minute + microsecond] * 3
        + [start + 90 * minute]
    )
    edge_rows = [
        {**invalid_event, "received_at": ts, "event_time": ts} for ts in timestamps
    ]
    for delay in (
        dt.timedelta(hours=24),
        dt.timedelta(hours=24) + microsecond,
        -minute,
    ):
        edge_rows.append({**rows[1], "received_at": start, "event_time": start - delay})
    edge_rows += [
        {**rows[2], "customer_id": "TIED", "event_time": ts}
        for ts in (None, start, start, None)
    ]
    edge_rows += [_make_edge_case_contact(rng, rng.choice(rows)) for _ in range(80)]
    edge_rows = [{**row, "event_id": -n} for n, row in enumerate(edge_rows, start=1)]
    return rows + edge_rows + edge_rows[::2]


def _add_csv_edge_cases(_: random.Random, rows: list[dict]) -> list[dict]:
    bodies = EDGE_CASE_FILES + EDGE_CASE_FILES[::2]
    paths = {
        body: f"in/_odd name+{index}.csv" for index, body in enumerate(EDGE_CASE_FILES)
    }
    return rows + [
        {**rows[0], "file_id": -n, "file_path": paths[b], "body": b}
        for n, b in enumerate(bodies, start=1)
    ]


def _awkward_catalog_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    column_names = [
        None,
        "",
        "col_3",
        "Phone",
        "PHONE_phone",
        "Company Key",
        "customerID",
        "job2price",
        "\u212aey",
    ]
    samples = [
        None,
        [],
        [None],
        [""],
        ["a"] * 4 + [None],
        *(rng.choices(EDGE_CASE_STRINGS, k=5) for _ in range(20)),
    ]
    edge_rows = [
        {
            **rng.choice(rows),
            "column_name": rng.choice(column_names),
            "sample_values": sample,
            "dataset_name": None,
        }
        for sample in samples * 2
    ]
    return rows + [
        {**row, "column_id": -n, "dataset_id": -(n % 3)}
        for n, row in enumerate(edge_rows, start=1)
    ]


def _awkward_review_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    decisions = ["accept", "reject", None, "Reject", ""]
    edge_rows = [
        {**rows[0], "row_id": -rng.randrange(60), "decision": rng.choice(decisions)}
        for _ in range(200)
    ]
    return rows + [{**row, "review_id": -n} for n, row in enumerate(edge_rows, start=1)]


def _with_nulls_and_edge_values(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Append copies of the first 100 rows with random nulls and edge-case doubles in all but the first column."""

    def maybe_corrupt(value: object) -> object:
        if rng.random() >= 0.3:
            return value
        return rng.choice(EDGE_CASE_NUMBERS[:-1]) if isinstance(value, float) else None

    return rows + [
        row | {name: maybe_corrupt(row[name]) for name in list(row)[1:]}
        for row in rows[:100]
    ]


_ROW_GENERATORS = {
    "contacts": _add_contact_edge_cases,
    "shipments": _add_shipment_edge_cases,
    "contact_feed": _add_feed_edge_cases,
    "csv_files": _add_csv_edge_cases,
    "catalog_columns": _awkward_catalog_rows,
    "review_labels": _awkward_review_rows,
    "lineitem": _with_nulls_and_edge_values,
    "events": _with_nulls_and_edge_values,
}


def write_awkward_tables(source_dir: str, output_dir: Path) -> str:
    """Add edge-case rows where defined and write each table in random order as three Parquet files."""
    rng = random.Random(7)
    for name in (*RULE_TABLES, *DATA_TABLES):
        rows, schema = _read(source_dir, name)
        rows = _ROW_GENERATORS[name](rng, rows) if name in _ROW_GENERATORS else rows
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], schema),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the rule tables unchanged and write empty data tables with their original schemas."""
    for name in (*RULE_TABLES, *DATA_TABLES):
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        pq.write_table(
            table if name in RULE_TABLES else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
