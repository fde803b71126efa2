"""Generate a small directory of synthetic tables covering the edge cases their schemas allow."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from blotter import schemas
from blotter.warehouse.dimensions import REPORT_DIMENSIONS
from tests.builders import make_arrow_table, csv_line

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
CODES = [None, -1, 0, 1, 1, 1, 1, 1, 1, 2, 3, INT_MIN, INT_MAX]
# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    None,
    "",
    " ",
    "A",
    "A",
    "a",
    "A ",
    "unknown x",
    " UNKNOWN",
    'x,"y"\\',
    "\\N",
    "～",
    "😀",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " 1/1/2021",
        "2/30/2021",
        "2/29/2021",
        "13/1/2021",
        "0/1/2021",
        "1/1/21",
    ),
    *(
        "1/1/0000",
        "1/1/0001",
        "10/10/1582",
        "12/31/9999",
        "2021-01-01",
        "1/1/2021T00",
        "1/1/20211",
    ),
    *(
        "1/1/2021\t",
        "001/1/2021",
        "٠١/٠١/٢٠٢١",
        "2/29/2024 x y",
        "12/31/2019",
        "1/1/2026",
    ),
]
CHOICES = {
    "time_occ": [None, -1, 0, 59, 60, 1275, 1200, 2359, 2400, INT_MIN],
    "area": [None, 1, 1, 1, 2, 2, -1],
    "area_name": [
        None,
        "",
        "North",
        "North",
        "North",
        "NORTH",
        "North ",
        "Süd",
        "～",
        "😀",
    ],
    "rpt_dist_no": [None, 101, 101, 102, 201, 0, -5],
    "status": [None, "", "  ", "op", " Op ", "OP", "OP\t", "é", "CH"],
    "vict_age": [None, INT_MIN, -1, 0, 17, 18, 24, 25, 64, 65, 200, 201, INT_MAX],
    "vict_sex": [None, "", "-", "f", "F"],
    "vict_descent": [None, "", "x"],
    "lat": [
        None,
        math.nan,
        math.inf,
        0.0,
        90.0,
        -90.0,
        90.5,
        1e-7,
        -0.001,
        0.004,
        41.5,
        41.5,
    ],
    "lon": [None, math.nan, 0.0, 180.0, -180.0, -180.5, -0.001, 0.004, -37.5, -37.5],
    **dict.fromkeys(["crm_cd", "premis_cd", "weapon_used_cd"], CODES),
    **dict.fromkeys(
        ["crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"], CODES + [None] * 12
    ),
    **dict.fromkeys(
        ["crm_cd_desc", "premis_desc", "weapon_desc", "status_desc"], TEXTS
    ),
}


def write_messy_tables(data_dir: Path, raw_rows: int = 4_000, seed: int = 7) -> None:
    """Write every input table as Parquet. All tables are empty when `raw_rows` is 0."""
    rng = random.Random(seed)
    tables = {
        "raw_incidents": (
            schemas.RAW,
            _make_reports(rng, raw_rows, range(-50, 20_000)),
        ),
        "incident_feed": (
            schemas.FEED,
            _make_reports(rng, raw_rows // 8, range(-50, 300)),
        ),
        "extract_lines": (
            schemas.EXTRACT_LINES,
            _make_extract_lines(rng, raw_rows // 10),
        ),
        "prior_fact": (schemas.FACT, _make_facts(rng, raw_rows // 10)),
    }
    for dimension in REPORT_DIMENSIONS:
        members = _make_members(rng, dimension.key, min(raw_rows, 9))
        tables[f"prior_{dimension.table}"] = (dimension.schema, members)
    tables["staff_on_duty"] = (
        schemas.ROSTER,
        _make_roster(random.Random(0), raw_rows // 10),
    )
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")


def _make_random_values(rng: random.Random) -> dict:
    return {name: rng.choice(choices) for name, choices in CHOICES.items()}


def _make_reports(rng: random.Random, count: int, report_numbers: range) -> list[dict]:
    """Generate skewed reports: about 20% are versions of one, and one has many exact duplicates."""
    is_feed = len(report_numbers) < count
    rows = []
    for load_seq in range(-count // 2, count // 2):
        day = date(2020, 1, 1) + timedelta(
            rng.randrange(6 * 365) if load_seq % 9 else 700
        )
        entered_at = datetime(2026, 9, 27, 2, 30) + timedelta(
            hours=13 * rng.randrange(-20, 60)
        )
        report_number = rng.choice([7, *rng.sample(report_numbers, 4)])
        row = {
            "load_seq": load_seq,
            "entered_at": entered_at if rng.random() > 0.1 else None,
            "dr_no": None if is_feed and rng.random() < 0.05 else report_number,
            "date_occ": (
                f"{day.month}/{day:%d/%Y}"
                if rng.random() > 0.1
                else rng.choice(EDGE_CASE_DATES)
            ),
        }
        rows.append(_make_random_values(rng) | row)
    return rows + rng.sample(rows, count // 10) + rows[-1:] * (count // 10)


def _make_extract_lines(rng: random.Random, count: int) -> list[dict]:
    lines = []
    for line_id, report in enumerate(_make_reports(rng, count, range(500))):
        line = csv_line(
            report | {"lat": rng.choice([41.5, None, -3, "1e3"]), "lon": -37.25}
        )
        if rng.random() < 0.3:
            offset = rng.randrange(len(line))
            line = (
                line[:offset]
                + rng.choice(['"', ",", "9" * 12, " ", "."])
                + line[offset:]
            )
        position = {
            "file_name": f"part {line_id // 200}.csv",
            "line_no": line_id % 200 + 1,
        }
        lines.append(
            {"line_id": line_id, "line": line if line_id % 50 else "", **position}
        )
    return lines


def _make_facts(rng: random.Random, count: int) -> list[dict]:
    facts = [
        _make_random_values(rng)
        | {"dr_no": rng.choice([None, 7, *rng.sample(range(-50, 900), 8)])}
        | {
            key: rng.choice([None, 2**40, *range(-2, 10)])
            for key in schemas.FOREIGN_KEYS
        }
        for _ in range(count)
    ]
    return facts + facts[: count // 10]


def _make_roster(rng: random.Random, count: int) -> list[dict]:
    choices = {
        "area": CHOICES["area"],
        "period": [None, -202101, 199001, 202213, *range(202101, 202113)],
        "units": [None, -1, 0, 7, 40, 2**31 - 1],
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        | {"entry_id": entry_id}
        for entry_id in range(count)
    ]


def _make_members(rng: random.Random, key_column: str, count: int) -> list[dict]:
    days = [date(2021, 12, 1), date(2021, 12, 1), date(2020, 2, 29), date(2022, 3, 6)]
    members = []
    for key in rng.sample(range(-2, 10), count):
        day = rng.choice(days)
        date_fields = {
            "date_occ": day,
            "year": day.year,
            "month": day.month,
            "day": day.day,
        }
        members.append(
            _make_random_values(rng) | {key_column: key} | (date_fields if key else {})
        )
    return members
