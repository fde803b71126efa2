"""Fuzz the extract parser with corrupted lines and compare it to a character-by-character reference parser."""

import random

from blotter import schemas
from blotter.sources.extracts import parse_lines
from tests.builders import DEFAULT_REPORT, csv_line, make_df
from tests.support import collect_sorted_tuples

BITS = {schemas.INT: 31, schemas.BIGINT: 63}


class ParseError(Exception):
    """A parse failure whose args are the rejection reason and the invalid column, if any."""


def parse_fields(line):
    """Split a CSV line into a (text, was_quoted) pair for each field."""
    fields, text, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            state, text = ("closed", text) if char == '"' else (state, text + char)
        elif char == ",":
            fields.append((text, state == "closed"))
            text, state = "", "start"
        elif char == '"' and state != "plain":
            state, text = "quoted", text + ('"' if state == "closed" else "")
        elif char == '"' or state == "closed":
            raise ParseError("quoting", None)
        else:
            state, text = "plain", text + char
    if state == "quoted":
        raise ParseError("quoting", None)
    return fields


def parse_value(text, was_quoted, column):
    if column.dataType == schemas.TEXT:
        return text if text or was_quoted else None
    if not text:
        return None
    parts = text.removeprefix("-").split(".")
    if all(part.isascii() and part.isdigit() for part in parts):
        if column.dataType == schemas.DOUBLE and len(parts) <= 2:
            return float(text)
        if len(parts) == 1 and int(text) >> BITS[column.dataType] in (0, -1):
            return int(text)
    raise ParseError("bad_number", column.name)


def parse_report(line):
    fields = parse_fields(line)
    if len(fields) != len(schemas.REPORT):
        raise ParseError("field_count", None)
    if not fields[0][0]:
        raise ParseError("no_dr_no", None)
    return [
        parse_value(*field, column) for field, column in zip(fields, schemas.REPORT)
    ]


def generate_corrupted_line(rng):
    """Return a synthetic report as a CSV line with up to three random corruptions."""
    line = csv_line(
        DEFAULT_REPORT | {"dr_no": 7, "weapon_desc": 'A, "B"', "vict_sex": ""}
    )
    for _ in range(rng.randrange(4)):
        start = rng.randrange(len(line))
        end = start + rng.randrange(3)
        replacements = [
            "",
            '"',
            '""',
            f'"{line[start:end]}"',
            *", -.\\e\t",
            "0" * 9,
            "2147483648",
        ]
        line = line[:start] + rng.choice(replacements) + line[end:]
    return line


def test_parse_lines_matches_reference_parser(spark):
    rng = random.Random(4)
    lines = [
        (line_id, "a.csv", 2, generate_corrupted_line(rng)) for line_id in range(20_000)
    ]
    expected_reports, expected_errors = [], []
    for line_id, _, _, line in lines:
        try:
            expected_reports.append((line_id, *parse_report(line)))
        except ParseError as error:
            expected_errors.append((line_id, *error.args))
    assert len({reason for _, reason, _ in expected_errors}) == 4

    accepted_df, rejected_df = parse_lines(make_df(spark, schemas.EXTRACT_LINES, lines))
    assert collect_sorted_tuples(accepted_df, *schemas.RAW.names) == expected_reports
    assert (
        collect_sorted_tuples(rejected_df, "line_id", "reason", "bad_column")
        == expected_errors
    )
