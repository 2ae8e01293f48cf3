"""Raw CSV line ingest, checked against a plain-Python parser of the same rules on
hand-made lines and on the exported files of the test tables."""

from __future__ import annotations

import re

import pytest

from tests.conftest import table_dir
from transitlens.sources import raw_lines, schemas, tables

STOP_COLUMNS = ("stop_id", "stop_name", "latitude", "longitude")
ROUTE_COLUMNS = ("route_id", "from_stop", "to_stop", "bus_number", "travel_time")
KINDS = {
    "stop_id": "id",
    "stop_name": "text",
    "latitude": "decimal",
    "longitude": "decimal",
    "route_id": "id",
    "from_stop": "long",
    "to_stop": "long",
    "bus_number": "int",
    "travel_time": "int",
}
_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def split_line(text: str) -> list[str]:
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def unquote(field: str) -> str:
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        return field[1:-1].replace('""', '"')
    return field


def typed(raw: str, kind: str):
    """(ok, value)."""
    if kind == "text":
        return True, (raw if raw != "" else None)
    text = raw.strip(" ")
    if kind == "decimal":
        if text == "":
            return True, None
        return (True, float(text)) if _DEC.fullmatch(text) else (False, None)
    bits = 31 if kind == "int" else 63
    if text == "" and kind != "id":
        return True, None
    if not _INT.fullmatch(text):
        return False, None
    value = int(text)
    if not -(2**bits) <= value < 2**bits:
        return False, None
    return True, value


def parse_files(lines, columns):
    """Accepted rows ``(file_name, line_no, *values)`` of raw lines."""
    by_file: dict[str, dict[int, str]] = {}
    for file_name, line_no, line in lines:
        by_file.setdefault(file_name, {})[line_no] = line
    accepted = []
    for file_name, numbered in by_file.items():
        def clean(no: int, line: str) -> str:
            if line.endswith("\r"):
                line = line[:-1]
            if no == 1 and line.startswith("\ufeff"):
                line = line[1:]
            return line

        if 1 not in numbered:
            continue
        header = [unquote(f.strip(" ")).strip(" ").lower() for f in split_line(clean(1, numbered[1]))]
        if len(header) != len(columns) or sorted(header) != sorted(columns):
            continue
        for no, line in numbered.items():
            if no == 1:
                continue
            text = clean(no, line)
            if text.strip(" ") == "":
                continue
            fields = split_line(text)
            if len(fields) != len(columns):
                continue
            values, good = {}, True
            for name in columns:
                ok, value = typed(unquote(fields[header.index(name)]), KINDS[name])
                good = good and ok
                values[name] = value
            if good:
                accepted.append((file_name, no, *[values[c] for c in columns]))
    return sorted(accepted, key=lambda r: (r[0], r[1]))


# Lines made up for the test: odd quoting, byte-order mark, carriage returns,
# reordered and bad headers, padded and overflowing numbers.
HAND_MADE = [
    ("a.csv", 1, "\ufeffstop_id,stop_name,latitude,longitude\r"),
    ("a.csv", 2, '1,"Pier ""C"", East",52.1,14.2\r'),
    ("a.csv", 3, " 2 ,  spaced  , , \r"),
    ("a.csv", 4, "3,Bad,52,1,14.2\r"),
    ("a.csv", 5, "\r"),
    ("a.csv", 6, "N/A,Name,1,2\r"),
    ("a.csv", 7, "4,Pier\",1.5,2.5\r"),
    ("a.csv", 8, "99999999999999999999,Huge,1,2\r"),
    ("a.csv", 9, "stop_id,stop_name,latitude,longitude\r"),
    ("a.csv", 10, '5,"",.5,+1.\r'),
    ("b.csv", 1, "Stop_Name, Stop_Id, Longitude, Latitude"),
    ("b.csv", 2, "Back,6,3.0,4.0"),
    ("b.csv", 3, "x,7,,"),
    ("c.csv", 1, "stop_id,stop_name,latitude"),
    ("c.csv", 2, "8,Lost,1.0"),
    ("d.csv", 2, "9,No header,1,2"),
    ("e.csv", 1, "stop_id,latitude,longitude,stop_name"),
    ("e.csv", 2, '10,1.5,2.5,Pier"'),
]


@pytest.fixture(scope="module")
def hand_made(spark):
    return spark.createDataFrame(HAND_MADE, schemas.FILE_LINES)


def test_hand_made_stop_lines(hand_made):
    parsed = raw_lines.parse_stop_lines(hand_made)
    got = sorted(tuple(r) for r in raw_lines.accepted_rows(parsed, raw_lines.STOP_RULES).collect())
    expected = parse_files(HAND_MADE, STOP_COLUMNS)
    assert got == expected
    names = {(r[0], r[1]): r[3] for r in got}
    assert names[("a.csv", 2)] == 'Pier "C", East'
    assert names[("a.csv", 3)] == "  spaced  "
    assert names[("e.csv", 2)] == 'Pier"'
    assert ("a.csv", 7) not in names
    assert names[("a.csv", 10)] is None
    assert names[("b.csv", 2)] == "Back"


def test_hand_made_quarantine(hand_made):
    parsed = raw_lines.parse_stop_lines(hand_made)
    rejected = {(r.file_name, r.line_no): r.reason for r in raw_lines.quarantined_rows(parsed).collect()}
    assert rejected[("a.csv", 4)] == "wrong field count"
    assert rejected[("a.csv", 7)] == "wrong field count"
    assert rejected[("a.csv", 6)] == "bad stop_id"
    assert rejected[("a.csv", 8)] == "bad stop_id"
    assert rejected[("a.csv", 9)] == "bad stop_id"
    assert rejected[("c.csv", 1)] == "bad header" and rejected[("c.csv", 2)] == "bad header"
    assert rejected[("d.csv", 2)] == "bad header"
    assert ("a.csv", 5) not in rejected and ("a.csv", 1) not in rejected


@pytest.mark.parametrize("table,columns,rules", [
    ("stop_file_lines", STOP_COLUMNS, raw_lines.STOP_RULES),
    ("route_file_lines", ROUTE_COLUMNS, raw_lines.ROUTE_RULES),
])
def test_exported_files_match_plain_parser(spark, table, columns, rules):
    lines = tables.read_table(spark, table_dir("sf0.01"), table, schemas.FILE_LINES)
    parsed = raw_lines.parse_file_lines(lines, rules)
    got = sorted(tuple(r) for r in raw_lines.accepted_rows(parsed, rules).collect())
    expected = parse_files([tuple(r) for r in lines.collect()], columns)
    assert len(got) == len(expected)
    assert got == expected


def test_every_line_is_accepted_rejected_or_skipped(spark):
    lines = tables.read_stop_file_lines(spark, table_dir("sf0.01"))
    parsed = raw_lines.parse_stop_lines(lines)
    assert parsed.select("file_name", "line_no").distinct().count() == parsed.count()
    assert parsed.count() <= lines.count()
