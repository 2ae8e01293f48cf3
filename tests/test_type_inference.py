"""Inferred column types against a plain-Python reading of the same lines."""

from __future__ import annotations

import re

import pytest

from transitlens.plans import queries as q
from transitlens.sources import schemas, tables
from transitlens.sources.type_inference import infer_column_types


def _fields(line):
    fields, at, quoted = [""], 0, False
    while at < len(line):
        if line[at] == '"':
            quoted = not quoted
        if line[at] == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += line[at]
        at += 1
    return [(f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f).strip(" ") for f in fields]


def _type(values):
    if not values:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in values):
        for name, bits in (("int", 31), ("bigint", 63)):
            if all(-(2**bits) <= int(v) < 2**bits for v in values):
                return name
    numbers = all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values)
    return "double" if numbers else "string"


def _expected(rows):
    files = {}
    for file_name, line_no, line in sorted(rows):
        line = line.removesuffix("\r")
        files.setdefault(file_name, []).append(line.removeprefix("﻿") if line_no == 1 else line)
    found = set()
    for file_name, (header, *data) in files.items():
        parsed = [_fields(line) for line in data if line.strip(" ")]
        for i, name in enumerate(_fields(header)):
            found.add((file_name, i + 1, name, _type([f[i] for f in parsed if i < len(f) and f[i]])))
    return found


@pytest.mark.parametrize("read", [tables.read_stop_file_lines, tables.read_route_file_lines])
def test_types_match_plain_python(spark, odd_dir, read):
    lines = read(spark, odd_dir)
    assert set(map(tuple, infer_column_types(lines).collect())) == _expected(map(tuple, lines.collect()))


def test_types_of_single_columns(spark):
    # Made-up files with one awkward column each.
    columns = {
        "int": ["2147483647", " -5 ", '"007"', ""], "bigint": ["2147483648", "1"], "double": ["9223372036854775808", "1e5", ".5", "3."],
        "string": ["1", "NaN"], "string ": ["", " "],
    }
    rows = [(name, i, v) for name, values in columns.items() for i, v in enumerate(["﻿x,y", *[v + ",1,surplus" for v in values]], 1)]
    got = infer_column_types(spark.createDataFrame(rows, schemas.FILE_LINES)).collect()
    assert {(r.file_name, r.column_name): r.inferred_type for r in got} == {
        (name, column): name.strip() if column == "x" else "int" for name in columns for column in "xy"
    }


def test_both_kinds_of_files_are_read(spark, odd_dir):
    assert {r.source for r in q.csv_schema_inference(spark, odd_dir).collect()} == {"stops", "routes"}
