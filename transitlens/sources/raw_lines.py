"""Ingest of exported CSV files that arrive as a table of raw lines.

Input: one row per line, ``file_name, line_no, line`` (``line_no`` from 1). Each
file is parsed against a declared schema:

* one trailing carriage return is dropped from every line, and a leading U+FEFF
  (byte-order mark) from line 1;
* line 1 is the header; its names, trimmed and compared ignoring case, must be
  exactly the schema's columns in any order, else every line of the file is
  rejected; columns are then matched by name;
* blank data lines are skipped;
* fields split on commas outside double quotes; surrounding quotes are removed and
  doubled quotes become one; a quote left open runs to the end of the line;
* each field is checked against its column type (integers must fit their width,
  coordinates must be plain decimal numbers); empty fields are NULL.

Everything is built-in Spark: the split is one ``regexp_extract_all`` with a
linear-time pattern, the header is joined to its file's lines by ``file_name``
(a file holding a large share of all lines is split by adaptive skew handling,
and the header side has one row per file). Rejected lines go to a quarantine
table with a reason; accepted lines become typed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field per match, each preceded by its separating comma (the line is
# given a leading comma, so no match is ever empty): runs of ordinary characters or
# quoted segments (a quote left open runs to the end of the line), consumed
# possessively so the scan is linear.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


@dataclass(frozen=True)
class ColumnRule:
    name: str
    kind: str  # "id" (required bigint), "long", "int", "decimal" or "text"


STOP_RULES = (
    ColumnRule("stop_id", "id"),
    ColumnRule("stop_name", "text"),
    ColumnRule("latitude", "decimal"),
    ColumnRule("longitude", "decimal"),
)

ROUTE_RULES = (
    ColumnRule("route_id", "id"),
    ColumnRule("from_stop", "long"),
    ColumnRule("to_stop", "long"),
    ColumnRule("bus_number", "int"),
    ColumnRule("travel_time", "int"),
)


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0)))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a leading byte-order mark on line 1."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    has_bom = (line_no == 1) & no_cr.startswith("\ufeff")
    return F.when(has_bom, no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def _check_and_value(text: Column, kind: str) -> tuple[Column, Column]:
    """(ok, value) for one field; ``text`` is the unquoted field, already trimmed
    unless the kind is text."""
    if kind == "text":
        return F.lit(True), F.when(text != "", text)
    empty = text == ""
    if kind == "decimal":
        ok = empty | text.rlike(_DECIMAL_PATTERN)
        return ok, F.when(~empty & ok, text.try_cast("double"))
    target = "int" if kind == "int" else "long"
    value = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(target))
    if kind == "id":
        return value.isNotNull(), value
    return empty | value.isNotNull(), value


def parse_file_lines(lines: DataFrame, rules: tuple[ColumnRule, ...]) -> DataFrame:
    """Parse raw lines against ``rules``.

    Returns ``file_name, line_no, line, reason`` plus one typed column per rule;
    ``reason`` is NULL for an accepted line. Header lines and blank data lines of
    files with a valid header are left out.

    The work is staged in successive projections -- split, pick and unquote each
    field once, then check and convert -- so no field is parsed twice."""
    names = [r.name for r in rules]
    cleaned = lines.select("file_name", "line_no", "line", clean_line(F.col("line"), F.col("line_no")).alias("text"))

    header_fields = F.transform(split_fields(F.col("text")), lambda f: F.lower(F.trim(unquote(F.trim(f)))))
    expected = F.array(*[F.lit(n) for n in sorted(names)])
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name",
        F.when(
            (F.size(header_fields) == len(names)) & (F.array_sort(header_fields) == expected), header_fields
        ).alias("header"),
    )

    data = cleaned.join(headers, "file_name", "left")
    good_header = F.col("header").isNotNull()
    blank = F.trim(F.col("text")) == ""
    data = data.where(~(good_header & ((F.col("line_no") == 1) | blank)))

    split = data.select("file_name", "line_no", "line", "header", "text", split_fields(F.col("text")).alias("fields"))
    shape = split.select(
        "file_name",
        "line_no",
        "line",
        good_header.alias("_header_ok"),
        (F.size("fields") == len(names)).alias("_count_ok"),
        *[
            unquote(F.try_element_at("fields", F.array_position(F.col("header"), F.lit(r.name)).cast("int"))).alias(r.name)
            for r in rules
        ],
    )
    trimmed = shape.select(
        "file_name", "line_no", "line", "_header_ok", "_count_ok",
        *[(F.col(r.name) if r.kind == "text" else F.trim(F.col(r.name))).alias(r.name) for r in rules],
    )
    checks = [_check_and_value(F.col(r.name), r.kind) for r in rules]
    checked = trimmed.select(
        "file_name", "line_no", "line", "_header_ok", "_count_ok",
        *[ok.alias(f"_ok_{r.name}") for r, (ok, _) in zip(rules, checks)],
        *[value.alias(r.name) for r, (_, value) in zip(rules, checks)],
    )
    reason = (
        F.when(~F.col("_header_ok"), F.lit("bad header"))
        .when(~F.col("_count_ok"), F.lit("wrong field count"))
    )
    for r in rules:
        reason = reason.when(~F.col(f"_ok_{r.name}"), F.lit(f"bad {r.name}"))
    usable = F.col("_header_ok") & F.col("_count_ok")
    return checked.select(
        "file_name", "line_no", "line", reason.alias("reason"), *[F.when(usable, F.col(n)).alias(n) for n in names]
    )


def accepted_rows(parsed: DataFrame, rules: tuple[ColumnRule, ...]) -> DataFrame:
    """The typed rows of accepted lines."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *[r.name for r in rules])


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_stop_lines(lines: DataFrame) -> DataFrame:
    """Parse exported stops files given as raw lines."""
    return parse_file_lines(lines, STOP_RULES)


def parse_route_lines(lines: DataFrame) -> DataFrame:
    """Parse exported routes files given as raw lines."""
    return parse_file_lines(lines, ROUTE_RULES)
