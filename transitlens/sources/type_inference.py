"""Column types that the values of CSV files suggest.

Each value has the narrowest type it fits: int, bigint, double or string. These are ordered, and
what fits a type also fits the wider ones, so the type of a column is the widest among its
values. That is a maximum, which Spark takes in each task before anything is shuffled: a file
costs one row per task and column, however long it is. The header line takes part in the same
aggregation and names the columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.sources.raw_lines import clean_line, split_fields, unquote

#: From the narrowest to the widest.
TYPES = ("int", "bigint", "double", "string")

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def narrowest_type(value: Column) -> Column:
    """Place in ``TYPES`` of the narrowest type that fits ``value``; null for an empty one."""
    integer = value.rlike(_INTEGER)
    return (
        F.when(value == "", F.lit(None).cast("int"))
        .when(integer & value.try_cast("int").isNotNull(), 0)
        .when(integer & value.try_cast("long").isNotNull(), 1)
        .when(value.rlike(_NUMBER), 2)
        .otherwise(3)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """``file_name, column_no, column_name, inferred_type`` for every header field of every file.

    ``lines`` has ``file_name, line_no, line``. Line 1 is the header, and all others but blank
    ones are data. Values belong to columns by their place in the line: missing ones count as
    empty and surplus ones are ignored. A column without any value is a string.
    """
    header, text = F.col("line_no") == 1, F.col("text")
    cleaned = lines.select("file_name", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("text"))
    fields = cleaned.where(header | (F.trim(text) != "")).select(
        "file_name", "line_no", F.posexplode(split_fields(text)).alias("place", "field")
    )
    values = fields.select("file_name", "line_no", "place", F.trim(unquote(F.col("field"))).alias("value"))
    columns = values.groupBy("file_name", "place").agg(
        F.max(F.when(~header, narrowest_type(F.col("value")))).alias("widest"),
        F.max(F.when(header, F.struct("value"))).alias("name"),
    )
    names = F.array(*[F.lit(t) for t in TYPES])
    return columns.where(F.col("name").isNotNull()).select(
        "file_name", (F.col("place") + 1).cast("int").alias("column_no"), F.col("name.value").alias("column_name"),
        names[F.coalesce("widest", F.lit(len(TYPES) - 1))].alias("inferred_type"),
    )
