"""CSV import and export of the network tables.

One CSV dialect is used both ways so text survives a round trip: fields are quoted
with ``"`` and a quote inside a field is doubled; names with commas, quotes or line
ends are quoted; leading and trailing spaces are kept (Spark's writer trims them by
default); an empty string is written as ``""`` and NULL as an empty field. Readers
use a declared schema and check the header against it, so a file with swapped
columns fails instead of loading silently by position.

Outputs are folders of part files, as Spark writes them. ``single_file=True``
writes one part file and is meant for small, bounded results such as the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.sources import schemas

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
}

# On read an unquoted empty field is NULL and a quoted one ("") the empty string.
# The null marker is set to a lone NUL character so that "" is not also turned
# into NULL.
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None, infer: bool = False, *, free_text: bool = True
) -> DataFrame:
    """Read CSV with the shared dialect, against ``schema`` or by inference.

    With ``free_text``, fields can hold line ends, and each file is read by one task.
    Without it, large files are split between tasks."""
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", free_text)
    if infer or schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_stops_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read stops CSV files (declared schema unless ``infer``)."""
    return read_csv(spark, path, schemas.STOPS, infer)


def read_routes_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read routes CSV files (declared schema unless ``infer``)."""
    return read_csv(spark, path, schemas.ROUTES, infer, free_text=False)


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output at ``path``.

    Rows keep the order of ``df``: a sorted DataFrame is range partitioned, and
    part files are numbered in range order."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def write_stops_csv(stops: DataFrame, path: str) -> None:
    """Write stops as CSV with a header, replacing earlier output."""
    write_csv(stops.select(*schemas.STOP_COLUMNS), path)


def write_routes_csv(routes: DataFrame, path: str) -> None:
    """Write routes as CSV with a header, replacing earlier output."""
    write_csv(routes.select(*schemas.ROUTE_COLUMNS), path)


def report_text_lines(lines: DataFrame) -> DataFrame:
    """``order, text``: the report as printable lines -- a heading before each
    section, then one bullet per line (numbered for the top hubs). A missing value
    prints as an empty text. The report has a few dozen lines."""
    value = F.coalesce(F.col("value"), F.lit(""))
    item = F.when(
        F.col("section") == "top_hubs", F.concat(F.lit("   "), F.col("label"), F.lit(". "), value)
    ).otherwise(F.concat(F.lit("   * "), F.col("label"), F.lit(": "), value))
    items = lines.select((F.col("line_no").cast("long") * 2 + 1).alias("order"), item.alias("text"))
    firsts = lines.groupBy("section").agg(F.min("line_no").alias("first"))
    headings = firsts.select((F.col("first").cast("long") * 2).alias("order"), F.initcap(F.translate("section", "_", " ")).alias("text"))
    return items.unionByName(headings)


def write_report_text(lines: DataFrame, path: str) -> None:
    """Write report lines (``line_no, section, label, value``) as one UTF-8 text
    file in line order, replacing earlier output. The report has a few dozen lines,
    so one partition holds it."""
    text = report_text_lines(lines)
    (
        text.coalesce(1)
        .sortWithinPartitions("order")
        .select("text")
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .text(path)
    )
