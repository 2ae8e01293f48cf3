"""All results of the analysis, published as one release.

The outputs of a release go to a new folder of its own. Once all of them are written and
checked, one file with the release's manifest joins the manifest table, which makes the
release the current one at that moment. A run that ends earlier leaves files that nobody
refers to, and readers keep finding the release before.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import graph, routes as route_ops
from transitlens.plans import summary
from transitlens.plans.jobs import ranked_connectivity

_MANIFEST = "version long, release string, output string, path string, row_count long"


def _outputs(stops: DataFrame, routes: DataFrame) -> dict[str, DataFrame]:
    ranking = ranked_connectivity(stops, routes)
    return {
        "connectivity": ranking,
        "bus_frequency": route_ops.bus_frequency_ranking(routes),
        "report": summary.network_report(stops, routes, conn=ranking.drop("position")),
        "chart": summary.connectivity_chart(stops.withColumn("_row", F.monotonically_increasing_id()), routes, tie="_row"),
        "map_nodes": graph.map_nodes(stops, routes),
        "map_edges": graph.map_edges(routes),
    }


def _write_whole(rows: DataFrame, path: str) -> int:
    """Write ``rows`` and return how many readers find; an error if that isn't what was written."""
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    found = rows.sparkSession.read.schema(rows.schema).parquet(path).count()
    if found != written.get["rows"]:
        raise RuntimeError(f"{path} holds {found} rows, but {written.get['rows']} were written")
    return found


def publish_release(stops: DataFrame, routes: DataFrame, folder: str) -> DataFrame:
    """Write all outputs as a new release under ``folder`` and make it the current one.

    Returns its manifest, ``output, row_count``. ``stops`` and ``routes`` are tables read from
    files: a DataFrame keeps to the files it found when it was made, so that all outputs show
    the same state, or the run fails if those files are gone. Of two runs at the same time,
    one whole release becomes the current one. Old releases stay until someone removes them."""
    spark = stops.sparkSession
    release = uuid.uuid4().hex
    lines = []
    for output, rows in _outputs(stops, routes).items():
        path = f"{folder}/releases/{release}/{output}"
        lines.append((output, path, _write_whole(rows, path)))
    latest = current_manifest(spark, folder).agg(F.max("version")).first()[0] or 0
    manifest = spark.createDataFrame([(latest + 1, release, *line) for line in lines], _MANIFEST)
    # One file, which appears under its name when it is complete.
    manifest.coalesce(1).write.mode("append").parquet(f"{folder}/manifests")
    return manifest.select("output", "row_count")


def current_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """``version, release, output, path, row_count`` of the current release; no rows before the first."""
    try:
        manifests = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifests")
    except AnalysisException:
        return spark.createDataFrame([], _MANIFEST)
    latest = manifests.orderBy(F.desc("version"), F.desc("release")).select("release").limit(1)
    return manifests.join(F.broadcast(latest), "release", "left_semi").select("version", "release", "output", "path", "row_count")


def read_release(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every output of the current release by its name, all from the same release."""
    return {line.output: spark.read.parquet(line.path) for line in current_manifest(spark, folder).collect()}
