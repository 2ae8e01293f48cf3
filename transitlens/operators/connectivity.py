"""Stop connectivity: degrees, accessibility classes, hubs and degree statistics.

The core table gives every stops row its outgoing, incoming and total route
counts. It is built from one scan of ``routes``: each route row is turned into its
two endpoints with ``inline``, and a single aggregation sums them per stop id.
Partial (map-side) aggregation collapses a hot hub stop to one row per task
before the shuffle, so a stop served by a large share of all routes does not skew
the aggregation. The per-stop counts are then left-joined to ``stops``; the join
strategy (broadcast or sort-merge, with skew splitting) is left to adaptive query
execution, which measures the real sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions import classes as C
from transitlens.operators.numbering import number_rows, top_k


def ranking_order() -> list[Column]:
    """Best-connected first; ties by stop id, then name (NULL last)."""
    return [F.desc("total_connections"), F.asc("stop_id"), F.asc_nulls_last("stop_name")]


def chart_order() -> list[Column]:
    """The exact reverse of the ranking: least-connected first."""
    return [F.asc("total_connections"), F.desc("stop_id"), F.desc_nulls_first("stop_name")]


def endpoint_rows(routes: DataFrame, *carry: str) -> DataFrame:
    """Two rows per route row, one per non-NULL endpoint: ``stop_id, is_from,
    is_to`` plus the ``carry`` columns. A self-loop gives one row of each kind."""
    ends = F.array(
        F.struct(F.col("from_stop").alias("stop_id"), F.lit(1).alias("is_from"), F.lit(0).alias("is_to")),
        F.struct(F.col("to_stop").alias("stop_id"), F.lit(0).alias("is_from"), F.lit(1).alias("is_to")),
    )
    return routes.select(*carry, F.inline(ends)).where(F.col("stop_id").isNotNull())


def endpoint_counts(routes: DataFrame) -> DataFrame:
    """``stop_id, outgoing, incoming`` (bigint) for every non-NULL endpoint value,
    known stop or not, from a single scan of ``routes``."""
    return (
        endpoint_rows(routes)
        .groupBy("stop_id")
        .agg(F.sum("is_from").alias("outgoing"), F.sum("is_to").alias("incoming"))
    )


def out_degree(routes: DataFrame) -> DataFrame:
    """``from_stop, outgoing``: route rows per from_stop value (NULL is one group)."""
    return routes.groupBy("from_stop").agg(F.count(F.lit(1)).alias("outgoing"))


def in_degree(routes: DataFrame) -> DataFrame:
    """``to_stop, incoming``: route rows per to_stop value (NULL is one group)."""
    return routes.groupBy("to_stop").agg(F.count(F.lit(1)).alias("incoming"))


def _counts_for_stops(stops: DataFrame, counts: DataFrame, carry: list[str]) -> DataFrame:
    joined = stops.select("stop_id", "stop_name", *carry).join(counts, "stop_id", "left")
    out = F.coalesce(F.col("outgoing"), F.lit(0)).cast("int")
    inc = F.coalesce(F.col("incoming"), F.lit(0)).cast("int")
    return joined.select(
        "stop_id",
        "stop_name",
        out.alias("outgoing"),
        inc.alias("incoming"),
        (out + inc).alias("total_connections"),
        *carry,
    )


def stop_connectivity(stops: DataFrame, routes: DataFrame, *, carry: tuple[str, ...] = ()) -> DataFrame:
    """``stop_id, stop_name, outgoing, incoming, total_connections`` for every stops
    row (repeated rows keep their own copy). Unknown and NULL endpoints add nothing;
    a self-loop adds one to each direction. ``carry`` keeps extra stops columns."""
    return _counts_for_stops(stops, endpoint_counts(routes), list(carry))


def stops_with_outgoing(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Every stops row with the number of route rows leaving it (0 when none)."""
    counts = routes.where(F.col("from_stop").isNotNull()).groupBy(F.col("from_stop").alias("stop_id")).agg(
        F.count(F.lit(1)).alias("outgoing")
    )
    return stops.select("stop_id", "stop_name").join(counts, "stop_id", "left").select(
        "stop_id", "stop_name", F.coalesce(F.col("outgoing"), F.lit(0)).cast("int").alias("outgoing")
    )


def stops_with_incoming(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Every stops row with the number of route rows reaching it (0 when none)."""
    counts = routes.where(F.col("to_stop").isNotNull()).groupBy(F.col("to_stop").alias("stop_id")).agg(
        F.count(F.lit(1)).alias("incoming")
    )
    return stops.select("stop_id", "stop_name").join(counts, "stop_id", "left").select(
        "stop_id", "stop_name", F.coalesce(F.col("incoming"), F.lit(0)).cast("int").alias("incoming")
    )


def stop_labels(stops: DataFrame) -> DataFrame:
    """Stop id to name lookup, rows exactly as stored."""
    return stops.select("stop_id", "stop_name")


def classify_accessibility(conn: DataFrame) -> DataFrame:
    """``conn`` with its ``accessibility`` class."""
    return conn.withColumn("accessibility", C.accessibility("total_connections"))


def _class_rows(conn: DataFrame, condition: Column) -> DataFrame:
    return conn.where(condition).select("stop_id", "stop_name", "total_connections")


def isolated_stops(conn: DataFrame) -> DataFrame:
    """Rows of ``conn`` with at most 2 connections."""
    return _class_rows(conn, F.col("total_connections") <= C.ISOLATED_MAX)


def low_access_stops(conn: DataFrame) -> DataFrame:
    """Rows of ``conn`` with exactly 3 connections."""
    return _class_rows(conn, F.col("total_connections") == C.LOW_TOTAL)


def medium_access_stops(conn: DataFrame) -> DataFrame:
    """Rows of ``conn`` with 4 or 5 connections."""
    return _class_rows(conn, F.col("total_connections").between(C.LOW_TOTAL + 1, C.MEDIUM_MAX))


def high_access_stops(conn: DataFrame) -> DataFrame:
    """Rows of ``conn`` with 6 or more connections."""
    return _class_rows(conn, F.col("total_connections") >= C.HIGH_MIN)


def degree_aggregates() -> list[Column]:
    """Aggregate expressions over ``total_connections`` of a connectivity table."""
    t = F.col("total_connections")
    return [
        F.avg(t).alias("avg_degree"),
        F.max(t).alias("max_degree"),
        F.min(t).alias("min_degree"),
    ]


def class_count_aggregates() -> list[Column]:
    """Aggregate expressions counting the rows of each accessibility class."""
    t = F.col("total_connections")
    return [
        F.count_if(t >= C.HIGH_MIN).alias("high_stops"),
        F.count_if(t.between(C.LOW_TOTAL + 1, C.MEDIUM_MAX)).alias("medium_stops"),
        F.count_if(t == C.LOW_TOTAL).alias("low_stops"),
        F.count_if(t <= C.ISOLATED_MAX).alias("isolated_stops"),
    ]


def degree_stats(conn: DataFrame) -> DataFrame:
    """One row: ``avg_degree, max_degree, min_degree`` over all stops rows."""
    return conn.agg(*degree_aggregates())


def accessibility_summary(conn: DataFrame) -> DataFrame:
    """One row with the number of stops rows per class; an empty class gives 0.
    Counting with conditional aggregates keeps empty classes, which a groupBy on
    the class would lose."""
    return conn.agg(*class_count_aggregates())


def coverage_recommendation(conn: DataFrame) -> DataFrame:
    """One row: isolated stops rows and the matching network advice."""
    isolated = F.count_if(F.col("total_connections") <= C.ISOLATED_MAX)
    return conn.agg(isolated.alias("isolated_stops")).select(
        "isolated_stops", C.coverage_recommendation("isolated_stops").alias("recommendation")
    )


def degree_distribution(conn: DataFrame) -> DataFrame:
    """``total_connections, stop_rows``: how many stops rows have each total."""
    return conn.groupBy("total_connections").agg(F.count(F.lit(1)).alias("stop_rows"))


def connectivity_ranking(conn: DataFrame, *, tie: str | None = None) -> DataFrame:
    """Every connectivity row with ``position`` from 1 in ranking order."""
    return number_rows(conn, ranking_order(), start=1, name="position", tie=tie)


def connectivity_chart_order(conn: DataFrame, *, tie: str | None = None) -> DataFrame:
    """``position`` from 0, least-connected first: the bar chart's order."""
    ranked = number_rows(
        conn.select("stop_id", "stop_name", "total_connections", *([tie] if tie else [])),
        chart_order(),
        start=0,
        name="position",
        tie=tie,
    )
    return ranked.select("position", "stop_id", "stop_name", "total_connections")


def main_hub(conn: DataFrame) -> DataFrame:
    """The single most connected stops row (no row when there are no stops)."""
    return top_k(conn, ranking_order(), 1, rank=None)


def top_hubs(conn: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most connected stops rows with ``rank`` 1..k."""
    return top_k(conn, ranking_order(), k, rank="rank")


def isolated_stop_ids(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct stop ids whose total connections are at most 2 (zero included)."""
    ids = stops.select("stop_id").distinct()
    counts = endpoint_counts(routes)
    total = F.coalesce(F.col("outgoing") + F.col("incoming"), F.lit(0))
    return ids.join(counts, "stop_id", "left").where(total <= C.ISOLATED_MAX).select("stop_id")
