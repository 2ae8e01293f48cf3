"""Approximate statistics for very large tables.

* distinct bus numbers with HyperLogLog++ (``approx_count_distinct``); the sketch
  is merged across partitions, so no distinct set is ever built;
* quantiles with Spark's mergeable quantile summaries (``percentile_approx``),
  whose answers are values of the input with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the distinct-count sketch; the estimate stays
# well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_unique_bus_count(routes: DataFrame) -> DataFrame:
    """One row: estimated distinct bus numbers, NULL counting as one value."""
    has_null = F.max(F.col("bus_number").isNull().cast("long"))
    estimate = F.approx_count_distinct("bus_number", DISTINCT_RSD) + F.coalesce(has_null, F.lit(0))
    return routes.agg(estimate.cast("long").alias("unique_buses_estimate"))


def approx_quantiles(df: DataFrame, column: str, quantiles=QUANTILES) -> DataFrame:
    """``q, value``: one row per quantile of the non-NULL values of ``column``;
    NULL values when there are none."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = F.percentile_approx(column, qs, QUANTILE_ACCURACY)
    none = F.array_repeat(F.lit(None).cast(df.schema[column].dataType), len(quantiles))
    agg = df.agg(F.coalesce(values, none).alias("v"))
    pairs = agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))
    return pairs.select(F.col("q").cast("double"), F.col("value").cast("int"))


def approx_degree_quantiles(conn: DataFrame) -> DataFrame:
    """Approximate quantiles of total connections over the stops rows of ``conn``."""
    return approx_quantiles(conn, "total_connections")


def approx_travel_time_quantiles(routes: DataFrame) -> DataFrame:
    """Approximate quantiles of the non-NULL travel times of ``routes``."""
    return approx_quantiles(routes, "travel_time")
