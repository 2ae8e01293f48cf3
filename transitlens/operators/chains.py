"""The place of every row in the chain it belongs to, where each row only knows the one before.

Pointer doubling: every row points to an earlier one of its chain and knows how far back that
is. In each round it takes over the pointer of the row it points to, which doubles the distance,
so a chain of a million rows takes 20 rounds. Rows that have reached their first leave the
search; the others all point to different rows, so no key of a join is hot.

A circle has no first row. Its rows keep pointing to one another, and are found by the least
``mark`` among the rows they have passed: when a round neither finishes a row nor lowers a
mark, only circles are left, and each of their rows knows the least mark of its circle.

Each round is written to a table in the shared folder. A checkpoint would cut the lineage as
well, but it keeps what the optimizer knows about equal columns, which doubles in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from transitlens.plans.workspace import run_dir


def follow_chains(rows: DataFrame) -> DataFrame:
    """``node, first, steps, label, least`` for every row of ``rows``.

    ``rows`` has distinct ``node`` of any type, ``before`` (the node before it, null for the
    first of a chain), a bigint ``label`` and an orderable ``mark``. No two rows have the same
    ``before``. ``steps`` counts the nodes before this one and ``label`` is the exclusive or of all
    labels from the first to this one. In a circle ``first`` is null, and ``least`` is its least mark.
    """
    spark = rows.sparkSession
    folder, written = run_dir(spark, "chains"), []

    def save(state: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Write the rows of a round, and count what it did in the same job."""
        seen, is_open = Observation(), F.col("back").isNotNull()
        counts = {"open": is_open, "finished": ~is_open, "lowered": is_open & F.col("lowered")}
        path = f"{folder}/{len(written)}"
        state.observe(seen, *[F.count_if(c).alias(name) for name, c in counts.items()]).write.parquet(path)
        written.append(path)
        return spark.read.schema(state.schema).parquet(path).where(is_open), seen.get

    start = F.col("before").isNull()
    columns = ["node", "first", "back", "steps", "label", "least"]
    state = rows.select(
        "node", F.when(start, F.col("node")).alias("first"), F.col("before").alias("back"),
        F.when(start, 0).otherwise(1).cast("long").alias("steps"), "label", F.col("mark").alias("least"), F.lit(True).alias("lowered"),
    )
    open_rows, did = save(state)
    while did["open"] and (did["finished"] or did["lowered"]):
        finished = spark.read.schema(state.schema).parquet(*written).where("back is null")
        earlier = finished.unionByName(open_rows).select(*[F.col(c).alias(f"_{c}") for c in columns])
        open_rows, did = save(open_rows.join(earlier, F.col("back") == F.col("_node")).select(
            "node", F.col("_first").alias("first"), F.col("_back").alias("back"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.col("label").bitwiseXOR(F.col("_label")).alias("label"), F.least("least", "_least").alias("least"),
            (F.col("_least") < F.col("least")).alias("lowered"),
        ))
    finished = spark.read.schema(state.schema).parquet(*written).where("back is null")
    return finished.unionByName(open_rows).select("node", "first", "steps", "label", "least")
