"""Gap-free row numbering and top-k selection that scale out.

``number_rows`` gives every row its position in a total order (1, 2, 3, ... without
gaps) without moving all rows into one partition, which is what an unpartitioned
``row_number()`` window would do:

1. range-partition the rows on the order (one shuffle, sampled bounds; without an
   explicit count adaptive execution merges neighbouring small ranges, which keeps
   the order), sort each partition, and tag every row with its partition id and
   its index inside the partition (a partition must hold fewer than 2^33 rows,
   far beyond any workable partition size);
2. checkpoint that result (a reliable checkpoint in the shared checkpoint folder);
3. count the rows of each partition -- a table with one row per partition, whose
   size is bounded by the partition count, so broadcasting it is safe -- and turn
   the counts into start offsets with a running sum over that small table;
4. position = offset of the partition + index of the row inside it.

The checkpoint is what makes steps 3 and 4 agree: range bounds are sampled each
time an exchange is planned, so two separate evaluations could split the rows
differently. Reading one materialised copy also cuts the lineage, and a lost
executor is recovered from the checkpoint files rather than by re-sampling.

A long run of rows that are equal in the order key would land in one range
partition. Pass ``tie`` -- a column that is distinct per row and computed where the
rows are first read (for example ``monotonically_increasing_id()`` on a scan) -- so
range partitioning can split such runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.plans.workspace import ensure_checkpoint_dir

_ROW_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    *,
    start: int = 1,
    name: str = "position",
    tie: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` (bigint) numbering rows from ``start`` in ``order``.

    ``order`` must order the rows totally, up to rows that are identical in every
    column the caller keeps. ``tie``, if given, is appended to the order and
    dropped from the result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keep = [c for c in df.columns if c != tie]
    keys = list(order) + ([F.col(tie).asc()] if tie else [])
    if partitions:
        ranged = df.repartitionByRange(int(partitions), *keys)
    else:
        ranged = df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    part = F.spark_partition_id()
    local_index = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _ROW_INDEX_BITS)
    indexed = ranged.select(*keep, part.alias("_part"), local_index.alias("_index")).checkpoint(eager=True)

    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))

    return indexed.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_index") + F.lit(start)).cast("long").alias(name), *keep
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, *, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k as ``rank`` (int).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition keeps its
    own k best rows and only those are merged, so the cost stays linear in the
    input and the merge sees at most k rows per partition. The rank window runs
    over the k rows only.
    """
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def preview(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``, for a quick look at a table."""
    return top_k(df, order, n, rank=None)
