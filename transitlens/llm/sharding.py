"""Spread documents over shards of nearly equal bytes, keeping equal texts together.

Longest-processing-time scheduling: the units to place are sorted by size, and each goes
to the shard with the least so far, which a heap gives. To schedule any number of
documents with a fixed amount of memory, only texts that hold more than one part in
``UNITS`` of all bytes are units of their own -- there are fewer than ``UNITS`` of them.
All others are grouped by a hash of the text into ``UNITS`` further units. Equal texts
share a hash, so they always travel together, and the shards differ by about one unit,
unless a single text outweighs a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.plans.workspace import ensure_checkpoint_dir

#: Parts into which the bytes are divided at least; bounds what the driver schedules.
UNITS = 4096
#: Rows that are numbered together.
BLOCK_ROWS = 100_000


def longest_first(sizes: dict, shards: int) -> dict:
    """The shard of each key of ``sizes``: largest first, each to the least-loaded shard.

    Equal sizes are taken in the order of their keys, and of equally loaded shards the
    lowest is chosen, so the result doesn't depend on the order of ``sizes``.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[key] = shard
    return placed


def _number_within(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``slot``, gapless from 0 in each ``group``.

    Rows are numbered in blocks by hash, so that a group of any size is shared out.
    """
    blocks = rows.count() // BLOCK_ROWS + 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    in_block = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    numbered = rows.withColumn("_at", in_block).join(offsets, [group, "_block"])
    return numbered.withColumn("slot", (F.col("_at") + F.col("_before")).cast("long")).drop("_block", "_at", "_before")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one for a separator, ``text_crc32`` its
    unsigned checksum, ``slot`` the row's place in its shard, gapless from 0. ``law`` is
    ``bytes``: shard sizes are balanced, so adding a shard moves rows everywhere, and
    ``grown_shard`` is null. A null text counts as an empty one. Repeated rows each get a
    slot. An empty table gives an empty result; further columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
    ).checkpoint()

    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = F.when(F.col("bytes") * UNITS > total, F.col("_text"))
    units = (
        rows.groupBy("_text").agg(F.sum("size").alias("bytes"))
        .groupBy(heavy.alias("text"), F.when(heavy.isNull(), F.pmod("_text", F.lit(UNITS))).alias("unit"))
        .agg(F.sum("bytes").alias("bytes"))
    )
    sizes = {(u.text is None, u.unit if u.text is None else u.text): u.bytes for u in units.collect()}
    placed = longest_first(sizes, shards)

    def table(shared: bool, key: str) -> DataFrame:
        found = [(k, shard) for (is_shared, k), shard in placed.items() if is_shared == shared]
        return F.broadcast(docs.sparkSession.createDataFrame(found, f"{key} long, {key}_shard int"))

    rows = (
        rows.withColumn("_unit", F.pmod("_text", F.lit(UNITS)))
        .join(table(False, "_text"), "_text", "left")
        .join(table(True, "_unit"), "_unit", "left")
        .withColumn("shard", F.coalesce("_text_shard", "_unit_shard"))
        .select("doc_id", "size", "text_crc32", "_text", "shard")
    )
    numbered = _number_within(rows, "shard", [F.col("doc_id"), F.col("_text")])
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
