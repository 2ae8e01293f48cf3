"""Write a corpus as token ids in a shuffled order that training can read straight through.

A keyed Feistel network permutes the range of document ids: it gives every id a slot, no two
the same, from the id and the key alone. The network works on an even number of bits, so its
range is up to four times too large; a slot beyond the end goes through it again until it
falls inside (cycle-walking), which keeps the permutation one to one.

Equal ranges of slots make the shards. Each is one task: its documents, in the order of their
slots and ended by a separator, are encoded and cut into records of the same number of ids.
All records have the same length in bytes, so training reads a shard from front to back, and
goes on at any record after a stop, without an index.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.byte_bpe import vocabulary
from transitlens.llm.words import mix
from transitlens.operators.numbering import number_rows

#: Token ids of a record, each as a little-endian unsigned 16-bit integer.
RECORD_IDS = 1024
_ROUNDS = 4


def slots(ids: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot in ``range(size)`` of each id of ``range(size)``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    found, out = ids.astype(np.uint64), np.ones(len(ids), bool)
    while out.any():
        left, right = found[out] >> np.uint64(half), found[out] & low
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & low)
        found[out] = left << np.uint64(half) | right
        out = found >= size
    return found.astype(np.int64)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def read_records(folder: str, shard: int, first: int = 0, count: int | None = None) -> np.ndarray:
    """``count`` records of a shard from record ``first`` on, one per row; by default all."""
    system, path = pyarrow.fs.FileSystem.from_uri(shard_path(folder, shard))
    with system.open_input_file(path) as file:
        file.seek(first * RECORD_IDS * 2)
        data = file.read() if count is None else file.read(count * RECORD_IDS * 2)
    return np.frombuffer(data, "<u2").reshape(-1, RECORD_IDS)


def _write_shards(folder: str, rank_file, separator: int):
    """Task that writes its documents' ids to one file and tells where each document is."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, system, shard, file, place = vocabulary(rank_file.value), None, None, None, 0
        attempt = f"{folder}/attempt-{uuid.uuid4().hex}"
        for batch in batches:
            if not len(batch):
                continue
            if file is None:
                shard = batch["shard"][0].as_py()
                system, attempt = pyarrow.fs.FileSystem.from_uri(attempt)
                file = system.open_output_stream(attempt)
            counts = []
            for ids in words.encode(t.as_py() or "" for t in batch["text"]):
                ids = np.append(np.frombuffer(ids, "<u4"), separator).astype("<u2")
                file.write(ids.tobytes())
                counts.append(len(ids))
            ends = place + np.cumsum(counts)
            starts = ends - counts
            place = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["slot"], batch["shard"], pa.array(starts // RECORD_IDS),
                    pa.array((starts % RECORD_IDS).astype(np.int32)), pa.array(np.array(counts, np.int64) - 1),
                ],
                ["doc_id", "slot", "shard", "record", "offset", "n_tokens"],
            )
        words.forget()
        if file is not None:
            file.write(np.full(-place % RECORD_IDS, separator, "<u2").tobytes())
            file.close()
            # A task that runs twice writes the same bytes; the last to finish names the file.
            system.move(attempt, pyarrow.fs.FileSystem.from_uri(shard_path(folder, shard))[1])

    return write


def write_training_order(
    docs: DataFrame, folder: str, rank_path: str, *, separator: int = 50256, key: int = 0, shards: int | None = None
) -> DataFrame:
    """Write shards of token ids to ``folder`` and return where each document is.

    ``folder`` is a path or URI that all executors can write to. Returns ``doc_id, slot,
    shard, record, offset, n_tokens`` for every row of ``docs``: the document starts at id
    ``offset`` of record ``record`` of its shard, has ``n_tokens`` ids, and may go on in the
    following records. The same ids, key and number of shards give the same order. There are
    as many shards as shuffle partitions unless ``shards`` says otherwise; one whose range has
    no documents has no file.

    ``doc_id`` is an integer. Ids that span more than 2^62 are numbered first, so that slots stay
    bigints. Ids of tokens that don't fit 16 bits are an error. Null ids come last, all in the slot behind the others; rows that
    share a slot follow one another by their texts. A null or empty text is only a separator.
    An empty table writes no shards. Further columns are left out.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(rank_path, "rb") as file:
        content = file.read()
    most_id = max(separator, *(int(line.split()[1]) for line in content.splitlines() if line.strip()))
    if most_id >= 1 << 16:
        raise ValueError(f"token id {most_id} doesn't fit the 16 bits that records have for each")
    docs = docs.select("doc_id", "text", F.col("doc_id").cast("long").alias("place"))
    least, most = docs.agg(F.min("place"), F.max("place")).first()
    if most is not None and most - least >= 1 << 62:
        numbers = number_rows(docs.select(F.col("place").alias("id")).dropna().distinct(), [F.asc("id")], name="number")
        docs = docs.join(numbers, F.col("place") == F.col("id"), "left").select("doc_id", "text", F.col("number").alias("place"))
        least, most = 1, numbers.count()
    size = most - least + 1 if most is not None else 1

    @F.pandas_udf("long")
    def slot(ids: pd.Series) -> pd.Series:
        places, known = np.full(len(ids), size), ids.notna().to_numpy()
        places[known] = slots(ids[known].astype("int64").to_numpy() - (least or 0), size, key)
        return pd.Series(places)

    rank_file = spark.sparkContext.broadcast(content)
    system, path = pyarrow.fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    ordered = (
        docs.select("doc_id", "text", slot("place").alias("slot"))
        .withColumn("shard", F.expr(f"cast(slot div {size // shards + 1} as int)"))
        .repartitionById(shards, F.col("shard")).sortWithinPartitions("slot", "text")
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, slot long, shard int, record long, offset int, n_tokens long"
    ordered.mapInArrow(_write_shards(folder, rank_file, separator), schema).write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places")
