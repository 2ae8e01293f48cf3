"""Groups of documents whose sets of word shingles are nearly the same.

Every text is reduced to MinHash samples of its shingles. They serve twice. Bands of a few
samples are hashed to buckets, so that documents that share a band become candidates. And
all samples together are folded into an odd sketch: a bitmap in which each sample flips one
bit. The bits in which two sketches differ tell how many samples do, most precisely where
the similarity is high (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High
Similarities using Odd Sketches"), so candidates that are clearly apart are set aside after
comparing 128 bytes. The rest are compared on their full sets.

Large groups need no pair for every two members:

1. Documents with the same set form a class at once, and only its smallest id goes on.
2. In each bucket, all members are compared with the one that shares most buckets with
   others. In a group of copies that is their original or close to it, so nearly all of the
   group is joined into one component.
3. Where a bucket still holds several components, the members outside its largest one are
   compared with all members of other components. Every pair in a bucket has then been
   compared or lies in one component, so no link between components is missed. In a large
   group many pairs are just below the threshold, where samples can't tell. These members
   therefore get an odd sketch of their whole set, which has no error of sampling and leaves
   hardly any pair to be compared in full that isn't linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.words import Words, distinct, mix, run_hashes, word_blocks
from transitlens.operators.components import component_edges
from transitlens.plans.workspace import ensure_checkpoint_dir, run_dir

#: Bands and samples in each. Two sets with similarity 0.85 share no band in 3 of a million
#: cases, with 0.8 in 6 of 10,000; a third document mostly links such a pair all the same.
BANDS, BAND_SAMPLES = 40, 8
#: Samples that go into an odd sketch, those of the bands among them, and its 64-bit words.
SKETCH_SAMPLES, SKETCH_WORDS = 480, 16
#: A pair is compared in full unless its sketches differ in so many standard deviations more
#: bits than those of a pair at the threshold do on average. That sets aside fewer than 1 in
#: 10 million pairs at the threshold, far fewer than share no band.
MARGIN = 5.5

#: 64-bit words of the odd sketch of a whole set.
SET_SKETCH_WORDS = 32

_FACTORS = mix(np.arange(1, SKETCH_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(block: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct runs of ``size`` words of each text, sorted.

    A text with fewer words has its whole sequence as one; one without words has none.
    """
    counts = block.counts()
    hashes, at = block.window_hashes(size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = run_hashes(block.hashes, block.first[short], block.first[short] + counts[short])
    return distinct(np.concatenate([block.row_of_word()[at], short]), np.concatenate([hashes, whole]))


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.ravel().view(np.int64))
    return pa.FixedSizeListArray.from_arrays(flat, values.shape[1]).cast(pa.list_(pa.int64()))


def _signatures(size: int):
    """Task that reduces ``doc_id, text`` to shingle count, set digest, band keys and odd sketch."""

    def reduce_block(block: Words) -> tuple[np.ndarray, ...]:
        row, terms = shingles(block, size)
        count = np.bincount(row, minlength=len(block.rows))
        some = np.flatnonzero(count)
        first = np.searchsorted(row, some)
        digests, samples = np.zeros((2, len(count)), np.uint64), np.zeros((len(count), SKETCH_SAMPLES), np.uint64)
        if len(some):
            digests[0, some] = np.add.reduceat(terms, first)
            digests[1, some] = np.add.reduceat(mix(terms), first)
            for i, factor in enumerate(_FACTORS):
                samples[some, i] = np.minimum.reduceat(terms * factor, first)
        keys = mix(samples + np.arange(SKETCH_SAMPLES, dtype=np.uint64))
        bands = mix(keys[:, : BANDS * BAND_SAMPLES].reshape(-1, BANDS, BAND_SAMPLES).sum(2, dtype=np.uint64))
        sketch = np.zeros((len(count), SKETCH_WORDS), np.uint64)
        bit = keys % np.uint64(64 * SKETCH_WORDS)
        word, flag = (bit // np.uint64(64)).astype(int), np.uint64(1) << (bit % np.uint64(64))
        for i in range(SKETCH_SAMPLES):
            sketch[np.arange(len(count)), word[:, i]] ^= flag[:, i]
        return count, *digests, bands, sketch

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"], lower=True):
                count, one, two, bands, sketch = reduce_block(block)
                ids = batch["doc_id"].slice(block.rows.start, len(block.rows))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(count), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), _lists(bands), _lists(sketch)],
                    ["doc_id", "n_shingles", "digest", "digest2", "bands", "sketch"],
                )

    return reduce


def _may_link(one: Column, other: Column, similarity: float) -> Column:
    """Whether two odd sketches differ in few enough bits.

    At the given similarity, each sample differs with the same chance and then flips two bits
    at random. ``one_bit`` and ``two_bits`` are the mean of the sign of a bit (-1 if it
    differs) and of the product of two signs; they give the mean and variance of the count.
    """
    bits = 64 * SKETCH_WORDS
    one_bit, two_bits = (
        (similarity + (1 - similarity) * (1 - 2 * n / bits) ** 2) ** SKETCH_SAMPLES for n in (1, 2)
    )
    variance = bits / 4 * (1 + (bits - 1) * two_bits - bits * one_bit**2)
    most = bits / 2 * (1 - one_bit) + MARGIN * math.sqrt(variance)
    return sum(F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(SKETCH_WORDS)) <= most


def _set_sketches(size: int):
    """Task that turns ``doc_id, text`` into the odd sketch of all shingles of each text."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"], lower=True):
                row, terms = shingles(block, size)
                bit = mix(terms) % np.uint64(64 * SET_SKETCH_WORDS)
                sketch = np.zeros((len(block.rows), SET_SKETCH_WORDS), np.uint64)
                np.bitwise_xor.at(sketch, (row, (bit // np.uint64(64)).astype(int)), np.uint64(1) << (bit % np.uint64(64)))
                ids = batch["doc_id"].slice(block.rows.start, len(block.rows))
                yield pa.RecordBatch.from_arrays([ids, _lists(sketch)], ["id", "set_sketch"])

    return reduce


def _sets_may_link(one: Column, other: Column, similarity: float) -> Column:
    """Whether the sketches of two whole sets (``n_shingles, set_sketch``) differ in few enough bits.

    Each shingle that only one set has flips a bit at random. At the given similarity there are
    ``apart`` of them, which gives the mean and variance of the bits that differ.
    """
    bits = 64 * SET_SKETCH_WORDS
    apart = (one["n_shingles"] + other["n_shingles"]) * ((1 - similarity) / (1 + similarity))
    one_bit, two_bits = (F.pow(F.lit(1 - 2 * n / bits), apart) for n in (1, 2))
    variance = bits / 4 * (1 + (bits - 1) * two_bits - bits * one_bit * one_bit)
    most = bits / 2 * (1 - one_bit) + MARGIN * F.sqrt(F.greatest(variance, F.lit(0.0))) + 1e-6
    one, other = one["set_sketch"], other["set_sketch"]
    return sum(F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(SET_SKETCH_WORDS)) <= most


def _sets(size: int):
    """Task that turns ``doc_id, text`` into the sorted shingle hashes of each text."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"], lower=True):
                row, terms = shingles(block, size)
                ends = np.searchsorted(row, np.arange(len(block.rows) + 1))
                sets = [terms[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                ids = batch["doc_id"].slice(block.rows.start, len(block.rows))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["id", "shingles"])

    return collect


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents with one of ``ids``.

    The ids are written first, so that Spark knows their size when it plans the join: it sends few
    ids to the texts instead of shuffling all texts.
    """
    path = run_dir(docs.sparkSession, "near_duplicates")
    ids.distinct().write.parquet(path)
    ids = docs.sparkSession.read.schema("id long").parquet(path)
    return docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi").select(F.col("id").alias("doc_id"), "text")


def _confirm(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets have at least ``percent`` of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["set_a"], batch["set_b"]):
                one, other = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    sets = _texts_of(docs, ids).mapInArrow(_sets(size), "id long, shingles binary").checkpoint()
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    )
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long").checkpoint()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if ``percent`` of the distinct runs of ``size`` words that
    either has occur in both, regardless of the case of A to Z. ``component_id`` is the
    smallest ``doc_id`` (a bigint) that links lead to, and ``kept`` marks the document that
    has it, one of each component.

    Null and empty texts have no shingles and link with nothing, and rows without an id
    are kept as components of their own with a null id. Rows with the same id count as one
    document if their texts are the same. An empty table gives an empty result; further
    columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    schema = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, sketch array<long>"
    signed = docs.select("doc_id", "text").mapInArrow(_signatures(size), schema).checkpoint()

    alike = ["n_shingles", "digest", "digest2"]
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy(*alike).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    ).checkpoint()
    sketches = classes.select("id", "sketch")
    buckets = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    members = buckets.join(shared, "bucket").checkpoint()
    company = members.groupBy("id").agg(F.sum("members").alias("company"))
    centres = members.join(company, "id").groupBy("bucket").agg(
        F.max(F.struct("company", (-F.col("id")).alias("less"))).alias("most")
    ).select("bucket", (-F.col("most.less")).alias("centre")).checkpoint()
    stars = members.join(centres, "bucket").where("id != centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")
    ).distinct()

    def near(pairs: DataFrame) -> DataFrame:
        one = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
        other = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
        with_sketches = pairs.join(one, "a").join(other, "b")
        return with_sketches.where(_may_link(F.col("sketch_a"), F.col("sketch_b"), percent / 100)).select("a", "b")

    links = _confirm(docs, near(stars).checkpoint(), size, percent)

    # What is left: buckets whose members lie in several components.
    labels = component_edges(links).select(F.col("v").alias("b"), F.col("u").alias("component"))
    placed = members.join(labels.withColumnRenamed("b", "id"), "id", "left").select(
        "bucket", "band", "id", F.coalesce("component", "id").alias("component")
    )
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("rows"))
    in_bucket = Window.partitionBy("bucket")
    split = (
        parts.withColumn("parts", F.count(F.lit(1)).over(in_bucket)).where("parts > 1")
        .withColumn("largest", F.max(F.struct("rows", "component")).over(in_bucket)["component"])
        .select("bucket", "component", (F.col("component") != F.col("largest")).alias("outside"))
        .checkpoint()
    )
    open_members = placed.join(split, ["bucket", "component"]).checkpoint()
    # An id whose rows hold several texts may have several sketches here; all are tried.
    set_sketches = _texts_of(docs, open_members.select("id")).mapInArrow(
        _set_sketches(size), "id long, set_sketch array<long>"
    ).distinct()
    open_members = open_members.join(classes.select("id", "bands", "n_shingles"), "id").join(set_sketches, "id").checkpoint()
    one, other = open_members.where("outside").alias("one"), open_members.alias("other")
    same = F.zip_with("one.bands", "other.bands", lambda x, y: x == y)
    first_shared = F.array_position(same, F.lit(True)) - 1
    crossing = one.join(
        other,
        (F.col("one.bucket") == F.col("other.bucket"))
        & (F.col("one.component") != F.col("other.component"))
        & (~F.col("other.outside") | (F.col("one.id") < F.col("other.id")))
        & _sets_may_link(*(F.struct(f"{side}.n_shingles", f"{side}.set_sketch") for side in ("one", "other")), percent / 100)
        & (F.col("one.band") == first_shared),  # else the pair would come from every shared bucket
    )
    rest = crossing.select(
        F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")
    ).distinct().checkpoint()
    if not rest.isEmpty():
        links = links.union(_confirm(docs, rest, size, percent))
        labels = component_edges(links).select(F.col("v").alias("b"), F.col("u").alias("component"))

    component_of = classes.select(*alike, "id").join(labels.withColumnRenamed("b", "id"), "id", "left").select(
        *alike, F.coalesce("component", "id").alias("component_id")
    )
    linked = signed.where("n_shingles > 0 and doc_id is not null").join(component_of, alike)
    alone = signed.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(*columns).union(alone.select(*columns)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def remove_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all columns."""
    dropped = near_duplicates(docs, size, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
