"""Corpus operators against brute-force versions on small rows made up for the tests.

The rows hold nulls, empty and repeated texts, and an extra column whose name also occurs
in results.
"""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from transitlens.llm import (
    byte_bpe,
    fingerprints,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    toxicity,
    training_order,
    vector_search,
)
from transitlens.llm.words import word_blocks
from transitlens.plans.workspace import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(160)]
    near = base[:150] + ["changed"] + base[151:]
    passage = base[20:75]
    other = [draw.choice(words) for _ in range(90)]
    return [
        " ".join(base), " ".join(near), " ".join(base).upper(), " ".join(other), " ".join(other[:40] + passage + other[40:]),
        "", None, "one", "one", "two words", "  spaced \t out\n", "naïve café 漢字 😀 it's 1234", " ".join(words[:60]),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or ""), "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text, size):
    words = (text or "").lower().encode().split()
    return {tuple(words[i: i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, size, percent):
    sets = [_shingles(t, size) for t in _texts()]
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, size, percent).collect()}
    assert got == {i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)}


def test_sketches_keep_all_pairs_at_the_threshold(spark):
    rows = []
    for pair in range(4000):  # 80 of 100 words in common
        shared = " ".join(f"{pair}s{i}" for i in range(80))
        rows += [(2 * pair + side, " ".join([shared, *(f"{pair}{'ab'[side]}{i}" for i in range(10))])) for side in (0, 1)]
    schema = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, sketch array<long>"
    signed = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(near_duplicates._signatures(1), schema)
    pairs = signed.groupBy(F.expr("doc_id div 2")).agg(F.collect_list("sketch").alias("of"))
    may_link = near_duplicates._may_link(F.col("of")[0], F.col("of")[1], 0.8)
    assert pairs.where(may_link).count() == 4000


def test_few_pairs_of_a_large_group_below_the_threshold_are_compared(spark, monkeypatch):
    draw, compared = random.Random(6), []
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(240):  # pairs have about 78% of their runs in common
        words = list(base)
        for at in draw.sample(range(150), 3):
            words[at] = f"own{i}"
        rows.append((i, " ".join(words)))
    confirm = near_duplicates._confirm
    monkeypatch.setattr(near_duplicates, "_confirm", lambda docs, pairs, *rest: compared.append(pairs.count()) or confirm(docs, pairs, *rest))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    sets = [_shingles(t, 3) for _, t in rows]
    links = [(a, b) for b in range(240) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    part = list(range(240))
    for a, b in links:
        part = [min(part[a], part[b]) if p in (part[a], part[b]) else p for p in part]
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(part))
    assert sum(compared) < 240 * 12


@pytest.mark.parametrize("common", [1, 4, 1000])  # no anchor counts as common, some do, all do
def test_repeated_passages_match_all_windows(docs, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    first, want = {}, {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at: at + 50]), i) < i:
                gone.update(range(at, at + 50))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        want[i] = len(words), len(gone), hashlib.sha256(kept).hexdigest()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.kept_digests(docs).collect()}
    assert got == want and want[4][1] == 105
    assert repeated_passages.remove_repeated_passages(docs).columns == docs.columns


@pytest.mark.parametrize("n_words", [22, 30, 33])
def test_a_lone_text_shorter_than_a_window_stays(spark, n_words):
    text = " ".join(f"w{i}" for i in range(n_words))
    alone = spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1)
    assert [(r.n_words, r.n_removed) for r in repeated_passages.kept_digests(alone).collect()] == [(n_words, 0)]


@pytest.mark.parametrize("common", [1, 1000])
def test_windows_that_share_an_anchor_and_half_a_hash_differ(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    passage = " ".join(f"w{i}" for i in range(49))
    texts = [f"x90296 {passage}", f"x144537 {passage}"]  # found by trying 150,000 first words
    (block,) = word_blocks(pa.array(texts))
    _, hashes, anchors = repeated_passages.anchored_windows(block, 50, 20)
    assert anchors[0] == anchors[1] and hashes[0] != hashes[1] and hashes[0] >> np.uint64(32) == hashes[1] >> np.uint64(32)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in repeated_passages.kept_digests(rows).collect()] == [0, 0]


def test_token_ids_match_reference_encoder(docs):
    ranks = byte_bpe.vocabulary(open(RANKS, "rb").read()).ranks
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r.tokens for r in byte_bpe.encode_documents(docs, RANKS).collect()}
    assert got == {i: reference.encode_ordinary(t or "") for i, t in enumerate(_texts())}
    decoded = {r.doc_id: r.decoded_sha256 for r in byte_bpe.token_digests(docs, RANKS).collect()}
    assert decoded == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(_texts())}


def test_token_ids_around_all_kinds_of_white_space(monkeypatch):
    words = byte_bpe.BytePairVocabulary(open(RANKS, "rb").read())
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    draw = random.Random(5)
    parts = [*" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000", "a", "é", "à", "中", "it's", "9!", "word" * 7, "x" * 33, "long" * 40]
    texts = ["", *parts, *("".join(draw.choices(parts, k=12)) for _ in range(500)), ""]
    monkeypatch.setattr(byte_bpe, "_BLOCK_CHARS", 2000)
    monkeypatch.setattr(byte_bpe, "KEPT_STRETCHES", 300)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_kept_token_ids_take_little_memory():
    words = byte_bpe.BytePairVocabulary(open(RANKS, "rb").read())
    text = " ".join(f"w{i:x}" for i in range(100_000))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    for _ in words.encode([text]):
        pass
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert taken < 100 * 100_000


def test_shards_keep_equal_texts_together(docs):
    rows = sharding.assign_shards(docs, 3).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[7] == shard[8] and shard[5] == shard[6]
    for s in set(shard.values()):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert all(r.text_crc32 == zlib.crc32((_texts()[r.doc_id] or "").encode()) for r in rows)
    assert sharding.longest_first({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (i % 37 + 1), "en", f"s{i % 4}", 0, "x") for i in range(400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")
    ).collect()
    assert all(abs(r.taken - r.target) <= 2 and r.most <= 3 for r in mixed)
    assert mixing.share_out([10, 100], [5, 1]) == [30.0, 80.0]


def test_fingerprints_follow_the_text(docs):
    texts = _texts()
    rows = {r.doc_id: r for r in fingerprints.fingerprint_versions(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[7].fingerprint == rows[8].fingerprint and rows[7].near_next == 1
    assert rows[3].near_edited > rows[3].near_next


def test_likeness_is_the_share_of_common_digests():
    draw = np.random.default_rng(1)
    sets = [draw.integers(0, 2**63, n).astype(np.uint64) for n in (0, 1, 40, 900)]
    left, right = [sets[0], sets[1], sets[3], sets[3], sets[0]], [sets[0], sets[1][:0], sets[3][2:], sets[3], sets[3]]
    got = fingerprints.likenesses(fingerprints.fingerprints(left), fingerprints.fingerprints(right))
    assert got.tolist() == pytest.approx([1, 0, 898 / 900, 1, 0])


@pytest.mark.parametrize("size", [30, 300, 30_000])
def test_likeness_is_estimated_where_many_digests_differ(size):
    draw = np.random.default_rng(size)
    digests = draw.integers(0, 2**63, 2 * size).astype(np.uint64)
    starts = range(0, size + 1, size // 10)
    got = fingerprints.likenesses(
        fingerprints.fingerprints([digests[:size]] * len(starts)), fingerprints.fingerprints([digests[s: s + size] for s in starts])
    )
    want = [(size - s) / (size + s) for s in starts]
    assert np.abs(got - want).max() < 0.13 and abs(np.mean(got - want)) < 0.05


def test_likeness_columns_follow_from_the_fingerprints(docs):
    rows = sorted(fingerprints.fingerprint_versions(docs).collect(), key=lambda r: r.doc_id)
    own = [r.fingerprint for r in rows]
    assert [r.near_edited for r in rows] == fingerprints.likenesses(own, [r.edited_fingerprint for r in rows]).tolist()
    assert [r.near_next for r in rows] == fingerprints.likenesses(own, own[1:] + own[:1]).tolist()


def test_versions_give_the_passages_that_differ(docs):
    texts = _texts()
    for row in fingerprints.fingerprint_versions(docs).collect():
        text, after = texts[row.doc_id] or "", texts[(row.doc_id + 1) % len(texts)] or ""
        cut = len(text) // 4
        own, edited = (set(fingerprints.passage_digests(t).view(np.int64).tolist()) for t in (text, text[: len(text) - cut] + after[:cut]))
        assert (set(row.removed), set(row.added)) == (own - edited, edited - own)


def test_stored_fingerprints_give_the_digests_that_differ():
    digests = np.random.default_rng(2).integers(0, 2**63, 300).astype(np.uint64)
    one, other, far = fingerprints.fingerprints([digests[:100], digests[2:101], digests[100:]])
    removed, added = fingerprints.compare_fingerprints(one, other)
    assert (removed.tolist(), added.tolist()) == (sorted(digests[:2].tolist()), [digests[100]])
    assert fingerprints.compare_fingerprints(one, far) is None


def test_nearest_vectors_match_all_products(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 0.2, (700, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [None] * 12), (1100, [float("nan")] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors)
    want = []
    for i in range(0, 700, 50):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:5]
        want += [(i, rank, j, int(scores[j])) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_nearest_vectors_with_ties_blocks_of_queries_and_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4)
    rows = [(i, [float(i % 3), 1.0]) for i in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, F.col("vec_id") >= 0, k=3).collect()
    want = []
    for i, (a, b) in rows:
        best = sorted((-int(65536 * (a * c + b * d)), j) for j, (c, d) in rows if j != i)[:3]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    few = vector_search.nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, few)) == [(0, 1, 1, 65536), (0, 2, 2, 65536)]
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_tree_search_finds_what_all_products_give():
    draw = np.random.default_rng(3)
    vectors = np.floor(256 * draw.normal(0, 0.3, (5000, 6)))
    ids, queries = draw.permutation(5000), vectors[:300]
    best = vector_search.Best(np.full(300, -1), 5, np.full(300, -np.inf))
    vector_search.search(vector_search.KDTree(ids, vectors), queries, best)
    for scores, found, products in zip(best.scores, best.ids, queries @ vectors.T):
        order = np.lexsort((ids, -products))[:5]
        assert (found.tolist(), scores.tolist()) == (ids[order].tolist(), products[order].tolist())


def test_training_order_round_trip(spark, docs):
    folder = run_dir(spark, "training_order_test")
    places = training_order.write_training_order(docs, folder, RANKS, shards=2).collect()
    words = byte_bpe.vocabulary(open(RANKS, "rb").read())
    assert sorted(r.slot for r in places) == list(range(len(_texts())))
    for r in places:
        ids = training_order.read_records(folder, r.shard, r.record).ravel()[r.offset: r.offset + r.n_tokens]
        assert words.decode(ids.astype("<u4").tobytes()).decode() == (_texts()[r.doc_id] or "")


def test_slots_of_ids_that_span_all_bigints(spark, tmp_path):
    ids = [-(1 << 63), -5, 0, 7, (1 << 63) - 1, None]
    rows = spark.createDataFrame([(i, "text") for i in ids], "doc_id long, text string")
    places = training_order.write_training_order(rows, run_dir(spark, "wide_ids"), RANKS, shards=2).collect()
    assert {r.doc_id for r in places} == set(ids) and sorted(r.slot for r in places) == list(range(6))
    wide = tmp_path / "ranks"
    wide.write_text("YQ== 0\nYg== 70000\n")
    with pytest.raises(ValueError, match="70000"):
        training_order.write_training_order(rows, str(tmp_path), str(wide))


def test_slots_are_a_keyed_permutation():
    for size in (1, 2, 5, 1000):
        one, other = (training_order.slots(np.arange(size), size, key).tolist() for key in (1, 2))
        assert sorted(one) == sorted(other) == list(range(size)) and (one != other or size < 1000)


def test_classifiers_on_held_out_documents(spark):
    # "grumbleword" stands in for an insult; poor texts shout.
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(30)]
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        words[3:3] = ["grumbleword"] * toxic
        text = " ".join(words)
        rows.append((i, text if good else text.upper() + "!!!", "en", "a", 0, "x"))
        labels.append((i, good, toxic))
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scored, label in ((toxicity.score_toxicity(docs, labels), "toxic"), (quality.score_quality(docs, labels), "quality")):
        right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        near_duplicates.near_duplicates(empty), repeated_passages.kept_digests(empty), byte_bpe.token_digests(empty, RANKS),
        sharding.assign_shards(empty), mixing.mix_sources(empty), fingerprints.fingerprint_versions(empty),
        toxicity.score_toxicity(empty, labels), quality.score_quality(empty, labels),
        training_order.write_training_order(empty, run_dir(spark, "empty"), RANKS),
        vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
