"""Periodic runs against comparing all words at all distances, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

from transitlens.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string"


def _runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = start, end + period - start, period
            inside = any(s <= start and end + period <= s + length for s, length, _ in found)
            if run[1] >= max(6, 4 * period) and not inside:
                found.append(run)
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts():
    draw = random.Random(4)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "\ta\x0b" * 7 + " é", "ab " * 5000, "x y z " * 700 + "end"]
    for _ in range(150):
        words = []
        for _ in range(draw.randrange(6)):
            part = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(1, 14))]
            words += (part * 9)[: draw.randint(1, 90)]
        texts.append(" ".join(words))
    return texts


def test_runs_match_all_distances(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    spans = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _runs(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = " ".join(w for at, w in enumerate(words) if at not in dropped)
        assert ([tuple(r) for r in spans[i].runs], spans[i].collapsed) == (runs, kept)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
        assert tuple(digests[i]) == (
            i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest(),
        )


def test_no_documents(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
