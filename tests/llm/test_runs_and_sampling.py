"""Periodic runs, source mixing and importance resampling against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerflow.llm import mixing, periodicity, resampling

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "x", "a " * 700, "a b " * 4, "a a a a a", "é ñ\x85ü 漢字 Ok", "w" * 5000 + " " + "v" * 40, "one\n\n\ntwo\nthree four\nfive", "A-b_c\n" * 30]


def docs(spark, texts, sources=None):
    """Rows with columns that operators also use as names of their own, dealt over several tasks."""
    rows = [(k, t, (sources or ["s"])[k % len(sources or "s")], 0.5, 3) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, rank int").repartition(3)


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k == len(words) or words[k] != words[k - period]:
                if k - start >= max(6, 4 * period):
                    found.setdefault((start, k - start), period)
                start = k + 1 - period
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            block = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randint(1, 12))
            parts += block * rng.randint(1, 9) + block[:rng.randint(0, len(block))]
        texts.append(" ".join(parts))
    got = {r.doc_id: r for r in periodicity.collapse_runs(docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = SPACED.findall(text or "")
        runs = brute_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in got[k].runs] == runs, text
        assert got[k].kept == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_stretches_to_follow_stay_few_in_repetitive_texts():
    rng = np.random.default_rng(2)
    once, again = np.full(50_000, 7, np.uint64), np.tile(rng.integers(0, 2**60, 5000, dtype=np.uint64), 10)
    for words in (once, again):
        word, _ = periodicity.earlier_occurrences(words, np.zeros(len(words), np.int64))
        assert len(word) <= len(words)


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    texts = [*ODD, *("w " * rng.randint(0, 60) for _ in range(900))]
    table = docs(spark, texts, ["b", "a", None, "c", "c", "c", "c", "Z"])
    rows = mixing.draw_copies(table).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == [(k, len(SPACED.findall(t or ""))) for k, t in enumerate(texts)]
    size, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.copies <= 2
    weight = dict(zip(["Z", "a", "b", "c", None], [3, 1, 2, 3, 1]))
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * size[s], level * w) for s, w in weight.items()) < 1.5 * sum(size.values()) else (low, level)
    for r in rows:
        assert (r.source_size, r.target) == (size[r.source], pytest.approx(min(2 * size[r.source], low * weight[r.source])))
        assert abs(taken[r.source] - r.target) <= 2 * longest[r.source]
    drawn = mixing.draw_copies(table)
    assert sorted(map(str, drawn.collect())) == sorted(map(str, rows))
    mix = mixing.mixed_documents(table, drawn)
    assert mix.columns == table.columns
    assert Counter(r.doc_id for r in mix.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_mix_of_nothing(spark):
    assert mixing.draw_copies(docs(spark, ["x"]).filter("doc_id < 0")).count() == 0
    assert [(r.size, r.target, r.copies) for r in mixing.draw_copies(docs(spark, [None, ""])).collect()] == [(0, 0.0, 0)] * 2


def features(text):
    words = PLAIN.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_features_in_small_steps(monkeypatch):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 7)
    texts = [t or "" for t in ODD]
    data, starts, ends, text = resampling._lines(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]))
    found = [(int(text[k]), int(b)) for first, bucket in resampling._features(data, starts, ends, text, text, False, 10_000) for k, b in zip(first, bucket)]
    assert Counter(found) == Counter((k, b) for k, t in enumerate(texts) for b in features(t)[1])


def test_resampling_matches_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "Rate", "of", "x", "naïve", "end-of", "漢字", "w" * 40]) + rng.choice(["", "", ".", "\n", "\n\n"])
    texts = [*ODD, *(" ".join(word() for _ in range(rng.randint(0, 80))) for _ in range(120))]
    target = ["the rate of x", "the\nrate", None]
    have, want = (Counter(b for t in own for b in features(t)[1]) for own in (texts, target))
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (have.total() + 10_000) / ((have[b] + 1) * (want.total() + 10_000))))
    expected = []
    for k, text in enumerate(texts):
        n, own = features(text)
        noise = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        expected.append((k, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    drawn = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(drawn[:len(drawn) // 10])}
    got = resampling.resample(docs(spark, texts), docs(spark, target), percent=10).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected
    assert {r.doc_id: r.rank for r in got if r.rank is not None} == ranks and ranks


def test_resampling_of_odd_tables(spark):
    none = docs(spark, ["x"]).filter("doc_id < 0")
    assert resampling.resample(none, none).count() == 0
    repeated = docs(spark, ["many words " * 20] * 3).withColumn("doc_id", F.when(F.col("doc_id") > 0, 5))
    got = resampling.resample(repeated, none, percent=100).orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 2, 3] and sorted(str(r.doc_id) for r in got) == ["5", "5", "None"]
