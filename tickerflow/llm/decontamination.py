"""Benchmark decontamination: find documents that hold copies of test items, edited ones included.

Rare word n-grams of the test items are the seeds. Where a document holds one, the
item is aligned with the words around that place by Smith-Waterman; the share of the
best possible score tells how much of the item the document gives away.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from . import texts

SHORT_SEED, LONG_SEED = 3, 6
MATCH, MISMATCH, GAP = 2, -1, -1
ITEM_BYTES = 8 << 20
FILTER_BITS = 20


@dataclass(frozen=True)
class Seeds:
    """Seed hashes in order with the item and the place in it that each comes from."""
    items: list[np.ndarray]
    ids: np.ndarray
    hashes: dict[int, np.ndarray]
    owner: dict[int, np.ndarray]
    place: dict[int, np.ndarray]
    maybe: dict[int, np.ndarray]


def _words(own: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all alphanumeric words in lower case, and each text's first word."""
    data, offsets = texts.joined([t.translate(texts.LOWER) if t.isascii() else t.decode().lower().encode() for t in own])
    starts, ends = texts.word_bounds(data, texts.ALPHANUMERIC)
    return texts.word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def word_shares(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The share of all words of ``docs`` that each word of the sorted ``vocabulary`` has."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches):
        counts, total = np.zeros(len(known.value), np.int64), 0
        for batch in texts.blocks(batches):
            words, _ = _words(texts.as_bytes(batch))
            at = np.minimum(np.searchsorted(known.value, words), len(counts) - 1)
            counts += np.bincount(at[known.value[at] == words], minlength=len(counts))
            total += len(words)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.flatnonzero(counts), -1)), pa.array(np.append(counts[counts > 0], total))], ["word", "n"])

    found = docs.select("text").mapInArrow(rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(found["word"].to_pylist(), found["n"].to_pylist()))
    return np.array([counts.get(k, 0) for k in range(len(vocabulary))]) / max(1, counts.get(-1, 0))


def _seeds(ids: np.ndarray, items: list[np.ndarray], vocabulary: np.ndarray, bits: np.ndarray, rare_bits: float) -> Seeds:
    hashes, owner, place, maybe = {}, {}, {}, {}
    for n in (SHORT_SEED, LONG_SEED):
        grams, owners, places = [], [], []
        for k, words in enumerate(items):
            own = bits[np.searchsorted(vocabulary, words)]
            size = max(0, len(words) - n + 1)
            rare = sum((own[j:j + size] for j in range(n)), np.zeros(size)) >= rare_bits
            grams.append(texts.run_hashes(words, n)[rare])
            places.append(np.flatnonzero(rare))
            owners.append(np.full(rare.sum(), k))
        grams, owners, places = map(np.concatenate, (grams, owners, places))
        order = np.argsort(grams, kind="stable")
        hashes[n], owner[n], place[n] = grams[order], owners[order], places[order]
        maybe[n] = np.zeros(1 << FILTER_BITS, bool)
        maybe[n][grams >> np.uint64(64 - FILTER_BITS)] = True
    return Seeds(items, ids, hashes, owner, place, maybe)


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over words: the best score as a share of the item's own, and where that alignment lies in ``words``."""
    steps = np.arange(len(words) + 1) * -GAP
    above, origin = np.zeros(len(words) + 1, np.int64), np.arange(len(words) + 1)
    best, span = 0, (0, 0)
    for word in item:
        row = np.zeros_like(above)
        row[1:] = above[:-1] + np.where(words == word, MATCH, MISMATCH)
        start = np.arange(len(words) + 1)
        start[1:] = origin[:-1]
        lower = above + GAP > row
        row, start = np.where(lower, above + GAP, row), np.where(lower, origin, start)
        start = np.where(row <= 0, np.arange(len(row)), start)
        row = np.maximum(row, 0)
        reach = row + steps
        source = np.maximum.accumulate(np.where(reach >= np.maximum.accumulate(reach), np.arange(len(row)), 0))
        row, start = reach[source] - steps, start[source]
        above, origin = row, start
        top = int(row.argmax())
        if row[top] > best:
            best, span = int(row[top]), (int(start[top]), top)
    return best / (MATCH * max(1, len(item))), *span


def _hits(words: np.ndarray, seeds: Seeds) -> np.ndarray:
    """``(place in words, item, start of the item there)`` for every seed found."""
    found = []
    for n, hashes in seeds.hashes.items():
        grams = texts.run_hashes(words, n)
        at = np.flatnonzero(seeds.maybe[n][grams >> np.uint64(64 - FILTER_BITS)])
        first, last = np.searchsorted(hashes, grams[at], "left"), np.searchsorted(hashes, grams[at], "right")
        many = last - first
        where = np.repeat(at, many)
        entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
        found.append(np.stack([where, seeds.owner[n][entry], where - seeds.place[n][entry]], axis=1))
    return np.concatenate(found)


def _leaks(batches, seeds: Seeds, min_score: float):
    for batch in texts.blocks(batches):
        words, firsts = _words(texts.as_bytes(batch))
        hits = _hits(words, seeds)
        doc = np.searchsorted(firsts, hits[:, 0], "right") - 1
        sizes = np.array([len(i) for i in seeds.items] or [0])
        slack = sizes // 4 + 2
        # Starts that lie close together are one candidate place.
        places = np.unique(np.stack([doc, hits[:, 1], (hits[:, 2] - firsts[doc]) // slack[hits[:, 1]]], axis=1), axis=0)
        best, seen = {}, {}
        for d, item, block in places.tolist():
            start = max(int(firsts[d]), int(firsts[d] + block * slack[item] - slack[item]))
            around = words[start:min(int(firsts[d + 1]), int(firsts[d] + (block + 2) * slack[item] + sizes[item]))]
            key = (item, around.tobytes())
            if key not in seen:
                seen[key] = align(seeds.items[item], around)
            score, a, b = seen[key]
            if score >= min_score and score > best.get((d, item), (0,))[0]:
                shift = start - int(firsts[d])
                best[d, item] = (score, a + shift, b + shift)
        if best:
            rows, scored = list(best), list(best.values())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([d for d, _ in rows])), pa.array(seeds.ids[[k for _, k in rows]]),
                 *(pa.array([s[k] for s in scored], kind) for k, kind in enumerate((pa.float64(), pa.int32(), pa.int32())))],
                ["doc_id", "item_id", "score", "first_word", "end_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, rare_bits: float = 28.0) -> DataFrame:
    """``(doc_id, item_id, score, first_word, end_word)`` for every test item that a document holds a copy of.

    Words are runs of letters and digits in lower case. A seed is a run of three words, or
    of six, that chance alone would put at a given place with a probability of at most
    ``2 ** -rare_bits``, judged by how frequent its words are in all of ``docs``. A
    passage is therefore no less a seed for having been copied often. ``score`` is 1 for
    a whole copy; pairs below ``min_score`` are left out. Items of one or two words, and
    items without a run that is rare enough, are never found: documents hold such words by
    chance. Null and wordless texts match nothing. Repeated rows of ``docs`` give repeated results, as do repeated items.

    The test items are handed to every task, in blocks of at most ``ITEM_BYTES`` of
    text; each block is one pass over ``docs``.
    """
    items = benchmark.filter("length(text) > 0").select(F.col("item_id").cast("long"), "text")
    n_blocks = ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    spark, found = docs.sparkSession, None
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, score double, first_word int, end_word int"
    for k in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).toArrow()
        words, firsts = _words([t.encode() for t in block["text"].to_pylist()])
        vocabulary = np.unique(words)
        if not len(vocabulary):
            continue
        own = np.split(words, firsts[1:-1])
        bits = -np.log2(np.maximum(word_shares(docs, vocabulary), 1e-12))
        seeds = spark.sparkContext.broadcast(_seeds(np.array(block["item_id"].to_pylist(), object), own, vocabulary, bits, rare_bits))
        leaks = docs.mapInArrow(lambda batches, seeds=seeds: _leaks(batches, seeds.value, min_score), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found if found is not None else spark.createDataFrame([], schema)
