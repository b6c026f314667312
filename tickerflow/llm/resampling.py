"""Importance resampling: draw the documents that look most like a target corpus.

Features are runs of one to three words, hashed into buckets. How much more often a
bucket occurs in the target than in the documents gives its gain; a document weighs the
sum of its features' gains, and random noise turns the heaviest into a weighted sample.

Corpora repeat lines: menus, notices, whole copies. So texts are cut at their newlines,
Spark brings equal lines together, and each distinct line is hashed once and counted as
often as it occurs. What is lost at the cuts, the runs of words that reach over a
newline, is counted on its own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickerflow.operators.numbering import numbered

from . import texts
from .storage import stored

BUCKETS = 10_000
WORDS_AT_ONCE = 1 << 18
SHORT = 32
CRC_POLYNOMIAL = 0xEDB88320


def _apply(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map on checksums, given by its values for each of their four bytes."""
    return step[0][crc & 255] ^ step[1][crc >> 8 & 255] ^ step[2][crc >> 16 & 255] ^ step[3][crc >> 24]


def _checksum_tables() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The CRC-32 of single bytes, and maps that append 0 to ``SHORT`` zero bytes, and ``SHORT`` times 1, 2, 4, ... of them."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(CRC_POLYNOMIAL), byte >> 1)
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(SHORT):
        steps.append(steps[-1] >> 8 ^ byte[steps[-1] & 255])
    longer = [steps[SHORT]]
    for _ in range(30):
        longer.append(_apply(longer[-1], longer[-1]))
    return byte, np.stack(steps[:SHORT], axis=1), longer


_BYTE, _SHORT_STEPS, _LONG_STEPS = _checksum_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def _shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What checksums become when ``length`` bytes follow, before those bytes' own checksum is added."""
    low = length % SHORT
    out = _SHORT_STEPS[0][low, crc & 255] ^ _SHORT_STEPS[1][low, crc >> 8 & 255] ^ _SHORT_STEPS[2][low, crc >> 16 & 255] ^ _SHORT_STEPS[3][low, crc >> 24]
    far = np.flatnonzero(length >= SHORT)
    for k in range(int((length[far] // SHORT).max(initial=0)).bit_length()):
        moved = far[length[far] // SHORT >> k & 1 == 1]
        out[moved] = _apply(_LONG_STEPS[k], out[moved])
    return out


def _word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each word's CRC-32, all words byte by byte at once."""
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    length = ends - starts
    left = np.flatnonzero(length <= SHORT)
    for k in range(SHORT):
        left = left[length[left] > k]
        if not len(left):
            break
        crc[left] = crc[left] >> 8 ^ _BYTE[(crc[left] ^ data[starts[left] + k]) & 255]
    crc = ~crc
    for k in np.flatnonzero(length > SHORT):
        crc[k] = zlib.crc32(data[starts[k]:ends[k]])
    return crc


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, line: np.ndarray, across: bool, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(word the run starts with, bucket)`` of the runs within one line, or with ``across`` of those over several lines of one text."""
    for base in range(0, len(starts), WORDS_AT_ONCE):
        part = slice(base, base + WORDS_AT_ONCE + 2)
        crc, length = _word_checksums(data, starts[part], ends[part]), ends[part] - starts[part]
        spaced = _shifted(np.full(len(crc), _SPACE), length) ^ crc
        run, n = crc, min(WORDS_AT_ONCE, len(crc))
        for more in range(3):
            if more:
                run = _shifted(run[:-1], length[more:] + 1) ^ spaced[more:]
            first = np.arange(base, base + min(n, len(run)))
            wanted = (text[first] == text[first + more]) & ((line[first] != line[first + more]) == across)
            yield first[wanted], run[:len(first)][wanted] % np.uint32(buckets)


def _lines(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block of texts: bytes, starts, ends and the text of each."""
    data, offsets = texts.joined([t.translate(texts.LOWER) for t in texts.as_bytes(batch, column)])
    starts, ends = texts.word_bounds(data, texts.ALPHANUMERIC)
    return data, starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _near_newlines(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The two first and last words of every line, all that runs over newlines can hold: as ``_lines``, and the line of each."""
    data, starts, ends, text = _lines(batch)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    place = text + line
    near = np.ones(len(place), bool)
    near[2:-2] = (place[2:-2] != place[4:]) | (place[2:-2] != place[:-4])
    return data, starts[near], ends[near], text[near], line[near]


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; only these ``buckets`` sums reach the driver."""
    def within(batches):
        total = np.zeros(buckets, np.int64)
        for batch in texts.blocks(batches, "line"):
            data, starts, ends, line = _lines(batch, "line")
            times = batch.column("n").to_numpy(zero_copy_only=False)
            for first, bucket in _features(data, starts, ends, line, line, False, buckets):
                total += np.bincount(bucket, times[line[first]], buckets).astype(np.int64)
        yield sums(total)

    def across(batches):
        total = np.zeros(buckets, np.int64)
        for batch in texts.blocks(batches):
            for _, bucket in _features(*_near_newlines(batch), True, buckets):
                total += np.bincount(bucket, minlength=buckets)
        yield sums(total)

    def sums(total):
        filled = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    found = lines.mapInArrow(within, "bucket long, n long").unionByName(docs.select("text").mapInArrow(across, "bucket long, n long"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def importance_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket the log ratio of its share in ``target`` and in ``docs``, in thousandths, each count raised by one."""
    have, want = (bucket_counts(df, buckets).tolist() for df in (docs, target))
    n_have, n_want = float(sum(have) + buckets), float(sum(want) + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * n_have / ((s + 1) * n_want))) for s, t in zip(have, want)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for every row; the lines that a block of texts repeats are weighed once there."""
    buckets = len(gains)

    def rows(batches):
        for batch in texts.blocks(batches):
            own = [t.split(b"\n") for t in texts.as_bytes(batch)]
            known = {}
            line = np.array([known.setdefault(x, len(known)) for lines in own for x in lines])
            text = np.repeat(np.arange(len(own)), [len(lines) for lines in own])
            distinct = pa.RecordBatch.from_arrays([pa.array(list(known), pa.binary())], ["text"])
            data, starts, ends, at = _lines(distinct)
            weight, n_words = np.zeros(len(known), np.int64), np.bincount(at, minlength=len(known))
            for first, bucket in _features(data, starts, ends, at, at, False, buckets):
                weight += np.bincount(at[first], gains[bucket], len(known)).astype(np.int64)
            total = np.bincount(text, weight[line], len(own)).astype(np.int64)
            words = np.bincount(text, n_words[line], len(own)).astype(np.int64)
            near = _near_newlines(batch)
            for first, bucket in _features(*near, True, buckets):
                total += np.bincount(near[3][first], gains[bucket], len(own)).astype(np.int64)
            n_features = words + np.maximum(words - 1, 0) + np.maximum(words - 2, 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(n_features), pa.array(total)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    ``percent`` of the documents with ``least_words`` words or more are drawn, those with
    the highest scores, ties to the smaller ``doc_id``; ``rank`` counts them from 1 and is
    null for the rest. The score is the weight plus Gumbel noise that ``seed`` and the id
    fix, so the draw is a weighted sample without replacement. Words are runs of letters,
    digits and characters beyond ASCII, A-Z in lower case. A null or wordless text has no
    features and weight 0. A null id draws noise of its own and comes first among ties;
    rows that share an id share their noise.
    """
    weighed = weigh_documents(docs, importance_gains(docs, target, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel), "scored")
    open_to_draw = F.col("n_words") >= least_words
    draws = scored.filter(open_to_draw).count() * percent // 100
    ranked = numbered(scored, [open_to_draw.desc(), F.col("score").desc(), "doc_id"], "rank")
    return ranked.withColumn("rank", F.when(open_to_draw & (F.col("rank") <= draws), F.col("rank")))
