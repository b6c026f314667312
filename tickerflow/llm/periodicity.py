"""Periodic runs: stretches of a text in which the same words come round again and again.

Texts are read word by word. A word's earlier occurrence at distance ``lag`` adds a match
to that lag's diagonal; a diagonal that the next word doesn't extend ends, and is a run
if it was long enough. To keep the diagonals few, an occurrence is only followed if the
words after it agree too: a run of period ``q`` repeats every stretch of ``q`` or more
words in it, and the latest earlier place of such a stretch is exactly ``q`` words back.
So stretches of 4, 8, 16, ... words are looked up, each length for the lags up to it that
the one before doesn't cover. Stretches without a second place drop out, in ordinary
prose nearly all after the first length, and no text takes more than n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from . import texts

REPEATS = 4
LEAST_WORDS = 6
SHORTEST = 4

RUNS = "array<struct<start:long,length:long,period:long>>"


def earlier_occurrences(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word, lag)``, in order, of the stretches that recur within their own length; ``text`` tells whose word each is."""
    width = SHORTEST
    keys = np.zeros(len(words), np.uint64)
    keys[:max(0, len(words) - width + 1)] = texts.run_hashes(words, width)
    at = np.arange(max(0, len(words) - width + 1))
    at = at[text[at] == text[at + width - 1]]
    found = []
    while len(at):
        salted = keys[at] ^ texts.mixed(text[at].astype(np.uint64))
        order = np.argsort(salted, kind="stable")
        same = salted[order[1:]] == salted[order[:-1]]
        place = at[order]
        lag = (place[1:] - place[:-1])[same]
        near = (lag <= width) & (lag > (width // 2 if width > SHORTEST else 0))
        found.append((place[1:][same][near], lag[near]))
        again = np.zeros(len(words) + width, bool)
        again[place[1:][same]] = again[place[:-1][same]] = True
        # A stretch twice as long has a second place only if both its halves do.
        at = np.flatnonzero(again[:len(words)] & again[width:width + len(words)])
        at = at[text[at] == text[at + width]]
        keys[at] = texts.mixed(keys[at] * np.uint64(texts._STEP) + keys[at + width])
        width *= 2
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word, lag = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((lag, word))
    return word[order], lag[order]


def follow_diagonals(occurrences: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs behind ``(word, lag)`` pairs that come in order of the words."""
    active, latest, now = {}, -2, {}

    def ended(diagonals, at):
        for lag, matches in diagonals.items():
            width = max(SHORTEST, 1 << (lag - 1).bit_length())
            length = matches + width - 1 + lag
            if length >= max(LEAST_WORDS, REPEATS * lag):
                yield at - matches + 1 - lag, length, lag

    for word, lag in occurrences:
        if word != latest:
            yield from ended({k: n for k, n in active.items() if k not in now}, latest - 1)
            active = now
            if word != latest + 1:
                yield from ended(active, latest)
                active = {}
            latest, now = word, {}
        now[lag] = active.get(lag, 0) + 1
    yield from ended({k: n for k, n in active.items() if k not in now}, latest - 1)
    yield from ended(now, latest)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, kept)`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space. ``runs`` holds, by start and
    period, the longest stretches in which words ``period`` apart are equal, for the
    smallest such period, of at least four periods and six words. ``kept`` are the words
    outside of runs and each run's first period, unless another run repeats that, joined by
    one space. A null, empty or wordless text has no runs and keeps the empty text.
    """
    def rows(batches):
        for batch in texts.blocks(batches):
            own = texts.as_bytes(batch)
            data, offsets = texts.joined(own)
            starts, ends = texts.word_bounds(data, ~texts.SPACES)
            firsts = np.searchsorted(starts, offsets)
            text = np.repeat(np.arange(len(own)), np.diff(firsts))
            word, lag = earlier_occurrences(texts.word_hashes(data, starts, ends), text)
            found = {}
            for start, length, period in follow_diagonals(zip(word.tolist(), lag.tolist())):
                at = text[start]
                found.setdefault(int(at), []).append((int(start - firsts[at]), length, period))
            kept = [b" ".join(t.split()) if k not in found else _without_repeats(t.split(), found[k]) for k, t in enumerate(own)]
            runs = [[dict(zip(("start", "length", "period"), run)) for run in sorted(found.get(k, []), key=lambda run: (run[0], run[2]))] for k in range(len(own))]
            shape = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, shape), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, runs {RUNS}, kept string")


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)])
