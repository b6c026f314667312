"""Packing of tokenised documents into sequences of a fixed length.

How many pieces there are of each length is all that the packing depends on. A
configuration is a set of lengths that fits one sequence; the fewest sequences that
hold all pieces are a linear program over configurations. Multiplicative weights solve
it: lengths that are still short of sequences become dearer, and a knapsack by dynamic
programming finds the most valuable next configuration. The result is rounded down to
whole sequences, the rest is packed by best fit.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import zlib
from dataclasses import dataclass
from itertools import chain, compress, repeat
from operator import is_
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from . import texts
from .storage import stored

CAPACITY = 2048
SEPARATOR = np.uint32(0).tobytes()
LP_ROUNDS = 120
RANK_ROWS = 2000
CACHED_PARTS = 400_000
# What the vocabulary's own pattern makes of plain text in lower case.
PART = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
PLAIN = re.compile(r"[\t-\r -;=-~À-ÖØ-öø-ÿ]*")


class WordEncoder:
    """Token ids by part of a word, each found once: a text's ids are those of its parts in turn.

    The vocabulary's rules drop white space and never look across it. Text in ASCII and
    Western European letters is split here and only its distinct parts are encoded; any
    other word goes through the vocabulary's full rules as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        self.full = Tokenizer.from_str(definition)
        self.bare = Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
        vocabulary = rules["model"]["vocab"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        # The vocabulary writes each byte as one visible character.
        visible = [c for c in range(256) if 33 <= c <= 126 or 161 <= c <= 172 or c >= 174]
        hidden = iter(range(256, 512))
        self.letters = "".join(chr(c if c in visible else next(hidden)) for c in range(256))
        self.known: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        spelled = [codecs.charmap_decode(part.encode(), "strict", self.letters)[0] for part in new]
        found = self.bare.encode_batch_fast([" ".join(spelled[k:k + 50]) for k in range(0, len(spelled), 50)], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, "<u4") for x in found])
        data, edges = ids.tobytes(), [0, *((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()]
        self.known.update(zip(new, map(data.__getitem__, map(slice, edges, edges[1:]))))

    def _parts(self, text: str) -> list[str]:
        if PLAIN.fullmatch(text):
            return PART.findall(text.lower())
        parts = []
        for word in text.split(" "):
            if PLAIN.fullmatch(word):
                parts += PART.findall(word.lower())
            else:
                whole = " " + word
                self.known[whole] = np.array(self.full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
                parts.append(whole)
        return parts

    def encode(self, own: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        parts = [self._parts(text.decode()) for text in own]
        found = [list(map(self.known.get, x)) for x in parts]
        missing = [list(compress(x, map(is_, ids, repeat(None)))) for x, ids in zip(parts, found)]
        if new := list(set(chain.from_iterable(missing))):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, x) if gaps else ids) for x, ids, gaps in zip(parts, found, missing)]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The process's encoder for a tokenizer definition; worker processes keep it from task to task."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids with a separator, cut only where longer than ``capacity``.

    A null or empty text is the separator alone.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def rows(batches):
        for batch in texts.blocks(batches):
            out = []
            encoded = word_encoder(definition.value).encode(texts.as_bytes(batch))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += SEPARATOR
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    out.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")


@dataclass(frozen=True)
class Plan:
    """Runs of pieces of one length, by rank: ``count`` of them in each sequence from ``sequence`` on, from ``offset`` on."""
    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    count: np.ndarray
    offset: np.ndarray
    sequences: int


def _best_configuration(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length is taken in the most valuable set that fits: an unbounded knapsack."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        options = value[room - lengths[:fits[room]]] + prices[:fits[room]]
        best = int(options.argmax())
        value[room], choice[room] = options[best], best
    taken, room = np.zeros(len(lengths), np.int64), capacity
    while choice[room] >= 0:
        taken[choice[room]] += 1
        room -= lengths[choice[room]]
    return taken


def _fractional(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how many sequences of each, near the linear program's optimum."""
    covered, chosen = np.zeros(len(lengths)), {}
    for step in range(1, rounds + 1):
        # A length's price is its share of a sequence, raised while it lags behind.
        lag = step / rounds - covered
        taken = _best_configuration(lengths, lengths * np.exp(np.clip(lag * 12, -30, 30)), capacity)
        used = taken > 0
        amount = min(min(counts[used] / taken[used]), counts @ lengths / capacity / rounds)
        covered += amount * taken / counts
        key = taken.tobytes()
        chosen[key] = (taken, chosen.get(key, (taken, 0.0))[1] + amount)
    return list(chosen.values())


def _fill(lengths: np.ndarray, left: np.ndarray, taken: np.ndarray, capacity: int) -> np.ndarray:
    """Add to ``taken``, again and again, the longest piece left that fits."""
    taken = taken.copy()
    room = capacity - int(taken @ lengths)
    while room > 0:
        fit = np.flatnonzero((left > taken)[:np.searchsorted(lengths, room, "right")])
        if not len(fit):
            break
        k = fit[-1]
        more = min(int(left[k] - taken[k]), room // int(lengths[k]))
        taken[k] += more
        room -= more * int(lengths[k])
    return taken


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = LP_ROUNDS) -> Plan:
    """Pack pieces, given as their number by length, into as few sequences as possible."""
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[k] for k in lengths.tolist()], np.int64)
    placed, sequence, runs = np.zeros_like(left), 0, []

    def use(taken: np.ndarray, times: int) -> None:
        nonlocal sequence, left
        offset = 0
        for k in np.flatnonzero(taken):
            runs.append((lengths[k], placed[k], sequence, taken[k], offset))
            placed[k] += times * taken[k]
            offset += taken[k] * lengths[k]
        left = left - times * taken
        sequence += times

    most = lambda taken: int(min(left[taken > 0] // taken[taken > 0]))
    if len(left) and left.sum() > 1:
        for taken, amount in sorted(_fractional(lengths, left, capacity, rounds), key=lambda x: -x[1]):
            if (times := min(int(amount), most(taken))) > 0:
                use(taken, times)
    while left.any():
        taken = _fill(lengths, left, np.zeros_like(left), capacity)
        use(taken, most(taken))
    columns = [np.array(x, np.int64) for x in zip(*runs)] or [np.zeros(0, np.int64)] * 5
    order = np.lexsort((columns[1], columns[0]))
    return Plan(*(x[order] for x in columns), sequence)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; only the number of pieces by length reaches the driver.

    Pieces of one length are interchangeable, so each needs only its rank among them.
    Ranks are counted in small buckets, whose sizes are then summed up: a length that
    many pieces share is ranked by many tasks.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(pack_lengths(histogram, capacity))
    n_buckets = 1 + sum(histogram.values()) // RANK_ROWS
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "bucket"])
              .select(*pieces.columns, (F.col("base") + F.col("rank")).alias("rank")))

    names = [*pieces.columns, "sequence_id", "offset"]

    def rows(batches):
        p = plan.value
        for batch in batches:
            length, rank = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("length", "rank"))
            firsts = np.searchsorted(p.length, length, "left")
            ends = np.searchsorted(p.length, length, "right")
            run = np.array([a + np.searchsorted(p.first[a:b], r, "right") - 1 for a, b, r in zip(firsts, ends, rank)], np.int64)
            past = rank - p.first[run]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(batch.num_columns - 1)), pa.array(p.sequence[run] + past // p.count[run]),
                                              pa.array(p.offset[run] + past % p.count[run] * length)], names)

    return ranked.mapInArrow(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every row of ``docs``."""
    return place_pieces(stored(token_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity)
