"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector over hashed byte trigrams of its letters. Each language
is described by a few cluster centres of such vectors; the text gets the language of
the centre with the highest cosine. A text too far from every centre is rejected; how
far that is depends on how many different trigrams it has, since short texts lie farther
from the centres than long ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from . import texts

BUCKETS = 4096
# Beginnings of learned texts, in bytes, that show how near a short text lies.
BEGINNINGS = (8, 16, 32, 64, 128, 256, 512, 1024, 2048)
SIZES = BUCKETS.bit_length()
UNDETERMINED = "und"
_OTHER_ASCII = bytes(c for c in range(128) if not chr(c).isalpha())
_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in texts.LOWER)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray


def _counts(rows: list[bytes]) -> np.ndarray:
    """Trigram counts per text; a text's edges count as spaces."""
    data = np.frombuffer(b"".join(b" " + t.translate(_LETTERS) + b"  " for t in rows), np.uint8).astype(np.uint32)
    codes = data[:-2] + (data[1:-1] << np.uint32(8)) + (data[2:] << np.uint32(16))
    codes = ((codes * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    ends = np.cumsum([len(t) + 3 for t in rows])
    codes += np.repeat(np.arange(len(rows)) * BUCKETS, [len(t) + 3 for t in rows])[:-2]
    codes[(ends[:-1, None] - [1, 2]).ravel()] = len(rows) * BUCKETS
    return np.bincount(codes, minlength=len(rows) * BUCKETS)[:len(rows) * BUCKETS].reshape(-1, BUCKETS).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _sizes(counts: np.ndarray) -> np.ndarray:
    """The binary order of magnitude of each text's number of different trigrams."""
    return np.frexp(np.maximum((counts > 0).sum(1), 1))[1] - 1


def _floors(own: list[bytes], counts: np.ndarray, idf: np.ndarray, centres: np.ndarray, floor: float) -> np.ndarray:
    """Per size the least cosine of a language's texts, from its learned texts and their beginnings.

    It is never lower than for a smaller size; sizes that few texts have take that of the next smaller one.
    """
    sizes, cosines = [], []
    for part in (counts, *(_counts(cut) for n in BEGINNINGS if (cut := [t[:n] for t in own if len(t) >= n]))):
        sizes.append(_sizes(part))
        cosines.append((_unit(np.log1p(part) * idf) @ centres.T).max(1))
    sizes, cosines = np.concatenate(sizes), np.concatenate(cosines)
    least = [floor * float(np.quantile(cosines[sizes == k], 0.05)) if (sizes == k).sum() >= min(20, len(own)) else 0.0 for k in range(SIZES)]
    return np.maximum.accumulate(least)


def _clusters(vectors: np.ndarray, n: int) -> np.ndarray:
    """Spherical k-means; the first centre is the mean's nearest vector, each next one the farthest from those before."""
    chosen = [int(np.argmax(vectors @ vectors.mean(0)))]
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(1))))
    centres = vectors[chosen]
    for _ in range(10):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def fit_languages(labelled: DataFrame, texts_per_language: int = 400, centroids: int = 4, floor: float = 0.5) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``); rows with a null or empty text or null lang teach nothing.

    At most ``texts_per_language`` texts of each language are used, those whose ids have
    the smallest hashes. A text is later rejected if its cosine is not above ``floor`` times
    what 95 % of its language's learned texts of that size reach. The rest may be junk or
    wrongly labelled.
    """
    known = labelled.filter("lang is not null and length(text) > 0")
    # Ranking all of a large language's texts would be one task's work. Hashes spread evenly, so the smallest ones lie below a limit
    # that follows from the number of texts; ten standard deviations of slack leave enough of them.
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    enough = texts_per_language + 10 * texts_per_language**0.5 + 50
    place = F.xxhash64("doc_id") / float(2**64) + 0.5
    near = known.select("doc_id", "lang").join(F.broadcast(sizes), "lang").filter(place * F.col("n") <= enough)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= texts_per_language).select("doc_id", "lang")

    def rows(batches):
        for batch in texts.blocks(batches):
            counts = _counts(texts.as_bytes(batch))
            filled = [np.flatnonzero(c).astype(np.uint16) for c in counts]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([x.tobytes() for x in filled], pa.binary()),
                                              pa.array([c[x].tobytes() for c, x in zip(counts, filled)], pa.binary()),
                                              pa.array([t[:BEGINNINGS[-1]] for t in texts.as_bytes(batch)], pa.binary())], ["lang", "buckets", "counts", "beginning"])

    sample = known.select("doc_id", "text", "lang").join(F.broadcast(ids), ["doc_id", "lang"]).select("lang", "text")
    learned = sample.mapInArrow(rows, "lang string, buckets binary, counts binary, beginning binary").toArrow()
    langs = np.array(learned.column("lang").to_pylist(), object)
    if not len(langs):
        return LanguageModel(np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), (), np.zeros((0, SIZES)))
    buckets = [np.frombuffer(x, np.uint16) for x in learned.column("buckets").to_pylist()]
    values = [np.frombuffer(x, np.float32) for x in learned.column("counts").to_pylist()]
    idf = (np.log((1 + len(langs)) / (1 + np.bincount(np.concatenate(buckets), minlength=BUCKETS))) + 1).astype(np.float32)
    beginnings = np.array(learned.column("beginning").to_pylist(), object)
    names, centres, floors = [], [], []
    for lang in sorted(set(langs)):
        own = np.flatnonzero(langs == lang)
        # Only one language's texts are spread out to whole vectors at a time.
        counts = np.zeros((len(own), BUCKETS), np.float32)
        for row, k in enumerate(own):
            counts[row, buckets[k]] = values[k]
        found = _clusters(_unit(np.log1p(counts) * idf), centroids)
        names += [lang] * len(found)
        centres.append(found)
        floors += [_floors(beginnings[own].tolist(), counts, idf, found, floor)] * len(found)
    return LanguageModel(idf, np.concatenate(centres), tuple(names), np.array(floors))


def _has_letter(text: bytes) -> bool:
    rest = text.translate(None, _OTHER_ASCII)
    return not rest.isascii() and any(map(str.isalpha, rest.decode())) or rest.isascii() and rest != b""


def _nearest(own: list[bytes], known: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's language, its cosine to the nearest centre, and whether it is rejected."""
    lang, score, rejected = [UNDETERMINED] * len(own), np.zeros(len(own)), np.ones(len(own), bool)
    if known.languages:
        counts = _counts(own)
        cosines, sizes = _unit(np.log1p(counts) * known.idf) @ known.centroids.T, _sizes(counts)
        best = cosines.argmax(1)
        for k in (k for k, text in enumerate(own) if _has_letter(text)):
            lang[k] = known.languages[best[k]]
            score[k] = min(1.0, max(0.0, float(cosines[k, best[k]])))
            rejected[k] = score[k] <= known.floors[best[k], sizes[k]]
    return lang, score, rejected


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` for every row of ``docs``.

    ``score`` is the cosine to the nearest centre. A null text or one without a letter
    is ``und`` with score 0 and rejected, and so is every text if the model has learned
    no language. Ties go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in texts.blocks(batches):
            lang, score, rejected = _nearest(texts.as_bytes(batch), model.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text ``identify_languages`` doesn't reject, whatever their ids."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in texts.blocks(batches):
            yield batch.filter(pa.array(~_nearest(texts.as_bytes(batch), model.value)[2]))

    return docs.mapInArrow(rows, docs.schema)
