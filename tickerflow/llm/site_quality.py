"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

A text classifier gives each document its own evidence. Labelled documents also tell how
good a host, and a path on it, usually is. A site with few labels says little, so its rate
is shrunk: a path's toward its host's, a host's toward the rate of all. How strongly
follows from how much the sites differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from . import texts
from .storage import stored

BUCKETS = 1 << 16
# Standard errors by which a word's share must differ; with this many words, fewer would let chance in;
# and the labelled documents that it must be in, as copies of one document share their rare words.
SURE = 5.0
SEEN = 8
STEPS = 200
PENALTY = 1.0


def _features(own: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each text its distinct hashed words, as buckets and as each text's first place among them."""
    data, offsets = texts.joined([t.translate(texts.LOWER) for t in own])
    # Signs are words of their own kind here: they tell boilerplate and markup from prose.
    starts, ends = texts.word_bounds(data, texts.ALPHANUMERIC)
    words = texts.word_hashes(data, starts, ends) >> np.uint64(48)
    doc = np.searchsorted(offsets, starts, "right") - 1
    signs = np.flatnonzero(~texts.ALPHANUMERIC[data] & ~texts.SPACES[data])
    every = np.concatenate([doc * BUCKETS + words.astype(np.int64), (np.searchsorted(offsets, signs, "right") - 1) * BUCKETS + data[signs]])
    every = np.unique(every)
    return every % BUCKETS, np.searchsorted(every, np.arange(len(own) + 1) * BUCKETS)


def _sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[firsts[1:]] - total[firsts[:-1]]


def _logistic(buckets: np.ndarray, firsts: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of hashed words, the bias last, by logistic regression with a penalty on large weights.

    Only words that differ between the classes beyond chance take part.
    """
    weights = np.zeros(BUCKETS + 1)
    sizes = np.array([(label == 0).sum(), (label == 1).sum()])
    weights[-1] = np.log((sizes[1] + 1) / (sizes[0] + 1))
    if not sizes.all():
        return weights
    doc = np.repeat(np.arange(len(label)), np.diff(firsts))
    counts = np.stack([np.bincount(buckets[label[doc] == k], minlength=BUCKETS) for k in (0, 1)])
    share = counts.sum(0) / len(label)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / sizes).sum())
    telling = (np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) >= SURE * error) & (counts.sum(0) >= SEEN)
    used = telling[buckets]
    doc, column = doc[used], buckets[used]
    step, mean, square = 0.1, np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, STEPS + 1):
        odds = np.bincount(doc, weights[column], len(label)) + weights[-1]
        off = 1 / (1 + np.exp(-np.clip(odds, -50, 50))) - label
        slope = np.append(np.bincount(column, off[doc], BUCKETS), off.sum()) / len(label)
        slope[:-1] += PENALTY / len(label) * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= step * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return weights


def fit_text_models(docs: DataFrame, labels: DataFrame, targets: tuple[str, ...], sample: int) -> dict[str, np.ndarray]:
    """A text model for each column of ``labels`` in ``targets``.

    Learned from about ``sample`` labelled documents, or all if there are fewer, chosen by
    the hash of their ids; null labels teach nothing.
    """
    share = max(1, round(labels.count() / sample))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)

    def rows(batches):
        for batch in texts.blocks(batches):
            buckets, firsts = _features(texts.as_bytes(batch))
            own = [x.astype(np.uint16).tobytes() for x in np.split(buckets, firsts[1:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), *(batch.column(t) for t in targets)], ["buckets", *targets])

    seen = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", *(F.col(t).cast("double").alias(t) for t in targets))
    found = seen.mapInArrow(rows, ", ".join(["buckets binary", *(f"{t} double" for t in targets)])).toArrow()
    models = {}
    for target in targets:
        label = found[target].to_numpy()
        known = np.flatnonzero(~np.isnan(label))
        own = [np.frombuffer(x, np.uint16) for x in found["buckets"].take(pa.array(known)).to_pylist()]
        firsts = np.concatenate([[0], np.cumsum([len(x) for x in own], dtype=np.int64)])
        models[target] = _logistic(np.concatenate([*own, np.zeros(0, np.uint16)]).astype(np.int64), firsts, (label[known] == 1).astype(np.int64))
    return models


def text_evidence(docs: DataFrame, models: dict[str, np.ndarray], keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and, per model, the log-odds that the text alone gives.

    A null or wordless text has the model's bias.
    """
    known = docs.sparkSession.sparkContext.broadcast(models)
    names = list(models)

    def rows(batches):
        for batch in texts.blocks(batches):
            buckets, firsts = _features(texts.as_bytes(batch))
            odds = [pa.array(m[-1] + _sums(m[buckets], firsts)) for m in map(known.value.get, names)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *odds], [*keep, *names])

    kinds = [f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep]
    return docs.select(*keep, "text").mapInArrow(rows, ", ".join([*kinds, *(f"{n} double" for n in names)]))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(strength: float) -> Column:
    return (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)


def _strength(groups: DataFrame) -> float:
    """How many labels the prior is worth: few if groups differ from their ``parent`` more than chance explains, by the method of moments.

    ``groups`` has ``parent``, its rate as ``prior``, and each group's ``good`` of ``n`` labels.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    own = groups.groupBy("parent", "prior").agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"),
                                                F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2).alias("spread"))
    row = own.agg(F.sum(F.col("spread") - chance * (F.col("k") - 1)).alias("excess"), F.sum(chance * (F.col("n") - F.col("nn") / F.col("n"))).alias("room")).first()
    if not row["room"]:
        return 100.0
    return min(1000.0, max(2.0, row["room"] / row["excess"] - 1)) if row["excess"] > 0 else 1000.0


def site_posteriors(labelled: DataFrame, target: str, host: str, path: str) -> tuple[DataFrame, DataFrame, float]:
    """Rates of ``target`` per host and per host and path, each shrunk toward the level above, and the rate of all."""
    counts = (labelled.filter(F.col(target).isNotNull()).groupBy(F.col(host).alias("host"), F.col(path).alias("path"))
              .agg(F.sum((F.col(target) == 1).cast("long")).alias("good"), F.count("*").alias("n")))
    counts = stored(counts, "site-counts")
    total = counts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    rate = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    hosts = counts.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumns({"parent": F.lit(0), "prior": F.lit(rate)})
    hosts = hosts.select("host", _shrunk(_strength(hosts)).alias("host_rate"))
    parents = hosts.select(F.col("host").alias("parent"), F.col("host_rate").alias("prior"))
    paths = counts.join(parents, F.col("host").eqNullSafe(F.col("parent")))
    return hosts, paths.select("host", "path", _shrunk(_strength(paths)).alias("path_rate")), rate


def score_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", sample: int = 20_000) -> DataFrame:
    """``(doc_id, quality, toxicity, kept)`` for every row of ``docs``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (1 or 0, or null). ``host`` and
    ``path`` name the columns of ``docs`` that say where a document was found; a null is a
    site of its own, and a site without labels has its parent's rate. Both scores are
    probabilities; ``kept`` means more likely good than not, and not toxic.
    """
    seen = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"))
    models = fit_text_models(seen, labels.select("doc_id", "quality", "toxic"), ("quality", "toxic"), sample)
    models = {f"{target}_odds": model for target, model in models.items()}
    placed = text_evidence(seen, models, ("doc_id", "host", "path"))
    labelled = seen.select("doc_id", "host", "path").join(labels.select("doc_id", "quality", "toxic"), "doc_id")
    for target in ("quality", "toxic"):
        hosts, paths, rate = site_posteriors(labelled, target, "host", "path")
        placed = (placed.join(paths.toDF("_h", "_p", "_path_rate"), F.col("host").eqNullSafe(F.col("_h")) & F.col("path").eqNullSafe(F.col("_p")), "left").drop("_h", "_p")
                  .join(hosts.toDF("_h", "_host_rate"), F.col("host").eqNullSafe(F.col("_h")), "left").drop("_h"))
        site = F.coalesce("_path_rate", "_host_rate", F.lit(rate))
        placed = placed.withColumn(f"{target}_odds", F.col(f"{target}_odds") + _logit(site) - _logit(F.lit(rate))).drop("_path_rate", "_host_rate")
    probability = lambda odds: 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(500.0)), F.lit(-500.0))))
    return placed.select("doc_id", probability(F.col("quality_odds")).alias("quality"),
                         probability(F.col("toxic_odds")).alias("toxicity")).withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5))
