"""Removal of passages that repeat, exactly and across all documents.

A window is ``window`` consecutive words; a word goes if a window over it also starts
earlier, in a document with a smaller id or before it in the same one. To bring equal
windows together without comparing all documents, every window is filed under its
anchor: the run of a few words inside it with the smallest hash. Neighbouring windows
mostly share their anchor and travel together as one passage.

- An anchor met once has no repeats.
- Equal passages repeat as a whole: the first stays.
- Different passages under one anchor may overlap in part. Their words are put into a
  compressed full-text index per shard, and backward search reports which windows occur
  more than once, and where first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from . import texts
from .fm_index import FMIndex
from .storage import stored

WINDOW = 20
ANCHOR = 5
WORDS_AT_ONCE = 1 << 19
SHARD_WORDS = 1 << 18
PASSAGES_PER_INDEX = 20_000


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive keys, by doubling."""
    size, out = 1, keys
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def passages(words: np.ndarray, firsts: np.ndarray, window: int) -> list[np.ndarray]:
    """``(anchor hash, content hash, text, first word in it, windows)`` for every run of windows with one anchor.

    ``firsts`` are the texts' first places in ``words``, and the end.
    """
    found = []
    for base in range(0, max(0, len(words) - window + 1), WORDS_AT_ONCE):
        part = words[base:base + WORDS_AT_ONCE + window - 1]
        anchors = texts.run_hashes(part, ANCHOR)
        place = np.uint64((1 << 20) - 1)
        # Equal anchors in one window are told apart by their place, so equal windows agree on the first.
        at = (_window_minima(anchors & ~place | np.arange(len(anchors), dtype=np.uint64), window - ANCHOR + 1) & place).astype(np.int64)
        start = np.arange(len(at)) + base
        text = np.searchsorted(firsts, start, "right") - 1
        whole = np.flatnonzero(start + window <= firsts[text + 1])
        if not len(whole):
            continue
        at, start, text = at[whole], start[whole], text[whole]
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)]))
        n = np.diff(np.append(new, len(at)))
        forward, backward = texts._forward[:len(part) + 1], texts._backward[:len(part) + 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * forward[:len(part)])])
        a = start[new] - base
        content = (sums[a + n + window - 1] - sums[a]) * backward[a] + n.astype(np.uint64)
        found.append([anchors[at[new]], texts.mixed(content), text[new], start[new] - firsts[text[new]], n])
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts.joined(texts.as_bytes(batch))
    starts, ends = texts.word_bounds(data, ~texts.SPACES)
    return texts.word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _file_passages(batches, window: int):
    """Passages by anchor. Of equal ones in a block of texts only the first needs comparing with others; the rest are settled."""
    for batch in texts.blocks(batches):
        words, firsts = _words(batch)
        anchor, content, text, start, n = passages(words, firsts, window)
        doc_id = batch.column("doc_id").to_numpy(zero_copy_only=False)[text] if len(text) else np.zeros(0, np.int64)
        order = np.lexsort((start, doc_id, content, anchor))
        anchor, content, doc_id, start, n = (x[order] for x in (anchor, content, doc_id, start, n))
        same = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])])[:len(anchor)]
        lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        settled = (doc_id > doc_id[lead]) | (doc_id == doc_id[lead]) & (start > start[lead])
        anchor = np.where(settled, texts.mixed(anchor + doc_id.astype(np.uint64)), anchor)
        yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc_id), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int16)), pa.array(settled)],
                                         ["anchor", "content", "doc_id", "start", "n", "settled"])


def _cut_passages(batches, window: int):
    """The words, as hashes, of the passages that a text is asked for."""
    for batch in texts.blocks(batches):
        words, firsts = _words(batch)
        asked = batch.column("asked")
        row = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
        anchor, start, n = (asked.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("anchor", "start", "n"))
        at = firsts[row] + start
        own = [words[a:a + k + window - 1].tobytes() for a, k in zip(at.tolist(), n.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(anchor), batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(own, pa.binary())], ["anchor", "doc_id", "start", "words"])


def _search_shard(doc_id: np.ndarray, start: np.ndarray, words: list[bytes], window: int) -> pa.RecordBatch:
    """Index passages, then stream them through the index: every window that also starts earlier."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    own = [np.frombuffer(words[k], np.uint64) for k in order]
    sizes = np.array([len(x) for x in own])
    _, symbols = np.unique(np.concatenate(own), return_inverse=True)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(own), np.int64)
    filled = np.ones(len(text), bool)
    filled[firsts + sizes] = False
    text[filled] = symbols + 1
    index = FMIndex(text, window)
    passage = np.repeat(np.arange(len(own)), sizes - window + 1)
    word = np.arange(len(passage)) - np.repeat(np.cumsum(sizes - window + 1) - (sizes - window + 1), sizes - window + 1)
    hit, low, high = index.repeats(text, firsts[passage] + word, window)
    # Places in the index by their order in the corpus; each range's first is the window's first occurrence.
    owner = np.searchsorted(firsts, np.arange(len(text)), "right") - 1
    there = start[owner] + np.arange(len(text)) - firsts[owner]
    by_corpus = np.lexsort((there, doc_id[owner]))
    same = np.concatenate([[False], (doc_id[owner][by_corpus][1:] == doc_id[owner][by_corpus][:-1]) & (there[by_corpus][1:] == there[by_corpus][:-1])])
    rank = np.empty(len(text), np.int64)
    rank[by_corpus] = np.cumsum(~same)
    ranked = np.append(rank[index.order], np.iinfo(np.int64).max)
    first = np.minimum.reduceat(ranked, np.stack([low, high], axis=1).ravel())[::2] if len(hit) else low
    later = hit[first < rank[firsts[passage[hit]] + word[hit]]]
    return pa.RecordBatch.from_arrays([pa.array(doc_id[passage[later]]), pa.array((start[passage[later]] + word[later]).astype(np.int32)), pa.array(np.ones(len(later), np.int16))], ["doc_id", "start", "n"])


def _search_shards(batches, window: int):
    """Anchors come in order; whole anchors are gathered into shards of bounded size."""
    held, size = [], 0
    for batch in batches:
        anchors = batch.column("anchor").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(), len(anchors)]
        for a, b in zip(cuts, cuts[1:]):
            if size > SHARD_WORDS and held[-1].column("anchor")[-1].as_py() != anchors[a]:
                yield _search_all(held, window)
                held, size = [], 0
            held.append(batch.slice(a, b - a))
            size += (b - a) * (window + 10)
    if held:
        yield _search_all(held, window)


def _search_all(held: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(held)
    return _search_shard(table["doc_id"].to_numpy(), table["start"].to_numpy().astype(np.int64), table["words"].to_pylist(), window)


def _window_keys(batches, window: int):
    for batch in batches:
        own = [np.frombuffer(x, np.uint64) for x in batch.column("words").to_pylist()]
        sizes = np.array([len(x) - window + 1 for x in own])
        keys = np.concatenate([texts.run_hashes(x, window) for x in own])
        again = texts.mixed(keys + np.concatenate([x[:len(x) - window + 1] for x in own]))
        row = np.repeat(np.arange(len(own)), sizes)
        word = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(again.view(np.int64)), batch.column("doc_id").take(pa.array(row)),
                                          pa.array((batch.column("start").to_numpy()[row] + word).astype(np.int32))], ["key", "again", "doc_id", "start"])


def repeated_windows(docs: DataFrame, window: int = WINDOW, passages_per_index: int = PASSAGES_PER_INDEX) -> DataFrame:
    """``(doc_id, start, n)``: in that document the ``n`` windows from word ``start`` on also start earlier.

    An anchor with more than ``passages_per_index`` different passages, such as the edge
    of a notice that a third of all documents carry, is too much for one index; its
    windows are compared one by one instead, spread over all tasks.
    """
    by_anchor = Window.partitionBy("anchor")
    filed = docs.mapInArrow(lambda batches: _file_passages(batches, window), "anchor long, content long, doc_id long, start int, n short, settled boolean")
    ranked = (filed.withColumn("later", F.rank().over(by_anchor.orderBy("content", "doc_id", "start")) - F.rank().over(by_anchor.orderBy("content")) > 0)
              .withColumns({"low": F.min("content").over(by_anchor), "high": F.max("content").over(by_anchor), "firsts": F.count("*").over(by_anchor)}))
    judged = stored(ranked.filter("settled or later or low <> high").withColumn("whole", F.expr("settled or later")).drop("settled", "later", "low", "high", "content"), "passages")
    whole = judged.filter("whole").select("doc_id", "start", "n")
    asked = judged.filter("not whole").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("asked"))
    cut = docs.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(lambda batches: _cut_passages(batches, window), "anchor long, doc_id long, start int, words binary")
    crowded = judged.filter("not whole").groupBy("anchor").agg(F.count("*").alias("k")).filter(F.col("k") > passages_per_index).select("anchor")
    crowded = stored(crowded, "crowded-anchors")
    cut = stored(cut, "passage-words")
    shards = cut.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    indexed = shards.mapInArrow(lambda batches: _search_shards(batches, window), "doc_id long, start int, n short")
    keys = cut.join(crowded, "anchor", "left_semi").mapInArrow(lambda batches: _window_keys(batches, window), "key long, again long, doc_id long, start int")
    first = keys.groupBy("key", "again").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("k")).filter("k > 1")
    single = keys.join(first, ["key", "again"]).filter(F.struct("doc_id", "start") > F.col("first")).select("doc_id", "start", F.lit(1).cast("short").alias("n"))
    return whole.unionByName(indexed).unionByName(single)


def _kept(batches, window: int):
    for batch in texts.blocks(batches):
        out = []
        for text, found in zip(texts.as_bytes(batch), batch.column("repeated").to_pylist()):
            words = text.split()
            if not found:
                out.append((len(words), 0, b" ".join(words)))
                continue
            edges = np.zeros(len(words) + 1, np.int64)
            starts = np.minimum([x["start"] for x in found], len(words))
            np.add.at(edges, starts, 1)
            np.add.at(edges, np.minimum(starts + [x["n"] + window - 1 for x in found], len(words)), -1)
            keep = np.cumsum(edges)[:-1] == 0
            out.append((len(words), int(len(words) - keep.sum()), b" ".join([words[k] for k in np.flatnonzero(keep)])))
        yield batch.column("doc_id"), out


def remove_repeats(docs: DataFrame, window: int = WINDOW, digest: bool = False) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space; ``kept`` holds those that
    stay, joined by one space, or with ``digest`` their SHA-256 in hex. Texts shorter than
    a window, null and empty ones lose nothing. Rows with one ``doc_id`` count as one
    place: none is earlier than another, and all lose the same words. A null id counts
    as the smallest number.
    """
    least = -(2**63)
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("doc_id"), "text")
    found = repeated_windows(own, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeated"))

    def rows(batches):
        for doc_id, out in _kept(batches, window):
            n_words, n_removed, kept = zip(*out)
            kept = [hashlib.sha256(x).hexdigest() for x in kept] if digest else [x.decode() for x in kept]
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    cleaned = own.join(found, "doc_id", "left").select("doc_id", "text", "repeated").mapInArrow(rows, "doc_id long, n_words long, n_removed long, kept string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(least)))
