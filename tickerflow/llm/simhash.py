"""Near duplicates by SimHash: 64-bit fingerprints that differ in few bits belong together.

A fingerprint is embedded as the number of set bits in each two-bit segment. The
Manhattan distance of two embeddings never exceeds the number of differing bits, so
fingerprints within ``max_bits`` have embeddings within ``max_bits``. The segments are
dealt into more than ``max_bits`` blocks: two such embeddings then agree on all but
``max_bits`` of the blocks. A grid cell is one choice of blocks with their counts; only
fingerprints that share a cell are compared, bit by bit.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from . import texts
from .components import connected_components
from .storage import stored

SEGMENTS = 32
# Two random two-bit segments hold equally many set bits with probability 3/8.
SEGMENT_BITS = 1.415
CELL_SIZE = 1024
PAIRS_AT_ONCE = 1 << 20
# Fingerprints of one cell that one task compares, and of how many one is looked at to find denser cells.
BLOCK = 1 << 14
SAMPLED = 64
SEED = 42


def _majority(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per run of ``hashes`` the bits that more than half of them have set."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    counts = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
    sizes = np.diff(np.append(firsts, len(hashes)))
    return np.packbits(2 * counts > sizes[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle; a null or wordless text has
    fingerprint 0.
    """
    def rows(batches):
        digest = xxhash.xxh64_intdigest
        for batch in texts.blocks(batches):
            hashes, firsts, filled = [], [], []
            for k, text in enumerate(texts.as_bytes(batch)):
                words = text.translate(texts.LOWER).split()
                if not words:
                    continue
                filled.append(k)
                firsts.append(len(hashes))
                line = b" ".join(words)
                ends = np.cumsum([len(w) + 1 for w in words])
                starts = [0, *ends[:-1].tolist()]
                hashes += [digest(line[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist() or [len(line)])]
            out = np.zeros(batch.num_rows, np.uint64)
            if filled:
                out[filled] = _majority(np.array(hashes, np.uint64), np.array(firsts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(out.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, fingerprint long")


def _cell_masks(n_prints: int, max_bits: int) -> list[int]:
    """The choices of blocks that make up the grid, as masks over the embedding.

    More blocks give finer cells and more of them. The fewest blocks are taken for which
    a cell of random fingerprints holds about ``CELL_SIZE`` of them or fewer.
    """
    blocks = max_bits + 1
    while blocks < SEGMENTS and n_prints / 2 ** (SEGMENT_BITS * SEGMENTS * (blocks - max_bits) / blocks) > CELL_SIZE and comb(blocks + 1, max_bits) <= 500:
        blocks += 1
    cuts = [round(k * SEGMENTS / blocks) for k in range(blocks + 1)]
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]


def _near(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(left[:, None] ^ right[None, :]) <= max_bits


def _cell_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a cell's distinct fingerprints as all their near pairs would, one per fingerprint at most."""
    step = max(1, PAIRS_AT_ONCE // len(prints))
    linked = np.concatenate([_near(prints[k:k + step], prints, max_bits).sum(1) > 1 for k in range(0, len(prints), step)])
    left, nodes, roots = prints[linked], [], []
    while len(left):
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            step = max(1, PAIRS_AT_ONCE // len(left))
            reached = _near(frontier[:step], left, max_bits).any(0)
            nodes.append(left[reached])
            roots.append(np.full(reached.sum(), root))
            frontier, left = np.concatenate([frontier[step:], left[reached]]), left[~reached]
    return (np.concatenate(nodes), np.concatenate(roots)) if nodes else (prints[:0], prints[:0])


def _split_dense_cells(cells: DataFrame) -> DataFrame:
    """``cells`` with ``part``: a cell of many fingerprints, such as those of one page template, is shared out over tasks.

    Its fingerprints are dealt into blocks, and every two blocks meet in a part of their
    own, so no pair is lost. Dense cells are recognised by a sample of fingerprints; what
    that misses only makes a task larger.
    """
    seen = cells.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(SAMPLED)) == 0).groupBy("choice", "cell").agg((F.count("*") * SAMPLED).alias("n"))
    dense = stored(seen.filter(F.col("n") > BLOCK).select("choice", "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "dense-cells")
    dealt = cells.join(dense, ["choice", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(F.lit(1), "fingerprint"), F.col("blocks")).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return dealt.select("choice", "cell", "fingerprint", F.explode(parts).alias("part"))


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join the distinct ``fingerprint`` values exactly as all pairs within ``max_bits`` would."""
    masks = _cell_masks(prints.count(), max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lower = F.col("fingerprint").bitwiseAND(F.lit(0x5555555555555555))
    upper = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(0x5555555555555555))
    # Two-bit sums, written without an addition that could overflow a signed number.
    embedding = lower.bitwiseXOR(upper).bitwiseOR(F.shiftleft(lower.bitwiseAND(upper), 1))
    cells = (prints.select("fingerprint", embedding.alias("embedding"))
             .select("fingerprint", "embedding", F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask"))
             .select("choice", F.col("embedding").bitwiseAND(F.col("mask")).alias("cell"), "fingerprint"))
    cells = _split_dense_cells(cells).repartition("choice", "cell", "part").sortWithinPartitions("choice", "cell", "part")

    def rows(batches):
        held = None
        for batch in batches:
            now = [batch.column(k).to_numpy(zero_copy_only=False) for k in ("choice", "cell", "part", "fingerprint")]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            edges = np.flatnonzero(np.any([x[1:] != x[:-1] for x in held[:3]], axis=0)) + 1
            if len(edges):
                yield from linked(held[3][:edges[-1]], np.concatenate([[0], edges]))
                held = [x[edges[-1]:] for x in held]
        if held is not None and len(held[0]):
            yield from linked(held[3], np.array([0, len(held[3])]))

    def linked(values, edges):
        found = [_cell_links(values[a:b].view(np.uint64), max_bits) for a, b in zip(edges, edges[1:]) if b - a > 1]
        found = [x for x in found if len(x[0])]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["a", "b"])

    return cells.mapInArrow(rows, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Rows with equal
    fingerprints, wordless ones included, share a component. A null ``doc_id`` is never
    the smallest; a component of such rows alone has a null ``component_id``.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    nodes = stored(prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-roots")
    smallest = nodes.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return marked.join(nodes.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
