"""Near-duplicate documents by SimHash, searched through a Gray-order hierarchical index.

A document's fingerprint has a bit set where more than half of its shingle hashes have it
set.  Documents whose fingerprints differ in few bits are linked.

Only distinct fingerprints are searched, so thousands of exact copies weigh as one.  They
are sorted by Gray rank: neighbours in that order share long bit patterns.  Each node of
the index covers a run of neighbours and keeps the bits on which all of them agree (a mask
and a pattern).  The differences of two nodes over bits that both have fixed can only grow
further down, so a pair of nodes with too many is dropped with everything below it.

The upper part of the index is cut into blocks of equal size, at quantiles of the Gray
rank.  Only pairs of blocks that survive the same test meet in a task, which builds the
lower part for its two blocks.  A fingerprint is copied once for each partner of its block,
so there are only as many blocks as keep all cores busy, or as memory asks for.  Many blocks
fix many bits each, and the partners of a block then grow with the square of the logarithm
of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starworks.llm.components import connected_components
from starworks.llm.linking import merge_links
from starworks.llm.storage import store

SEED = 42
FANOUT = 8
#: Smaller blocks would not be worth a task.
LEAST_ROWS = 1024
#: Node pairs expanded at once in a task; bounds memory, not what is searched.
PAIRS_AT_ONCE = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of the words of a UTF-8 text, A-Z lower-cased; 0 without words.

    Words are runs of other than ASCII white space.  Shingles count as often as they
    occur; a text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k : k + last] for k in range(shingle_words)))) if (
        len(words) > shingle_words
    ) else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8", last)
    counts = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        part = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big", signed=True)


def _fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(hashed, "doc_id long, print long")


def _gray_rank(bits: Column) -> Column:
    """Position of ``bits`` in Gray order, shifted so that signed order follows it."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(2**63)))


def _levels(masks: np.ndarray, patterns: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Masks and patterns from the root down to the given nodes."""
    levels = [(masks, patterns)]
    while len(masks) > 1:
        starts = np.arange(0, len(masks), FANOUT)
        ones, zeros = masks & patterns, masks & ~patterns
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        masks, patterns = ones | zeros, ones
        levels.append((masks, patterns))
    return levels[::-1]


def close_pairs(
    masks: np.ndarray, patterns: np.ndarray, max_bits: int, border: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i <= j) of nodes in Gray order with at most ``max_bits`` sure differences.

    With full masks these are exactly the fingerprints that differ in so few bits.  With a
    ``border``, pairs on one side of it may be left out: i < border <= j is all that counts.
    """
    if not len(masks):
        return
    levels = _levels(masks, patterns)
    open_pairs = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    steps = np.arange(FANOUT)
    while open_pairs:
        depth, a, b = open_pairs.pop()
        if depth == len(levels) - 1:
            yield a, b
            continue
        if len(a) > PAIRS_AT_ONCE:
            open_pairs.append((depth, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        mask, pattern = levels[depth + 1]
        a = np.repeat((a[:, None] * FANOUT + steps), FANOUT, axis=1).ravel()
        b = np.tile((b[:, None] * FANOUT + steps), (1, FANOUT)).ravel()
        there = (b < len(mask)) & (a <= b)
        if border is not None:
            width = FANOUT ** (len(levels) - depth - 2)
            there &= (a * width < border) & ((b + 1) * width > border)
        a, b = a[there], b[there]
        differ = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b])
        near = differ <= max_bits
        if near.any():
            open_pairs.append((depth + 1, a[near], b[near]))


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, block_rows: int = 1 << 20
) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between fingerprints that
    differ in at most ``max_bits`` bits.  NULL, empty and blank texts have fingerprint
    zero and are linked like any other.  A task holds at most twice ``block_rows``
    fingerprints.  Rows that repeat a doc_id each get a row; a NULL
    doc_id names no group.  Other columns are ignored; an empty table gives an empty one.
    """
    prints = store(_fingerprints(documents, shingle_words), "fingerprints")
    classes = store(
        prints.groupBy("print").agg(F.min("doc_id").alias("first")).withColumn("rank", _gray_rank(F.col("print"))),
        "fingerprint-classes",
    )
    links = _links(classes, max_bits, block_rows)
    reached = connected_components(links)
    named = classes.join(reached, classes["first"] == reached["node"], "left").select(
        F.col("print").alias("class"), F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, prints["print"] == named["class"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _links(classes: DataFrame, max_bits: int, block_rows: int) -> DataFrame:
    """Links (src, dst) that connect the first documents of close fingerprints."""
    named = classes.filter("first IS NOT NULL")
    rows_found, cores = named.count(), classes.sparkSession.sparkContext.defaultParallelism
    busy = math.ceil(2 * math.sqrt(cores))  # blocks with two meetings for each core
    blocks = max(math.ceil(rows_found / block_rows), min(busy, math.ceil(rows_found / LEAST_ROWS)))
    cuts: list[int] = []
    if blocks > 1:
        shares = [k / blocks for k in range(1, blocks)]
        at = named.agg(F.percentile_approx("rank", shares, max(10_000, 20 * blocks))).first()[0]
        cuts = sorted(set(at))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array(cuts, np.int64)
        for batch in batches:
            block = np.searchsorted(edges, batch.column("rank").to_numpy(), side="right")
            yield pa.record_batch(
                [batch.column("print"), batch.column("first"), batch.column("rank"), pa.array(block, pa.int32())],
                ["print", "first", "rank", "block"],
            )

    rows = named.mapInArrow(placed, "print long, first long, rank long, block int")
    shared = rows.groupBy("block").agg(
        F.expr("bit_and(print)").alias("ones"), F.expr("bit_and(~print)").alias("zeros")
    ).orderBy("block").toPandas()  # one row for each block_rows fingerprints
    ones, zeros = shared["ones"].to_numpy(np.int64), shared["zeros"].to_numpy(np.int64)
    ids = shared["block"].to_numpy()
    partners = [
        (int(ids[i]) * len(cuts) * 2 + int(ids[j]), int(k))
        for a, b in close_pairs((ones | zeros).view(np.uint64), ones.view(np.uint64), max_bits)
        for i, j in zip(a, b)
        for k in {ids[i], ids[j]}
    ]
    meetings = classes.sparkSession.createDataFrame(partners or [], "meeting long, at int")

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rank")
        bits = group["print"].to_numpy(np.int64).view(np.uint64)
        first = group["first"].to_numpy()
        order = np.argsort(first)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        roots = np.arange(len(bits))
        ahead = int((group["block"] == group["block"].iloc[0]).sum())
        border = ahead if ahead < len(bits) else None
        for a, b in close_pairs(np.full(len(bits), 2**64 - 1, np.uint64), bits, max_bits, border):
            merge_links(roots, place[a], place[b])
        first = first[order]
        moved = roots != np.arange(len(roots))
        return pd.DataFrame({"src": first[moved], "dst": first[roots[moved]]})

    return (
        rows.join(meetings, rows["block"] == meetings["at"])
        .groupBy("meeting")
        .applyInPandas(linked, "src long, dst long")
    )
