"""Prefix trie of conversations: which ones begin alike, and how much text they share.

The conversations are sorted turn by turn, so those that share a beginning lie next to each
other, and the number of turns that neighbours share (LCP) tells how far.  The members of a
trie node are the longest run of rows around one of them in which all LCPs reach the node's
depth.  A sparse table of range minima finds both ends of such a run by binary search, for
each prefix on its own and for all of them at once; all figures of a node follow from running
sums over its run.

The sorted rows are cut into blocks of bounded size, wherever that falls.  A node whose run
goes on in a neighbouring block has a part in each, and the parts are added up by the node's
key.  Only the nodes along the edges of blocks need that, however many members they have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starworks.llm.storage import store

#: Turns of the conversations in one block.
BLOCK_TURNS = 1_000_000
#: Conversations with neighbouring ids whose list is one piece of text.
IDS_PER_PIECE = 4_096
NOTHING = hashlib.sha256().hexdigest()
_TURNS = "array<struct<a: long, b: long, size: int>>"
_SORTED = f"block long, at int, edge boolean, shared int, turns {_TURNS}, n long, first long, ends string"
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, key binary, parent_key binary"
)


def turns_of(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): two hashes and the UTF-8 length of each turn's role and text.

    ``conversations`` has (conv_id, turn, role, text).  Turns are in the order of ``turn``,
    NULL first, and of their hashes where it is equal.  NULL roles and texts are empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).alias("size"))
    listed = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["size"])).cast(_TURNS).alias("turns"))


def with_shared_openings(sequences: DataFrame, group: int = 5, longest: int = 9) -> DataFrame:
    """(conv_id, turns) as if each ``group`` of ids had been started from its first one.

    The first h turns come from that conversation, as far as it has them, and the rest are
    the conversation's own after its first h.  h is a hash of the id below ``longest``.
    """
    own = F.crc32(F.col("conv_id").cast("string")) % longest
    openings = sequences.filter(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("_from"), F.slice("turns", 1, longest - 1).alias("_opening")
    )
    h = own.cast("int")
    opening = F.slice(F.coalesce("_opening", F.array().cast(_TURNS)), F.lit(1), h)
    rest = F.slice("turns", h + 1, F.greatest(F.size("turns") - h, F.lit(0)))
    start = F.col("conv_id") - F.col("conv_id") % group
    return sequences.join(openings, start == F.col("_from"), "left").select("conv_id", F.concat(opening, rest).alias("turns"))


def _lcp(a: Column, b: Column) -> Column:
    """Number of equal elements at the start of two different arrays."""
    return (F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1).cast("int")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the lists, and their turns as rows of three numbers."""
    sizes = np.diff(np.asarray(column.offsets)).astype(np.int64)
    flat = column.flatten()
    return sizes, np.stack([f.to_numpy(zero_copy_only=False).astype(np.int64) for f in flat.flatten()], 1).reshape(-1, 3)


def _neighbours(sizes: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """LCP of each list with the one before it; 0 for the first."""
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(turns)) - starts[row]
    above = np.where(row > 0, starts[row - 1] + at, 0)
    same = (row > 0) & (at < sizes[row - 1])
    same[same] = (turns[same] == turns[above[same]]).all(1)
    shared = sizes.copy()
    np.minimum.at(shared, row[~same], at[~same])
    shared[:1] = 0
    return shared


def _merged(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Sorted, different sequences with their LCPs, from sorted pieces of equal ones."""
    part = TaskContext.get().partitionId()
    block, at, held_turns = part << 24, 0, 0
    names = ["block", "at", "edge", "shared", "turns", "n", "first", "ends"]
    last: dict | None = None

    def row(edge: bool) -> list:
        return [block, at, edge or at == 0, last["shared"], last["turns"], last["n"], last["first"], last["hash"].hexdigest()]

    schema = None
    for batch in batches:
        turns = batch.column("turns")
        if schema is None:
            types = [pa.int64(), pa.int32(), pa.bool_(), pa.int32(), turns.type, pa.int64(), pa.int64(), pa.string()]
            schema = pa.schema(list(zip(names, types)))
        sizes, flat = _lists(turns)
        shared, ends = _neighbours(sizes, flat), np.cumsum(sizes)
        rows = []
        for k, (n, first, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("n", "first", "ids")))):
            if k == 0 and last is not None:
                own, before = flat[: sizes[0]], last["flat"]
                m = min(len(own), len(before))
                apart = np.flatnonzero((own[:m] != before[:m]).any(1))
                shared[0] = apart[0] if len(apart) else m
            if last is not None and shared[k] == sizes[k] == last["size"]:
                last["hash"].update(b"," + ids.encode())
                last["n"], last["first"] = last["n"] + n, min(last["first"], first)
                continue
            if last is not None:
                full = held_turns >= block_turns
                rows.append(row(full))
                block, at = (block + 1, 0) if full else (block, at + 1)
                held_turns = 0 if full else held_turns
            held_turns += int(sizes[k])
            last = {"shared": int(shared[k]), "size": sizes[k], "turns": turns[k].as_py(), "n": n, "first": first, "hash": hashlib.sha256(ids.encode())}
            last["flat"] = flat[ends[k] - sizes[k] : ends[k]]
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
    if last is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row(True)))], schema)


class RangeMinimum:
    """Sparse table: the minimum of any range of ``values`` from two overlapping powers of two."""

    def __init__(self, values: np.ndarray, outside: int):
        self.size, self.levels = len(values), [np.append(values, outside)]
        while 2 << (len(self.levels) - 1) <= len(values):
            width, below = 1 << (len(self.levels) - 1), self.levels[-1]
            level = np.full(len(values) + 1, outside, values.dtype)
            level[: len(values) - 2 * width + 1] = np.minimum(below[: len(values) - 2 * width + 1], below[width : len(values) - width + 1])
            self.levels.append(level)

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minimum of ``values[low : high + 1]``."""
        power = np.frexp((high - low + 1).astype(float))[1] - 1
        out = np.empty(len(low), self.levels[0].dtype)
        for k, level in enumerate(self.levels):
            at = power == k
            out[at] = np.minimum(level[low[at]], level[high[at] - (1 << k) + 1])
        return out

    def extent(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of the run around ``row`` whose inner values reach ``depth``.

        ``values[k]`` belongs to the rows k - 1 and k, and the first one is below any depth.
        """
        low, high = row.copy(), row.copy()
        for k in reversed(range(len(self.levels))):
            start = low - (1 << k) + 1
            low = np.where((start >= 0) & (self.levels[k][np.maximum(start, 0)] >= depth), start - 1, low)
            high = np.where(self.levels[k][np.minimum(high + 1, self.size)] >= depth, high + (1 << k), high)
        return low, high


def _prefix_keys(turns: np.ndarray, deepest: int) -> np.ndarray:
    """A key for each beginning of ``turns`` with 0 to ``deepest`` turns."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for depth in range(deepest + 1):
        keys.append(state.digest())
        if depth < deepest:
            state.update(turns[depth].tobytes())
    return np.array([*keys, None], object)[:-1]


def _nodes(block: pa.Table) -> pa.RecordBatch:
    """All trie nodes of one block, or the block's part of them."""
    column = lambda name: block.column(name).combine_chunks()
    sizes, turns = _lists(column("turns"))
    shared, n, first = (column(c).to_numpy().astype(np.int64) for c in ("shared", "n", "first"))
    left, right = (int(block.column(c)[0].as_py()) for c in ("left", "right"))
    rows, starts = len(sizes), np.cumsum(sizes) - sizes
    total = np.append(0, np.cumsum(turns[:, 2]))
    text = lambda row, depth: total[starts[row] + depth] - total[starts[row]]  # bytes of the first turns
    running = lambda values: np.append(0, np.cumsum(values))

    shared[0] = -1
    table = RangeMinimum(shared, -1)
    # Each row's whole sequence and each LCP is the deepest prefix that its members share.
    row = np.concatenate([np.arange(rows), np.arange(1, rows)])
    deepest = np.concatenate([sizes, shared[1:]])
    low, high = table.extent(row, deepest)
    kept = np.unique(low * rows + high, return_index=True)[1]
    low, high, deepest = low[kept], high[kept], deepest[kept]
    above = np.maximum(shared[low], np.append(shared, -1)[high + 1])
    least = RangeMinimum(first, np.iinfo(np.int64).max)
    smallest = least.between(low, high)
    # The parent of the highest node of each run has a longer run.
    outer_low, outer_high = table.extent(low, np.maximum(above, 0))
    outer = least.between(outer_low, outer_high)
    branch = np.sort(shared[1:] * rows + np.arange(1, rows))
    branches = np.searchsorted(branch, deepest * rows + high, "right") - np.searchsorted(branch, deepest * rows + low, "right")

    # One node for each depth down to the deepest.
    count = deepest - above
    of = np.repeat(np.arange(len(low)), count)
    depth = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + above[of] + 1
    lo, hi, top = low[of], high[of], depth == above[of] + 1
    before = np.where(lo == 0, left, -1)  # turns that the first row shares with the block before
    members = running(n)[hi + 1] - running(n)[lo]
    follows = np.append(shared[1:], right)
    leaves = running(follows < sizes)
    new = running(text(np.arange(rows), sizes) - text(np.arange(rows), np.maximum(shared, 0)))
    weight = running(n * text(np.arange(rows), sizes))
    over = np.maximum(depth - 1, 0)
    distinct = new[hi + 1] - new[lo + 1] + text(lo, sizes[lo]) - text(lo, np.maximum(over, before))
    saved = weight[hi + 1] - weight[lo] - members * text(lo, over) - distinct
    children = np.where(depth == deepest[of], branches[of], 0) + ((before <= depth) & (depth < sizes[lo]))

    keys = [_prefix_keys(turns[: sizes[0]], max(left, 0)), _prefix_keys(turns[starts[-1] :], max(right, 0))]

    def key(low_row: np.ndarray, high_row: np.ndarray, at: np.ndarray) -> np.ndarray:
        out = np.full(len(at), None, object)
        for side, inside in zip(keys, ((low_row == 0) & (at <= left), (high_row == rows - 1) & (at <= right))):
            inside &= at >= 0
            out[inside] = side[at[inside]]
        return out

    own = key(lo, hi, depth)
    parent_key = key(np.where(top, outer_low[of], lo), np.where(top, outer_high[of], hi), depth - 1)
    parent = np.where(top, outer[of], smallest[of])
    digests = np.array(column("ends").to_pylist(), object)
    values = [
        pa.array(smallest[of]), pa.array(depth), pa.array(parent, mask=depth == 0), pa.array(members), pa.array(children.astype(np.int64)),
        pa.array(leaves[hi + 1] - leaves[lo]), pa.array(saved), pa.array(np.where(sizes[lo] == depth, digests[lo], None), pa.string()),
        pa.array(own, pa.binary()), pa.array(parent_key, pa.binary()),
    ]
    return pa.record_batch(values, [part.split(" ")[0] for part in _NODES.split(", ")])


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            block = batch.column("block")
            if held and held[0].column("block")[0] != block[0]:
                yield _nodes(pa.Table.from_batches(held))
                held = []
            n = int(np.searchsorted(block.to_numpy(), block[0].as_py(), "right"))
            held.append(batch.slice(0, n))
            batch = batch.slice(n)
    if held:
        yield _nodes(pa.Table.from_batches(held))


def build_trie(sequences: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the prefix trie of ``sequences`` (conv_id, turns), which has one row
    per conv_id; see ``turns_of``.  An empty table has no nodes.

    A node is a beginning of ``depth`` turns and has the conversations that start with it as
    members: ``n_convs`` of them, the smallest being ``conv_id``.  ``n_leaves`` counts the nodes
    without children below it, itself included, and ``saved_tokens`` the bytes that need not
    be stored again there: each node's last text for each member but one.  ``ends_sha256`` is the
    hash of the comma-joined ids of the members that end at the node.  The result is the same
    for any ``block_turns``, which bounds what a task holds.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda k: k.cast("string")), ",")
    pieces = store(
        sequences.groupBy("turns", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), ids.alias("ids")),
        "conversation-pieces",
    )
    rows = store(
        pieces.repartitionByRange("turns").sortWithinPartitions("turns", "piece").mapInArrow(lambda batches: _merged(batches, block_turns), _SORTED),
        "sorted-conversations",
    )
    order = Window.orderBy("block", "at")
    bounds = (
        rows.filter("edge")
        .select("block", "at", _lcp(F.lag("turns").over(order), F.col("turns")).alias("left"))
        .filter("at = 0")
        .select("block", F.coalesce("left", F.lit(-1)).alias("left"), F.coalesce(F.lead("left").over(Window.orderBy("block")), F.lit(-1)).alias("right"))
    )
    nodes = store(
        rows.drop("edge").join(bounds, "block").repartition("block").sortWithinPartitions("block", "at").mapInArrow(_searched, _NODES),
        "trie-nodes",
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = (
        nodes.filter("key IS NOT NULL")
        .groupBy("key", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key"))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
    parents = joined.select(F.col("key").alias("_parent"), F.col("conv_id").alias("_conv_id"))
    return (
        nodes.filter("key IS NULL")
        .unionByName(joined.select(nodes.columns))
        .join(parents, F.col("parent_key") == F.col("_parent"), "left")
        .select(
            "conv_id", "depth", F.coalesce("_conv_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
        )
    )
