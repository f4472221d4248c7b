"""Near-duplicate embeddings: exact threshold pairs by a dual traversal of cover trees.

Angles between vectors obey the triangle inequality, so two balls whose centres are
further apart than both radii and the linking angle together hold no link, and two balls
that fit into the linking angle as a whole are linked throughout.  Each level of the tree
covers the vectors with balls of half the radius of the level above.

The upper levels are fitted on a bounded number of vectors; every vector then joins the
cell of its nearest centre, and cells are packed into blocks of bounded size.  A cell with
very many vectors (a group of copies) is split over several blocks.  A block gets the
lower levels of its own tree once.  Pairs of blocks that the bounds cannot separate meet
in a task, which walks both trees together and sends on link counts and one edge per
linked vector, never the pairs.

Vectors without any structure keep all distances alike; no bound can then separate blocks,
and the search compares every two balls, in matrix products over blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starworks.llm.components import connected_components
from starworks.llm.linking import merge_links
from starworks.llm.storage import store

#: Rows and columns of one matrix product.
TILE = 1024
#: Room for rounding where a bound decides for many pairs at once.
SLACK = 1e-6


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


def cover(units: np.ndarray, radius: float) -> np.ndarray:
    """For each unit vector the index of its ball's centre: balls of ``radius`` (an angle)
    cover all vectors, and no centre lies in another ball."""
    centre = np.full(len(units), -1)
    chosen = np.empty(len(units), np.int64)
    count, reach = 0, math.cos(radius)
    for start in range(0, len(units), TILE):
        part = units[start : start + TILE]
        best, where = np.full(len(part), -2.0), np.zeros(len(part), np.int64)
        for low in range(0, count, TILE):
            near = part @ units[chosen[low : min(count, low + TILE)]].T
            at = near.argmax(1)
            value = near[np.arange(len(part)), at]
            better = value > best
            best[better], where[better] = value[better], chosen[low + at[better]]
        centre[start : start + len(part)] = np.where(best >= reach, where, -1)
        left = np.flatnonzero(best < reach)
        among = units[start + left] @ units[start + left].T >= reach
        open_ = np.ones(len(left), bool)
        for k in range(len(left)):
            if open_[k]:
                covered = among[k] & open_
                covered[k] = True
                centre[start + left[covered]] = start + left[k]
                open_ &= ~covered
                chosen[count] = start + left[k]
                count += 1
    return centre


class _Balls:
    """One level of a tree: members sorted by ball, single vectors first."""

    def __init__(self, units: np.ndarray, centre: np.ndarray):
        away = np.arccos(np.clip(np.einsum("ij,ij->i", units, units[centre]), -1.0, 1.0))
        away[centre == np.arange(len(units))] = 0.0
        radius = np.zeros(len(units))
        np.maximum.at(radius, centre, away)
        heads = np.flatnonzero(np.bincount(centre, minlength=len(units)))
        heads = heads[np.argsort(radius[heads], kind="stable")]
        rank = np.empty(len(units), np.int64)
        rank[heads] = np.arange(len(heads))
        self.members = np.argsort(rank[centre], kind="stable")
        self.starts = np.searchsorted(rank[centre][self.members], np.arange(len(heads) + 1))
        self.centres, self.radius = units[heads], radius[heads]

    def of(self, ball: int) -> np.ndarray:
        return self.members[self.starts[ball] : self.starts[ball + 1]]


class _Traversal:
    """Counts links and merges linked vectors over pairs of balls."""

    def __init__(self, units: np.ndarray, min_cosine: float):
        self.units, self.min_cosine, self.angle = units, min_cosine, math.acos(min_cosine)
        self.links = np.zeros(len(units), np.int64)
        self.roots = np.arange(len(units))

    def compare(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        """All pairs of two sets of vectors, or of one set with itself."""
        for i in range(0, len(a), TILE):
            for j in range(i if same else 0, len(b), TILE):
                close = self.units[a[i : i + TILE]] @ self.units[b[j : j + TILE]].T >= self.min_cosine
                if same and i == j:
                    close = np.triu(close, 1)
                x, y = np.nonzero(close)
                if len(x):
                    x, y = a[i + x], b[j + y]
                    np.add.at(self.links, x, 1)
                    np.add.at(self.links, y, 1)
                    merge_links(self.roots, x, y)

    def join(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        """Two sets that are linked throughout."""
        self.links[a] += len(b) - same
        if not same:
            self.links[b] += len(a)
        if len(a) > same:
            merge_links(self.roots, np.concatenate([a, b]), np.full(len(a) + len(b), a[0]))

    def visit(self, a: np.ndarray, b: np.ndarray, same: bool, radius: float, left: _Balls | None = None, right: _Balls | None = None) -> None:
        """Links between the vectors ``a`` and ``b`` through their balls of ``radius``."""
        if len(a) * len(b) <= TILE and left is None:
            return self.compare(a, b, same)
        left = left or _Balls(self.units[a], cover(self.units[a], radius))
        right = left if same else right or _Balls(self.units[b], cover(self.units[b], radius))
        for i in range(0, len(left.radius), TILE):
            for j in range(i if same else 0, len(right.radius), TILE):
                r, s = left.radius[i : i + TILE], right.radius[j : j + TILE]
                near = left.centres[i : i + TILE] @ right.centres[j : j + TILE].T
                bound = min(math.pi, self.angle + r[-1] + s[-1] + (SLACK if r[-1] + s[-1] else 0))
                limit = self.min_cosine if r[-1] + s[-1] == 0 else math.cos(bound)
                x, y = np.nonzero(np.triu(near >= limit) if same and i == j else near >= limit)
                apart, wide = np.arccos(np.clip(near[x, y], -1.0, 1.0)), r[x] + s[y]
                single = (wide == 0) & (np.diff(left.starts)[i + x] * np.diff(right.starts)[j + y] == 1)
                linked = single & (near[x, y] >= self.min_cosine) & ~((i + x == j + y) & same)
                if linked.any():
                    p, q = a[left.members[left.starts[i + x[linked]]]], b[right.members[right.starts[j + y[linked]]]]
                    np.add.at(self.links, p, 1)
                    np.add.at(self.links, q, 1)
                    merge_links(self.roots, p, q)
                for k in np.flatnonzero(~single & (apart <= self.angle + wide + SLACK)):
                    p, q = a[left.of(i + x[k])], b[right.of(j + y[k])]
                    own = same and i + x[k] == j + y[k]
                    if (0 if own else apart[k]) + wide[k] <= self.angle - SLACK:
                        self.join(p, q, own)
                    elif radius < self.angle / 4 or len(p) * len(q) <= TILE * TILE:
                        self.compare(p, q, own)
                    else:
                        self.visit(p, q, own, radius / 2)


def _units(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors scaled to length one; rows of zeros for those that cannot be compared."""
    out = np.zeros((len(column), size))
    for k, row in enumerate(column):
        values = row.values
        if values is not None and len(values) and not values.null_count:
            out[k, : len(values)] = values.to_numpy()
    out[~np.isfinite(out).all(1)] = 0.0
    peak = np.abs(out).max(1, initial=0.0)
    out /= np.where(peak > 0, peak, 1.0)[:, None]
    length = np.sqrt(np.einsum("ij,ij->i", out, out))
    return out / np.where(length > 0, length, 1.0)[:, None]


def _pivots(units: np.ndarray) -> np.ndarray:
    """Centres of nested levels with halving radii, each centre next to its ball's others."""
    order, radius = np.zeros(len(units), np.int64), math.pi / 2
    keys = []
    while radius > math.pi / 64:
        order = cover(units, radius)
        keys.append(order)
        radius /= 2
    return units[np.unique(order)[np.lexsort([k[np.unique(order)] for k in reversed(keys)])]] if len(units) else units


def near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.9, pivots: int = 512, block_rows: int = 8192
) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per vec_id of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least
    ``min_cosine`` (above 0).  Vectors that are NULL, empty, zero or hold a NULL or
    non-finite number link with nothing; shorter vectors compare as if filled up with
    zeros.  A repeated vec_id counts once, with its smallest vector; rows without one are
    left out.  Other columns are ignored; an empty table gives an empty result.

    ``pivots`` bounds the vectors that the upper tree levels are fitted on; all vectors
    are indexed and all links are found at any setting.
    """
    rows = vectors.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column("embedding"), size)
            there = units.any(1)
            data = [u.tobytes() if k else None for u, k in zip(units, there)]
            yield pa.record_batch([batch.column("vec_id"), pa.array(data, pa.binary())], ["vec_id", "unit"])

    every = store(rows.mapInArrow(scaled, "vec_id long, unit binary"), "unit-vectors")
    linked = store(_links(every.filter("unit IS NOT NULL"), max(size, 1), min_cosine, pivots, block_rows), "vector-links")
    counts = linked.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    reached = connected_components(linked.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    return (
        every.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _links(units: DataFrame, size: int, min_cosine: float, pivots: int, block_rows: int) -> DataFrame:
    """(vec_id, n_links, root): parts of the link counts, and the smallest vec_id that each
    linked vector reaches within a pair of blocks."""
    unpack = lambda column: np.frombuffer(b"".join(column), np.float64).reshape(-1, size)
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    centres = _pivots(unpack(sample["unit"]))
    angle = math.acos(min_cosine)

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unpack(batch.column("unit").to_pylist()) @ centres.T
            cell = near.argmax(1) if near.size else np.zeros(0, np.int64)
            away = np.arccos(np.clip(near.max(1, initial=-1.0), -1.0, 1.0))
            yield pa.record_batch(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], ["vec_id", "unit", "cell", "away"]
            )

    cells = store(units.mapInArrow(celled, "vec_id long, unit binary, cell int, away double"), "vector-cells")
    found = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("r")).orderBy("cell").toPandas()

    # Cells in tree order fill blocks; a cell beyond the size of a block gets several of its own.
    first, parts, filled, block = {}, {}, 0, 0
    for cell, n in zip(found["cell"], found["n"]):
        parts[cell] = math.ceil(n / block_rows)
        if filled and filled + n > block_rows:
            block, filled = block + 1, 0
        first[cell] = block
        filled += n
        if parts[cell] > 1:
            block, filled = block + parts[cell], 0
    at, radius = centres[found["cell"]], found["r"].to_numpy()
    meet = _angles(at, at) <= radius[:, None] + radius[None, :] + angle + SLACK
    np.fill_diagonal(meet, True)
    ids = found["cell"].to_numpy()
    pairs = {
        (min(p, q), max(p, q))
        for i, j in zip(*np.nonzero(np.triu(meet)))
        for p in range(first[ids[i]], first[ids[i]] + parts[ids[i]])
        for q in range(first[ids[j]], first[ids[j]] + parts[ids[j]])
    }
    spark = units.sparkSession
    seats = spark.createDataFrame([(int(c), first[c], parts[c]) for c in ids], "cell int, first int, parts int")
    meetings = spark.createDataFrame(
        [(k, at_) for k, (p, q) in enumerate(sorted(pairs)) for at_ in sorted({p, q})], "meeting long, block int"
    )

    def covered(group: pd.DataFrame) -> pd.DataFrame:
        ball = cover(unpack(group["unit"]), angle / 2)
        return group.assign(ball=group["vec_id"].to_numpy()[ball])[["vec_id", "unit", "block", "ball"]]

    blocks = store(
        cells.join(seats, "cell")
        .select("vec_id", "unit", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int").alias("block"))
        .groupBy("block")
        .applyInPandas(covered, "vec_id long, unit binary, block int, ball long"),
        "vector-blocks",
    )

    def walked(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        ids, block = group["vec_id"].to_numpy(), group["block"].to_numpy()
        walk = _Traversal(unpack(group["unit"]), min_cosine)
        sides = [np.flatnonzero(block == b) for b in np.unique(block)]
        balls = [_Balls(walk.units[s], np.searchsorted(ids[s], group["ball"].to_numpy()[s])) for s in sides]
        walk.visit(sides[0], sides[-1], len(sides) == 1, angle / 2, balls[0], balls[-1])
        linked = walk.links > 0
        return pd.DataFrame({"vec_id": ids[linked], "n_links": walk.links[linked], "root": ids[walk.roots[linked]]})

    return blocks.join(meetings, "block").groupBy("meeting").applyInPandas(walked, "vec_id long, n_links long, root long")
