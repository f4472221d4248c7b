"""Benchmark items that leaked into documents, verbatim or paraphrased, by latent semantics.

Documents and items are cut into overlapping passages, weighted by TF-IDF over the words of
the benchmark.  A randomised singular value decomposition, computed over all passages where
they lie, gives a latent space in which a passage and its paraphrase stay close.  Passages
that hold a large share of one of an item's are candidates, whatever else stands in them: a
list of many short items holds each of them.  Two checks on the word order then
decide: the longest common subsequence with the whole item, and, for looser paraphrases,
whether the item's answer (its last sentence) stands there word for word.

Texts are read once.  Later passes read only the places of benchmark words.  The benchmark
is the stated set of queries: it is taken in blocks of bounded size, each with a latent
space of its own, against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starworks.llm.storage import store

#: Shorter items say too little to be recognised.
MIN_WORDS = 5
#: Items whose words are looked up in one reading of the texts.
READ_ITEMS = 16_384
#: Words of a passage; the next one starts after half of them.
PASSAGE = 64
STRIDE = PASSAGE // 2
#: Passages of benchmark items that share one latent space, its dimensions, and those of the
#: random sketch from which the leading singular vectors are taken.
BLOCK_PASSAGES = 224
RANK = 240
SKETCH = 256
#: Words in a larger share of passages carry no topic, unless they are among an item's rarest.
MAX_SHARE = 0.002
#: Words in no more passages than this always do.
FEW_PASSAGES = 20
RAREST = 5
#: Share of an item passage's weight that a candidate holds.  A passage that is cut at the
#: worst place has three quarters of the words, and a paraphrase keeps some 60 % of these.
MIN_HELD = 0.4
#: Dimensions that are summed side by side in one row.
_SIDE = 32

_WORD = re.compile(r"\w+")
_SENTENCES = re.compile(r"[.!?]\s+|\n+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _answer(text: str) -> list[str]:
    """Words of the last sentence, or the last five if it is shorter than that."""
    every = words(text)
    last = words([s for s in _SENTENCES.split(text.strip()) if s.strip()][-1])
    return last if len(last) >= 5 else every[-5:]


def common_subsequence(item: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit of an integer per word of ``item``."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in other.tolist():
        if here := places.get(word):
            kept = row & here
            row = ((row + kept) | (row - kept)) & full
    return len(item) - row.bit_count()


def _times(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, matrix: np.ndarray, height: int) -> np.ndarray:
    """Product of a sparse matrix (rows, columns, weights) of ``height`` and a dense one."""
    order = np.argsort(rows, kind="stable")
    rows, columns, weights = rows[order], columns[order], weights[order]
    nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
    order = np.argsort(nth, kind="stable")
    rows, columns, weights = rows[order], columns[order], weights[order, None]
    out = np.zeros((height, matrix.shape[1]), np.float32)
    ends = np.searchsorted(nth[order], np.arange(1, nth.max(initial=-1) + 2))
    for start, end in zip([0, *ends], ends):  # each row at most once in a step
        out[rows[start:end]] += weights[start:end] * matrix[columns[start:end]]
    return out


class _Places:
    """Places of benchmark words in a batch of documents."""

    def __init__(self, batch: pa.RecordBatch):
        words, gaps = batch.column("words"), batch.column("gaps")
        self.starts = np.asarray(words.offsets, np.int64) - words.offsets[0].as_py()
        self.words = words.flatten().to_numpy()
        self.document = np.repeat(np.arange(len(words)), np.diff(self.starts))
        sums = np.concatenate([[0], np.cumsum(gaps.flatten().to_numpy(), dtype=np.int64)])
        self.at = sums[1:] - sums[self.starts[:-1]][self.document] - 1

    def passages(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of a passage (by row) and a term; document and number of each row.

        ``terms`` gives the term of each word, or -1.
        """
        term = terms[self.words]
        chosen = np.flatnonzero(term >= 0)
        number = self.at[chosen] // STRIDE
        passage, earlier = self.document[chosen] << 24 | number, number > 0
        pairs = passage * len(terms) + term[chosen]
        pairs = np.sort(np.concatenate([pairs, pairs[earlier] - len(terms)]))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        passage = pairs // len(terms)
        first = np.diff(passage, prepend=-1) > 0
        return np.cumsum(first) - 1, pairs - passage * len(terms), passage[first] >> 24, passage[first] & 0xFFFFFF

    def region(self, document: int, first: int, last: int) -> np.ndarray:
        """Benchmark words of a document from place ``first`` to before ``last``, with places."""
        start, end = self.starts[document], self.starts[document + 1]
        low, high = start + np.searchsorted(self.at[start:end], [first, last])
        return np.stack([self.words[low:high], self.at[low:high]])


@dataclass(frozen=True)
class _Item:
    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class _Space:
    """Latent space of a block of items: term and weight of each word, basis, item passages.

    The product of a passage and a row of ``queries`` is the share of that item passage's
    weight which the passage holds.
    """

    items: list[_Item]
    terms: np.ndarray
    weights: np.ndarray
    basis: np.ndarray
    queries: np.ndarray
    owners: np.ndarray

    def leaks(self, batch: pa.RecordBatch, min_overlap: float, min_paraphrase: float) -> dict[tuple[int, int], tuple]:
        """(overlap, answered, place) of each leaked (document, item) of a batch."""
        places = _Places(batch)
        row, term, document, number = places.passages(self.terms)
        latent = _times(row, term, self.weights[term], self.basis, len(document))
        found: dict[tuple[int, int], tuple] = {}
        there = np.zeros(len(self.terms), bool)
        passage, query = np.nonzero(latent @ self.queries.T >= MIN_HELD)
        for p, k in set(zip(passage.tolist(), self.owners[query].tolist())):
            item = self.items[k]
            first, size = int(number[p]) * STRIDE, len(item.words)
            near, at = places.region(int(document[p]), first - size, first + PASSAGE + size)
            there[near] = True
            shared = np.count_nonzero(there[item.words])
            there[near] = False
            if shared < min_paraphrase * size:
                continue  # no order of these words can have a longer subsequence
            overlap = common_subsequence(item.words, near) / size
            answered = _stands_in(item.answer, near, at)
            if overlap >= min_overlap or overlap >= min_paraphrase and answered:
                key = (int(document[p]), k)
                found[key] = max(found.get(key, (0.0,)), (overlap, answered, int(at[0])))
        return found


def _stands_in(answer: np.ndarray, near: np.ndarray, at: np.ndarray) -> bool:
    """Whether the words of ``answer`` follow each other without a gap."""
    last = len(near) - len(answer) + 1
    same = np.ones(max(last, 0), bool)
    for k, word in enumerate(answer if last > 0 else []):
        same &= (near[k : k + last] == word) & (at[k : k + last] - at[:last] == k)
    return bool(same.any())


def _locate(documents: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """(doc_id, n_words, words, gaps): benchmark words of each text, and steps between them."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found, gaps = [], [], []
            for text in batch.column("text"):
                every = words(text.as_py())
                ids = np.fromiter(map(number, every, repeat(-1)), np.int32, len(every))
                at = np.flatnonzero(ids >= 0)
                sizes.append(len(every))
                found.append(ids[at])
                gaps.append(np.diff(at, prepend=-1).astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x or [[]]), pa.int32())) for x in (found, gaps)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_words", "words", "gaps"]
            )

    return documents.select("doc_id", "text").mapInArrow(
        located, "doc_id long, n_words long, words array<int>, gaps array<int>"
    )


def _passage_counts(places: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Passages that hold each word, and the number of all passages."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            _, word, _, _ = _Places(batch).passages(np.arange(size))
            total += np.bincount(word, minlength=size)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(total[seen])], ["word", "n"])

    found = places.mapInArrow(counted, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["word"]] = found["n"]
    return counts, places.agg(F.sum(F.ceil(F.col("n_words") / STRIDE))).first()[0] or 0


def _fit_space(places: DataFrame, items: list[_Item], counts: np.ndarray, passages: int) -> _Space:
    """Truncated SVD, by a random sketch, of the passages of all documents and of the items.

    Together the items weigh as much as the documents, so that their own directions are
    among the leading ones even if nothing leaked.
    """
    rare = np.zeros(len(counts), bool)
    for item in items:
        own = np.unique(item.words)
        rare[own] = counts[own] <= max(FEW_PASSAGES, MAX_SHARE * passages)
        rare[own[np.argsort(counts[own], kind="stable")[:RAREST]]] = True
    chosen = np.flatnonzero(rare)
    terms = np.full(len(counts), -1)
    terms[chosen] = np.arange(len(chosen))
    weights = np.log((2 + passages) / (1 + counts[chosen])).astype(np.float32)

    parts = [(k, np.unique(terms[p])) for k, item in enumerate(items) for p in _cut(item.words)]
    row = np.concatenate([np.full((t >= 0).sum(), k) for k, (_, t) in enumerate(parts)])
    term = np.concatenate([t[t >= 0] for _, t in parts])
    share = max(1.0, passages / len(parts))
    product = np.random.default_rng(3).standard_normal((len(chosen), min(SKETCH, len(chosen))))
    for _ in range(2):
        sketch = np.linalg.qr(product)[0].astype(np.float32)
        own = _times(term, row, weights[term], _times(row, term, weights[term], sketch, len(parts)), len(chosen))
        product = share * own.astype(np.float64) + _through_documents(places, terms, weights, sketch)
    basis = _singular_vectors(sketch, product)[0][:, :RANK].astype(np.float32)
    queries = _times(row, term, weights[term], basis, len(parts))
    queries /= np.maximum((queries**2).sum(axis=1, keepdims=True), 1e-9)
    return _Space(items, terms, weights, basis, queries, np.array([k for k, _ in parts]))


def _singular_vectors(sketch: np.ndarray, product: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors and singular values of a matrix A, largest first.

    ``sketch`` has orthonormal columns and ``product`` is A' A ``sketch``.  By Nyström's method
    the two give A' A on the range of ``product``, so A is not read again.  Directions that
    vanish within the precision of the sums are left out.
    """
    inner = sketch.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    sure = values > 1e-6 * values[-1]
    root = product @ (vectors[:, sure] / np.sqrt(values[sure]))
    left, singular, _ = np.linalg.svd(root, full_matrices=False)
    return left, singular


def _cut(item: np.ndarray) -> list[np.ndarray]:
    return [item[k : k + PASSAGE] for k in range(0, max(1, len(item) - STRIDE), STRIDE)]


def _through_documents(places: DataFrame, terms: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A' A ``basis`` for the matrix A of all document passages, summed by term."""
    shared = places.sparkSession.sparkContext.broadcast((terms, weights, basis))
    sides = -(-basis.shape[1] // _SIDE)
    names = [f"c{k}" for k in range(_SIDE)]

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, basis = shared.value
        total = np.zeros((len(basis), sides * _SIDE))
        for batch in batches:
            row, term, document, _ = _Places(batch).passages(terms)
            latent = _times(row, term, weights[term], basis, len(document))
            total[:, : basis.shape[1]] += _times(term, row, weights[term], latent, len(basis))
        for side in range(sides):
            part = total[:, side * _SIDE : (side + 1) * _SIDE]
            used = np.flatnonzero(part.any(1))
            keys = [pa.array(used, pa.int32()), pa.array(np.full(len(used), side), pa.int32())]
            yield pa.record_batch([*keys, *(pa.array(part[used, k]) for k in range(_SIDE))], ["term", "side", *names])

    found = (
        places.mapInArrow(multiplied, "term int, side int, " + ", ".join(f"{n} double" for n in names))
        .groupBy("term", "side")
        .agg(*[F.sum(n).alias(n) for n in names])
        .toPandas()
    )
    out = np.zeros((len(basis), sides, _SIDE))
    out[found["term"], found["side"]] = found[names].to_numpy()
    return out.reshape(len(basis), -1)[:, : basis.shape[1]]


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, min_overlap: float = 0.8, min_paraphrase: float = 0.6
) -> DataFrame:
    """One row (doc_id, item_id, overlap, answered, place) per document and leaked item.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  ``overlap`` is the
    share of the item's words that the document has in the same order near ``place`` (a
    word number).  An item is leaked from ``min_overlap`` on, or from ``min_paraphrase`` on
    if its answer stands there word for word.

    Words compare without case and punctuation.  Items that are NULL or have under five
    words are not searched, NULL and empty texts hold none, and repeated rows are each
    reported.  Other columns are ignored; without items the result is empty.
    """
    stated = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    groups = -(-stated.count() // READ_ITEMS)
    found = []
    for group in range(groups):
        part = stated.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        found += _search(documents, part.orderBy("item_id", "text").collect(), min_overlap, min_paraphrase)
    empty = documents.sparkSession.createDataFrame([], _LEAK)
    return reduce(DataFrame.unionByName, found) if found else empty


_LEAK = "doc_id long, item_id long, overlap double, answered boolean, place int"


def _search(documents: DataFrame, stated: list, min_overlap: float, min_paraphrase: float) -> list[DataFrame]:
    vocabulary: dict[str, int] = {}
    number = lambda part: np.array([vocabulary.setdefault(w, len(vocabulary)) for w in part], np.int32)
    items = [
        _Item(row["item_id"], number(words(row["text"])), number(_answer(row["text"])))
        for row in stated
        if len(words(row["text"])) >= MIN_WORDS
    ]
    if not items:
        return []
    places = store(_locate(documents, vocabulary), "benchmark-words")
    counts, passages = _passage_counts(places, len(vocabulary))
    return [
        _leaks(places, _fit_space(places, block, counts, passages), min_overlap, min_paraphrase)
        for block in _blocks(items)
    ]


def _blocks(items: list[_Item]) -> Iterator[list[_Item]]:
    block, filled = [], 0
    for item in items:
        if block and filled + len(_cut(item.words)) > BLOCK_PASSAGES:
            yield block
            block, filled = [], 0
        block.append(item)
        filled += len(_cut(item.words))
    yield block


def _leaks(places: DataFrame, space: _Space, min_overlap: float, min_paraphrase: float) -> DataFrame:
    shared = places.sparkSession.sparkContext.broadcast(space)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted(shared.value.leaks(batch, min_overlap, min_paraphrase).items())
            ids = batch.column("doc_id").take(pa.array([d for (d, _), _ in found], pa.int64()))
            items = pa.array([shared.value.items[k].item_id for (_, k), _ in found], pa.int64())
            kinds = (pa.float64(), pa.bool_(), pa.int32())
            values = [pa.array([v[k] for _, v in found], kind) for k, kind in enumerate(kinds)]
            yield pa.record_batch([ids, items, *values], ["doc_id", "item_id", "overlap", "answered", "place"])

    return places.mapInArrow(searched, _LEAK)
