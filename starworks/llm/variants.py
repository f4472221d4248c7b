"""Spelling variants: words of a corpus that differ by one edit, grouped under the common one.

The search scans a sorted list of words with one edit matrix.  Neighbours in the list share
their first letters, so the matrix rows of the shared letters, three cells wide, are computed
once for all words that begin alike.  As soon as all cells of a row exceed one edit, every
word with that beginning is skipped.  All searched words of a list take each step together.

The list is cut into groups without losing a pair.  If two words differ by one edit, either
their first or their second half is the same.  Each word therefore enters the group of its
beginning and, read backwards, the group of its end, and only the other half is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starworks.llm.storage import store

#: ASCII letters and the letters of Latin-1, with the two signs between them.
LETTERS = r"A-Za-zÀ-ÿ"
SHORTEST = 5
#: Words of a group beyond which its searches are dealt to several tasks.
GROUP_WORDS = 50_000
#: Words that one scan holds, and searches that take their steps together.
SCAN_WORDS, SEARCHES = 100_000, 4_000
#: Letters of one scan, when its words are filled up to the longest.
SCAN_LETTERS = 32 << 20


def _lower(word: Column) -> Column:
    plain = F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(word.rlike("[A-Z]"), plain).otherwise(word)


def count_words(documents: DataFrame, slip_every: int = 97, least: int = 3) -> DataFrame:
    """(word, n) of words with ``SHORTEST`` letters and ``least`` occurrences in ``documents``.

    One run of letters in ``slip_every``, by a hash of document and run, lacks a letter, as
    if mistyped; 0 leaves all as they are.  NULL texts have no words.
    """
    found = documents.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
        F.explode(F.split("text", f"[^{LETTERS}]+")).alias("run"),
    ).filter("run <> ''")
    word = F.col("run")
    found = found.select("doc", _lower(word).alias("run"))
    if slip_every:
        mark = F.crc32(F.concat("doc", F.lit(":"), word))
        at = (mark % F.length(word)).cast("int")
        slipped = F.concat(F.substr(word, F.lit(1), at), F.substr(word, at + 2))
        word = F.when(mark % slip_every == 0, slipped).otherwise(word)
    return (
        found.select(word.alias("word"))
        .filter(F.length("word") >= SHORTEST)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= least)
    )


def _grouped(words: DataFrame, group_words: int) -> DataFrame:
    """(group, part, rest, word, n, searched) of each word in the groups of its halves.

    A group compares words of one length with each other and with those one letter longer.
    ``rest`` is the half that may differ, read away from the half that all words of it share.
    """
    size, word = F.length("word"), F.col("word")
    lengths = F.filter(F.array(size, size - 1), lambda k: k >= SHORTEST)
    half = F.floor(F.col("size") / 2).cast("int")
    begin = F.struct(
        F.concat_ws(">", "size", F.substr(word, F.lit(1), half)).alias("group"),
        F.substr(word, half + 1).alias("rest"),
    )
    cut = size - F.col("size") + half
    end = F.struct(
        F.concat_ws("<", "size", F.substr(word, cut + 1)).alias("group"),
        F.reverse(F.substr(word, F.lit(1), cut)).alias("rest"),
    )
    members = (
        words.select("word", "n", F.explode(lengths).alias("size"))
        .select("word", "n", (F.length("word") == F.col("size")).alias("searched"), F.explode(F.array(begin, end)).alias("side"))
        .select("side.group", F.encode("side.rest", "ISO-8859-1").alias("rest"), "word", "n", "searched")
    )
    large = (
        members.groupBy("group").agg(F.count(F.lit(1)).alias("words")).filter(F.col("words") > group_words)
        .select("group", F.ceil(F.col("words") / group_words).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        members.join(large, "group", "left")
        .select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        .withColumn("searched", F.col("searched") & (F.pmod(F.xxhash64("word"), parts) == F.col("part")))
        .select("group", "part", "rest", "word", "n", "searched")
    )


def one_edit_pairs(letters: np.ndarray, sizes: np.ndarray, shared: np.ndarray, searched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of a sorted list with ``a`` in ``searched`` and one edit between them.

    ``letters`` has the codes of each row, filled up with zeros.  ``shared`` counts the first
    letters that a row has in common with the row above, -1 where another list begins.
    """
    width, found = letters.shape[1], []
    first, last = [], []
    for depth in range(width + 1):
        breaks = np.flatnonzero(shared < depth)
        ends = np.append(breaks[1:], len(sizes))
        there = sizes[breaks] >= depth
        first.append(breaks[there])
        last.append(ends[there])
    padded = np.pad(letters, ((0, 0), (1, 2)))
    for start in range(0, len(searched), SEARCHES):
        row = searched[start : start + SEARCHES]
        node = np.searchsorted(first[0], row, "right") - 1
        before, here, after = np.full(len(row), 2, np.int8), np.zeros(len(row), np.int8), np.ones(len(row), np.int8)
        for depth in range(width + 1):
            top = first[depth][node]
            over = sizes[row].astype(np.int64) - depth
            edits = np.select([over == -1, over == 0, over == 1], [before, here, after], 2)
            hit = (sizes[top] == depth) & (edits <= 1) & (top != row)
            found.append((row[hit], top[hit]))
            if depth == width:
                break
            low = np.searchsorted(first[depth + 1], top)
            count = np.searchsorted(first[depth + 1], last[depth][node]) - low
            at = np.repeat(np.arange(len(row)), count)
            node = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + low[at]
            row, before, here, after = row[at], before[at], here[at], after[at]
            letter = letters[first[depth + 1][node], depth]
            one = np.minimum(before + (padded[row, depth] != letter), here + 1)
            two = np.minimum(np.minimum(here + (padded[row, depth + 1] != letter), after + 1), one + 1)
            three = np.minimum(after + (padded[row, depth + 2] != letter), two + 1)
            near = np.minimum(np.minimum(one, two), three) <= 1
            row, node = row[near], node[near]
            before, here, after = (np.minimum(k[near], 2).astype(np.int8) for k in (one, two, three))
            if not len(row):
                break
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _near_in(table: pa.Table) -> pa.RecordBatch:
    """(word, n_near, near_n, near) of words with a near one in whole, sorted groups."""
    rest, group = table.column("rest").combine_chunks(), table.column("group").combine_chunks()
    offsets = np.frombuffer(rest.buffers()[1], np.int32)[rest.offset : rest.offset + len(rest) + 1].astype(np.int64)
    sizes, flat = np.diff(offsets), np.frombuffer(rest.buffers()[2] or b"", np.uint8)
    letters = np.zeros((len(rest), max(1, int(sizes.max(initial=0)))), np.uint8)
    inside = np.arange(letters.shape[1]) < sizes[:, None]
    letters[inside] = flat[offsets[0] : offsets[-1]]
    part = table.column("part").to_numpy()
    apart = pc.not_equal(group[1:], group[:-1]).to_numpy(zero_copy_only=False) | (part[1:] != part[:-1])
    differ = np.pad(letters[1:] != letters[:-1], ((0, 0), (0, 1)), constant_values=True)
    shared = np.concatenate([[-1], np.where(apart, -1, differ.argmax(1))])
    a, b = one_edit_pairs(letters, sizes, shared, np.flatnonzero(table.column("searched").to_numpy()))

    # A letter added right between the halves leaves both as they were: count it once.
    longer = sizes[b] > sizes[a]
    backwards = pc.match_substring(group, "<").to_numpy(zero_copy_only=False)
    twice = longer & backwards[a]
    twice[twice] = (np.pad(letters[b[twice], 1:], ((0, 0), (0, 1))) == letters[a[twice]]).all(1)
    a, b, longer = a[~twice], b[~twice], longer[~twice]
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])

    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort([rank[b], -n[b], a])
    a, b = a[order], b[order]
    heads, counts = np.unique(a, return_index=True, return_counts=True)[1:]
    best = pa.array(b[heads])
    return pa.record_batch(
        [words.take(pa.array(a[heads])), pa.array(counts, pa.int64()), pa.array(n[b[heads]], pa.int64()), words.take(best)],
        ["word", "n_near", "near_n", "near"],
    )


def _scanned(batches: Iterator[pa.RecordBatch], scan_words: int) -> Iterator[pa.RecordBatch]:
    """Scan whole groups as soon as enough words are there; a group lies in one piece."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= scan_words:
            table = pa.Table.from_batches(held)
            group, part = table.column("group"), table.column("part")
            same = pc.and_(pc.equal(group, group[-1]), pc.equal(part, part[-1]))
            whole = pc.index(same, True).as_py()
            if whole:
                yield from map(_near_in, _alike(table.slice(0, whole)))
                held = table.slice(whole).to_batches()
    if held and sum(map(len, held)):
        yield from map(_near_in, _alike(pa.Table.from_batches(held)))


def _alike(groups: pa.Table) -> Iterator[pa.Table]:
    """Cut a run of groups where much longer words begin, so that they don't widen all rows."""
    group = groups.column("group").combine_chunks()
    starts = np.append(0, 1 + np.flatnonzero(pc.not_equal(group[1:], group[:-1]).to_numpy(zero_copy_only=False)))
    width = np.maximum.reduceat(pc.binary_length(groups.column("rest")).to_numpy(), starts).astype(np.int64)
    room = np.cumsum(width * np.diff(np.append(starts, len(group)))) // SCAN_LETTERS
    cuts = 1 + np.flatnonzero((np.diff(width // 64) != 0) | (np.diff(room) != 0))
    edges = [0, *starts[cuts].tolist(), len(group)]
    for low, high in zip(edges, edges[1:]):
        yield groups.slice(low, high - low)


def near_words(words: DataFrame, group_words: int = GROUP_WORDS, scan_words: int = SCAN_WORDS) -> DataFrame:
    """(word, n_near, near_n, near): number of words one edit away and the commonest of them.

    ``words`` (word, n) are distinct and of Latin-1 letters.  Of equally common ones the first
    in code-point order counts.  Words without a near one are left out.  The result is the same
    for any ``group_words`` and ``scan_words``, which bound what a task holds.
    """
    groups = _grouped(words, group_words)
    return (
        groups.repartition("group", "part")
        .sortWithinPartitions("group", "part", "rest")
        .mapInArrow(lambda batches: _scanned(batches, scan_words), "word string, n_near long, near_n long, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")
    )


def group_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) per row of ``words`` (word, n).

    ``form`` is the commonest word one edit away, if it is at least ``dominance`` (2 or more)
    times as common as the word, else NULL.  ``root`` is the last form when one follows the
    forms from the word, or the word itself.
    """
    near = near_words(words).withColumnRenamed("word", "_word")
    own = F.col("near_n") >= dominance * F.col("n")
    found = store(
        words.join(near, words["word"] == near["_word"], "left").select(
            "word",
            F.when(own, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(own, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _last_forms(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (
        found.join(roots.withColumnRenamed("word", "_word"), F.col("word") == F.col("_word"), "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow (word, root) to the end.  Counts at least double with each form, so a chain has
    few links, and each pass doubles the links that are followed."""
    while True:
        onward = steps.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        further = store(
            steps.join(onward, F.col("root") == F.col("_from"), "left")
            .select("word", F.coalesce("_to", "root").alias("root"), F.col("_to").isNotNull().alias("moved")),
            "word-roots",
        )
        steps = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return steps
