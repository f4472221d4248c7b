"""URL filtering by listed addresses.

An address is a host and the beginning of a path.  It fits a URL of the host or one of its
subdomains whose path begins so.  A URL therefore has one key for each of its parent
domains and each path length that occurs in the list.

The listed keys fill a blocked Bloom filter: a key sets eight bits, all in the same 32
bytes.  The tasks test the keys of all URLs against it, and only possible hits go on to an
exact hash join with the list, which removes the false positives.  The filter's size has a
fixed upper bound, so it can be sent to all executors however long the list is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 << 20
#: Odd multipliers that pick one bit in each of a block's eight 32-bit words.
_PICKS = (np.random.default_rng(11).integers(1, 2**31, 8, np.int64) * 2 + 1).astype(np.uint32)


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and its bit in each of the block's words."""
    hashes = hashes.view(np.uint64)
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return (hashes >> np.uint64(32)) % np.uint64(blocks), np.uint32(1) << ((low[:, None] * _PICKS) >> np.uint32(27))


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among the keys of a filter; never False for a key."""
    block, bits = _bits(hashes, len(table))
    return ((table[block] & bits) == bits).all(1)


def build_filter(keys: DataFrame, count: int) -> np.ndarray:
    """Blocked Bloom filter over the hashes in ``keys`` (hash: long), merged by OR."""
    blocks = max(1, min(count * BITS_PER_KEY // 256 + 1, MAX_FILTER_BYTES // 32))

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(batch.column(0).to_numpy(), blocks)
            words = (block[:, None] * np.uint64(8) + np.arange(8, dtype=np.uint64)).ravel().astype(np.int64)
            yield pa.record_batch([pa.array(words), pa.array(bits.ravel().astype(np.int64))], ["word", "bits"])

    words = keys.mapInArrow(filled, "word long, bits long").groupBy("word").agg(F.expr("bit_or(bits)").alias("bits"))
    table = np.zeros(blocks * 8, np.uint32)
    found = words.toPandas()
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.reshape(-1, 8)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for NULL and without ``://``."""
    part = lambda group: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _parents(host: Column) -> Column:
    """The host itself and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )


def judge(pages: DataFrame, rules: DataFrame, blocked: DataFrame) -> DataFrame:
    """One row (page_id, host, path, rule, verdict) per row of ``pages`` (page_id, url).

    ``rules`` (host, path, verdict) decide first: the longest that fits wins, on equal
    length the one with the longer host.  Without a rule, a URL under an address in
    ``blocked`` (host, path) is ``block`` and any other is ``allow``.  A rule or address
    with a NULL in host or path fits nothing; of equal rules the smaller verdict counts.
    A URL that is NULL or has no ``://`` has no host and no path.  Other columns are ignored.
    """
    listed = (
        rules.select("host", "path", "verdict")
        .unionByName(blocked.select("host", "path", F.lit(None).cast("string").alias("verdict")))
        .filter("host IS NOT NULL AND path IS NOT NULL")
        .groupBy(F.col("host").alias("listed_host"), F.col("path").alias("listed_path"))
        .agg(F.min("verdict").alias("listed_verdict"))
    )
    sizes = listed.groupBy(F.length("listed_path").alias("size")).count().toPandas()
    keys = listed.select(F.xxhash64("listed_host", "listed_path").alias("hash"))
    table = pages.sparkSession.sparkContext.broadcast(build_filter(keys, int(sizes["count"].sum())))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = table.value
        for batch in batches:
            yield batch.filter(pa.array(may_hold(words, batch.column("hash").to_numpy())))

    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = F.array(*[F.lit(int(k)) for k in sizes["size"]]).cast("array<int>")
    tested = (
        parsed.select("host", "path").distinct()
        .select("host", "path", F.explode(_parents(F.col("host"))).alias("domain"))
        .select("*", F.explode(F.filter(lengths, lambda n: n <= F.length("path"))).alias("size"))
        .select("host", "path", "domain", F.expr("substring(path, 1, size)").alias("start"))
        .withColumn("hash", F.xxhash64("domain", "start"))
    )
    hits = tested.mapInArrow(possible, tested.schema).join(
        listed, (F.col("domain") == F.col("listed_host")) & (F.col("start") == F.col("listed_path"))
    )
    rank = F.struct(
        F.col("listed_verdict").isNotNull(), F.length(F.concat("domain", "start")), F.length("domain"),
        F.concat("domain", "start").alias("rule"), F.col("listed_verdict").alias("verdict"),
    )
    best = hits.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max(rank).alias("best"))
    return parsed.join(best, (parsed["host"] == best["_host"]) & (parsed["path"] == best["_path"]), "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.verdict").isNotNull(), F.col("best.rule")).alias("rule"),
        F.when(F.col("best").isNull(), "allow").otherwise(F.coalesce("best.verdict", F.lit("block"))).alias("verdict"),
    )
