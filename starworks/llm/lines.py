"""Removal of lines that many sites share.

A line that occurs on many distinct sites is boilerplate: a licence, a notice, a passage
that was copied around.  Each line hash gets a HyperLogLog sketch of its sites.  Sketches
are merged by aggregation, map-side first, so a line that a third of all documents hold
costs one small sketch per task.  Where the estimate is too close to the limit to decide,
the distinct sites of the line are counted exactly.

One copy of each such line stays, at its first place by document and position, so nothing
is lost from the corpus as a whole.  Texts are not shuffled line by line: only hashes and
positions move, and each text is rebuilt from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starworks.llm.storage import store

#: 2 ** 12 registers estimate with a standard error of 1.6 %.
SKETCH_BITS = 12
#: Estimates within this share of the limit are counted exactly: over ten standard errors.
NEAR = 0.2


#: White space of ASCII, so that Windows line ends don't matter.
BLANKS = " \t\r\f\v"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hashed(documents: DataFrame) -> DataFrame:
    """(doc_id, site, at, h1, h2) for each line with other than white space."""
    return (
        documents.filter("doc_id IS NOT NULL")
        .select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.posexplode(_lines(F.col("text"))).alias("at", "line"))
        .withColumn("line", F.trim("line", F.lit(BLANKS)))
        .filter("line <> ''")
        .select("doc_id", "site", "at", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"))
    )


def boilerplate(documents: DataFrame, min_sites: int) -> DataFrame:
    """(h1, h2, first) of each line on at least ``min_sites`` sites; ``first`` is its first place."""
    lines = _hashed(documents)
    spread = store(
        lines.groupBy("h1", "h2")
        .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min(F.struct("doc_id", "at")).alias("first"))
        .withColumn("about", F.hll_sketch_estimate("sites"))
        .drop("sites")
        .filter(F.col("about") >= min_sites * (1 - NEAR)),
        "line-spread",
    )
    near = spread.filter(F.col("about") <= min_sites * (1 + NEAR))
    exact = (
        lines.join(near.select("h1", "h2"), ["h1", "h2"], "left_semi")
        .select("h1", "h2", "site")
        .distinct()
        .groupBy("h1", "h2")
        .count()
        .filter(F.col("count") >= min_sites)
    )
    return (
        spread.filter(F.col("about") > min_sites * (1 + NEAR))
        .unionByName(near.join(exact.drop("count"), ["h1", "h2"], "left_semi"))
        .drop("about")
    )


def remove_boilerplate(documents: DataFrame, min_sites: int = 5) -> DataFrame:
    """``documents`` (doc_id, text, source, ...) without repeats of lines that occur on at
    least ``min_sites`` distinct sources, and with the number of them in ``n_removed``.

    Lines compare without white space at their ends; blank lines stay.  Rows with a NULL
    source form one site.  A text that consists of such lines only becomes empty; a NULL
    text stays NULL.  Documents with a NULL doc_id stay as they are and
    count for no site, and rows that repeat a
    doc_id are treated alike.  All other columns are kept.
    """
    shared = store(boilerplate(documents, min_sites), "shared-lines")
    repeats = (
        _hashed(documents)
        .join(shared, ["h1", "h2"])
        .filter("doc_id <> first.doc_id OR at <> first.at")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("at").alias("_repeats"))
    )
    lines = _lines(F.col("text"))
    places = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.transform(F.array_except(places, "_repeats"), lambda k: F.element_at(lines, k + 1))
    return (
        documents.join(repeats, documents["doc_id"] == repeats["_doc"], "left")
        .withColumn("text", F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_removed", F.coalesce(F.array_size("_repeats"), F.lit(0)))
        .drop("_doc", "_repeats")
    )
