"""Connected components of a link graph, by alternating star contraction.

A round of two steps rewires every edge towards the smallest node in reach.  In the
first, each node hands its larger neighbours to the smallest node it knows; in the
second, it hands over the smaller ones.  Each step is one aggregation and one join, so a
node with very many links is combined map-side and its join partition can be split.
Every round is written to shared storage, and only two numbers per round reach the
driver.  The edges stop changing when each node points at the smallest of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starworks.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst: long) but the smallest of
    each component, which a caller adds as its own component.

    Edges with a NULL end and loops link nothing; repeated edges count once.  An empty
    edge table gives an empty result.
    """
    current = store(
        edges.select(
            F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component")
        )
        .filter("src IS NOT NULL AND dst IS NOT NULL AND node <> component")
        .distinct(),
        "links",
    )
    before = _fingerprint(current)
    while before[0]:
        current = store(_contract(current), "links")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current


def _contract(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    lowest = both.groupBy("node").agg(F.min("component").alias("low")).select(
        F.col("node").alias("centre"), F.least("node", "low").alias("low")
    )
    larger = (
        both.filter("component > node")
        .join(lowest, F.col("node") == F.col("centre"))
        .select(F.col("component").alias("node"), F.col("low").alias("component"))
        .distinct()
    )
    lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
    smaller = (
        larger.join(lowest.withColumnRenamed("node", "centre"), F.col("node") == F.col("centre"))
        .filter("component <> low")
        .select(F.col("component").alias("node"), F.col("low").alias("component"))
    )
    return smaller.unionByName(lowest.withColumnRenamed("low", "component")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))
    ).first()
    return tuple(row)
