"""Surrogate keys at a size where Spark splits and merges partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import data_root

from starworks.operators.keys import LINES_PER_BUCKET, keep_lines, last_lines, number_by_key, number_by_source
from starworks.plans.warehouse import FACT_ROW_KEYS, StageWriter, build_star_schema, load_star_schema
from starworks.sources.raw import read_sources

SETTINGS = [(8, "true"), (8, "false"), (200, "true")]


@pytest.mark.parametrize("partitions, coalesce", SETTINGS)
def test_facts_keep_every_accepted_row_under_one_number(spark, partitions, coalesce):
    names = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": coalesce}
    before = {k: spark.conf.get(k) for k in names}
    try:
        for k, v in names.items():
            spark.conf.set(k, v)
        star = load_star_schema(spark, os.path.join(data_root(), "sf0.1"))
        for fact in ("fact_project_costs", "fact_equipment_usage"):
            key = FACT_ROW_KEYS[fact]
            n, distinct, low, high = star.table(fact).agg(
                F.count(F.lit(1)), F.count_distinct(key), F.min(key), F.max(key)
            ).first()
            assert n == star.accepted(fact).count() > 100_000
            assert (distinct, low, high) == (n, 1, n)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_keys_are_numbered_in_text_order_with_null_last(spark):
    keys = ["b", "a", None, "a-1234567", "a-1234568", "a-12", "B", "é", "a-2"]
    rows = number_by_key(spark.createDataFrame([(k,) for k in keys], "k string"), "k", "n").collect()
    ordered = [r["k"] for r in sorted(rows, key=lambda r: r["n"])]
    assert ordered == [*sorted(k for k in keys if k), None]
    assert sorted(r["n"] for r in rows) == list(range(1, len(keys) + 1))


def test_rows_are_numbered_by_file_and_line_without_moving_them(spark):
    ends = [0, 1, 7, 8, 9, LINES_PER_BUCKET - 1, LINES_PER_BUCKET, LINES_PER_BUCKET + 9, 2**31 - 1]
    places = [(file, line) for file in ("a/2.csv", "a/10.csv", "b") for line in ends]
    frame = spark.createDataFrame([(f, n, f"{f}:{n}") for f, n in reversed(places)], "src_file string, src_line int, text string")
    numbered = number_by_source(frame, "n")
    assert [r["text"] for r in sorted(numbered.collect(), key=lambda r: r["n"])] == [f"{f}:{n}" for f, n in sorted(places)]
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, len(places) + 1))
    shuffles = numbered._jdf.queryExecution().optimizedPlan().toString().split("Repartition")[1:]
    assert shuffles and not any("text#" in part.split("+-")[1] for part in shuffles)
    assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()


def test_only_keys_and_places_move_when_last_versions_are_kept(spark):
    places = [("b", 1), ("a", 9), ("a", 10), ("b", LINES_PER_BUCKET + 3), ("b", LINES_PER_BUCKET + 3), ("c", 0), ("c", 2)]
    keys = ["k1", "k1", "k2", "k2", "k2", None, None]  # two rows of k2 are copies
    good = [True, True, True, False, False, False, True]
    frame = spark.createDataFrame(
        [(k, f, n, f"{f}:{n}", g) for k, (f, n), g in zip(keys, places, good)],
        "id string, src_file string, src_line int, text string, good boolean",
    )
    lines = last_lines(frame, ["id"], F.col("good"))
    kept = keep_lines(frame, lines, ["id"], "rejected").select("id", "text", "rejected").collect()
    assert sorted((str(r["id"]), r["text"], r["rejected"]) for r in kept) == [
        ("None", "c:2", False), ("k1", "b:1", False), ("k2", f"b:{LINES_PER_BUCKET + 3}", True)
    ]
    assert "text#" not in lines._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
    numbered = number_by_source(frame.filter("text IN ('b:1', 'c:2')"), "n", lines)
    assert {r["text"]: r["n"] for r in numbered.collect()} == {"b:1": 1, "c:2": 2}


def test_a_written_batch_equals_a_lazy_one_and_writes_no_source_rows(spark, tmp_path):
    root = os.path.join(data_root(), "odd")
    lazy, written = load_star_schema(spark, root), build_star_schema(read_sources(spark, root), StageWriter(spark, str(tmp_path)))
    for fact in ("fact_project_progress", "fact_equipment_usage"):
        for one, other in ((lazy.table(fact), written.table(fact)), (lazy.rejected(fact), written.rejected(fact))):
            assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))
    assert "usage_id" not in spark.read.parquet(str(tmp_path / "equipment_usage")).columns
