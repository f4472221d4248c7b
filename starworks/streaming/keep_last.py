"""Keep-last over streams, kept as written versions.

Rows of a source arrive as a stream; corrections arrive later under the same key.  Each
micro-batch is reduced to the last version per dedupe key in source order and written under
``batch=<id>`` with overwrite: a batch replayed after a restart replaces its own output and
is never counted twice.  The current result takes the last version per key over all batches,
so corrections replace what they correct, whatever the order in which files are read.
Measures travel as integer cents, so no float error accumulates.

Rows arriving after their own group's deadline are dropped before they are written.  Every
key stays correctable for good, and yet no task has to hold keys in memory: both reductions
are aggregations that combine before their shuffle and spill to disk.

Streams that need more than the last version keep their own state and write signed changes
(``DeltaSpec.delta_schema``) instead; their current result is the sum of all changes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starworks.operators.cleanse import flag_invalid, keep_last

POSITION = ("src_file", "src_line")


@dataclass(frozen=True)
class DeltaSpec:
    """What one stream keeps: the dedupe key, the output group and the cent measures."""

    key: str
    groups: tuple[tuple[str, T.DataType], ...]
    measures: tuple[str, ...]  # long columns (cents or 0/1 flags)

    @property
    def delta_schema(self) -> T.StructType:
        fields = [T.StructField(g, t) for g, t in self.groups]
        fields += [T.StructField("rows_delta", T.LongType())]
        fields += [T.StructField(f"{m}_delta", T.LongType()) for m in self.measures]
        return T.StructType(fields)


def prepare(rows: DataFrame, spec: DeltaSpec, invalid: Column, deadline: Column) -> DataFrame:
    """Drop rows received after their group's deadline and add the validity flag.  Rows
    without a business date have no group and no deadline: they stay, as invalid last
    versions."""
    return (
        rows.withColumn("_deadline", deadline)
        .filter(F.col("_deadline").isNull() | (F.col("received_at") <= F.col("_deadline")))
        .withColumn("_valid", ~flag_invalid(invalid))
        .select(spec.key, *POSITION, "_valid", *[g for g, _t in spec.groups], *spec.measures)
    )


def _write_batches(stream: DataFrame, out_folder: str, checkpoint: str, reduced: Callable[[DataFrame], DataFrame]):
    out_folder = out_folder.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        reduced(batch).write.mode("overwrite").parquet(f"{out_folder}/batch={batch_id}")

    return stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("update")


def write_versions(prepared: DataFrame, spec: DeltaSpec, out_folder: str, checkpoint: str):
    """Start the stream writing each micro-batch's last version per key under its batch id."""
    return _write_batches(prepared, out_folder, checkpoint, lambda batch: keep_last(batch, [spec.key]))


def write_deltas(deltas: DataFrame, out_folder: str, checkpoint: str):
    """Start the stream writing each micro-batch's deltas under its batch id."""
    return _write_batches(deltas, out_folder, checkpoint, lambda batch: batch)


def version_totals(spark: SparkSession, out_folder: str, spec: DeltaSpec) -> DataFrame:
    """Groups with valid last versions and their summed measures (cents), from all versions."""
    last = keep_last(spark.read.parquet(out_folder).drop("batch"), [spec.key]).filter("_valid")
    sums = [F.sum(F.coalesce(m, F.lit(0))).alias(m) for m in spec.measures]
    return last.groupBy(*[g for g, _t in spec.groups]).agg(F.count(F.lit(1)).alias("rows"), *sums)


def current_totals(spark: SparkSession, out_folder: str, spec: DeltaSpec) -> DataFrame:
    """Groups with kept rows and their summed measures (cents), from all deltas."""
    deltas = spark.read.schema(spec.delta_schema).parquet(out_folder)
    groups = [g for g, _t in spec.groups]
    sums = [F.sum(f"{m}_delta").alias(m) for m in spec.measures]
    return deltas.groupBy(*groups).agg(F.sum("rows_delta").alias("rows"), *sums).filter(F.col("rows") > 0)


def cents(c: Column | str, precision: int = 18) -> Column:
    """A two-place measure as exact integer cents."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.try_cast(T.DecimalType(precision, 2)) * 100).cast("long")


def from_cents(c: Column | str, precision: int = 28) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast(T.DecimalType(38, 0)) / 100).cast(T.DecimalType(precision, 2))
