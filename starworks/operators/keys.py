"""Surrogate keys and key lookups.

Rows are numbered 1..N in a given order without moving all rows to one task.  Every row
belongs to a bucket that follows from its own values and whose order agrees with the row
order: a stretch of lines of one source file, or all keys with the same beginning.  A row's
number is its place in its bucket, added to a running total of the sizes of earlier buckets.
Nothing depends on how Spark places or samples rows, so any partitioning and any
recomputation after a lost executor gives the same numbers.

Facts are numbered by source position and stay where they are (``number_by_source``): one bit
for each line that has a row is enough to tell the place of any line.  Such bits also tell which
rows are the last versions of their keys (``last_lines``), so that no other row has to move.

``lookup_key`` is a left equi-join on the natural key.  Spark chooses the strategy from
measured sizes: a dimension that is small at run time is broadcast, a large one is
joined by sort-merge with adaptive skew splitting, so a mega-project's fact rows are
spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starworks.operators.cleanse import keep_last

#: Lines of one source file in a bucket: the bits of one bitmap.
LINES_PER_BUCKET = 32_768
#: Characters at the end of a natural key that may differ within a bucket.
KEY_TAIL = 5


def sequential_key(df: DataFrame, bucket: Sequence[Column], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order``, which must be a total order.

    ``bucket`` columns sort like ``order``, NULL last, and have few enough distinct values
    for one task to add up their sizes.
    """
    marks = [f"_bucket_{k}" for k in range(len(bucket))]
    marked = df.withColumns(dict(zip(marks, bucket)))
    before = Window.orderBy(*[F.col(m).asc_nulls_last() for m in marks]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        marked.groupBy(*marks)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            *[F.col(m).alias(f"{m}_of") for m in marks],
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        )
    )
    same = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(f"{m}_of")) for m in marks])
    place = F.row_number().over(Window.partitionBy(*marks).orderBy(*order))
    return (
        marked.withColumn("_place", place)
        .join(offsets, same)
        .withColumn(name, F.col("_offset") + F.col("_place"))
        .drop("_place", "_offset", *marks, *[f"{m}_of" for m in marks])
    )


def _line() -> tuple[Column, Column]:
    """The bucket of a row's line and its bit there."""
    line = F.col("src_line").cast("long")
    return F.floor(line / LINES_PER_BUCKET), F.pmod(line, F.lit(LINES_PER_BUCKET))


def _byte(bits: str, bit: Column) -> Column:
    """The byte of a bitmap that has ``bit``, as a number."""
    return F.conv(F.hex(F.substr(bits, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")


def _holds(bits: str, bit: Column) -> Column:
    return F.getbit(_byte(bits, bit), F.pmod(bit, F.lit(8)).cast("int")) == 1


def _bitmaps(rows: DataFrame, bits: dict[str, Column]) -> DataFrame:
    """One row per stretch of lines, with a bitmap of each kind of ``bits``; NULL sets none."""
    bucket, bit = _line()
    whole = F.floor(F.col("_last") / 8).cast("int") + 1
    return (
        rows.select("src_file", bucket.alias("_bucket"), bit.alias("_bit"), *[c.alias(name) for name, c in bits.items()])
        .repartition("src_file", "_bucket")
        .groupBy("src_file", "_bucket")
        .agg(F.max("_bit").alias("_last"), *[F.bitmap_construct_agg(F.when(F.col(name), F.col("_bit"))).alias(name) for name in bits])
        .select("src_file", "_bucket", *[F.substr(name, F.lit(1), whole).alias(name) for name in bits])
    )


def last_lines(df: DataFrame, keys: Sequence[str], valid: Column) -> DataFrame:
    """Bitmaps of the lines that hold the last version of a key: ``_kept`` has all of them,
    ``_lines`` the valid ones and ``_again`` those whose key has other rows too.

    Only keys and positions are shuffled.  Keys often begin alike and Spark sorts by the first
    bytes fastest, so texts are turned round.
    """
    turned = [F.reverse(k) if df.schema[k].dataType.typeName() == "string" else F.col(k) for k in keys]
    last = df.groupBy(*[c.alias(f"_key_{i}") for i, c in enumerate(turned)]).agg(
        F.max(F.struct("src_file", "src_line", valid.alias("_valid"))).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    return _bitmaps(last.select("_last.*", "_rows"), {"_kept": F.lit(True), "_lines": F.col("_valid"), "_again": F.col("_rows") > 1})


def keep_lines(df: DataFrame, lines: DataFrame, keys: Sequence[str], rejected: str) -> DataFrame:
    """The last version per key, given ``last_lines``, and whether it is ``rejected``.

    Rows stay where they are.  Only those whose key has several rows are shuffled, as the
    last version may be there in copies.
    """
    bucket, bit = _line()
    marked = (
        df.withColumn("_bucket", bucket)
        .join(F.broadcast(lines), ["src_file", "_bucket"])
        .filter(_holds("_kept", bit))
        .withColumns({rejected: ~_holds("_lines", bit), "_more": _holds("_again", bit)})
        .select(*df.columns, rejected, "_more")
    )
    return marked.filter(~F.col("_more")).drop("_more").unionByName(keep_last(marked.filter("_more").drop("_more"), keys))


def number_by_source(df: DataFrame, name: str, lines: DataFrame | None = None) -> DataFrame:
    """Number rows by (``src_file``, ``src_line``), which no two rows share.

    Only positions are shuffled, or nothing where ``lines`` has the bitmaps already.  Every
    task gets them: a bit for each line of a file.
    """
    bucket, bit = _line()
    if lines is None:
        lines = _bitmaps(df, {"_lines": F.lit(True)})
    before = Window.orderBy("src_file", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.select(
        "src_file", "_bucket", "_lines", F.coalesce(F.sum(F.bitmap_count("_lines")).over(before), F.lit(0)).alias("_offset")
    )
    # The bits of the whole bytes before a row's own bit, then those of its byte up to it.
    upto = _byte("_lines", bit).bitwiseAND((F.pow(F.lit(2), F.pmod(bit, F.lit(8)) + 1) - 1).cast("int"))
    place = F.bitmap_count(F.substr("_lines", F.lit(1), F.floor(bit / 8).cast("int"))) + F.bit_count(upto)
    return (
        df.withColumn("_bucket", bucket)
        .join(F.broadcast(lines), ["src_file", "_bucket"])
        .withColumn(name, F.col("_offset") + place)
        .select(*df.columns, name)
    )


def number_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Number rows by the text of a unique key, in code-point order, NULL last."""
    longest = df.agg(F.coalesce(F.max(F.length(key)), F.lit(0))).scalar()
    beginning = F.substr(F.col(key), F.lit(1), F.greatest(longest - KEY_TAIL, F.lit(0)))
    return sequential_key(df, [beginning], [F.col(key).asc_nulls_last()], name)


def lookup_key(
    fact: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    surrogate_key: str,
    fact_column: str | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key for the fact's natural key; NULL when unmatched.

    A NULL natural key never matches.  The dimension's natural key is unique by
    construction, so the join never multiplies fact rows.
    """
    fact_column = fact_column or natural_key
    dim = dimension.select(
        F.col(natural_key).alias("_nk"), F.col(surrogate_key).alias(surrogate_key)
    )
    joined = fact.join(dim, fact[fact_column] == dim["_nk"], "left")
    return joined.drop("_nk")


class UnresolvedKeyError(ValueError):
    """A fact kept a row whose required dimension key did not resolve."""


def first_unresolved(facts: dict[str, tuple[DataFrame, Sequence[str]]]) -> str | None:
    """Name of the first fact (in the given order) with a NULL required key, else None.

    All facts are counted in one job; only one small row per fact reaches the driver.
    """
    if not facts:
        return None
    parts = []
    for i, (name, (df, keys)) in enumerate(facts.items()):
        missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        parts.append(
            df.agg(F.count_if(missing).alias("n")).select(
                F.lit(i).alias("i"), F.lit(name).alias("fact"), "n"
            )
        )
    rows = reduce(DataFrame.unionByName, parts).filter("n > 0").orderBy("i").limit(1).collect()
    return rows[0]["fact"] if rows else None
