"""File exports of one batch: warehouse tables and quarantines as headered CSV, and the
quality report as one JSON document.

Every export replaces the earlier output of the same name and is read back to report
what was written.  CSV keeps NULL as an empty field and empty text as "", keeps leading
and trailing blanks, writes decimals in plain notation and dates as yyyy-MM-dd; a table
without rows still gets its header.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Text comes back as it was: quotes are doubled, and backslashes and blanks stay.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_FORMATS = {"dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
#: Reading: fields may hold line breaks.  An empty field is NULL and a quoted one empty text; the
#: reader would take both for NULL if the text for NULL were empty too.
CSV_FIELDS = CSV_TEXT | {"multiLine": True, "nullValue": "\x01", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_TEXT, **CSV_FORMATS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_FIELDS, **CSV_FORMATS).schema(schema).csv(path)


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, label: str = "table_name"
) -> DataFrame:
    """Write each frame as ``<folder>/<name>`` and return (``label``, rows) read back."""
    folder = folder.rstrip("/")
    for name, df in tables.items():
        write_csv(df, f"{folder}/{name}")
    parts = [
        read_csv(spark, f"{folder}/{name}", df.schema).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias(label), F.col("rows").cast("bigint"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_document(
    run_id: str,
    warehouse_target: str,
    accounting: Mapping,
    rules: Sequence[Mapping],
    descriptions: Mapping[str, str],
    generated_at: dt.datetime | None = None,
) -> dict:
    """The quality report as a JSON-ready dictionary."""
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    checks = [
        {
            "name": r["rule"],
            "passed": bool(r["passed"]),
            "failed_rows": int(r["failed_rows"]),
            "description": descriptions.get(r["rule"], ""),
        }
        for r in sorted(rules, key=lambda r: r["rule_order"])
    ]
    return {
        "run_id": run_id,
        "warehouse_target": warehouse_target,
        "generated_at": generated_at.astimezone(dt.timezone.utc).isoformat(),
        "input_rows": int(accounting["input_rows"]),
        "accepted_rows": int(accounting["accepted_rows"]),
        "rejected_rows": int(accounting["rejected_rows"]),
        "reject_ratio": round(float(accounting["reject_ratio"]), 6),
        "passed": all(c["passed"] for c in checks),
        "checks": checks,
    }


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("warehouse_target", T.StringType()),
        T.StructField("generated_at", T.StringType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("accepted_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("reject_ratio", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField(
            "checks",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("passed", T.BooleanType()),
                        T.StructField("failed_rows", T.LongType()),
                        T.StructField("description", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def write_report_json(spark: SparkSession, document: dict, path: str) -> None:
    """Write the report as one JSON document (one line in one file) under ``path``."""
    text = json.dumps(document)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """The report read back as one row with the check names and the failed checks."""
    doc = spark.read.schema(REPORT_SCHEMA).json(path)
    return doc.select(
        "input_rows", "accepted_rows", "rejected_rows", "reject_ratio", "passed",
        F.transform("checks", lambda c: c["name"]).alias("check_names"),
        F.transform(F.filter("checks", lambda c: ~c["passed"]), lambda c: c["name"]).alias("failed_checks"),
    )
