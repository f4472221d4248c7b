"""Secrets in texts, with linking of the parts of a credential.

Three patterns are sure enough by themselves: a value assigned to a name such as password,
an access key id, and a long hexadecimal string.  Other candidates are weak: a user name or
client id, a mixed random-looking string, an address of a service.  Each of them is common
in clean text.  They are reported only where parts that complete each other stand close
together: a secret next to an identifier or an address.

The join of parts over their distance works on scopes: stretches of equal length in a text.
Each scope keeps the first and last place of every kind of part, and a candidate looks at
its own scope and the two beside it.  That decides exactly whether a completing part lies
within reach, and a text full of candidates costs no more than their number.

Everything is an expression or a join on columns; no text leaves the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starworks.llm.storage import store

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: Sure kinds, in their order among spans with the same start.
BASE = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
#: Shortest value of an assignment that counts.
MIN_VALUE = 8

WEAK = {
    "identifier": r"""(?i)\b(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}""",
    "material": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}",
    "endpoint": r"""\bhttps?://[^\s"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])""",
}
#: What each kind stands for when parts are linked: a secret needs one of the other two.
ROLE = {"assign": "secret", "hex": "secret", "material": "secret", "access": "name", "identifier": "name", "endpoint": "place"}
KINDS = [*BASE, *WEAK]
#: Code points between the starts of two parts that may belong together.
REACH = 200

_SPANS = "array<struct<start:int,order:int,end:int>>"


def _spans(text: Column, kind: str) -> Column:
    """Start (code points), place of the kind and end of each match, from left to right."""
    pattern = (BASE | WEAK)[kind]
    gaps, hits = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if kind == "assign" else hits
    steps = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.coalesce(F.length(row["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"))
        counts = row["hit"].isNotNull() & (F.length(row["value"]) >= (MIN_VALUE if kind == "assign" else 1))
        return F.struct(
            end.alias("at"), F.when(counts, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found")
        )

    found = F.aggregate(steps, none, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["order"] + 1), s["start"], s["end"])
        ),
        ",",
    )


def _linked(found: DataFrame) -> DataFrame:
    """(doc_id, linked): weak spans with a completing part within reach."""
    roles = F.array(*[F.lit(ROLE[k]) for k in KINDS])
    parts = found.filter(F.size("weak") > 0).select("doc_id", F.explode(F.concat("base", "weak")).alias("span")).select(
        "doc_id",
        "span",
        F.element_at(roles, F.col("span.order") + 1).alias("role"),
        F.floor(F.col("span.start") / REACH).cast("int").alias("scope"),
    )
    secret = F.col("role") == "secret"
    start = F.col("span.start")
    scopes = parts.groupBy(F.col("doc_id").alias("_doc"), F.col("scope").alias("_scope")).agg(
        F.min(F.when(secret, start)).alias("first_secret"),
        F.max(F.when(secret, start)).alias("last_secret"),
        F.min(F.when(~secret, start)).alias("first_other"),
        F.max(F.when(~secret, start)).alias("last_other"),
    )
    candidates = parts.filter(F.col("span.order") >= len(BASE)).withColumn(
        "near", F.explode(F.array(F.col("scope") - 1, F.col("scope"), F.col("scope") + 1))
    )
    first = F.when(secret, F.col("first_other")).otherwise(F.col("first_secret"))
    last = F.when(secret, F.col("last_other")).otherwise(F.col("last_secret"))
    within = (
        F.when(F.col("near") < F.col("scope"), start - last <= REACH)
        .when(F.col("near") > F.col("scope"), first - start <= REACH)
        .otherwise(first.isNotNull())
    )
    return (
        candidates.join(scopes, (F.col("doc_id") == F.col("_doc")) & (F.col("near") == F.col("_scope")))
        .filter(within)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("span").alias("linked"))
    )


def scan(documents: DataFrame) -> DataFrame:
    """One row (doc_id, n_assign, n_access, n_hex, base_sha256, spans) per row of
    ``documents`` (doc_id, text).

    Spans read ``kind:start:end`` in code points, end exclusive, in order of start and
    then of kind, joined by commas.  ``base_sha256`` is the hash of the sure ones alone.
    A NULL text counts as empty and has none.  Rows that repeat a doc_id share their
    linked spans; a NULL doc_id has sure spans only.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    base = documents.select("doc_id", *[_spans(text, k).alias(k) for k in KINDS])
    inside = lambda weak: F.exists("base", lambda sure: (sure["start"] < weak["end"]) & (weak["start"] < sure["end"]))
    found = store(
        base.withColumn("base", F.concat(*BASE))
        .withColumn("weak", F.filter(F.concat(*WEAK), lambda weak: ~inside(weak)))
        .select("doc_id", "base", "weak", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE]),
        "secret-spans",
    )
    linked = _linked(found)
    every = F.concat("base", F.coalesce("linked", F.array().cast(_SPANS)))
    return found.join(linked, found["doc_id"] == linked["_doc"], "left").select(
        "doc_id",
        *[f"n_{k}" for k in BASE],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(every).alias("spans"),
    )
