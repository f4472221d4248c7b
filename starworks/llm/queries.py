"""The corpus operators over the tables of a folder, with production parameters.

Each function takes (spark, root) and returns one row per row of the table it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starworks.llm import (
    bpe,
    decontaminate,
    embeddings,
    html_text,
    language,
    lines,
    prefix_trie,
    secret_scan,
    simhash,
    text_quality,
    urls,
    variants,
)
from starworks.llm.storage import read_table, store

#: Addresses whose pages are wanted or not, whatever else is listed.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Setting of the session that names a text file or folder of blocked addresses.
BLOCKED_ADDRESSES = "spark.starworks.blockedAddresses"
#: Blocked if no file is named: a few invented site names, under each of the domains.
JUNK_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
JUNK_DOMAINS = ["example.com", "example.net", "example.org"]


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by hash, that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return embeddings.near_duplicates(read_table(spark, root, "embeddings"), min_cosine=0.9)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents")
    model = language.fit(documents.filter(~held_out(F.col("doc_id"))))
    return language.identify(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    return secret_scan.scan(read_table(spark, root, "documents"))


def blocked_addresses(spark: SparkSession) -> DataFrame:
    """(host, path) of each line of the file that the session names.

    A line is a host with or without a path, or a URL.  Lines that begin with # are notes.
    """
    source = spark.conf.get(BLOCKED_ADDRESSES, None)
    if not source:
        junk = [(f"{site}.{domain}", "") for site in JUNK_SITES for domain in JUNK_DOMAINS]
        return spark.createDataFrame(junk, "host string, path string")
    line = F.trim(F.regexp_replace("value", r"\s+", " "))
    address = F.when(line.contains("://"), line).otherwise(F.concat(F.lit("any://"), line))
    host, path = urls.split_url(address)
    listed = spark.read.text(source).filter(~line.startswith("#"))
    return listed.select(host.alias("host"), path.alias("path")).filter("host <> ''")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read_table(spark, root, "pages"), rules, blocked_addresses(spark))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and hashes of the token ids and of the text decoded from them."""
    model = bpe.load_model()
    encoded = bpe.encode(read_table(spark, root, "documents"), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return bpe.decode(encoded, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def lines_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    documents = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return lines.remove_boilerplate(documents, min_sites=5)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


#: Labels of so many documents, of some 20 bytes each, go to all tasks; more are shuffled.
MAX_SENT_LABELS = 3_000_000


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    return html_text.extract(read_table(spark, root, "pages"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Prefix trie of all conversations, each group of five ids opened by its first one."""
    turns = prefix_trie.turns_of(read_table(spark, root, "conversations"))
    return prefix_trie.build_trie(prefix_trie.with_shared_openings(turns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    return text_quality.judge(read_table(spark, root, "documents"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the corpus vocabulary, with one slip of the pen in 97 runs of letters."""
    words = store(variants.count_words(read_table(spark, root, "documents")), "vocabulary")
    return variants.group_variants(words)
