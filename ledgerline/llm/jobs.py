"""Corpus jobs over the tables of one folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontaminate, fingerprints, line_dedup, main_text, quality, ranked_search, resampling, sharding, url_filter
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.personal_data import find_personal_data
from ledgerline.llm.personal_data import fit as fit_tagger
from ledgerline.llm.repeated_text import remove_repeats
from ledgerline.llm.steps import stored

# Hosts whose pages are taken or left whatever their address says.
HOST_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids and back: counts and digests of the ids and of the decoded bytes."""
    return bpe.round_trip(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and how many of their words those cover."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated():
    """A document counts as contaminated when benchmark passages cover 5% of its words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    shards = sharding.kd_shards(_table(spark, data_dir, "documents"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, and whether it is fit for training."""
    documents = _table(spark, data_dir, "documents")
    return quality.score(documents, quality.fit(documents, _table(spark, data_dir, "labels")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: five-word shingles, Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 100-byte strings that occurred before: counts and a digest of what is left."""
    cleaned = remove_repeats(_table(spark, data_dir, "documents"))
    sizes = F.transform("removed", lambda r: r["end"].cast("long") - r["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate(sizes, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of a half-edited version and of the next document."""
    pairs = fingerprints.with_next(_table(spark, data_dir, "documents"))
    body, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length(body) / 2).cast("int")
    edited = F.concat(F.substring(body, F.lit(1), F.length(body) - half), F.substring(following, F.lit(1), half))
    texts = pairs.select("doc_id", body.alias("text"), edited.alias("edited"), following.alias("next_text"))
    marked = texts.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"),
        *[fingerprints.fingerprint(F.col(c)).alias(f"{c}_anchors") for c in ("text", "edited", "next_text")],
    )
    return marked.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("text_anchors")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text_anchors"), F.col("edited_anchors")).alias("near_edited"),
        fingerprints.likeness(F.col("text_anchors"), F.col("next_text_anchors")).alias("near_next"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the numbers of its lines that nearly repeat an earlier line."""
    documents = _table(spark, data_dir, "documents")
    gone = line_dedup.repeated_lines(documents).groupBy("doc_key").agg(F.array_sort(F.collect_set("line_no")).alias("lines"))
    rows = documents.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"), F.xxhash64("doc_id", "text").alias("doc_key"))
    removed = F.coalesce("lines", F.array().cast("array<int>"))
    return rows.join(gone, "doc_key", "left").select("doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document: counts, a digest and all spans."""
    documents = _table(spark, data_dir, "documents")
    found = find_personal_data(documents, fit_tagger(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["by_pattern"])
    return found.select(
        "doc_id",
        *[F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the verdict on it and the host rule that gave it, if one did."""
    return url_filter.judge(_table(spark, data_dir, "pages"), HOST_RULES)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmark."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), n=1)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    index = stored(ranked_search.build_index(_table(spark, data_dir, "documents")), "search_index")
    return ranked_search.search(index, _table(spark, data_dir, "benchmark"), top=50).withColumnRenamed("query_id", "item_id")
