"""Draws the documents whose words are distributed like those of a target corpus.

Every run of up to ``n`` consecutive words is a feature, hashed into a fixed number of
buckets.  A bucket's gain is the logarithm of how much more frequent it is in the target
than in the documents; a document's weight is the mean gain of its features.  Adding
Gumbel noise that depends on the id alone and taking the greatest sums draws documents
without replacement in proportion to the exponential of their weight, the same ones in
every run.

Words are lower-cased ASCII letters, digits and all non-ASCII characters.  Texts have what
lies between words collapsed to one space; overlapping matches of "n words between
boundaries" then are the features themselves, and their spans are hashed as they stand.

NULL and empty texts have no features and weight 0; they are listed and never drawn.
A NULL id counts as an empty one.  Repeated rows each take part, with equal scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ranks import ranked
from ledgerline.llm.steps import stored
from ledgerline.llm.textbytes import ALPHANUMERIC, LOWER, chunks

# Upper-case letters become lower-case ones, and all that is no part of a word a space.
_TO_WORDS = bytes(int(b) if ALPHANUMERIC[b] else 32 for b in LOWER)
_SPACES = re.compile(b"  +")


def feature_pattern(length: int) -> regex.Pattern:
    """Runs of ``length`` words in a text whose words are separated by single spaces."""
    return regex.compile(b"(?:^|(?<= ))[^ ]++(?: [^ ]++){%d}(?= |$)" % (length - 1))


def words_only(text: str | None) -> bytes:
    """The lower-cased words of ``text``, separated by single spaces."""
    return _SPACES.sub(b" ", (text or "").encode().translate(_TO_WORDS)).strip(b" ")


def feature_hashes(words: bytes, patterns: list[regex.Pattern]) -> np.ndarray:
    """The unsigned CRC-32 of every feature, repeats included."""
    return np.fromiter((crc32(m[0]) for p in patterns for m in p.finditer(words, overlapped=True)), dtype=np.uint32)


def features(texts: DataFrame, n: int, buckets: int, id_column: Column, text: str) -> DataFrame:
    """Per text: id, n_words, and the bucket of each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [feature_pattern(length) for length in range(1, n + 1)]
        for batch in chunks(batches, "text"):
            texts = [words_only(t.as_py()) for t in batch.column(1)]
            n_words = [t.count(b" ") + 1 if t else 0 for t in texts]
            found = [feature_hashes(t, patterns) % buckets for t in texts]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), lists], names=["id", "n_words", "buckets"])

    rows = texts.select(id_column.alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words bigint, buckets array<int>")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket over all texts: one row per task and bucket is shuffled, one per bucket read back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in hashed.select("buckets").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket, a thousand times the logarithm of its share in the target over that in the source, smoothed."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weighted(hashed: DataFrame, gain: np.ndarray) -> DataFrame:
    """Per text: id, n_words, n_features, weight (the floored mean gain of its features)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sums = np.concatenate([[0], np.cumsum(gain[lists.flatten().to_numpy()])])[ends]
            sizes = np.diff(ends)
            weight = np.diff(sums) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes.astype(np.int64)), pa.array(weight)], names=["id", "n_words", "n_features", "weight"])

    kind = hashed.schema["id"].dataType.simpleString()
    return hashed.mapInArrow(run, f"id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    n: int = 2,
    buckets: int = 10_000,
    seed: int = 2024,
    min_words: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight, score, rank (1 for the first drawn; NULL if not drawn).

    ``percent`` of the documents with at least ``min_words`` words are drawn, the greatest scores first and
    the smaller id first among equal ones.
    """
    source = stored(features(documents, n, buckets, F.col(doc_id), text), "resampling_features")
    wanted = features(target, n, buckets, F.lit(None).cast("int"), target_text)
    rows = weighted(source, gains(bucket_counts(source, buckets), bucket_counts(wanted, buckets)))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    scored = stored(rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "resampling_scores")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    first = ranked(scored.where(able), [F.desc("score"), F.asc_nulls_last("id")], "rank")
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    listed = first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
    return listed.withColumnRenamed("id", "doc_id").select("doc_id", "n_words", "n_features", "weight", "score", "rank")
