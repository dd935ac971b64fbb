"""Benchmark passages in training documents, found through a positional inverted index.

Words are lower-cased ASCII letters, digits and all non-ASCII characters.  The
index holds postings (term, document, position) of training words.  A phrase
is found by taking the postings of its rarest terms, shifting each position by
the term's offset in the phrase, and intersecting the shifted lists.

Only words inside stretches that could be part of a phrase are stored: as many
consecutive benchmark terms as the phrase has words.  Benchmark terms are told
from others by bitmaps of a fixed size; a false hit only adds a posting.

NULL or empty texts have no words.  Rows with the same id and text share their
result; rows with the same id but other texts have their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.steps import stored
from ledgerline.llm.textbytes import ALPHANUMERIC, LOWER, chunks, text_bytes, word_hashes, words

BITMAP_BITS = 20  # 128 KB for each phrase length, at any size of the benchmark


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Text number and term of every word of the last column."""
    data, offsets = text_bytes(batch.columns[-1])
    data = LOWER[data]
    text_no, starts, ends = words(data, offsets, ALPHANUMERIC)
    return text_no, word_hashes(data, starts, ends).view(np.int64)


def _lists(text_no: np.ndarray, rows: int, *values: np.ndarray) -> list[pa.ListArray]:
    offsets = np.searchsorted(text_no, np.arange(rows + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, v) for v in values]


def phrases(benchmark: DataFrame, width: int = 13, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every run of ``width`` consecutive words of an item: item_id, terms.

    An item of fewer words, but not none, is one phrase.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            text_no, terms = _terms(batch)
            yield pa.RecordBatch.from_arrays([batch.columns[0], *_lists(text_no, batch.num_rows, terms)], names=["item_id", "words"])

    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("_text"))
    kind = items.schema["item_id"].dataType.simpleString()
    items = items.mapInArrow(run, f"item_id {kind}, words array<bigint>").where("size(words) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))).alias("start")
    return items.select("item_id", "words", start).select("item_id", F.slice("words", F.col("start"), width).alias("terms"))


def _bitmaps(phrase_table: DataFrame) -> dict[int, np.ndarray]:
    """By phrase length, the bitmap of the terms of such phrases."""
    slots = phrase_table.select(F.size("terms").alias("n"), F.explode("terms").alias("term"))
    slots = slots.select("n", F.expr(f"term & {(1 << BITMAP_BITS) - 1}").alias("slot")).distinct()
    maps: dict[int, np.ndarray] = {}
    for n, found in slots.groupBy("n").agg(F.collect_list("slot")).collect():
        maps[n] = np.zeros(1 << BITMAP_BITS, dtype=bool)
        maps[n][found] = True
    return {n: np.packbits(m) for n, m in maps.items()}


def _in_stretch(text_no: np.ndarray, member: np.ndarray, least: int) -> np.ndarray:
    """Words in a run of at least ``least`` members of one text."""
    if least <= 1 or not len(member):
        return member
    change = np.ones(len(member), dtype=bool)
    change[1:] = (member[1:] != member[:-1]) | (text_no[1:] != text_no[:-1])
    firsts = np.flatnonzero(change)
    lengths = np.diff(np.append(firsts, len(member)))
    return member & np.repeat(lengths >= least, lengths)


def build_index(documents: DataFrame, phrase_table: DataFrame, missing: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, doc_key, n_words, and the stored terms with their positions."""
    maps = _bitmaps(phrase_table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = {n: np.unpackbits(m).astype(bool) for n, m in maps.items()}
        for batch in chunks(batches, "_text"):
            text_no, terms = _terms(batch)
            counts = np.bincount(text_no, minlength=batch.num_rows)
            slots = terms & ((1 << BITMAP_BITS) - 1)
            keep = np.zeros(len(terms), dtype=bool)
            for n, member in members.items():
                keep |= _in_stretch(text_no, member[slots], 1 if missing else n)
            places = (np.arange(len(terms)) - (np.cumsum(counts) - counts)[text_no]).astype(np.int32)
            lists = _lists(text_no[keep], batch.num_rows, terms[keep], places[keep])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts.astype(np.int64)), *lists], names=["doc_id", "doc_key", "n_words", "terms", "positions"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"), F.col(text).alias("_text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, doc_key bigint, n_words bigint, terms array<bigint>, positions array<int>")


def find_phrases(index: DataFrame, phrase_table: DataFrame, missing: int = 0) -> DataFrame:
    """Where phrases occur: doc_key, terms, start, length, n_matched.

    With ``missing`` = m, up to m words of the phrase may be others (proximity matches);
    such a match still has one of the phrase's m + 1 rarest terms in its place.
    """
    entries = F.explode(F.arrays_zip("terms", "positions")).alias("e")
    postings = index.where("size(terms) > 0").select("doc_key", entries).select("doc_key", F.col("e.terms").alias("term"), F.col("e.positions").alias("position")).distinct()
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))
    wanted = phrase_table.select("terms").distinct().select("terms", F.posexplode("terms").alias("offset", "term"))
    by_rarity = Window.partitionBy("terms").orderBy("n", "offset")
    ranked = wanted.join(frequency, "term").withColumn("rank", F.row_number().over(by_rarity))
    rarest = ranked.where(F.col("rank") <= missing + 1).select("term", "terms", "offset")
    candidates = postings.join(rarest, "term").select("doc_key", "terms", (F.col("position") - F.col("offset")).alias("start")).where("start >= 0").distinct()
    places = candidates.select("doc_key", "terms", "start", F.posexplode("terms").alias("offset", "term"))
    places = places.withColumn("position", F.col("start") + F.col("offset"))
    met = places.join(postings, ["doc_key", "position", "term"]).groupBy("doc_key", "terms", "start").agg(F.count("*").alias("n_matched"))
    return met.withColumn("length", F.size("terms")).where(F.col("n_matched") >= F.col("length") - missing)


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: doc_id, doc_key, n_words, n_hit (words inside phrase occurrences), item_ids."""
    phrase_table = phrases(benchmark, width)
    index = stored(build_index(documents, phrase_table, doc_id=doc_id, text=text), "positional_index")
    found = stored(find_phrases(index, phrase_table), "phrase_matches")
    matches = found.select("doc_key", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    earlier = Window.partitionBy("doc_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    hits = matches.select("doc_key", covered.alias("n")).groupBy("doc_key").agg(F.sum("n").alias("n_hit"))
    items = found.select("doc_key", "terms").distinct().join(phrase_table.distinct(), "terms")
    items = items.groupBy("doc_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (
        index.select("doc_id", "doc_key", "n_words")
        .join(hits, "doc_key", "left")
        .join(items, "doc_key", "left")
        .select("doc_id", "doc_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )
