"""Removal of long byte strings that occurred before, by prefix doubling over sampled positions.

Every position starts a string of ``length`` bytes, and a string is repeated
if an earlier position starts an equal one.  Positions are ranked by ever
longer strings, and those whose rank is unique leave:

1. Strings of ``BASE`` bytes.  Of the positions in a window of ``length``
   bytes only the one with the least hash is ranked; equal windows choose the
   same one, so about one position in 35 goes through the shuffle.
2. The ranked position with all windows that chose it.  Where that whole
   neighbourhood is repeated, every window but those of the first is settled.
3. What remains are edges of repeated passages.  There each window is ranked
   by the pair of ranks of its two halves, which a task hashes from the bytes.

Ranks are 64-bit hashes, so no global numbering is needed.  Documents are
ordered by id; equal ids with other texts by a hash of the text.  Repeated
rows of one document count as one.  A NULL id sorts first; a NULL text is
empty.  Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.steps import stored
from ledgerline.llm.textbytes import MULTIPLIER, chunks, longer_hashes, mix, text_bytes, window_hashes

BASE = 32
SEGMENT = 1 << 24  # positions that are compared at once; their number must fit beside 40 bits of hash


def least_positions(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each i the position of the least of ``hashes[i : i + span]``, the leftmost on ties."""
    found = []
    for base in range(0, max(1, len(hashes) - span + 1), SEGMENT - span):
        part = hashes[base : base + SEGMENT - 1]
        keys = (part & ~np.uint64(SEGMENT - 1)) | np.arange(len(part), dtype=np.uint64)
        size = 1
        while size < span:
            step = min(size, span - size)
            keys = np.minimum(keys[:-step], keys[step:]) if len(keys) > step else keys[:0]
            size += step
        found.append((keys[: SEGMENT - span] & np.uint64(SEGMENT - 1)).astype(np.int64) + base)
    return np.concatenate(found)


def neighbourhoods(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose one position: text number, first start, number of starts, anchor, content."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    base = window_hashes(data, BASE)
    chosen = least_positions(mix(base), length - BASE + 1)
    whole = longer_hashes(base, BASE, length)
    text_no = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    inside = np.arange(len(chosen)) + length <= offsets[text_no + 1]
    new = np.ones(len(chosen), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text_no[1:] != text_no[:-1]) | (inside[1:] != inside[:-1])
    firsts = np.flatnonzero(new)
    counts = np.diff(np.append(firsts, len(chosen)))
    firsts, counts = firsts[inside[firsts]], counts[inside[firsts]]
    place = (chosen[firsts] - firsts) * 256 + counts
    content = mix(mix(whole[firsts] + place.astype(np.uint64)) * MULTIPLIER + whole[firsts + counts - 1])
    owner = text_no[firsts]
    return owner, firsts - offsets[owner], counts, mix(base[chosen[firsts]]).view(np.int64), content.view(np.int64)


def _rows(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc (its place in the order), tag (tells texts with one id apart), _text."""
    body = documents[text]
    return documents.select(F.coalesce(documents[doc_id].cast("long"), F.lit(-(2**63))).alias("doc"), F.hash(body).alias("tag"), body.alias("_text"))


def _neighbourhood_table(rows: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            owner, start, count, anchor, content = neighbourhoods(*text_bytes(batch.columns[-1]), length)
            doc, tag = (c.take(pa.array(owner)) for c in batch.columns[:2])
            yield pa.RecordBatch.from_arrays([doc, tag, *map(pa.array, (start.astype(np.int32), count.astype(np.int32), anchor, content))], names=["doc", "tag", "start", "count", "anchor", "content"])

    return rows.mapInArrow(run, "doc bigint, tag int, start int, count int, anchor bigint, content bigint")


def _window_table(wanted: DataFrame, length: int) -> DataFrame:
    """The windows of the wanted runs, ranked by the pair of ranks of their two halves."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            data, offsets = text_bytes(batch.column("_text"))
            ranks = mix(window_hashes(data, length - half))
            runs = batch.column("runs")
            owner = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            start, count = (runs.flatten().field(k).to_numpy() for k in (0, 1))
            owner, base = np.repeat(owner, count), np.repeat(np.cumsum(count) - count, count)
            start = np.repeat(start, count) + np.arange(len(owner)) - base
            at = offsets[owner] + start
            pairs = mix(ranks[at] * MULTIPLIER + ranks[at + half]).view(np.int64)
            doc, tag = (batch.column(c).take(pa.array(owner)) for c in ("doc", "tag"))
            yield pa.RecordBatch.from_arrays([doc, tag, pa.array(start.astype(np.int32)), pa.array(pairs)], names=["doc", "tag", "start", "rank"])

    return wanted.mapInArrow(run, "doc bigint, tag int, start int, rank bigint")


def repeated_windows(documents: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of starts whose ``length``-byte strings occurred before: doc, tag, start, count."""
    rows = _rows(documents, doc_id, text)
    # Each use of a table below reads one shuffle of it: by anchor, by content, by window.
    ranked = _neighbourhood_table(rows, length).repartition("anchor")
    shared = ranked.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    ranked = stored(ranked.join(shared, "anchor"), "shared_positions").repartition("content")

    place = F.struct("doc", "tag", "start")
    firsts = ranked.groupBy("content").agg(F.min("anchor").alias("anchor"), F.min("count").alias("count"), F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = ranked.join(firsts.where("first != last").select("content", "first"), "content").where(place != F.col("first"))
    repeated = stored(repeated.select("doc", "tag", "start", "count"), "repeated_runs")

    leaders = firsts.select("anchor", "content", "first", "count").repartition("anchor")
    mixed = leaders.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low != high").select("anchor")
    edges = leaders.join(mixed, "anchor").select("first.doc", "first.tag", F.struct("first.start", "count").alias("run"))
    runs = edges.groupBy("doc", "tag").agg(F.collect_list("run").alias("runs"))
    wanted = rows.join(stored(runs, "edge_runs"), ["doc", "tag"]).select("doc", "tag", "runs", "_text")

    windows = _window_table(wanted, length).repartition("rank")
    leaders = windows.groupBy("rank").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    late = windows.join(leaders.select("rank", "first"), "rank").where(place != F.col("first"))
    late = stored(late.select("doc", "tag", "start", F.lit(1).alias("count")), "repeated_windows")
    return repeated.union(late)


def remove_repeats(documents: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: doc_id, n_bytes, removed (start and end of each removed byte range), kept (the other bytes)."""
    found = repeated_windows(documents, length, doc_id, text)
    spans = stored(found.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "count")).alias("runs")), "repeated_spans")
    kind = documents.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            data, offsets = text_bytes(batch.column("_text"))
            removed, kept = [], []
            for i, runs in enumerate(batch.column("runs")):
                body = data[offsets[i] : offsets[i + 1]]
                edges = np.zeros(len(body) + 1, dtype=np.int32)
                if runs.is_valid:
                    start, count = (runs.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + count + length - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                removed.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
                kept.append(body[~gone].tobytes())
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    rows = _rows(documents, doc_id, text).join(spans, ["doc", "tag"], "left")
    rows = rows.select(F.when(F.col("doc") != F.lit(-(2**63)), F.col("doc")).cast(kind).alias("doc_id"), "runs", "_text")
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
