"""The best documents for each query, ranked by how often and how rarely words occur.

The index holds blocks of documents.  Each document has a Bloom signature of its terms,
and the signatures of a block are stored by bit: one slice for each bit, with one bit for
each document.  Intersecting the slices of a term gives a bitmap of the documents that may
hold it.  Terms are entered once for each level that their number of occurrences reaches,
so the bitmaps also tell how often a term can occur at most.  Weighted sums of the bitmaps
give each document's greatest possible score for a query.  A document is scored exactly,
from the term counts stored with the block, unless that bound lies below the scores of as
many documents as are wanted.  Results are therefore those of scoring every document.

A document is found by its terms: runs of ASCII letters, digits and non-ASCII characters,
lower-cased if ASCII.  NULL and empty texts have none and are never found.  Ids of
documents are whole numbers; a NULL id comes last among equal scores.  Repeated rows are
ranked one by one.  Equal rows of the query table are one query; a query without terms, or
with none that a document holds, has no results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.steps import stored
from ledgerline.llm.textbytes import ALPHANUMERIC, LOWER, MULTIPLIER, chunks, mix, text_bytes, word_hashes, words
from ledgerline.sources.catalog import broadcast_checked

PROBES = 4  # bits that a term sets in a signature
BITS_PER_ENTRY = 10  # at least; about one absent term in 80 then looks present
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 256, 512, 1024, 4096, 16384, 65536])
BLOCK_DOCUMENTS = 256  # documents whose signatures are stored together; fewer if they are long
BLOCK_ENTRIES = 1 << 20
GROUP_TERMS = 1 << 19  # query terms that are looked up in one pass over the index
MAX_BROADCAST_TERMS = 1_000_000
NO_ID = np.iinfo(np.int64).max

INDEX = (
    "doc_ids array<bigint>, n_terms array<bigint>, width int, slices binary, "
    "terms array<bigint>, holders array<int>, sizes array<int>, entries array<int>, counts array<int>"
)


def term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and its different terms: (text number, term, occurrences)."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    text_no, starts, ends = words(data, offsets, ALPHANUMERIC)
    terms = word_hashes(data, starts, ends)
    order = np.lexsort((terms, text_no))
    text_no, terms = text_no[order], terms[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (text_no[1:] != text_no[:-1]) | (terms[1:] != terms[:-1])
    firsts = np.flatnonzero(new)
    return np.bincount(text_no, minlength=len(column)), text_no[firsts], terms[firsts], np.diff(np.append(firsts, len(terms)))


def _bits(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The places of terms at a level in a signature of ``width`` bits: one row for each probe."""
    seeds = np.arange(1, PROBES + 1, dtype=np.uint64)[:, None] * MULTIPLIER + np.uint64(level)
    return (mix(terms[None, :] ^ mix(seeds)) & np.uint64(width - 1)).astype(np.int64)


def _block(width: int, documents: list[tuple[int, int, np.ndarray, np.ndarray]]) -> list:
    """One row of the index from (id, number of words, terms, occurrences) of documents of like size."""
    ids, lengths, terms, counts = zip(*documents)
    sizes = np.array([len(t) for t in terms])
    terms, counts = np.concatenate(terms), np.concatenate(counts)
    doc_no = np.repeat(np.arange(len(ids)), sizes)
    marks = np.zeros((width, len(ids)), dtype=bool)
    for level, least in enumerate(LEVELS):
        often = counts >= least
        if not often.any():
            break
        marks[_bits(terms[often], level, width), doc_no[often]] = True
    known, entries, holders = np.unique(terms, return_inverse=True, return_counts=True)
    return [ids, lengths, width, np.packbits(marks, axis=1).tobytes(), known.view(np.int64), holders, sizes, entries, counts]


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of documents of like size with their bit-sliced signatures and their term counts."""
    fields = [f.split() for f in INDEX.split(", ")]
    arrow = {"int": pa.int32(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}

    def row(block: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], arrow[kind]) for v, (_, kind) in zip(block, fields)], names=[name for name, _ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        entered: dict[int, int] = {}
        for batch in chunks(batches, "text"):
            lengths, text_no, terms, counts = term_counts(batch.column(1))
            ends = np.searchsorted(text_no, np.arange(batch.num_rows + 1))
            reached = np.concatenate([[0], np.cumsum(np.searchsorted(LEVELS, counts, side="right"))])
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for i in np.flatnonzero(lengths):
                first, last = ends[i], ends[i + 1]
                n = int(reached[last] - reached[first])
                width = 1 << max(8, (n * BITS_PER_ENTRY - 1).bit_length())
                waiting.setdefault(width, []).append((ids[i], lengths[i], terms[first:last], counts[first:last]))
                entered[width] = entered.get(width, 0) + n
                if len(waiting[width]) >= BLOCK_DOCUMENTS or entered[width] >= BLOCK_ENTRIES:
                    yield row(_block(width, waiting.pop(width)))
                    entered.pop(width)
        for width, rest in waiting.items():
            yield row(_block(width, rest))

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, INDEX)


@dataclass
class Queries:
    """Queries to be answered in one pass, with what is known of the whole collection."""

    keys: np.ndarray  # one for each query
    first: np.ndarray  # where a query's terms start in ``places``
    places: np.ndarray  # of each query's terms in ``terms``
    terms: np.ndarray  # sorted
    weights: np.ndarray
    documents: int  # with at least one term
    words: int


@dataclass
class Best:
    """The greatest scores so far: query number, score, document; and the score that each query asks for."""

    query: np.ndarray
    score: np.ndarray
    doc_id: np.ndarray
    least: np.ndarray

    def add(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray, top: int) -> None:
        query, score, doc_id = (np.concatenate(pair) for pair in ((self.query, query), (self.score, score), (self.doc_id, doc_id)))
        order = np.lexsort((doc_id, -score, query))
        query, score, doc_id = query[order], score[order], doc_id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == top - 1]] = score[rank == top - 1]
        self.query, self.score, self.doc_id = (a[rank < top] for a in (query, score, doc_id))


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of weight; ``length`` is 100 for a document of mean length."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


def _bounds(queries: Queries, width: int, slices: np.ndarray, n_terms: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each query and document the greatest score that the signatures allow."""
    n = len(n_terms)
    reached = np.zeros((len(queries.terms), n), dtype=np.int8)
    left = np.arange(len(queries.terms))
    for level in range(len(LEVELS)):
        found = np.bitwise_and.reduce(slices[_bits(queries.terms[left], level, width)], axis=0)
        some = found.any(axis=1)
        left = left[some]
        if not len(left):
            break
        reached[left] += np.unpackbits(found[some], axis=1, count=n).view(np.int8) & (reached[left] == level)
    # A term that misses a level occurs less often than that, and never more often than the document has words.
    most = np.minimum(np.append(LEVELS[1:] - 1, NO_ID)[:, None], n_terms)
    worth = np.concatenate([np.zeros((1, n), dtype=np.int64), impact(most, length)])
    parts = worth[reached, np.arange(n)] * queries.weights[:, None]
    return np.add.reduceat(parts[queries.places], queries.first, axis=0)


def _search_block(queries: Queries, best: Best, top: int, doc_ids, n_terms, width, slices, terms, sizes, entries, counts) -> None:
    """Score the documents of one block that may belong to the best."""
    length = 50 + 50 * n_terms * queries.documents // queries.words
    slices = np.frombuffer(slices, dtype=np.uint8).reshape(width, -1)
    bounds = _bounds(queries, width, slices, n_terms, length)
    query, doc = np.nonzero((bounds > 0) & (bounds >= best.least[:, None]))
    if not len(query):
        return
    # Exact parts of the scores, for the query terms that the block holds.
    place = np.searchsorted(queries.terms, terms)
    place[place == len(queries.terms)] = 0
    place[queries.terms[place] != terms] = -1
    doc_no = np.repeat(np.arange(len(doc_ids)), sizes)
    wanted = np.isin(np.arange(len(doc_ids)), doc)[doc_no] & (place[entries] >= 0)
    term, holder = place[entries[wanted]], doc_no[wanted]
    parts = np.zeros((len(queries.terms), len(doc_ids)), dtype=np.int64)
    parts[term, holder] = queries.weights[term] * impact(counts[wanted].astype(np.int64), length[holder])
    ends = np.append(queries.first[1:], len(queries.places))
    n = (ends - queries.first)[query]
    firsts = np.cumsum(n) - n
    each = np.arange(int(n.sum())) - np.repeat(firsts - queries.first[query], n)
    score = np.add.reduceat(parts[queries.places[each], np.repeat(doc, n)], firsts)
    held = score > 0
    best.add(query[held], score[held], doc_ids[doc[held]], top)


def _query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """query_key, query_id, term: the different terms of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            _, text_no, terms, _ = term_counts(batch.column(2))
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(text_no)) for c in batch.columns[:2]], pa.array(terms.view(np.int64))], names=["query_key", "query_id", "term"])

    rows = queries.select(F.xxhash64(query_id, text).alias("query_key"), F.col(query_id).alias("query_id"), F.col(text).alias("text")).dropDuplicates(["query_key"])
    kind = rows.schema["query_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"query_key bigint, query_id {kind}, term bigint")


def search(index: DataFrame, queries: DataFrame, top: int = 50, query_id: str = "item_id", text: str = "text") -> DataFrame:
    """Per query and found document: query_id, rank, doc_id, score; the ``top`` greatest scores above 0.

    A term's weight is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for N documents with terms, df of them
    with this one.  All queries of a group are answered in one pass over the index, in which every task keeps
    ``top`` documents for each query.
    """
    size = index.select(F.size("doc_ids").alias("n"), F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b).alias("words"))
    documents, n_words = size.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    asked = stored(_query_terms(queries, query_id, text), "query_terms")
    known = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("e")).select(F.col("e.terms").alias("term"), F.col("e.holders").alias("n"))
    different = broadcast_checked(asked.select("term").distinct(), MAX_BROADCAST_TERMS)
    holders = known.join(different, "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).cast("long")
    groups = max(1, -(-asked.count() // GROUP_TERMS))
    weighted = stored(asked.join(holders, "term").select("query_key", "term", weight.alias("weight"), F.pmod("query_key", F.lit(groups)).alias("group")), "query_weights")
    found = None
    for group in range(groups):
        part = weighted.where(F.col("group") == group).orderBy("query_key").toPandas()
        hits = _search_group(index, part, documents, n_words, top)
        found = hits if found is None else found.union(hits)
    by_score = Window.partitionBy("query_key").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    names = asked.select("query_key", "query_id").distinct()
    return best.join(names, "query_key").select("query_id", "rank", F.when(F.col("doc_id") != int(NO_ID), F.col("doc_id")).alias("doc_id"), "score")


def _search_group(index: DataFrame, asked, documents: int, n_words: int, top: int) -> DataFrame:
    """The best documents of each task for the queries in ``asked`` (query_key, term, weight; sorted by key)."""
    keys, first = np.unique(asked["query_key"].to_numpy(), return_index=True)
    terms, at, places = np.unique(asked["term"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    queries = Queries(keys, first, places, terms, asked["weight"].to_numpy()[at], documents, n_words)
    columns = ["doc_ids", "n_terms", "width", "slices", "terms", "sizes", "entries", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best = Best(none, none, none, np.ones(len(queries.keys), dtype=np.int64))
        for batch in batches:
            for i in range(batch.num_rows if len(queries.keys) else 0):
                ids, lengths, width, slices, held, *rest = (c[i] for c in batch.columns)
                lists = [a.values.to_numpy() for a in (ids, lengths, held, *rest)]
                _search_block(queries, best, top, *lists[:2], width.as_py(), slices.as_buffer(), lists[2].view(np.uint64), *lists[3:])
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (queries.keys[best.query], best.doc_id, best.score)], names=["query_key", "doc_id", "score"])

    return index.select(*columns).mapInArrow(run, "query_key bigint, doc_id bigint, score bigint")
