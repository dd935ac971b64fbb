"""Documents whose word shingles are nearly the same, by partition-and-enumerate signatures.

Sets of like size are compared in bands.  In a band, two sets with a Jaccard
similarity of at least t differ in k elements at most.  The element domain is
cut into more than k parts, so two such sets agree on whole parts, and the
hash of a set's elements in one part is a signature that both carry.  Parts in
which a set has no element say nothing; a set that fills too few parts to be
sure of sharing a filled one also carries signatures over finer cuts, until
it fills more than k parts.  So no pair is missed, and no cap is needed.

Equal sets are reduced to one first.  Of the sets that share a signature, each
is compared with the first; pairs not yet settled that way are compared
afterwards, but only between groups that are still apart.  Before texts move,
parity bits rule pairs out: 1024 for each set where signatures meet, then a
sketch that grows with the set.

NULL, empty and wordless texts have no shingles and link with nothing.  A text
of fewer words than a shingle has its word sequence as its one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected
from ledgerline.llm.steps import stored
from ledgerline.llm.textbytes import LOWER, MULTIPLIER, NOT_WHITE, chunks, distinct_pairs, mix, shingles, text_bytes, word_hashes, words

PARITIES = tuple(f"parity_{i}" for i in range(16))
BAND_RATIO = 1.5  # size of a band's largest set over its smallest


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text number and hash, sorted."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    text_no, starts, ends = words(data, offsets, NOT_WHITE)
    return shingles(text_no, word_hashes(data, starts, ends), width)


def _set_keys(text_no: np.ndarray, elements: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each text's set."""
    sizes = np.bincount(text_no, minlength=rows)
    sums = np.zeros(rows, dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        sums[filled] = np.add.reduceat(mix(elements ^ MULTIPLIER), (np.cumsum(sizes) - sizes)[filled])
    return sizes, mix(sums + sizes.astype(np.uint64)).view(np.int64)


def _parities(text_no: np.ndarray, elements: np.ndarray, rows: int) -> list[np.ndarray]:
    """Whether each of 1024 slots holds an odd number of a set's elements, as 64-bit numbers.

    Sets that differ in k elements differ in k of these bits at most.
    """
    slots = 64 * len(PARITIES)
    slot = (mix(elements * MULTIPLIER) % np.uint64(slots)).astype(np.int64)
    odd = np.zeros(rows * slots, dtype=np.uint8)
    np.bitwise_xor.at(odd, text_no * slots + slot, np.uint8(1))
    return list(np.ascontiguousarray(np.packbits(odd.reshape(rows, slots), axis=1).view(np.int64).T))


def _sketches(text_no: np.ndarray, elements: np.ndarray, rows: int) -> pa.Array:
    """As :func:`_parities`, with two to four slots for each element of a set, so that large sets differ visibly too."""
    sizes = np.maximum(np.bincount(text_no, minlength=rows), 4)
    slots = 1 << np.ceil(np.log2(2 * sizes)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(slots)])
    odd = np.zeros(starts[-1], dtype=np.uint8)
    slot = mix(elements * MULTIPLIER) & (slots - 1).astype(np.uint64)[text_no]
    np.bitwise_xor.at(odd, starts[text_no] + slot.astype(np.int64), np.uint8(1))
    data = pa.py_buffer(np.packbits(odd))
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer((starts // 8).astype(np.int32)), data])


def least_difference(a: bytes, b: bytes) -> int:
    """The least number of elements in which two sets with these sketches differ."""
    a, b = sorted((a, b), key=len)
    while len(b) > len(a):  # slots of the longer sketch that fall together in the shorter one
        half = len(b) // 2
        b = (int.from_bytes(b[:half]) ^ int.from_bytes(b[half:])).to_bytes(half)
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


def bands(size: np.ndarray, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The bands of sets of the given sizes: (band number or -1, most differing elements).

    Band b is for pairs whose smaller set has BAND_RATIO^b to BAND_RATIO^(b+1) elements, so
    a set belongs to its own band and, if a smaller partner may be there, to the one before.
    """
    own = np.floor(np.log(np.maximum(size, 1)) / np.log(BAND_RATIO) + 1e-9).astype(np.int64)
    found = []
    for back in (0, 1):
        band = own - back
        largest_smaller = np.ceil(BAND_RATIO ** (band + 1.0) - 1e-9).astype(np.int64)
        # |A xor B| <= (100 - percent) |A or B| / 100, and |A or B| <= 100 min(|A|, |B|) / percent
        most = largest_smaller * (100 - percent) // percent
        reached = (size * percent <= largest_smaller * 100) & (band >= 0)
        found.append((np.where(reached & (size > 0), band, -1), most))
    return found


def signatures(text_no: np.ndarray, elements: np.ndarray, rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of the texts' sets: text number and signature."""
    sizes = np.bincount(text_no, minlength=rows)
    owners, values = [], []
    for band, most in bands(sizes, percent):
        open_sets = band >= 0
        level = 0
        while open_sets.any():
            keep = open_sets[text_no]
            owner, element = text_no[keep], elements[keep]
            parts = ((most + 1 + most // 8) << level).astype(np.uint64)[owner]
            part = (mix(element + MULTIPLIER) % parts).astype(np.int64)
            order = np.lexsort((part, owner))
            owner, part, element = owner[order], part[order], element[order]
            first = np.ones(len(owner), dtype=bool)
            first[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
            at = np.flatnonzero(first)
            content = np.add.reduceat(mix(element), at)
            owner, part = owner[at], part[at]
            place = (band[owner] * 64 + level).astype(np.uint64) * MULTIPLIER + part.astype(np.uint64)
            owners.append(owner)
            values.append(mix(content + mix(place)))
            open_sets = open_sets & (np.bincount(owner, minlength=rows) <= most)
            level += 1
    if not owners:
        return text_no[:0], elements[:0]
    return distinct_pairs(np.concatenate(owners), np.concatenate(values))


def _described(documents: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key and the set's parity bits (see :func:`_parities`, :func:`_sketches`) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            sets = shingle_sets(batch.columns[-1], width)
            sizes, keys = _set_keys(*sets, batch.num_rows)
            columns = [*batch.columns[:-1], *map(pa.array, (sizes, keys, *_parities(*sets, batch.num_rows))), _sketches(*sets, batch.num_rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", *PARITIES, "sketch"])

    rows = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("_text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, set_key bigint, {', '.join(f'{p} bigint' for p in PARITIES)}, sketch binary")


def _signed(documents: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """(signature, set_key) of every set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets already signed by this task; forgetting them only repeats rows
        for batch in chunks(batches, "_text"):
            text_no, elements = shingle_sets(batch.columns[-1], width)
            _, keys = _set_keys(text_no, elements, batch.num_rows)
            new = np.fromiter((k not in seen and not seen.add(k) for k in keys.tolist()), bool, len(keys))
            if len(seen) > 1_000_000:
                seen.clear()
            keep = new[text_no]
            owner, value = signatures(text_no[keep], elements[keep], batch.num_rows, percent)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(keys[owner])], names=["signature", "set_key"])

    return documents.select(documents[text].alias("_text")).mapInArrow(run, "signature bigint, set_key bigint")


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that sizes and parity bits do not rule out."""
    for side in "ab":
        pairs = pairs.join(sets.withColumnsRenamed({c: side if c == "set_key" else f"{side}_{c}" for c in sets.columns}), side)
    return pairs.where(_may_link(percent)).select("a", "b")


def _may_link(percent: int) -> Column:
    """Whether two sets, described by columns that start with a_ and b_, may be similar enough."""
    total = F.col("a_n_shingles") + F.col("b_n_shingles")
    differ = sum((F.bit_count(F.col(f"a_{p}").bitwiseXOR(F.col(f"b_{p}"))) for p in PARITIES), F.lit(0))
    like = 100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles")
    return like & (differ * (100 + percent) <= (100 - percent) * total)


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the sets' sketches do not rule out; ``sketches``: set_key, n_shingles, sketch."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("set_key").alias(side), F.col("n_shingles").alias(f"{side}_n"), F.col("sketch").alias(f"{side}_sketch")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, a_n, b_n, a_sketch, b_sketch = batch.columns
            differ = np.fromiter((least_difference(x.as_py(), y.as_py()) for x, y in zip(a_sketch, b_sketch)), np.int64, len(a))
            keep = pa.array(differ * (100 + percent) <= (100 - percent) * (a_n.to_numpy() + b_n.to_numpy()))
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], names=["a", "b"])

    return pairs.select("a", "b", "a_n", "b_n", "a_sketch", "b_sketch").mapInArrow(run, "a bigint, b bigint")


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar enough; ``texts`` has one text for each key.

    Each pair brings its second text to the first one's key; pairs of one first key are
    spread over tasks with a copy of the first text for each task.
    """
    seconds = pairs.join(texts.withColumnsRenamed({"set_key": "b", "text": "b_text"}), "b")
    both = seconds.join(texts.withColumnsRenamed({"set_key": "a", "text": "a_text"}), "a").select("a", "b", "a_text", "b_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple = (None, None)
        for batch in chunks(batches, "b_text"):
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            b_no, b_sets = shingle_sets(batch.column("b_text"), width)
            bounds = np.searchsorted(b_no, np.arange(len(b) + 1))
            keep = np.zeros(len(a), dtype=bool)
            for i, key in enumerate(a):
                if known[0] != key:
                    known = (key, shingle_sets(batch.column("a_text").slice(i, 1), width)[1])
                first, second = known[1], b_sets[bounds[i] : bounds[i + 1]]
                place = np.minimum(np.searchsorted(first, second), len(first) - 1)
                common = int((first[place] == second).sum())
                keep[i] = 100 * common >= percent * (len(first) + len(second) - common)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(keep)), batch.column("b").filter(pa.array(keep))], names=["a", "b"])

    return both.mapInArrow(run, "a bigint, b bigint")


def _text_of_sets(wanted: DataFrame, body: DataFrame, width: int) -> DataFrame:
    """set_key and a text that has this set, for the wanted (set_key, doc_id)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            _, keys = _set_keys(*shingle_sets(batch.column("text"), width), batch.num_rows)
            own = pa.array(keys == batch.column("set_key").to_numpy())  # an id may come with several texts
            yield batch.select(["set_key", "text"]).filter(own)

    body = body.withColumnRenamed("doc_id", "_id")
    found = wanted.join(body, F.col("doc_id").eqNullSafe(F.col("_id"))).select("set_key", "text").mapInArrow(run, "set_key bigint, text string")
    return found.dropDuplicates(["set_key"])


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: doc_id, n_shingles, component_id (least doc_id that links lead to).

    Two documents link when their shingle sets have a Jaccard similarity of ``percent`` / 100
    or more.  A document that links with nothing is its own component.
    """
    described = stored(_described(documents, doc_id, text, width), "shingle_sets")

    # Which sets share a signature with an earlier one.  Both uses of the signatures read one shuffle.
    signed = _signed(documents, text, width, percent).repartition("signature")
    firsts = signed.groupBy("signature").agg(F.min("set_key").alias("a"), F.max("set_key").alias("z"))
    shared = stored(signed.join(firsts.where("a < z").select("signature", "a"), "signature").distinct(), "shared_signatures")
    sets = described.select("set_key", "n_shingles", *PARITIES).distinct()
    sketches = described.groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    stars = _possible(shared.where("a < set_key").select("a", F.col("set_key").alias("b")).distinct(), sets, percent)
    stars = stored(_alike(stars, sketches, percent), "first_pairs")

    one_each = described.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    body = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"))

    def compared(pairs: DataFrame) -> DataFrame:
        involved = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        texts = _text_of_sets(one_each.join(involved, "set_key"), body, width)
        return stored(_similar(pairs, texts, width, percent), "links")

    links = compared(stars)
    groups = connected(links)

    # Sets under one signature that are still in different groups: compare those pairs too.
    placed = shared.select("signature", "set_key").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_key"))
    apart = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("signature")
    placed = stored(placed.join(apart, "signature").join(sets, "set_key"), "open_signatures")
    a, b = (placed.withColumnsRenamed({c: side if c == "set_key" else f"{side}_{c}" for c in placed.columns if c != "signature"}) for side in "ab")
    rest = a.join(b, "signature").where((F.col("a") < F.col("b")) & (F.col("a_component") != F.col("b_component")) & _may_link(percent))
    rest = stored(_alike(rest.select("a", "b").distinct(), sketches, percent), "other_pairs")
    groups = connected(links.union(compared(rest)))

    named = described.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = named.join(least, "component", "left")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", alone.alias("component_id"))
