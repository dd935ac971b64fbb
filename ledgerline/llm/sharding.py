"""Shards of near-equal bytes that keep documents with like metadata together.

A k-d tree over the metadata columns: each node is cut along the dimension
that is widest in it, at the weighted median of document sizes, until a leaf
is one shard.  The median comes from sums over bins that are refined where the
cut falls, for all nodes of a level at once; only those sums (at most
``BINS`` for each node) reach the session's own process.

Documents with the same metadata value are ordered by a hash of their text,
then by id, so equal texts stay together unless their group is larger than the
tolerance; a text that makes up a third of the corpus is split over shards.
NULL metadata sorts first.  NULL texts have no bytes.  An empty table gives an
empty result.  Repeated rows are placed one by one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.steps import stored

BINS = 1 << 13
TOLERANCE = 0.001  # of a shard's bytes: a cut may miss the median by this much
ROWS_PER_SLICE = 100_000  # rows that one task numbers


def _ordinal(df: DataFrame, name: str) -> Column:
    """The column as a number of 48 bits at most, in the column's order (texts: by their first 6 bytes)."""
    if isinstance(df.schema[name].dataType, T.NumericType):
        value = F.least(F.greatest(df[name].cast("double"), F.lit(-(2.0**46))), F.lit(2.0**46)).cast("long")
    else:
        padded = F.rpad(F.hex(F.encode(df[name].cast("string"), "utf-8")), 12, "0")
        value = F.conv(padded, 16, 10).cast("long")
    return F.coalesce(value, F.lit(-(2**46) - 1))


def _before(keys: Sequence[Column], cut: Sequence[int]) -> Column:
    """Whether a row's keys come before the cut, compared from the first key on."""
    test = keys[len(cut) - 1] < F.lit(cut[-1])
    for key, value in reversed(list(zip(keys, cut[:-1]))):
        test = (key < F.lit(value)) | ((key == F.lit(value)) & test)
    return test


def _find_cuts(rows: DataFrame, node: Column, searches: dict[int, dict], slack: float) -> dict[int, list[int]]:
    """For each node the cut whose rows before it weigh nearest to the node's ``target``."""
    cuts: dict[int, list[int]] = {}
    while searches:
        inside, place = F.lit(False), F.lit(None).cast("long")
        for n, s in searches.items():
            keys, depth = s["keys"], len(s["equal"])
            here = (node == n) & keys[depth].between(s["low"], s["high"])
            for key, value in zip(keys, s["equal"]):
                here &= key == F.lit(value)
            s["width"] = (s["high"] - s["low"]) // BINS + 1
            place = F.when(here, F.floor((keys[depth] - F.lit(s["low"])) / F.lit(s["width"])).cast("long")).otherwise(place)
            inside |= here
        sums = rows.where(inside).groupBy(node, place.alias("bin")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        bins: dict[int, list] = {}
        for r in sums.collect():
            bins.setdefault(r["node"], []).append((r["bin"], r["size"], r["rows"]))
        for n, s in list(searches.items()):
            total = s["passed"]
            for place_no, size, count in sorted(bins[n]):
                if total + size >= s["target"]:
                    break
                total += size
            low = s["low"] + place_no * s["width"]
            last = s["width"] == 1 and len(s["equal"]) == len(s["keys"]) - 1
            if size <= slack or count == 1 or last:
                nearer_end = total + size - s["target"] < s["target"] - total
                cuts[n] = [*s["equal"], low + s["width"] if nearer_end else low]
                del searches[n]
            elif s["width"] > 1:
                s |= {"low": low, "high": low + s["width"] - 1, "passed": total}
            else:
                s |= {"equal": [*s["equal"], low], "low": 0, "high": 2**62, "passed": total}
    return cuts


def kd_shards(
    documents: DataFrame,
    dimensions: Sequence[str] = ("source", "lang", "n_chars"),
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per document row: doc_id, size (bytes of the text plus 8), text_crc32, shard, slot.

    ``shards`` defaults to as many as give ``target_bytes`` each.  ``slot`` numbers a
    shard's rows from 0 without gaps.
    """
    body = F.coalesce(F.encode(documents[text], "utf-8"), F.lit(b""))
    rows = documents.select(
        documents[doc_id].alias("doc_id"),
        (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        *[_ordinal(documents, d).alias(f"dimension_{i}") for i, d in enumerate(dimensions)],
        F.shiftrightunsigned(F.xxhash64(body), 2).alias("text_hash"),
        F.shiftrightunsigned(F.xxhash64(documents[doc_id]), 2).alias("id_hash"),
    )
    rows = stored(rows, "shard_metadata")
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = shards or max(1, math.ceil(total / target_bytes))
    slack = TOLERANCE * total / shards

    node, parts = F.col("node"), {0: shards}  # a node is named for its first shard; parts: shards still in a node
    rows = rows.withColumn("node", F.lit(0))
    spread_of_all: list[int] = []
    while n_rows and any(n > 1 for n in parts.values()):
        names = [f"dimension_{i}" for i in range(len(dimensions))]
        ranges = [f(d).alias(f"{d}_{f.__name__}") for d in names for f in (F.min, F.max)]
        searches = {}
        for r in rows.groupBy(node).agg(F.sum("size").alias("size"), *ranges).collect():
            spread = [r[f"{d}_max"] - r[f"{d}_min"] for d in names]
            spread_of_all = spread_of_all or [max(1, s) for s in spread]
            if (n := parts.get(r["node"], 1)) > 1:
                widest = max(range(len(names)), key=lambda i: spread[i] / spread_of_all[i])
                keys = [F.col(names[widest]), F.col("text_hash"), F.col("id_hash")]
                searches[r["node"]] = {"keys": keys, "equal": [], "low": r[f"{names[widest]}_min"], "high": r[f"{names[widest]}_max"], "passed": 0, "target": r["size"] * (n // 2) / n}
        keys_of = {n: s["keys"] for n, s in searches.items()}
        if not searches:  # fewer rows than shards: the nodes left have no rows
            break
        moved = node
        for n, cut in _find_cuts(rows, node, searches, slack).items():
            left = parts[n] // 2
            moved = F.when((node == n) & ~_before(keys_of[n], cut), F.lit(n + left)).otherwise(moved)
            parts[n + left], parts[n] = parts[n] - left, left
        rows = rows.withColumn("node", moved).checkpoint()

    # Number the rows of a shard slice by slice, then add the rows of the slices before.
    slices = max(1, n_rows // (shards * ROWS_PER_SLICE))
    placed = rows.select("doc_id", "size", "text_crc32", node.cast("int").alias("shard"), F.pmod("id_hash", F.lit(slices)).alias("_slice"))
    counts = placed.groupBy("shard", "_slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset"))
    number = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("doc_id")) - 1
    numbered = placed.withColumn("_number", number).join(offsets, ["shard", "_slice"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("_offset") + F.col("_number")).cast("long").alias("slot"))
