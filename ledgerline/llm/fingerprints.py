"""Document fingerprints from closed syncmers, written with SQL functions only.

The letters are words.  Of all runs of ``WORDS`` words, those are anchors whose
least inner run of ``INNER`` words (by hash) lies at the run's start or end.
Whether a run is an anchor depends on its own words alone, so a passage has
the same anchors in every document.  A fingerprint holds all anchors of a text,
each with the place where it first occurs.  The likeness of two fingerprints is
the share of their anchors that match in the same order in both texts.

A text with words but without such a run has its word sequence as its one anchor.
NULL and wordless texts have none and an empty fingerprint; two empty
fingerprints are alike (1.0), an empty one and another are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 6
INNER = 2
SLICE_BYTES = 32 << 20  # text that one task holds in order


def anchors(text: Column) -> Column:
    """Positions (word numbers from 0) and hashes of the anchors: array<struct<position, hash>>."""
    inners = WORDS - INNER + 1
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def among(h: Column) -> Column:
        pairs = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + F.lit(k)) for k in range(1, INNER)]))
        starts = F.sequence(F.lit(0), F.size(h) - WORDS)

        def chosen(s: Column) -> Column:
            at_edge = lambda i: F.least(F.get(s, i), F.get(s, i + F.lit(inners - 1)))
            within = lambda i: F.least(*[F.get(s, i + F.lit(k)) for k in range(1, inners - 1)])
            picked = F.filter(starts, lambda i: at_edge(i) <= within(i))
            return F.transform(picked, lambda i: F.struct(i.alias("position"), F.xxhash64(F.slice(h, i + F.lit(1), WORDS)).alias("hash")))

        return _let(pairs, chosen)

    def all_of(h: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(h).alias("hash")))
        none = F.slice(whole, 1, 0)
        found = F.when(F.size(h) >= WORDS, among(h)).otherwise(none)
        return _let(found, lambda a: F.when(F.size(a) > 0, a).when(F.size(h) > 0, whole).otherwise(none))

    return _let(hashes, all_of)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The distinct anchors of a text in order, as numbers: 32 bits of the hash, then the first position."""
    codes = F.transform(anchors(text), lambda a: F.shiftleft(F.shiftright(a["hash"], 32), 32).bitwiseOR(a["position"].cast("long")))
    first = lambda s: F.filter(s, lambda c, i: (i == 0) | (_hash(c) != _hash(F.get(s, i - 1))))
    return _let(F.sort_array(codes), first)


def _hash(code: Column) -> Column:
    return F.shiftright(code, 32)


def _position(code: Column) -> Column:
    return code.bitwiseAND(F.lit((1 << 31) - 1))


def as_text(codes: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each anchor."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of all anchors of both texts that match in consistent order, 0 to 1."""
    # Bit 31 marks the second text, so equal hashes stand side by side, the first text's before the second's.
    merged = F.sort_array(F.concat(a, F.transform(b, lambda c: c.bitwiseOR(F.lit(1 << 31)))))

    def pairs(m: Column) -> Column:
        pair = lambda c, d: F.shiftleft(_position(c), 32).bitwiseOR(_position(d))
        return F.array_compact(F.transform(m, lambda c, i: F.when(_hash(c) == _hash(F.get(m, i + 1)), pair(c, F.get(m, i + 1)))))

    def share(matches: Column) -> Column:
        return _in_order(matches) / (F.size(a) + F.size(b) - F.size(matches))

    return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(_let(F.sort_array(_let(merged, pairs)), share))


def _in_order(matches: Column) -> Column:
    """How many matches (position in one text, then in the other) lie in the best chain of passages.

    A passage is a stretch of matches at the same distance.  The chain takes whole passages, each
    after the one before in both texts.  Of the chains so far only those are kept that end earlier
    than every chain of the same size or larger.
    """
    distance = lambda m: F.shiftright(m, 32) - _position(m)
    chains = "array<struct<last:bigint,total:bigint>>"
    starts = F.filter(F.sequence(F.lit(0), F.size(matches) - 1), lambda i: (i == 0) | (distance(F.get(matches, i)) != distance(F.get(matches, i - 1))))

    def passages(s: Column) -> Column:
        end = lambda k: F.coalesce(F.get(s, k + 1), F.size(matches))
        return F.transform(s, lambda i, k: F.struct(_position(F.get(matches, i)).alias("first"), _position(F.get(matches, end(k) - 1)).alias("last"), (end(k) - i).cast("long").alias("total")))

    def extend(kept: Column, passage: Column) -> Column:
        before = F.array_max(F.transform(F.filter(kept, lambda c: c["last"] < passage["first"]), lambda c: c["total"]))

        def with_new(total: Column) -> Column:
            better = F.filter(kept, lambda c: (c["last"] < passage["last"]) | (c["total"] > total))
            new = F.struct(passage["last"].alias("last"), total.alias("total"))
            beaten = F.exists(kept, lambda c: (c["last"] <= passage["last"]) & (c["total"] >= total))
            return F.when(beaten, kept).otherwise(F.concat(better, F.array(new)))

        return _let(passage["total"] + F.coalesce(before, F.lit(0)), with_new)

    longest = F.aggregate(_let(starts, passages), F.array().cast(chains), extend, lambda kept: F.array_max(F.transform(kept, lambda c: c["total"])))
    return F.when(F.size(matches) == 0, F.lit(0).cast("long")).otherwise(longest)


def with_next(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text and next_text: the text of the document with the next smaller id; the last one's is the first's.

    Documents are dealt by ranges of ids, and the first document of each range is also sent
    to the range before it, so each text moves once.  Equal ids are ordered by a hash of
    their text; a NULL id comes last.
    """
    rows = documents.select(documents[doc_id].alias("doc_id"), documents[text].alias("text"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(n_bytes // SLICE_BYTES) + 1
    cuts = rows.agg(F.percentile_approx(order, [k / slices for k in range(1, slices)] or [0.5], 10_000)).first()[0] or []
    bounds = sorted(set(cuts)) if slices > 1 else []
    listed = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")
    number = F.size(F.filter(listed, lambda b: b < F.col("_order")))
    placed = rows.withColumn("_order", order).withColumn("_slice", number)
    tops = {r["_slice"]: r["top"] for r in placed.groupBy("_slice").agg(F.max("_order").alias("top")).collect()}
    filled = sorted(tops)
    guest_of = F.lit(None).cast("int")  # the slice that needs this document as its end
    for lower, upper in zip(filled, filled[1:] + filled[:1]):
        guest_of = F.when(F.col("_order") == F.lit(tops[lower]), F.lit(upper)).otherwise(guest_of)
    copies = F.filter(F.array(F.struct(F.col("_slice").alias("slice"), F.lit(False).alias("guest")), F.struct(guest_of.alias("slice"), F.lit(True).alias("guest"))), lambda c: c["slice"].isNotNull())
    dealt = placed.select("doc_id", "text", "_order", F.explode(copies).alias("_at")).select("doc_id", "text", "_order", "_at.*")
    window = Window.partitionBy("slice").orderBy("guest", F.desc("_order"), F.xxhash64("text"))
    return dealt.withColumn("next_text", F.lead("text").over(window)).where("not guest").select("doc_id", "text", "next_text")
