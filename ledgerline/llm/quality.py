"""Document quality from weak labels.

Simple heuristics each flag some documents, and their flags overlap.  How
often each flag is set is counted by pattern over all documents; expectation
maximisation over these counts estimates how reliable each heuristic is for
three kinds of document: fit, junk and abusive.  The resulting posteriors
label a sample of documents, on which a linear scorer over hashed word shapes,
words and word parts is trained.  The scorer then judges every document.

What is abusive in a language is learnt from documents labelled as toxic or
not: about ``LABELLED_ROWS`` of them, drawn by a hash of their id.  Four fifths
fit a labeller, which is one more heuristic; the last fifth measures how often
it is right.  Without labels only the listed English insults count.

NULL, empty and wordless texts score 0 and are rejected.  Rows are judged by
their text alone, so equal texts score alike.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.textbytes import LOWER, MULTIPLIER, NOT_WHITE, chunks, mix, text_bytes, word_hashes, words

TRAINING_ROWS = 6_000  # documents the scorer is fitted on, chosen by a hash of their text
LABELLED_ROWS = 6_000  # labelled documents the labeller is fitted and measured on
FEATURES = 512
SPELLINGS = 1 << 16  # hash slots of words and word parts
PART_BYTES = range(3, 10)  # lengths of the word parts
KINDS = ("fit", "junk", "abusive")

# Insults that mark a text as abusive, in three overlapping lists.
INSULTS = (
    "idiot moron stupid dumb imbecile scum trash pathetic".split(),
    "loser clown worthless pathetic scum idiot disgusting".split(),
    "trash disgusting loser stupid moron worthless clown".split(),
)
# Each heuristic and the kind of document it speaks for.
HEURISTICS = {"symbols": 1, "marked_words": 1, "capitals": 1, "shouting": 1, "repeats": 1, "few_words_new": 1, "separators": 1, "unpunctuated": 1, "insults_a": 2, "insults_b": 2, "insults_c": 2}
LABELLED = len(HEURISTICS)  # bit of the labeller's vote
MARKS = FEATURES // 2 - len(INSULTS)  # spellings that the labeller and the scorer look at

_UPPER, _LETTER, _SYMBOL = (np.zeros(256, dtype=bool) for _ in range(3))
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_SYMBOL[list(b"!#$%&*|<>=~^_{}[]\\@+")] = True


class Labeller(NamedTuple):
    """Tells abusive texts by spellings that labelled ones have more often than others."""

    marks: np.ndarray  # slots of these spellings
    weights: np.ndarray  # of their counts, for not abusive and abusive; the last row is the bias
    rates: tuple[float, float]  # share of other and of abusive texts that it calls abusive


class Scorer(NamedTuple):
    weights: np.ndarray
    labeller: Labeller


UNTAUGHT = Labeller(np.zeros(0, dtype=np.int64), np.zeros((MARKS + 1, 2)), (0.0, 0.0))


def _insult_hashes() -> list[np.ndarray]:
    found = []
    for listed in INSULTS:
        data = np.frombuffer("".join(listed).encode(), np.uint8)
        ends = np.cumsum([len(w) for w in listed])
        found.append(word_hashes(data, ends - [len(w) for w in listed], ends))
    return found


def spellings(lowered: np.ndarray, text_no: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and hash slots of the given words and of their first bytes, in several lengths.

    Scripts without spaces mostly have characters of three bytes, so parts also start at each of these.
    """
    yield text_no, (word_hashes(lowered, starts, ends) % np.uint64(SPELLINGS)).astype(np.int64)
    at = np.union1d(starts, np.flatnonzero(lowered >= 0xE0))
    word = np.searchsorted(starts, at, side="right") - 1
    owner, end = text_no[word], ends[word]
    hashes = np.zeros(len(at), dtype=np.uint64)
    for k in range(PART_BYTES[-1]):
        longer = at + k < end
        owner, at, end, hashes = owner[longer], at[longer], end[longer], hashes[longer]
        hashes = (hashes + lowered[at + k] + np.uint64(1)) * MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        if k + 1 in PART_BYTES:
            yield owner, (hashes % np.uint64(SPELLINGS)).astype(np.int64)


def profile(batch: pa.RecordBatch, labeller: Labeller = UNTAUGHT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the last column's texts: word counts, flags of the heuristics (bits), features."""
    data, offsets = text_bytes(batch.columns[-1])
    rows = batch.num_rows
    text_no, starts, ends = words(data, offsets, NOT_WHITE)
    n = np.bincount(text_no, minlength=rows)
    share = lambda flag: np.bincount(text_no, weights=flag, minlength=rows) / np.maximum(n, 1)
    total = lambda table: np.concatenate([[0], np.cumsum(table[data])])
    in_word = lambda sums: sums[ends] - sums[starts]
    letters, uppers, symbols = (in_word(total(t)) for t in (_LETTER, _UPPER, _SYMBOL))
    lengths = ends - starts
    hashes = word_hashes(data, starts, ends)
    again = np.zeros(len(starts), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text_no[1:] == text_no[:-1])
    lowered = LOWER[data]
    _, letter_starts, letter_ends = own = words(lowered, offsets, _LETTER)
    spoken = word_hashes(lowered, letter_starts, letter_ends)
    insults = [np.isin(spoken, h) for h in _insult_hashes()]
    insult_counts = [np.bincount(own[0], weights=i, minlength=rows) for i in insults]
    marked = np.zeros(rows * MARKS)
    if len(labeller.marks):
        column = np.full(SPELLINGS, -1)
        column[labeller.marks] = np.arange(len(labeller.marks))
        for owner, slot in spellings(lowered, *own):
            known = column[slot]
            marked += np.bincount((owner * MARKS + known)[known >= 0], minlength=rows * MARKS)
    marked = np.sqrt(marked.reshape(rows, MARKS)) / 4
    called = marked @ labeller.weights[:-1] + labeller.weights[-1]
    capital = (uppers >= 2) & (uppers * 2 >= letters)
    stops = np.isin(data[ends - 1], list(b".!?,;:")) if len(ends) else again
    flags = [
        share(symbols > 0) > 0.2,
        share((symbols > 0) & (letters > 0)) > 0.25,
        share(capital) > 0.3,
        share(capital & (symbols > 0)) > 0.2,
        share(again) > 0.15,
        (share(again) > 0.05) & (n > 10),
        share((symbols > 0) & (letters == 0)) > 0.15,
        (share((letters == 0) & (lengths <= 2)) > 0.1) | (share(stops) < 0.005) & (n > 300),
        *[c > 0 for c in insult_counts],
        called[:, 1] > called[:, 0],
    ]
    votes = sum(f.astype(np.int64) << i for i, f in enumerate(flags))
    # Shapes: what a word looks like, alone and with the next one, hashed into the features.
    shape = (
        np.minimum(lengths, 15) // 4
        + 4 * np.minimum(symbols, 3)
        + 16 * capital
        + 32 * again
        + 64 * (letters == 0)
        + 128 * stops
    ).astype(np.uint64)
    pair = shape.copy()
    pair[:-1] = shape[:-1] * np.uint64(257) + shape[1:] + np.uint64(1 << 20)
    half = FEATURES // 2
    features = np.zeros((rows, FEATURES), dtype=np.float32)
    for code in (shape, pair):
        slot = (mix((code + np.uint64(1)) * MULTIPLIER) % np.uint64(half - 1)).astype(np.int64)
        features[:, :half] += np.bincount(text_no * half + slot, minlength=rows * half).reshape(rows, half)
    features[:, :half] = np.sqrt(features[:, :half] / np.maximum(n, 1)[:, None])
    for i, count in enumerate(insult_counts):  # presence counts, however long the text
        features[:, half + i] = count > 0
    features[:, half + len(INSULTS) :] = marked
    return n, votes, features


def estimate(counts: dict[int, int], labeller_rates: tuple[float, float] = (0.0, 0.0), rounds: int = 200) -> np.ndarray:
    """Posterior of each kind for every possible vote pattern seen, by expectation maximisation.

    Abusive texts come in two groups, those with listed insults and those that only the labeller
    knows.  Its rates were measured, so they stay as they are.  Returns one row for each key of
    ``counts``, in order.
    """
    patterns = np.array(list(counts), dtype=np.int64)
    weight = np.array(list(counts.values()), dtype=float)
    votes = (patterns[:, None] >> np.arange(LABELLED + 1)) & 1
    speaks_for = np.array([*HEURISTICS.values(), -1])
    groups = np.arange(4 if labeller_rates[1] > 0 else 3)
    measured = np.clip(np.array(labeller_rates)[(groups >= 2).astype(int)], 1e-4, 1 - 1e-4)
    rate = np.where(speaks_for[None, :] == groups[:, None], 0.5, 0.02)  # P(flag | group)
    rate[:, LABELLED] = measured
    prior = np.array([0.8, 0.1, 0.1, 0.1])[groups]
    for _ in range(rounds):
        log = votes @ np.log(rate).T + (1 - votes) @ np.log(1 - rate).T + np.log(prior)
        posterior = np.exp(log - log.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        mass = posterior * weight[:, None]
        of_group = mass.sum(axis=0)
        prior = (of_group + 1) / (of_group.sum() + len(groups))
        # Two pseudo-counts in fifty keep a group apart that hardly occurs.
        anchor = np.where(speaks_for[None, :] == groups[:, None], 0.4, 0.01)
        rate = np.clip((mass.T @ votes + 50 * anchor) / (of_group[:, None] + 50), 1e-4, 1 - 1e-4)
        rate[:, LABELLED] = measured
    return np.column_stack([posterior[:, :2], posterior[:, 2:].sum(axis=1)])


def train(features: np.ndarray, targets: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Softmax regression on soft labels by full-batch gradient descent with momentum; the last row is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    share = targets.sum(axis=0)
    balance = (targets / np.maximum(share, 1)).sum(axis=1, keepdims=True)
    balance /= balance.sum()
    weights = np.zeros((x.shape[1], targets.shape[1]))
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        speed = 0.9 * speed - 4.0 * (x.T @ ((softmax(x @ weights) - targets) * balance) + 1e-5 * weights)
        weights += speed
    return weights


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _profiles(documents: DataFrame, text: str, with_features: bool, labeller: Labeller, keep: Sequence[str] = ()) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            _, votes, features = profile(batch, labeller)
            columns = [*batch.columns[:-1], pa.array(votes)]
            if with_features:
                columns.append(pa.array([f.tobytes() for f in features.astype(np.float16)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "votes", "features"][: len(columns)])

    added = [T.StructField("votes", T.LongType()), T.StructField("features", T.BinaryType())][: 1 + with_features]
    return documents.select(*keep, documents[text].alias("_text")).mapInArrow(run, T.StructType([*documents.select(*keep).schema.fields, *added]))


def _feature_rows(sample: list) -> np.ndarray:
    return np.stack([np.frombuffer(r["features"], np.float16).astype(np.float32) for r in sample])


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many abusive and other texts have each spelling; slot ``SPELLINGS`` counts all texts."""
    for batch in chunks(batches, "_text"):
        data, offsets = text_bytes(batch.column("_text"))
        lowered = LOWER[data]
        abusive = batch.column("abusive").to_numpy(zero_copy_only=False)
        width = SPELLINGS + 1
        pairs = np.unique(np.concatenate([np.arange(batch.num_rows) * width + SPELLINGS, *[np.unique(o * width + s) for o, s in spellings(lowered, *words(lowered, offsets, _LETTER))]]))
        found = [np.bincount(pairs[abusive[pairs // width] == kind] % width, minlength=width) for kind in (False, True)]
        slots = np.flatnonzero(found[0] + found[1])
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[0][slots]), pa.array(found[1][slots])], names=["slot", "others", "abusive"])


def fit_labeller(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", labelled_rows: int = LABELLED_ROWS) -> Labeller:
    """The labeller, from documents whose id ``labels`` marks as toxic (1) or not (0)."""
    known = labels.where(labels[toxic].isNotNull()).select(labels[doc_id].alias("_id"), (labels[toxic] == 1).alias("abusive"))
    share = min(1.0, labelled_rows / max(known.count(), 1))
    drawn = known.where(F.shiftrightunsigned(F.xxhash64("_id"), 2) <= int(share * 2**62))
    texts = documents.where(F.length(documents[text]) > 0).select(documents[doc_id].alias("_id"), documents[text].alias("_text"))
    rows = texts.join(F.broadcast(drawn), "_id").select("abusive", "_text", F.xxhash64("_text").alias("_hash")).dropDuplicates(["_hash"])
    rows = rows.select("abusive", (F.pmod("_hash", F.lit(5)) == 0).alias("held_out"), "_text")
    counted = rows.where("not held_out").select("abusive", "_text").mapInArrow(_count_spellings, "slot bigint, others bigint, abusive bigint")
    table = np.zeros((SPELLINGS + 1, 2))
    for r in counted.groupBy("slot").agg(F.sum("others"), F.sum("abusive")).collect():
        table[r[0]] = r[1:]
    totals = table[-1]
    if not totals.all():
        return UNTAUGHT
    overall = table[:-1].sum(axis=1) / totals.sum()
    spread = np.sqrt(np.maximum(overall * (1 - overall), 1 / totals.sum()) * (1 / totals).sum())
    contrast = (table[:-1] / totals) @ [-1, 1] / spread  # in standard errors
    marks = np.argsort(-contrast, kind="stable")[:MARKS]
    labeller = Labeller(marks[contrast[marks] > 0], UNTAUGHT.weights, (0.0, 0.0))
    sample = _profiles(rows, "_text", True, labeller, keep=("abusive", "held_out")).collect()
    marked = _feature_rows(sample)[:, -MARKS:]
    abusive, held_out = (np.array([r[c] for r in sample]) for c in ("abusive", "held_out"))
    weights = train(marked[~held_out], np.eye(2)[abusive[~held_out].astype(int)])
    called = (marked @ weights[:-1] + weights[-1]).argmax(axis=1) == 1
    # One pseudo-count for each answer, so that a few texts do not make the labeller look perfect.
    rates = [((called & held_out & (abusive == kind)).sum() + 1) / ((held_out & (abusive == kind)).sum() + 2) for kind in (False, True)]
    return Labeller(labeller.marks, weights, (float(rates[0]), float(rates[1])))


def fit(documents: DataFrame, labels: DataFrame | None = None, text: str = "text", training_rows: int = TRAINING_ROWS) -> Scorer:
    """The scorer.  Votes are counted over all documents; ``training_rows`` bounds the fit."""
    labeller = UNTAUGHT if labels is None else fit_labeller(documents, labels, text=text)
    filled = documents.where(F.length(documents[text]) > 0)
    patterns = _profiles(filled, text, False, labeller).groupBy("votes").count().collect()  # at most 2^12 rows
    counts = {r["votes"]: r["count"] for r in sorted(patterns)}
    if not counts:
        return Scorer(np.zeros((FEATURES + 1, 3)), labeller)
    posterior = dict(zip(counts, estimate(counts, labeller.rates)))
    share = min(1.0, 4 * training_rows / sum(counts.values()))  # so that few more texts than needed are sorted
    ranked = filled.select(filled[text].alias("_chosen"), F.shiftrightunsigned(F.xxhash64(filled[text]), 2).alias("_rank"))
    chosen = ranked.where(F.col("_rank") <= int(share * 2**62)).dropDuplicates(["_rank"]).orderBy("_rank").limit(training_rows)
    sample = _profiles(chosen, "_chosen", True, labeller).collect()
    if not sample:
        return Scorer(np.zeros((FEATURES + 1, 3)), labeller)
    return Scorer(train(_feature_rows(sample), np.stack([posterior[r["votes"]] for r in sample])), labeller)


def score(documents: DataFrame, scorer: Scorer, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns, then ``quality`` (chance that the text is fit), ``kind`` and ``accepted``."""
    fields = [*documents.select(*keep).schema.fields, T.StructField("quality", T.DoubleType()), T.StructField("kind", T.StringType()), T.StructField("accepted", T.BooleanType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            n, _, features = profile(batch, scorer.labeller)
            chance = softmax(features @ scorer.weights[:-1] + scorer.weights[-1])
            quality = np.where(n > 0, chance[:, 0], 0.0)
            best = np.where(n > 0, chance.argmax(axis=1), 1)
            columns = [pa.array(quality), pa.array([KINDS[k] for k in best]), pa.array(best == 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[f.name for f in fields])

    return documents.select(*keep, documents[text].alias("_text")).mapInArrow(run, T.StructType(fields))
