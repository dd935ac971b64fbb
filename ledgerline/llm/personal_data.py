"""E-mail addresses, IP addresses, card numbers and phone numbers in texts.

Patterns find the well-formed ones.  A character tagger, trained on spans that
the patterns label, finds others that look alike: its overlapping windows are
decoded, and each character takes its tag from the window in whose middle it
is nearest.  Spans of the tagger are added where they meet no other span and
hold what their kind needs (an @ with a name and a host, enough digits, a
valid check digit).

All these kinds hold a digit or an @, so only windows with one are decoded.
Offsets count code points; the end is exclusive.  NULL and empty texts have no
spans.  Rows are independent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import tagger
from ledgerline.llm.textbytes import chunks

KINDS = ("email", "ip", "card", "phone")
# Where a run of name characters or digits begins no match, no later place in the run does:
# the last branch passes over the whole run, so long runs take linear time.
PATTERNS = {
    "email": re.compile(r"(?P<span>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]++"),
    "ip": re.compile(r"(?P<span>[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++))|[0-9]++"),
    "card": re.compile(r"(?P<span>[0-9]([\x20-]?[0-9])+)"),
    "phone": re.compile(r"(?P<span>\+[0-9][\x20().0-9-]+[0-9])"),
}
# Spans the tagger may add, by what they must hold.
LOOSE_EMAIL = re.compile(r"[^\s@]+ ?@ ?[^\s@]+[. ][^\s@]+")
TRIGGER = re.compile(r"[0-9@]")
WINDOW, STEP = 64, 32
TRAINING_WINDOWS = 3_000

# Symbols of the tagger: punctuation that matters here has its own, the rest is by class.
MARKS = " @._%+-():/=,;\"'\n"
DIGIT, LOWER, UPPER, OTHER, OUTSIDE = range(len(MARKS), len(MARKS) + 5)
SYMBOLS = OUTSIDE + 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in text.split(".")))
    digits = _digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed personal data, by kind, then start."""
    if not TRIGGER.search(text):
        return []
    needs = {"email": "@", "phone": "+"}
    return [
        (kind, m.start(), m.end())
        for kind in KINDS
        if kind not in needs or needs[kind] in text
        for m in PATTERNS[kind].finditer(text)
        if m["span"] and _valid(kind, m[0])
    ]


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    table = np.full(129, OTHER, dtype=np.uint8)
    table[48:58], table[65:91], table[97:123] = DIGIT, UPPER, LOWER
    table[[ord(c) for c in MARKS]] = np.arange(len(MARKS))
    table[128] = LOWER
    return table[np.minimum(points, 128)]


def _window_starts(text: str) -> np.ndarray:
    """Starts of the windows, on a grid that begins half a window before the text, that hold a digit or an @."""
    places = np.fromiter((m.start() for m in TRIGGER.finditer(text)), np.int64)
    return np.unique(np.concatenate([places // STEP * STEP, places // STEP * STEP - STEP]))


def _cut(values: np.ndarray, starts: np.ndarray, outside: int) -> np.ndarray:
    padded = np.concatenate([np.full(STEP, outside, np.uint8), values, np.full(WINDOW + STEP, outside, np.uint8)])
    return padded[(starts + STEP)[:, None] + np.arange(WINDOW)]


def _labelled(documents: DataFrame, text: str) -> DataFrame:
    """Windows as codes and tags, labelled by the patterns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            codes, tags = [], []
            for body in batch.column("_text").to_pylist():
                starts = _window_starts(body)
                labels = np.zeros(len(body), np.uint8)
                for kind, start, end in pattern_spans(body):
                    labels[start:end] = KINDS.index(kind) + 1
                codes += [w.tobytes() for w in _cut(_codes(body), starts, OUTSIDE)]
                tags += [w.tobytes() for w in _cut(labels, starts, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(tags, pa.binary())], names=["codes", "tags"])

    return documents.select(documents[text].alias("_text")).mapInArrow(run, "codes binary, tags binary")


def fit(documents: DataFrame, text: str = "text", windows: int = TRAINING_WINDOWS) -> dict[str, np.ndarray] | None:
    """A tagger trained on at most ``windows`` labelled windows, chosen by a hash; None without any.

    They come from about twice as many different texts, so what tasks send does not grow with the corpus.
    """
    rows = documents.select(documents[text].alias("_text")).where(F.col("_text").rlike("[0-9@]"))
    share = min(1.0, 2 * windows / max(rows.count(), 1))
    ranked = rows.withColumn("_rank", F.shiftrightunsigned(F.xxhash64("_text"), 2))
    texts = ranked.where(F.col("_rank") <= int(share * 2**62)).dropDuplicates(["_rank"])
    chosen = _labelled(texts, "_text").orderBy(F.xxhash64("codes"), "tags").limit(windows).collect()
    if not chosen:
        return None
    codes = np.stack([np.frombuffer(r["codes"], np.uint8) for r in chosen])
    tags = np.stack([np.frombuffer(r["tags"], np.uint8) for r in chosen])
    # The same phone numbers without their plus sign, which the patterns do not know.
    plus = (codes == MARKS.index("+")) & (tags == KINDS.index("phone") + 1)
    bare = plus.any(axis=1)
    codes = np.concatenate([codes, np.where(plus, MARKS.index(" "), codes)[bare]])
    tags = np.concatenate([tags, np.where(plus, 0, tags)[bare]])
    return tagger.train(codes.astype(np.int64), tags.astype(np.int64), SYMBOLS, len(KINDS) + 1)


def tagged_spans(text: str, model: dict[str, np.ndarray]) -> list[tuple[str, int, int]]:
    """Spans of the tagger alone, each trimmed to what it names."""
    starts = _window_starts(text)
    if not len(starts):
        return []
    tags = np.zeros(len(text) + 2 * WINDOW + STEP, np.uint8)
    nearness = np.full(len(tags), -1)
    middle = WINDOW // 2 - np.abs(np.arange(WINDOW) - WINDOW // 2)
    codes = _codes(text)
    for first in range(0, len(starts), 2048):
        part = starts[first : first + 2048]
        for start, found in zip(part + STEP, tagger.decode(model, _cut(codes, part, OUTSIDE).astype(np.int64))):
            here = slice(start, start + WINDOW)
            nearer = middle > nearness[here]
            tags[here][nearer], nearness[here][nearer] = found[nearer], middle[nearer]
    tags = tags[STEP : STEP + len(text)]
    turns = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]]).astype(np.int16)))
    spans = []
    for start, end in zip(turns[:-1].tolist(), turns[1:].tolist()):
        if tags[start]:
            body = text[start:end]
            start += len(body) - len(body.lstrip(" .,;:-'\"=/\n"))
            end -= len(body) - len(body.rstrip(" .,;:-'\"=/(\n"))
            if start < end:
                spans.append((KINDS[tags[start] - 1], start, end))
    return spans


def _acceptable(text: str, kind: str, start: int, end: int) -> bool:
    body = text[start:end]
    if kind == "email":
        return bool(LOOSE_EMAIL.fullmatch(body))
    if kind == "ip" and not re.fullmatch(r"[0-9]+(\.[0-9]+){3}", body):
        return False
    alone = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    shaped = kind != "phone" or bool(re.search(r"[ ().-]", body))  # a bare run of digits may be any number
    return alone and shaped and not re.search(r"[^0-9\x20().+-]", body) and _valid(kind, body)


def find_personal_data(documents: DataFrame, model: dict[str, np.ndarray] | None, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns, then ``spans``: kind, start, end and whether a pattern matched, by kind, then start."""
    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("by_pattern", "boolean")
    fields = [*documents.select(*keep).schema.fields, T.StructField("spans", T.ArrayType(span))]
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def spans_of(body: str | None) -> list[dict]:
        found = [(*s, True) for s in pattern_spans(body or "")]
        if model is not None and body:
            taken = np.zeros(len(body), dtype=bool)
            for _, start, end, _ in found:
                taken[start:end] = True
            for kind, start, end in tagged_spans(body, model):
                if not taken[start:end].any() and _acceptable(body, kind, start, end):
                    found.append((kind, start, end, False))
        found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
        return [dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "_text"):
            spans = pa.array([spans_of(body) for body in batch.column("_text").to_pylist()], arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spans], names=[f.name for f in fields])

    return documents.select(*keep, documents[text].alias("_text")).mapInArrow(run, T.StructType(fields))
