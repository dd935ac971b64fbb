"""Byte-level BPE encoding and decoding of text columns.

Texts are cut into pieces without a regular expression: every code point gets
a symbol (its class and what follows it), and a small state machine over these
symbols tells where a piece starts.  The machine runs as an associative scan:
the transition functions of blocks are composed, which gives each block its
entry state, and then all blocks advance together.  Arrow finds the distinct
pieces of a chunk; each is merged once per worker and looked up after that.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

NULL and empty texts have no tokens.  Texts are encoded whole, whatever their
length; rows are independent, so repeated rows and ids keep their own results.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.textbytes import chunks

CACHED_BYTES = 256 << 20  # of merged pieces per worker, roughly; the cache starts afresh beyond it
PIECE_BYTES = 200  # what a piece takes besides its characters and ids
BLOCK = 64

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbols.  JOINING: a space just before a visible character.  LONE: other white space
# there.  SHORT, LONG: an apostrophe before a contraction of one or two letters.
LETTER, NUMBER, OTHER, SPACE, JOINING, LONE, SHORT, LONG = range(8)
FIRST = 8  # added to the symbol of a text's first character
# States: what the piece being read is.  CLOSED: the next character starts a piece.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, AFTER_JOINING, ONE_LEFT, TWO_LEFT = range(8)


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece starts here", by state and symbol."""
    into = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: IN_SPACE, JOINING: AFTER_JOINING, LONE: CLOSED}
    step, starts = np.zeros((8, 16), dtype=np.uint8), np.ones((8, 16), dtype=bool)
    for state in range(8):
        for symbol in range(8):
            plain = OTHER if symbol in (SHORT, LONG) else symbol
            step[state, symbol], starts[state, symbol] = into[plain], True
            if state in (ONE_LEFT, TWO_LEFT):
                step[state, symbol], starts[state, symbol] = (CLOSED if state == ONE_LEFT else ONE_LEFT), False
            elif state == into[plain] and state != CLOSED and plain != JOINING:
                starts[state, symbol] = False
            elif state == AFTER_JOINING:
                starts[state, symbol] = False
            elif symbol in (SHORT, LONG):
                step[state, symbol] = ONE_LEFT if symbol == SHORT else TWO_LEFT
    step[:, FIRST:], starts[:, FIRST:] = step[CLOSED, :FIRST], True
    return step, starts


STEP, STARTS = _machine()


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def _symbols(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The machine's input; ``firsts`` are the places where non-empty texts start."""
    kinds = _classes()[codes]
    padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
    last = np.zeros(len(codes), dtype=bool)
    last[np.append(firsts[1:], len(codes)) - 1] = True
    visible_next = np.append(kinds[1:] != SPACE, False) & ~last
    symbols = kinds.copy()
    ends_run = (kinds == SPACE) & visible_next
    symbols[ends_run] = np.where(codes[ends_run] == 0x20, JOINING, LONE)
    quotes = np.flatnonzero((codes == ord("'")) & ~last)
    one, two = padded[quotes + 1], padded[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbols[quotes[pair & ~last[np.minimum(quotes + 1, len(codes) - 1)]]] = LONG
    symbols[firsts] += FIRST
    return symbols


def piece_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Places where pieces start, in the code points of texts that follow each other."""
    n = len(codes)
    blocks = -(-n // BLOCK)
    symbols = np.zeros(blocks * BLOCK, dtype=np.uint8)
    symbols[:n] = _symbols(codes, firsts)
    symbols = np.ascontiguousarray(symbols.reshape(blocks, BLOCK).T)
    # Each block as a function from entry state to exit state.
    through = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
    for row in symbols:
        through = STEP[through, row[:, None]]
    # Prefix composition of the blocks' functions, in log2(blocks) passes.
    span = 1
    while span < blocks:
        through[span:] = np.take_along_axis(through[span:], through[:-span].astype(np.intp), axis=1)
        span *= 2
    state = np.concatenate([[CLOSED], through[:-1, CLOSED]]).astype(np.uint8)
    starts = np.empty((BLOCK, blocks), dtype=bool)
    for k, row in enumerate(symbols):
        starts[k] = STARTS[state, row]
        state = STEP[state, row]
    return np.flatnonzero(starts.T.reshape(-1)[:n])


class Vocabulary:
    """Ranks of byte strings, with merged pieces kept for reuse."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = np.zeros(max(self.tokens, default=0) + 1, dtype=np.int64)
        for rank, token in self.tokens.items():
            self.lengths[rank] = len(token)
        self.known: dict[bytes, tuple[int, ...]] = {}
        self.known_bytes = 0

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one piece: neighbours with the lowest rank merge first, the leftmost on ties."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        n = len(piece)
        end = list(range(1, n + 1))  # of the part that starts here; 0 once merged away
        before = list(range(-1, n))
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            j = end[i]
            if not j or j >= n or end[j] != stop:
                continue
            end[i], end[j] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(queue, (r, i, end[stop]))
            if i and (r := ranks.get(piece[before[i] : stop])) is not None:
                heapq.heappush(queue, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return tuple(ids)

    def ids(self, piece: bytes) -> tuple[int, ...]:
        if self.known_bytes >= CACHED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        found = self.known[piece] = self.merge(piece)
        self.known_bytes += PIECE_BYTES + len(piece) + 8 * len(found)
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(4)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _read(path: str | None) -> bytes:
    with open(path or default_rank_file(), "rb") as file:
        return file.read()


def _encode_chunk(texts: list[str | None], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the n + 1 offsets of each text's share."""
    lengths = np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))
    joined = "".join(t for t in texts if t)
    if not joined:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    edges = np.cumsum(lengths) - lengths
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    starts = piece_starts(codes, edges[lengths > 0])
    data = joined.encode()
    places = np.append(starts, len(codes))
    if len(data) > len(codes):  # from code points to bytes
        widths = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        places = np.concatenate([[0], np.cumsum(widths)])[places]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    known, ids, which = vocab.known, vocab.ids, pieces.indices.to_numpy()
    found = [known.get(piece) or ids(piece) for piece in pieces.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
    counts = np.concatenate([[0], np.cumsum(sizes[which])])
    shift = (np.cumsum(sizes) - sizes)[which] - counts[:-1]  # from a token's place here to its place in flat
    bounds = counts[np.searchsorted(starts, np.append(edges, len(joined)))]
    return flat[np.repeat(shift, sizes[which]) + np.arange(counts[-1])], bounds


def encode(df: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", rank_file: str | None = None) -> DataFrame:
    """The ``keep`` columns, then ``token_ids`` and ``token_ends`` of each row's text.

    ``token_ends`` holds the byte offset at which each token ends in the UTF-8 text.
    ``rank_file`` is a local path that the session's own process reads; it defaults to
    the 50k byte-level ranks in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = _read(rank_file)
    kept = df.select(*keep)
    fields = [*kept.schema.fields, *(T.StructField(c, T.ArrayType(T.IntegerType(), False)) for c in ("token_ids", "token_ends"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks)
        for batch in chunks(batches, "_text"):
            ids, bounds = _encode_chunk(batch.column("_text").to_pylist(), vocab)
            ends = np.cumsum(vocab.lengths[ids])
            before = np.concatenate([[0], ends])[bounds[:-1]]
            ends = (ends - np.repeat(before, np.diff(bounds))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds.astype(np.int32), v) for v in (ids, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *lists], names=[f.name for f in fields])

    return df.select(*keep, df[text].alias("_text")).mapInArrow(run, T.StructType(fields))


def decode(df: DataFrame, keep: Sequence[str] = ("doc_id",), ids: str = "token_ids", rank_file: str | None = None) -> DataFrame:
    """The ``keep`` columns, then ``decoded``: the bytes that each row's token ids stand for."""
    ranks = _read(rank_file)
    fields = [*df.select(*keep).schema.fields, T.StructField("decoded", T.BinaryType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks)
        for batch in batches:
            texts = [vocab.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else b"" for row in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=[f.name for f in fields])

    return df.select(*keep, df[ids].alias("_ids")).mapInArrow(run, T.StructType(fields))


def round_trip(df: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text", rank_file: str | None = None) -> DataFrame:
    """The ``keep`` columns, then ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each row's text.

    Texts are encoded and their ids decoded again in one pass, a chunk at a time, so neither the ids
    nor the decoded bytes of more than one chunk are held.  The ids are digested as little-endian
    32-bit integers.
    """
    ranks = _read(rank_file)
    added = (T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()))
    fields = [*df.select(*keep).schema.fields, *added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(ranks)
        for batch in chunks(batches, "_text"):
            ids, bounds = _encode_chunk(batch.column("_text").to_pylist(), vocab)
            shares = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
            digests = [[sha256(data).hexdigest() for data in part] for part in ((s.astype("<u4").tobytes() for s in shares), map(vocab.decode, shares))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.diff(bounds)), *map(pa.array, digests)], names=[f.name for f in fields])

    return df.select(*keep, df[text].alias("_text")).mapInArrow(run, T.StructType(fields))
