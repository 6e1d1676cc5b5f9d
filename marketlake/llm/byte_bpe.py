"""Byte-level BPE: token ids of whole texts by a table of ranks, and texts back from ids.

Texts are first cut into pieces: contractions, runs of letters, of numbers and of other marks, each with one space
before it, and white space. No regular expression runs over them. A small automaton reads classes of code points;
what a stretch of text does to its state is a function, and functions compose associatively. So all blocks of a
text are composed side by side, a scan over the blocks gives the state each one starts in, and a second sweep marks
where pieces start. Every piece is then merged pair by pair, lowest rank first; frequent pieces are merged once.

With the ids goes the place where each token ends in the text, so any range of a text can be decoded by itself.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.tables import table_path

MOST_PIECES = 500_000
LONGEST_STORED = 64
CHARS_AT_ONCE = 1 << 20
PIECES_AT_ONCE = 1 << 18

# Classes of code points. The last five are letters; four of them can stand in a contraction.
KINDS = 11
END, SPACE, BLANK, MARK, APOSTROPHE, NUMBER, LETTER, STMD, RV, ELL, E = range(KINDS)
CONTRACTED = {"s": STMD, "t": STMD, "m": STMD, "d": STMD, "r": RV, "v": RV, "l": ELL, "e": E}

# What the automaton has read last. A piece is over after FRESH; QUOTED to QUOTED_L may become a contraction;
# the last four tell a single white space from a run, and whether it ends in a plain space.
STATES = 11
FRESH, LETTERS, NUMBERS, MARKS, QUOTED, QUOTED_RV, QUOTED_L, ONE_SPACE, ONE_BLANK, RUN_SPACE, RUN_BLANK = range(STATES)
HERE, BEFORE = 1, 2


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _step(state: int, kind: int) -> tuple[int, int]:
    """The state after one more code point, and whether a piece starts at it (HERE) or at the one before it (BEFORE)."""
    run = LETTERS if kind >= LETTER else {NUMBER: NUMBERS, MARK: MARKS, APOSTROPHE: MARKS}.get(kind)
    anew = {END: FRESH, SPACE: ONE_SPACE, BLANK: ONE_BLANK, APOSTROPHE: QUOTED}.get(kind, run)
    if state in (LETTERS, NUMBERS, MARKS):
        return (state, 0) if run == state else (anew, HERE)
    if state == QUOTED:
        contraction = {STMD: FRESH, RV: QUOTED_RV, ELL: QUOTED_L}.get(kind)
        if contraction is not None:
            return contraction, 0
        return (MARKS, 0) if run == MARKS else (anew, HERE)
    if state in (QUOTED_RV, QUOTED_L):
        if kind == (E if state == QUOTED_RV else ELL):
            return FRESH, 0
        return (LETTERS, BEFORE) if run == LETTERS else (anew, BEFORE | HERE)
    if state >= ONE_SPACE:
        if kind in (SPACE, BLANK):
            return (RUN_SPACE if kind == SPACE else RUN_BLANK), 0
        split = BEFORE if state >= RUN_SPACE and kind != END else 0
        return (run, split) if run is not None and state in (ONE_SPACE, RUN_SPACE) else (anew, split | HERE)
    return anew, HERE


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next states, marks, all functions that a stretch of text can be, and the number of each one followed by a class.

    Function 0 changes nothing; the others are found by following known ones with every class until none is new.
    """
    steps = [[_step(state, kind) for kind in range(KINDS)] for state in range(STATES)]
    functions, followed = [tuple(range(STATES))], []
    number = {functions[0]: 0}
    for function in functions:
        row = []
        for kind in range(KINDS):
            longer = tuple(steps[state][kind][0] for state in function)
            if longer not in number:
                number[longer] = len(functions)
                functions.append(longer)
            row.append(number[longer])
        followed.append(row)
    table = np.array(steps, np.uint8)
    return table[:, :, 0].copy(), table[:, :, 1].copy(), np.array(functions, np.uint8), np.array(followed, np.uint8)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point, with letters and numbers as the tokenizer library's Unicode tables have them."""
    classes = np.full(0x110000, MARK, np.uint8)
    everything = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        single_bytes = {bytes([value]): value for value in range(256)}
        matched = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(everything)
        classes[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), "<u4")] = kind
    classes[ord(" ")], classes[ord("'")] = SPACE, APOSTROPHE
    for letter, kind in CONTRACTED.items():
        classes[ord(letter)] = kind
    return classes


def _sweep(kinds: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """The mark of every code point, and the state after the last one."""
    if not len(kinds):
        return np.zeros(0, np.uint8), state
    afters, marks, functions, followed = _automaton()
    width = int(len(kinds) ** 0.5)
    blocks = len(kinds) // width
    columns = np.ascontiguousarray(kinds[: blocks * width].reshape(blocks, width).T)
    whole = np.zeros(blocks, np.uint8)
    for column in columns:
        whole = followed.take(whole * np.intp(KINDS) + column)
    before = np.zeros((width + 1, blocks), np.uint8)
    for block, function in enumerate(functions[whole].tolist()):
        before[0, block] = state
        state = function[state]
    for at, column in enumerate(columns):
        afters.take(before[at] * np.intp(KINDS) + column, out=before[at + 1])
    found = marks.take(before[:-1] * np.uint8(KINDS) + columns)
    rest, state = _sweep(kinds[blocks * width :], state)
    return np.concatenate([found.T.ravel(), rest]), state


def piece_stops(texts: list[str]) -> list[np.ndarray]:
    """For each text, the place in its bytes after every piece."""
    joined, ends = "".join(texts), np.cumsum([len(text) for text in texts])
    state, byte, before, starts, text_ends = FRESH, 0, 0, [], []
    for first in range(0, max(1, len(joined)), CHARS_AT_ONCE):
        codes = np.frombuffer(joined[first : first + CHARS_AT_ONCE].encode("utf-32-le"), "<u4")
        over = ends[(ends > first - (first == 0)) & (ends <= first + len(codes))] - first
        kinds = np.insert(_classes()[codes], over, END)
        sizes = np.insert(1 + (codes >= 0x80).astype(np.uint8) + (codes >= 0x800) + (codes >= 0x10000), over, 0)
        places = byte + np.concatenate([[before - byte, 0], np.cumsum(sizes, dtype=np.int64)])
        marks, state = _sweep(kinds, state)
        cut = np.zeros(len(places) - 1, bool)
        cut[1:] = marks & HERE
        cut[:-1] |= marks >= BEFORE
        starts.append(places[:-1][cut])
        text_ends.append(places[1:-1][kinds == END])
        before, byte = places[-2:].tolist()
    stops, edges = np.concatenate(starts), np.concatenate([[0], *text_ends])
    stops = stops[np.diff(stops, prepend=-1) > 0]
    cuts = np.searchsorted(stops, edges, side="right")
    return [stops[cuts[at] : cuts[at + 1]] - edges[at] for at in range(len(texts))]


class PieceTable(dict):
    """Ids of pieces as little-endian unsigned 32-bit integers; a piece that is not stored yet is merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        whole = self.ranks.get(piece)
        ids = [whole] if whole is not None else self.merge(piece)
        packed = b"".join(number.to_bytes(4, "little") for number in ids)
        if len(piece) <= LONGEST_STORED:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbouring parts, those with the lowest rank first and of equal ones the leftmost, until none can be."""
        find, size = self.ranks.get, len(piece)
        # The stop of the part that starts at a place, and the start of the one that stops there; -1 and 0 match none.
        stop_of, start_of = [*range(1, size + 1), 0], [*range(-1, size)]
        joins = [(rank, at, at + 2) for at in range(size - 1) if (rank := find(piece[at : at + 2])) is not None]
        heapify(joins)
        while joins:
            _, start, stop = heappop(joins)
            middle = stop_of[start]
            if stop_of[middle] != stop:
                continue
            stop_of[start], stop_of[middle], start_of[stop] = stop, -1, start
            if start and (rank := find(piece[start_of[start] : stop])) is not None:
                heappush(joins, (rank, start_of[start], stop))
            if stop < size and (rank := find(piece[start : stop_of[stop]])) is not None:
                heappush(joins, (rank, start, stop_of[stop]))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[piece[start : stop_of[start]]])
            start = stop_of[start]
        return ids


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a file with a Base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another, and where each token starts in them and how long it is."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    lengths = np.array([len(tokens.get(rank, b"")) for rank in range(max(tokens) + 1)], np.int64)
    spelled = b"".join(tokens.get(rank, b"") for rank in range(len(lengths)))
    return np.frombuffer(spelled, np.uint8), np.cumsum(lengths) - lengths, lengths


def encode(texts: list[str], table: PieceTable) -> Iterator[bytes]:
    """The ids of each text."""
    for text, stops in zip(texts, piece_stops(texts)):
        data, ids, start = text.encode(), [], 0
        for first in range(0, len(stops), PIECES_AT_ONCE):
            some = stops[first : first + PIECES_AT_ONCE].tolist()
            ids.append(b"".join([table[data[a:b]] for a, b in zip([start, *some], some)]))
            start = some[-1]
        yield b"".join(ids)


def decode(ids: bytes, ends: bytes, path: str, start: int = 0, stop: int | None = None) -> bytes:
    """The bytes from ``start`` to ``stop`` of a text, from its ids and the places where its tokens end."""
    spelled, begins, lengths = _vocabulary(path)
    tokens, places = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
    if stop is None:
        stop = int(places[-1]) if len(places) else 0
    if stop <= start:
        return b""
    first, last = np.searchsorted(places, start, side="right"), np.searchsorted(places, stop, side="left")
    tokens, places = tokens[first : last + 1], places[first : last + 1]
    sizes = lengths[tokens]
    base = int(places[0] - sizes[0])
    source = np.repeat(begins[tokens] - (places - sizes), sizes) + np.arange(base, base + sizes.sum())
    return spelled[source[start - base : stop - base]].tobytes()


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about a million code points together; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHARS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode_texts(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids`` and ``ends``, where each token ends in the text's bytes.

    Both are little-endian unsigned 32-bit integers. A null text counts as empty and has no ids. Strings that look
    like special tokens are ordinary text. Rows don't affect each other, so repeated rows and ids stay as they are.
    """
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lengths = PieceTable(read_ranks(path)), _vocabulary(path)[2]
        for batch in batches:
            at = 0
            for group in _groups([text or "" for text in batch["text"].to_pylist()]):
                ids = list(encode(group, table))
                ends = [np.cumsum(lengths[np.frombuffer(packed, "<u4")]).astype("<u4").tobytes() for packed in ids]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(at, len(group)),
                        "n_tokens": pa.array([len(packed) // 4 for packed in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                        "ends": pa.array(ends, pa.binary()),
                    }
                )
                at += len(group)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary, ends binary")


def decode_texts(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """The rows of :func:`encode_texts` without ``ends``, and ``text``, the bytes that the ids stand for."""
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(ids.as_py(), ends.as_py(), path) for ids, ends in zip(batch["ids"], batch["ends"])]
            yield pa.record_batch({name: batch[name] for name in ("doc_id", "n_tokens", "ids")} | {"text": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", "n_tokens", "ids", "ends").mapInArrow(run, "doc_id long, n_tokens long, ids binary, text binary")


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents and decode them again: the number of tokens and the digests of ids and decoded text."""
    decoded = decode_texts(encode_texts(spark.read.parquet(table_path(tables_dir, "documents"))))
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
