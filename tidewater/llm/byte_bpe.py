"""Byte-level BPE of whole texts by a file of merge ranks, and back to bytes.

Texts are cut into words without regular expressions.  Every code point has a
class, every class is a function from one scanner state to the next, and the
states at all characters come from an associative scan over these functions.
The words are then merged pair by pair, each distinct word once per worker.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import configure

from .pieces import HashNumbers, PieceIds
from .text_arrays import flat_bytes, mix, text_slices
from .workers import kept

#: Classes of characters.  S: s, t, m or d; R: r or v (contractions 's 't 'm 'd 're 've 'll).
LETTER, S, R, E, L, NUMBER, OTHER, QUOTE, BLANK, SPACE = range(10)
#: Scanner states after a character.  A quote that starts a word may open a
#: contraction; WANTS_E and WANTS_L wait for its second letter.
(START, WORD, DIGITS, SIGNS, AFTER_BLANK, AFTER_SPACE,
 OPEN_QUOTE, WANTS_E, WANTS_L, SHORT, FULL) = STATES = range(11)
_WHITE_SPACE = (*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Longer words are merged one by one.
LONG_WORD = 256


def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    for characters, kind in (("stmd", S), ("rv", R), ("e", E), ("l", L), ("'", QUOTE)):
        table[[*map(ord, characters)]] = kind
    table[list(_WHITE_SPACE)] = SPACE
    table[0x20] = BLANK
    return table


def _next_state(state: int, kind: int) -> int:
    if kind in (LETTER, S, R, E, L):
        return {(OPEN_QUOTE, S): SHORT, (OPEN_QUOTE, R): WANTS_E, (OPEN_QUOTE, L): WANTS_L,
                (WANTS_E, E): FULL, (WANTS_L, L): FULL}.get((state, kind), WORD)
    if kind == QUOTE:
        return SIGNS if state in (SIGNS, OPEN_QUOTE, AFTER_BLANK) else OPEN_QUOTE
    return {NUMBER: DIGITS, OTHER: SIGNS, BLANK: AFTER_BLANK, SPACE: AFTER_SPACE}[kind]


class Scanner:
    """Finds where words start.  Compositions of the classes' functions are
    numbered, so that composing two of them is one look-up in a table."""

    def __init__(self) -> None:
        self.classes = _classes()
        steps = [tuple(_next_state(s, kind) for s in STATES) for kind in range(10)]
        steps += [(step[START],) * len(STATES) for step in steps]  # at the start of a text
        known = {step: n for n, step in enumerate(dict.fromkeys(steps))}
        self.function = np.array([known[step] for step in steps], np.int64)
        todo = [*known]
        while todo:
            one = todo.pop()
            for step in steps:
                both = tuple(step[s] for s in one)
                if both not in known:
                    known[both] = len(known)
                    todo.append(both)
        self.count = len(known)
        self.compose = np.array([known[tuple(b[s] for s in a)] for a in known for b in known], np.int64)
        self.state = np.array([f[START] for f in known], np.uint8)

    def scan(self, functions: np.ndarray, width: int = 256) -> np.ndarray:
        """All prefixes' compositions: inside rows of ``width`` functions first, then
        after the rows before them."""
        rows = -(-len(functions) // width)
        if len(functions) < 2:
            return functions
        inside = np.zeros(rows * width, np.int64)
        inside[: len(functions)] = functions
        inside = np.ascontiguousarray(inside.reshape(rows, width).T)
        for n in range(1, width):
            np.take(self.compose, inside[n - 1] * self.count + inside[n], out=inside[n])
        if rows > 1:
            before = self.scan(inside[-1, :-1].copy(), width)
            inside[:, 1:] = self.compose[before * self.count + inside[:, 1:]]
        return inside.T.ravel()[: len(functions)]

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte positions at which the words of all texts start."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = self.classes[points]
        first = np.zeros(len(at) + 1, bool)
        first[np.searchsorted(at, offsets)] = True
        now = self.state[self.scan(self.function[kinds + 10 * first[:-1]])]
        was, after = np.roll(now, 1), np.roll(now, -1)
        space, space_before = (now == AFTER_BLANK) | (now == AFTER_SPACE), (was == AFTER_BLANK) | (was == AFTER_SPACE)
        group = np.array([0, 1, 2, 3, 4, 4, 3, 1, 1, 1, 1], np.uint8)
        contraction = (now == SHORT) | ((now == WANTS_E) | (now == WANTS_L)) & (after == FULL) & ~first[1:]
        follows = (group[now] != group[was]) & ~contraction | (now == WORD) & ((was == SHORT) | (was == FULL))
        last_space = ~first[1:] & ~np.roll(space, -1)
        starts = np.where(space, ~space_before | last_space, np.where(space_before, was == AFTER_SPACE, follows))
        return at[starts | first[:-1]]


class Merger:
    """Merges the bytes of words, the pair of least rank first and leftmost."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[word[:n]] << 16) | ranks[word[n:]]: rank for word, rank in ranks.items()
                 for n in range(1, len(word)) if word[:n] in ranks and word[n:] in ranks}
        self.pairs, self.known = pairs, HashNumbers()
        self.known.add(mix(np.fromiter(pairs, np.uint64, len(pairs)) + np.uint64(1)))
        self.ranks = np.append(np.fromiter(pairs.values(), np.int64, len(pairs)), 1 << 20)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[self.known.find(mix((left << 16 | right).astype(np.uint64) + np.uint64(1)))]

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int] | np.ndarray | None] = [None] * len(starts)
        size = ends - starts
        for n in np.flatnonzero(size > LONG_WORD):
            found[n] = self._merge_long(self.bytes[data[starts[n]: ends[n]]].tolist())
        rows = np.flatnonzero(size <= LONG_WORD)
        size = size[rows]
        begin = np.cumsum(size) - size
        word = np.repeat(np.arange(len(rows)), size)
        token = self.bytes[data[np.arange(len(word)) - begin[word] + starts[rows][word]]]
        rank = np.full(len(token), 1 << 20)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(token[inner], token[inner + 1])
        done_words, done_tokens = [], []
        while len(token):
            edge = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), edge)
            over = best >> 32 == 1 << 20
            at = best[~over] & 0xFFFFFFFF
            token[at], rank[at + 1] = best[~over] >> 32, -1
            keep = rank >= 0
            ended = np.repeat(over, np.diff(edge, append=len(word)))
            done_words.append(word[ended])
            done_tokens.append(token[ended])
            changed = np.zeros(len(token), bool)
            changed[at] = True
            keep &= ~ended
            word, token, rank, changed = word[keep], token[keep], rank[keep], changed[keep]
            changed[:-1] |= changed[1:]
            redo = np.flatnonzero(changed)
            rank[redo] = 1 << 20
            redo = redo[redo + 1 < len(word)]
            redo = redo[word[redo] == word[redo + 1]]
            rank[redo] = self._rank(token[redo], token[redo + 1])
        words = np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(words, kind="stable")
        tokens = np.concatenate([*done_tokens, np.zeros(0, np.int64)])[order]
        sizes = np.zeros(len(starts), np.int64)
        sizes[rows] = np.bincount(words, minlength=len(rows))
        if len(rows) == len(starts):
            return tokens, sizes
        for n, part in zip(rows, np.split(tokens, np.cumsum(sizes[rows])[:-1])):
            found[n] = part
        return np.concatenate(found), np.array([*map(len, found)])

    def _merge_long(self, tokens: list[int]) -> list[int]:
        after, before = [*range(1, len(tokens) + 1)], [*range(-1, len(tokens) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and (right := after[at]) < len(tokens):
                if (rank := self.pairs.get(tokens[at] << 16 | tokens[right])) is not None:
                    heapq.heappush(heap, (rank, at, tokens[at], tokens[right]))

        for at in range(len(tokens)):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if tokens[at] != left or gone >= len(tokens) or tokens[gone] != right:
                continue  # one of the two has been merged meanwhile
            tokens[at], tokens[gone], after[at] = rank, -1, after[gone]
            if after[gone] < len(tokens):
                before[after[gone]] = at
            offer(before[at])
            offer(at)
        return [t for t in tokens if t >= 0]


def read_ranks(path: str) -> bytes:
    """The text of a rank file: a word in base64 and its rank in each line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(text: bytes) -> dict[bytes, int]:
    return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, text.splitlines())}


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids`` (array of int) for the whole of ``text``; null and empty texts have none.

    A column already called ``ids`` is replaced.  Rows are independent: repeated
    rows and keys stay as they are, and an empty table gives an empty result.
    """
    configure(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    docs = docs.withColumn(ids, F.lit(None).cast("array<int>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = kept("bpe_scanner", Scanner)
        cache = kept(f"bpe_merges:{rank_file}", lambda: PieceIds(Merger(parse_ranks(ranks.value))))
        for batch in text_slices(batches, text):
            data, offsets = flat_bytes(batch.column(text))
            starts = scanner.word_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
            found, sizes = cache.encode(data, starts, np.append(starts[1:], len(data))[: len(starts)])
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]
            column = pa.ListArray.from_arrays(ends.astype(np.int32), found.astype(np.int32))
            yield batch.set_column(batch.schema.get_field_index(ids), ids, column)

    return docs.mapInArrow(run, docs.schema)


def decode(coded: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded`` (binary): the bytes that the ids stand for, empty for no ids."""
    configure(coded.sparkSession)
    ranks = coded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    coded = coded.withColumn(decoded, F.lit(None).cast("binary"))

    def words() -> list[bytes]:
        return [word for word, _ in sorted(parse_ranks(ranks.value).items(), key=lambda x: x[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(f"bpe_words:{rank_file}", words)
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, own.values.to_numpy().tolist() if own.is_valid else ()))
                     for own in batch.column(ids)]
            yield batch.set_column(batch.schema.get_field_index(decoded), decoded, pa.array(texts, pa.binary()))

    return coded.mapInArrow(run, coded.schema)
