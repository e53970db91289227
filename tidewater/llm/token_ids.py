"""Token ids of whole texts by a file of the tokenizers library.

Both byte-level vocabularies with blanks kept and vocabularies that drop white
space split a text before a blank or line feed that stands between other
characters, and between a letter and a punctuation mark.  So a text's ids are
those of its pieces in a row, and the library encodes each distinct piece once
per worker.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from .pieces import PieceIds, spread
from .text_arrays import SPACES, flat_bytes
from .workers import kept

#: Stands between pieces that are encoded in one call; pieces that hold it go alone.
MARK = 1
_SEPARATOR = " \x01\n"
#: First bytes of all white space beyond ASCII (and of many other characters).
_WIDE_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)


def _flags(values: tuple[int, ...]) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(values)] = True
    return flags


_SPACE = _flags((*SPACES, 0x1C, 0x1D, 0x1E, 0x1F, *_WIDE_SPACE))
_ALONE = _flags((MARK, *(x for x in range(256) if _SPACE[x] and x not in (0x20, 0x0A))))
_PUNCTUATION = _flags((*b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~",))
_ASCII_LETTER = _flags((*range(65, 91), *range(97, 123)))


def _letters(data: np.ndarray) -> np.ndarray:
    """Flags the bytes of the letters A-Z, a-z and U+00C0 to U+00FF."""
    found = _ASCII_LETTER[data]
    second = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    found[:-1] |= second
    found[1:] |= second
    return found


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of pieces (with the end of the last), and the first piece of each text
    and of the end.  Empty texts have no piece."""
    space = np.zeros(len(data) + 2, bool)
    space[:-2] = _SPACE[data]
    space[-2:] = True
    single = (data == 0x20) | (data == 0x0A)
    cut = single & ~space[1:-1]
    cut[1:] &= ~space[: len(cut) - 1]
    letters = _letters(data)
    cut[1:] |= letters[:-1] & _PUNCTUATION[data[1:]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    return np.append(starts, len(data)), np.searchsorted(starts, offsets)


class LibraryEncoder:
    """Encodes new pieces with the tokenizers library, thousands in one call."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        mark = self._ids([_SEPARATOR])[0]
        alone = self._ids(["\x01"])[0][0]
        self.mark, self.before, self.after = alone, mark.index(alone), len(mark) - 1 - mark.index(alone)
        names = self.tokenizer.get_vocab()
        self.starts = not any(name.endswith("</w>") for name in names)
        self.edge = np.zeros(max(names.values()) + 1, bool)
        self.edge[[n for name, n in names.items() if (name[0] == "\u0120" if self.starts else name.endswith("</w>"))]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        data = data[spread(starts, sizes)]  # new pieces are a small part of the texts
        ends = np.cumsum(sizes)
        starts = ends - sizes
        before = lambda flags: np.concatenate([[0], np.cumsum(flags)])
        inner = np.minimum(starts + 1, ends)
        odd, other = before(_SPACE[data] | (data == MARK)), before(~_letters(data))
        words = (data[starts] == 0x20) & (other[ends] == other[inner]) & (ends > inner)
        alone = (odd[ends] > odd[inner]) | _ALONE[data[starts]] | (ends - starts < 2)
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        groups = [(np.flatnonzero(words), self._words), (np.flatnonzero(~words & ~alone), self._marked),
                  (np.flatnonzero(~words & alone), self._single)]
        sizes, found = np.zeros(len(starts), np.int64), []
        for rows, encode in groups:
            for part in np.array_split(rows, len(rows) // 4096 + 1) if len(rows) else []:
                ids, sizes[part] = encode([texts[n] for n in part.tolist()])
                found.append((part, ids))
        out, begin = np.zeros(int(sizes.sum()), np.uint16), np.cumsum(sizes) - sizes
        for part, ids in found:
            out[spread(begin[part], sizes[part])] = ids
        return out, sizes

    def _words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words after a blank: in each, one id starts or one id ends a word."""
        ids = np.array(self._ids(["".join(texts)])[0], np.int64)
        edges = np.flatnonzero(self.edge[ids])
        return ids, np.diff(edges, append=len(ids)) if self.starts else np.diff(edges, prepend=-1)

    def _single(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        ids = self._ids(texts)
        return np.array([x for own in ids for x in own], np.int64), [*map(len, ids)]

    def _marked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Other pieces without white space inside, kept apart by a separator."""
        ids = np.array(self._ids([_SEPARATOR.join(["", *texts, ""])])[0], np.int64)
        marks = np.flatnonzero(ids == self.mark)
        begin = marks[:-1] + 1 + self.after
        sizes = marks[1:] - self.before - begin
        return ids[spread(begin, sizes)], sizes


def encode_texts(path: str, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """16-bit ids of ``texts`` (large_string without nulls) by the tokenizers file at
    ``path``, each text closed by the id ``end``, and the texts' offsets.  The
    strings of special tokens in a text are ordinary text."""
    data, offsets = flat_bytes(texts)
    pieces, first = piece_spans(data, offsets)
    cache = kept(f"piece_ids:{path}", lambda: PieceIds(LibraryEncoder(path)))
    ids, sizes = cache.encode(data, pieces[:-1], pieces[1:])
    before = np.concatenate([[0], np.cumsum(sizes)])[first]
    offsets = before + np.arange(len(before))
    out = np.full(int(offsets[-1]), end, np.uint16)
    inside = np.ones(len(out), bool)
    inside[offsets[1:] - 1] = False
    out[inside] = ids
    return out, offsets
