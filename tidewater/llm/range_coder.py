"""Adaptive range coding of 16-bit ids in blocks that are decoded on their own.

All blocks of a call are coded side by side, one id of each at a time, so every
step is a few array operations.  Each id is predicted by the last id seen after
the same two ids (order 2) and after the same id (order 1) of the block.  How
far both are trusted is learned for each pair of hit counts; what is left of the
probability goes to the block's own frequencies of id sizes (order 0).
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 2048
_BITS = 10  # entries of a block's prediction tables, as a power of two
_U64, _LOW32 = np.uint64, np.uint64(0xFFFFFFFF)
#: Sizes of an id in bits are 0 to 16; the least id of each size.
_LEAST = np.array([0, *(1 << n for n in range(16))], np.int64)
#: What the share of a prediction moves towards when it was right, and when it was wrong.
_SURE, _UNSURE = np.int32(65000), np.int32(500)


class _Model:
    """Predictions of the next id of many blocks, and what they learn from it.

    Arrays have a row for each order, 2 and 1, so that one operation serves both.
    """

    def __init__(self, lanes: int) -> None:
        both = np.arange(2 * lanes).reshape(2, lanes)
        self.base, self.group = both << _BITS, both * 16
        self.tables = np.zeros(2 * lanes << _BITS, np.uint32)  # id and hits (0 to 3)
        self.chance = np.full(2 * lanes * 16, 1 << 13, np.int32)  # of 2**16
        self.mixed, self.last = np.zeros((2, lanes), np.uint32), np.zeros(lanes, np.uint32)
        self.slots = self.base
        #: Where the shares of 2**16 begin and end: of order 2, order 1 and what is left.
        self.edges = np.zeros((4, lanes), _U64)
        self.edges[3] = 65536

    def predict(self) -> np.ndarray:
        """Both predicted ids; ``edges`` then has their shares."""
        self.seen = self.tables.take(self.slots)
        hits = self.seen >> 16
        self.context = self.group + (hits[0] * 4 + hits[1])
        self.trust = self.chance.take(self.context)
        # shares lie between 500 and 65,000, so that the product has 32 bits
        share, next_share = self.trust.view(np.uint32)
        self.edges[1] = share
        self.edges[2] = share + ((65536 - share) * next_share >> 16)
        return self.seen & 0xFFFF

    def narrowed(self, unit: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the part of the span that stands for what was right."""
        edges = self.edges
        start, end = unit * np.where(right[0], edges[:2], np.where(right[1], edges[1:3], edges[2:]))
        return start, end - start

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        """``right``: where each order's prediction was the id."""
        moved = self.trust + (np.where(right, _SURE, _UNSURE) - self.trust >> 5)
        np.copyto(moved[1], self.trust[1], where=right[0])
        self.chance[self.context] = moved
        most = ids | np.uint32(3 << 16)
        self.tables[self.slots] = np.where(right, np.minimum(self.seen + np.uint32(1 << 16), most), ids)
        pair, single = self.mixed
        np.multiply(ids, np.uint32(0x9E3779B1), out=single)
        np.multiply(single ^ self.last, np.uint32(0x85EBCA6B), out=pair)
        self.slots = self.base + (self.mixed >> (32 - _BITS))
        self.last[:] = single


def _size_slots(sizes: np.ndarray, count: int) -> np.ndarray:
    """For each block 17 shares of 256 slots by id size, at least 1 where it occurs."""
    edges = range(0, len(sizes), BLOCK_IDS)
    seen = np.array([np.bincount(sizes[at: at + BLOCK_IDS], minlength=17) for at in edges], np.int64).reshape(count, 17)
    total = np.maximum(seen.sum(1, keepdims=True), 1)
    slots = (seen * 239 // total) + (seen > 0)
    slots[np.arange(count), slots.argmax(1)] += 256 - slots.sum(1)
    return slots


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words of all blocks in a row, words of each block, and their size slots."""
    count = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(count * BLOCK_IDS, np.uint32)
    padded[: len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(count, BLOCK_IDS).T)
    bits = np.zeros(1 << 16, np.uint8)
    for n in range(16):
        bits[1 << n:] += 1
    slots = _size_slots(bits[padded[: len(ids)]], count)
    table = ((np.cumsum(slots, 1) - slots) << 16 | slots).ravel()
    model, row = _Model(count), np.arange(count) * 17
    low, span = np.zeros(count, _U64), np.full(count, (1 << 64) - 1, _U64)
    width = BLOCK_IDS + BLOCK_IDS // 4 + 8
    words, used = np.zeros(count * width, np.uint32), np.arange(count) * width

    def flush(at: np.ndarray) -> None:
        """Give out 32 bits of the lanes ``at``, whose spans have got too small."""
        start, size = low[at], span[at]
        cut = (start ^ (start + size)) > _LOW32  # the bits aren't settled
        place = used[at]
        words[place] = start >> _U64(32)
        used[at] = place + 1
        low[at] = start << _U64(32)
        span[at] = np.where(cut, np.negative(start), size) << _U64(32)

    left = len(ids) - BLOCK_IDS * (count - 1)
    for step, now in enumerate(steps):
        if step == left:  # the last block has ended; its lane codes on without effect
            tail = (low[-1], span[-1], used[-1])
        right = model.predict() == now
        start, size = model.narrowed(span >> _U64(16), right)
        np.add(low, start, out=low)
        span[:] = size
        flush(np.flatnonzero(span <= _LOW32))
        at = np.flatnonzero(~(right[0] | right[1]))
        value = now[at]
        size = bits[value].astype(np.int64)
        slot = table[row[at] + size]
        unit = span[at] >> _U64(8)
        inner = unit * (slot & 0xFFFF).view(_U64) >> np.maximum(size - 1, 0).view(_U64)
        low[at] += unit * (slot >> 16).view(_U64) + inner * (value - _LEAST[size]).view(_U64)
        inner = np.maximum(inner, _U64(1))
        span[at] = inner
        flush(at[inner <= _LOW32])
        model.learn(now, right)
    if count and left < BLOCK_IDS:
        low[-1], span[-1], used[-1] = tail
    for _ in range(2):
        words[used] = low >> _U64(32)
        used += 1
        low <<= _U64(32)
    used -= np.arange(count) * width
    return words.reshape(count, width)[np.arange(width) < used[:, None]], used, slots


def decode_blocks(words: np.ndarray, used: np.ndarray, slots: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids that ``encode_blocks`` coded."""
    count = len(used)
    begin = np.cumsum(used) - used
    words = np.concatenate([words, np.zeros(BLOCK_IDS + 8, np.uint32)]).astype(_U64)
    slots = slots.astype(np.int64)
    table = ((np.cumsum(slots, 1) - slots) << 16 | slots).ravel()
    size_at = np.repeat(np.tile(np.arange(17), count), slots.ravel())
    low, span = np.zeros(count, _U64), np.full(count, (1 << 64) - 1, _U64)
    code, place, model = words[begin] << _U64(32) | words[begin + 1], begin + 2, _Model(count)
    row, limit = np.arange(count), len(words) - 1

    def fill(at: np.ndarray) -> None:
        start, size = low[at], span[at]
        cut = (start ^ (start + size)) > _LOW32
        following = place[at]
        code[at] = code[at] << _U64(32) | words[np.minimum(following, limit)]
        place[at] = following + 1
        low[at] = start << _U64(32)
        span[at] = np.where(cut, np.negative(start), size) << _U64(32)

    out = np.zeros((BLOCK_IDS, count), np.uint16)
    for now in out:
        predicted = model.predict()
        unit = span >> _U64(16)
        hit, known = within = code - low < unit * model.edges[1:3]
        start, size = model.narrowed(unit, within)
        np.add(low, start, out=low)
        span[:] = size
        fill(np.flatnonzero(span <= _LOW32))
        found = np.where(hit, *predicted)
        at = np.flatnonzero(~known)
        unit = span[at] >> _U64(8)
        ahead = code[at] - low[at]
        lane = row[at]
        size = size_at[lane * 256 + np.minimum(ahead // unit, _U64(255)).view(np.int64)]
        slot = table[lane * 17 + size]
        start = unit * (slot >> 16).view(_U64)
        more = np.maximum(size - 1, 0).view(_U64)
        inner = np.maximum(unit * (slot & 0xFFFF).view(_U64) >> more, _U64(1))
        part = np.minimum((ahead - start) // inner, (_U64(1) << more) - _U64(1))
        found[at] = _LEAST[size] + part.view(np.int64)
        low[at] += start + inner * part
        span[at] = inner
        fill(at[inner <= _LOW32])
        now[:] = found
        model.learn(found, predicted == found)
    return out.T.ravel()[:total]
