"""A compact binary form of token ids: a range coder driven by mixed predictions.

Ids are coded in blocks of equal length. Each block starts anew, so it can be
read without the others, and has a checksum of its ids. Within a block, three
predictions are mixed for every id:

- order 2: the id that last followed the two ids before, with a confidence;
- order 1: the id that last followed the id before, with a confidence;
- order 0: how often each id occurs in the whole segment (stored in its header).

How much orders 1 and 2 are believed is learned within the block: how often a
prediction of a given confidence came true, and which order has done better of
late. The mixture gives each id a part of the coder's range, larger for likelier
ids, and the coder writes 16 bits whenever the range has become small.

All blocks of a segment are coded side by side, one id of each at a time, with
whole-number arithmetic only, so any machine decodes what another one wrote.
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

MAGIC = b"WIDS1\0"
_HEADER = struct.Struct("<6sHQIIQQQ")
# Contexts of one block are kept in this many places; later ones replace earlier ones.
_PLACES = 512
# Odds, in parts of 256, of an id after its first occurrence, and below which it is replaced.
_FRESH, _WEAK = 30, 40
_ONE = 1 << 16
# This many blocks are coded side by side.
_LANES = 4096
_U = np.uint64
_TOP, _LEAST = _U(1 << 48), _U(1 << 40)


class BrokenBlock(ValueError):
    """Stored ids that don't have their checksum."""


def _mask(condition: np.ndarray) -> np.ndarray:
    """All bits set where the condition holds, none elsewhere."""
    return -condition.astype(np.int64)


def _select(mask: np.ndarray, yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """``np.where`` for masks and whole numbers, several times as fast."""
    return no ^ ((yes ^ no) & mask)


class _Predictor:
    """The order-2 and order-1 predictions of many blocks, which advance together.

    All arrays have a line for each of the two orders. A place holds the id that
    last followed its context, and in the lowest eight bits how likely it is to
    come again, in parts of 256.
    """

    def __init__(self, blocks: int):
        self.base = np.arange(2 * blocks).reshape(2, blocks) * _PLACES
        self.places = np.zeros(2 * blocks * _PLACES, np.int32)
        self.trust = np.full((2, blocks), _ONE // 2)
        self.last = np.zeros(blocks, np.int64)
        self.at = self.base

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Two ids for each block and their parts of 65,536."""
        self.found = self.places.take(self.at).astype(np.int64)
        self.ids, self.odds = self.found >> 8, self.found & 255
        parts = (self.trust * self.odds) >> 8
        same = _mask(self.ids[0] == self.ids[1])
        parts[0] += parts[1] & same
        parts[1] &= ~same
        return self.ids, parts

    def learn(self, ids: np.ndarray) -> None:
        """Takes in the ids that came."""
        hit = _mask(self.ids == ids)
        goal = hit & 255
        # Odds rise after a hit and halve after a miss; an id that has become unlikely is replaced.
        missed = _select(_mask(self.odds < _WEAK), (ids << 8) + _FRESH, self.found - (self.odds >> 1))
        self.places[self.at] = _select(hit, self.found + ((255 - self.odds) >> 2), missed)
        # The order that gave more to what happened is trusted more.
        given = self.odds ^ goal ^ 255
        trust = self.trust[0]
        trust += ((_mask(given[0] > given[1]) & _ONE) - trust) >> 6
        np.subtract(_ONE, trust, out=self.trust[1])
        context = np.empty_like(self.base)
        np.multiply(ids, 40503, out=context[1])
        np.add(context[1], self.last * 30011, out=context[0])
        self.at = self.base + ((context >> 5) & (_PLACES - 1))
        self.last = ids


class _Shares:
    """Order 0: each id's part of the range, in proportion to its count and never nothing."""

    def __init__(self, counts: np.ndarray):
        self.bits = max(12, int(len(counts)).bit_length() + 3)
        whole = 1 << self.bits
        part = 1 + counts * (whole - len(counts)) // max(1, int(counts.sum()))
        part[np.argmax(part)] += whole - part.sum()
        self.part, self.start = part, np.cumsum(part) - part

    @cached_property
    def id_at(self) -> np.ndarray:
        """The id at each place of the range."""
        return np.repeat(np.arange(len(self.part)), self.part)


def _due(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Whether a range's first 16 bits are settled, or it is too small to go on."""
    return ((low ^ (low + span)) < _TOP) | (span < _LEAST)


def _normalised(low: np.ndarray, span: np.ndarray, shifted) -> None:
    """Shifts out 16 bits of every block whose range is settled or too small, until none is."""
    # Only a range below the top 16 bits can be settled.
    at = np.flatnonzero(span < _TOP)
    at = at[_due(low[at], span[at])]
    while len(at):
        lows, spans = low[at], span[at]
        settled = (lows ^ (lows + spans)) < _TOP
        spans = np.where(settled, spans, (~lows + _U(1)) & (_LEAST - _U(1)))
        shifted(at, lows >> _U(48))
        lows, spans = lows << _U(16), spans << _U(16)
        low[at], span[at] = lows, spans
        at = at[_due(lows, spans)]


def encode(ids: np.ndarray, block: int = 1024) -> bytes:
    """One segment: header, counts of the ids that occur, checksums, and the coded blocks."""
    block = max(1, min(block, len(ids)))
    names, places, counts = _counted(ids)
    blocks = -(-len(ids) // block)
    sums = np.array([zlib.crc32(ids[i : i + block].astype("<u4").tobytes()) for i in range(0, len(ids), block)], "<u4")
    words, lengths = np.empty(0, "<u2"), np.zeros(blocks, "<u4")
    if blocks:
        # The last block is filled up with its last id.
        table = np.pad(places.astype(np.int64), (0, blocks * block - len(ids)), "edge").reshape(blocks, block)
        shares = _Shares(counts)
        coded = [_encode_blocks(table[i : i + _LANES].T.copy(), shares) for i in range(0, blocks, _LANES)]
        words, lengths = map(np.concatenate, zip(*coded))
    tables = [zlib.compress(a.tobytes(), 1) for a in (names.astype("<u4"), counts.astype("<u4"))]
    sides = b"".join([*tables, sums.tobytes(), lengths.astype("<u4").tobytes()])
    header = _HEADER.pack(MAGIC, 0, len(ids), block, zlib.crc32(sides), len(tables[0]), len(tables[1]), len(words))
    return header + sides + words.tobytes()


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids that occur, the place of every id among them, and their counts."""
    if ids.max(initial=0) >= 1 << 24:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    place = np.cumsum(counts > 0, dtype=np.int32) - 1
    return np.flatnonzero(counts), place[ids], counts[counts > 0]


def _encode_blocks(table: np.ndarray, shares: _Shares) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit words of all blocks, one block after the other, and their numbers."""
    blocks = table.shape[1]
    low, span = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    model, bits = _Predictor(blocks), shares.bits
    lanes, words = [], []

    def shifted(at, out):
        lanes.append(at.astype(np.uint16))
        words.append(out.astype("<u2"))

    for ids in table:
        guesses, parts = model.predict()
        first, second = _mask((guesses == ids) & (parts > 0))
        known = parts[0] + parts[1]
        rest = _ONE - known
        # The range holds the first guess, then the second one, then all ids by their shares.
        start = _select(second, parts[0] << bits, (known << bits) + rest * shares.start.take(ids)) & ~first
        size = _select(second, parts[1] << bits, rest * shares.part.take(ids))
        size = _select(first, parts[0] << bits, size)
        unit = span >> _U(16 + bits)
        low += unit * start.view(_U)
        span = unit * size.view(_U)
        _normalised(low, span, shifted)
        model.learn(ids)
    # Two words name a number within each final range, whatever follows them.
    low += _U((1 << 32) - 1)
    for shift in (48, 32):
        shifted(np.arange(blocks), low >> _U(shift))
    lane = np.concatenate(lanes)
    order = np.argsort(lane, kind="stable")
    return np.concatenate(words)[order], np.bincount(lane, minlength=blocks)


def decode(data: memoryview, at: int = 0) -> tuple[np.ndarray, int]:
    """The ids of the segment that starts at ``at``, and where it ends. Raises BrokenBlock if a checksum is wrong."""
    magic, _, size, block, check, *lengths, total = _HEADER.unpack_from(data, at)
    if magic != MAGIC:
        raise BrokenBlock("not a segment of token ids")
    at += _HEADER.size
    blocks = -(-size // block)
    end = at + sum(lengths) + 8 * blocks
    if zlib.crc32(data[at:end]) != check:
        raise BrokenBlock("the segment's tables have changed")
    tables = []
    for length in lengths:
        tables.append(np.frombuffer(zlib.decompress(data[at : at + length]), "<u4"))
        at += length
    names, counts = tables
    sums = np.frombuffer(data, "<u4", blocks, at)
    words = np.frombuffer(data, "<u2", total, end)
    if not blocks:
        return names, end
    lengths = np.frombuffer(data, "<u4", blocks, at + 4 * blocks)
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    shares, padded = _Shares(counts.astype(np.int64)), words.astype(_U)
    groups = [_decode_blocks(padded, starts[i : i + _LANES], block, shares) for i in range(0, blocks, _LANES)]
    ids = names[np.concatenate([g.T.reshape(-1) for g in groups])[:size]]
    for n in range(blocks):
        if zlib.crc32(ids[n * block : (n + 1) * block].tobytes()) != sums[n]:
            raise BrokenBlock(f"block {n} has changed")
    return ids, end + 2 * total


def _decode_blocks(words: np.ndarray, place: np.ndarray, length: int, shares: _Shares) -> np.ndarray:
    """The order-0 places of the ids of blocks whose words start at ``place``: a line for each step."""
    blocks = len(place)
    low, span = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    code = np.zeros(blocks, _U)
    for _ in range(4):
        code = (code << _U(16)) | words.take(place, mode="clip")
        place = place + 1
    model, bits = _Predictor(blocks), shares.bits
    out = np.empty((length, blocks), np.int32)

    def shifted(at, _):
        code[at] = (code[at] << _U(16)) | words.take(place[at], mode="clip")
        place[at] += 1

    for step in range(length):
        guesses, parts = model.predict()
        known = parts[0] + parts[1]
        rest = _ONE - known
        unit = span >> _U(16 + bits)
        # Damaged words may lead beyond the range; the checksums tell in the end.
        value = np.minimum((code - low) // unit, _U((1 << (16 + bits)) - 1)).view(np.int64)
        high = value >> bits
        first, second = _mask(high < parts[0]), _mask(high < known)
        within = (value - (known << bits)).view(_U) // rest.view(_U)  # no matter for guessed ids
        ids = shares.id_at.take(within.view(np.int64), mode="clip")
        start = _select(second, parts[0] << bits, (known << bits) + rest * shares.start.take(ids)) & ~first
        size = _select(second, parts[1] << bits, rest * shares.part.take(ids))
        size = _select(first, parts[0] << bits, size)
        ids = _select(first, guesses[0], _select(second, guesses[1], ids))
        low += unit * start.view(_U)
        span = unit * size.view(_U)
        _normalised(low, span, shifted)
        model.learn(ids)
        out[step] = ids
    return out
