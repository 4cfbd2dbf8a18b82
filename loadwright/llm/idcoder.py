"""Compression of token ids by context mixing and range coding.

Three predictions are mixed for every id: the id last seen after the same two ids
(order 2), the one last seen after the same id (order 1), and the id frequencies of
the segment (order 0).  The weights of the first two follow how often such
predictions held so far in the block.  The mixture drives a carry-less range coder.

A segment is cut into blocks that start with fresh state, so each is decodable on its
own.  All blocks of a segment advance together, one id per step, as lanes of numpy
arrays; a block carries the CRC-32 of its ids, which decoding verifies.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Bits of an order-0 frequency, of a mixing weight, and of their product.
FREQUENCY_BITS, WEIGHT_BITS = 17, 12
TOTAL_BITS = np.uint64(FREQUENCY_BITS + WEIGHT_BITS)
BOTTOM, WORD, ONE = np.uint64((1 << 32) - 1), np.uint64(32), np.uint64(1)
NONE = np.zeros((2, 0), dtype=np.uint64)
#: Slots of the order-1 and order-2 contexts of a block.
SLOTS_1, SLOTS_2 = 1 << 11, 1 << 12
MIN_BLOCK, MAX_BLOCK = 1 << 10, 1 << 13


class Corrupt(ValueError):
    """A block's ids do not match its checksum."""


@dataclass
class Segment:
    """Compressed ids: order-0 counts, then per block its 32-bit word count and checksum, then all words."""

    n_ids: int
    block_ids: int
    symbols: bytes
    frequencies: bytes
    block_words: bytes
    block_crc32: bytes
    words: bytes


def order0_frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, at least 1 each, scaled to sum to 2**FREQUENCY_BITS."""
    symbols, counts = np.unique(ids, return_counts=True)
    total = 1 << FREQUENCY_BITS
    if len(symbols) > total // 2:
        raise ValueError(f"at most {total // 2} distinct ids can be coded in a segment")
    scaled = 1 + counts * (total - len(symbols)) // counts.sum()
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


class Predictor:
    """The adaptive state of all blocks of a segment: the last id per context, and how often such guesses held.

    A context's entry is `id * 8 + n`, n being the number of times in a row that its id came again (7 at most).
    """

    def __init__(self, lanes: int):
        self.lane_1 = np.arange(lanes) * SLOTS_1
        self.lane_2 = np.arange(lanes) * SLOTS_2
        self.lane_trust = np.arange(lanes) * 8
        self.seen_1 = np.full(lanes * SLOTS_1, -8, dtype=np.int32)
        self.seen_2 = np.full(lanes * SLOTS_2, -8, dtype=np.int32)
        start = np.array([16, 400, 800, 1200, 1600, 2000, 2400, 2800], dtype=np.int64)
        self.trust_1, self.trust_2 = np.tile(start, lanes), np.tile(start, lanes)
        self.last = self.before = np.zeros(lanes, dtype=np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 and order-1 ids, order 2's weight, and the weight of both, out of 2**WEIGHT_BITS."""
        self.at_1 = self.lane_1 + (self.last & (SLOTS_1 - 1))
        self.at_2 = self.lane_2 + ((self.last * 0x9E5 + self.before * 0x6B43) >> 3 & (SLOTS_2 - 1))
        self.entry_1, self.entry_2 = self.seen_1.take(self.at_1), self.seen_2.take(self.at_2)
        self.mix_1 = self.lane_trust + (self.entry_1 & 7)
        self.mix_2 = self.lane_trust + (self.entry_2 & 7)
        self.old_1, self.old_2 = self.trust_1.take(self.mix_1), self.trust_2.take(self.mix_2)
        self.guess_1, self.guess_2 = self.entry_1 >> 3, self.entry_2 >> 3
        both = self.old_2 + (self.old_1 * ((1 << WEIGHT_BITS) - self.old_2) >> WEIGHT_BITS)
        return self.guess_2, self.guess_1, self.old_2, both

    def update(self, ids: np.ndarray) -> None:
        fresh = ids << 3
        for guess, entry, at, mix, seen, old, trust in (
            (self.guess_1, self.entry_1, self.at_1, self.mix_1, self.seen_1, self.old_1, self.trust_1),
            (self.guess_2, self.entry_2, self.at_2, self.mix_2, self.seen_2, self.old_2, self.trust_2),
        ):
            held = guess == ids
            trust[mix] = old + ((held * 3840 + 16 - old) >> 5)
            seen[at] = fresh + held * np.minimum((entry & 7) + 1, 7)
        self.before, self.last = self.last, ids


def _narrow(width: np.ndarray, low: np.ndarray, start: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Narrow the coder's intervals; the lanes that must then pass on a 32-bit word.

    An interval that straddles a word boundary gives up its part beyond it.
    """
    low += start.view(np.uint64) * width
    width *= share.view(np.uint64)
    move = np.flatnonzero(width <= BOTTOM)
    if len(move):
        at, size = low[move], width[move]
        low[move], width[move] = at << WORD, np.where((at ^ (at + size - ONE)) <= BOTTOM, size, -at & BOTTOM) << WORD
        return np.stack([move.view(np.uint64), at >> WORD])
    return NONE


def _blocks(ids: np.ndarray, block: int) -> list[int]:
    return [zlib.crc32(ids[i : i + block].astype("<u4").tobytes()) for i in range(0, len(ids), block)]


def _interval(is_2, is_1, weight_2, both, start_0, share_0) -> tuple[np.ndarray, np.ndarray]:
    """Start and width of an id's share of the mixture: order 2 comes first, then order 1, then order 0."""
    rest = (1 << WEIGHT_BITS) - both
    start = np.where(is_2, 0, np.where(is_1, weight_2 << FREQUENCY_BITS, (both << FREQUENCY_BITS) + start_0 * rest))
    share = np.where(is_2, weight_2 << FREQUENCY_BITS, np.where(is_1, (both - weight_2) << FREQUENCY_BITS, share_0 * rest))
    return start, share


def compress(ids: np.ndarray) -> Segment:
    """Compress a run of ids; an empty run gives an empty segment."""
    if not len(ids):
        return Segment(0, MIN_BLOCK, b"", b"", b"", b"", b"")
    block = int(np.clip(len(ids) // 512, MIN_BLOCK, MAX_BLOCK))
    lanes = -(-len(ids) // block)
    symbols, frequencies = order0_frequencies(ids)
    place = np.zeros(int(symbols[-1]) + 1, dtype=np.int64)
    place[symbols] = np.arange(len(symbols))
    starts = np.cumsum(frequencies, dtype=np.int64) - frequencies
    padded = np.full(lanes * block, symbols[0], dtype=np.int64)
    padded[: len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(lanes, block).T)
    model = Predictor(lanes)
    low, width = np.zeros(lanes, dtype=np.uint64), np.full(lanes, (1 << 64) - 1, dtype=np.uint64)
    out, filled = np.zeros((lanes, block + 8), dtype="<u4"), np.zeros(lanes, dtype=np.int64)
    starts_of, shares_of = starts[place[padded]].reshape(lanes, block).T.copy(), frequencies.astype(np.int64)[place[padded]].reshape(lanes, block).T.copy()
    for now, start_0, share_0 in zip(steps, starts_of, shares_of, strict=True):
        guess_2, guess_1, weight_2, both = model.predict()
        start, share = _interval(guess_2 == now, guess_1 == now, weight_2, both, start_0, share_0)
        width >>= TOTAL_BITS
        move, word = _narrow(width, low, start, share)
        if len(move):
            move = move.view(np.int64)
            out[move, filled[move]] = word
            filled[move] += 1
        model.update(now)
    for _ in range(2):
        out[np.arange(lanes), filled] = low >> WORD
        low <<= WORD
        filled += 1
    words = out[np.arange(out.shape[1]) < filled[:, None]]
    return Segment(len(ids), block, symbols.tobytes(), frequencies.tobytes(), filled.astype("<u4").tobytes(), np.array(_blocks(ids, block), dtype="<u4").tobytes(), words.tobytes())


def decompress(segment: Segment) -> np.ndarray:
    """The ids of a segment; raises Corrupt where a block fails its checksum."""
    if not segment.n_ids:
        return np.zeros(0, dtype="<u4")
    symbols, frequencies = np.frombuffer(segment.symbols, dtype="<u4").astype(np.int64), np.frombuffer(segment.frequencies, dtype="<u4").astype(np.int64)
    starts = np.cumsum(frequencies) - frequencies
    slots = np.repeat(np.arange(len(symbols)), frequencies)
    filled = np.frombuffer(segment.block_words, dtype="<u4").astype(np.int64)
    lanes, block = len(filled), segment.block_ids
    words = np.append(np.frombuffer(segment.words, dtype="<u4"), np.zeros(8, dtype="<u4")).astype(np.uint64)
    next_word = np.cumsum(filled) - filled
    model = Predictor(lanes)
    low, width, code = np.zeros(lanes, dtype=np.uint64), np.full(lanes, (1 << 64) - 1, dtype=np.uint64), np.zeros(lanes, dtype=np.uint64)
    for _ in range(2):
        code = code << WORD | words[next_word]
        next_word += 1
    steps = np.zeros((block, lanes), dtype="<u4")
    for step in steps:
        guess_2, guess_1, weight_2, both = model.predict()
        width >>= TOTAL_BITS
        value = ((code - low) // width).view(np.int64)
        at = slots.take((value - (both << FREQUENCY_BITS)) // ((1 << WEIGHT_BITS) - both), mode="clip")
        is_2, is_1 = value < weight_2 << FREQUENCY_BITS, value < both << FREQUENCY_BITS
        now = np.where(is_2, guess_2, np.where(is_1, guess_1, symbols.take(at)))
        start, share = _interval(is_2, is_1, weight_2, both, starts.take(at), frequencies.take(at))
        move, _ = _narrow(width, low, start, share)
        if len(move):
            move = move.view(np.int64)
            code[move] = code[move] << WORD | words.take(next_word[move], mode="clip")
            next_word[move] += 1
        model.update(now)
        step[:] = now
    ids = steps.T.reshape(-1)[: segment.n_ids]
    expected = np.frombuffer(segment.block_crc32, dtype="<u4").tolist()
    for i, (found, wanted) in enumerate(zip(_blocks(ids, block), expected, strict=True)):
        if found != wanted:
            raise Corrupt(f"block {i} does not match its checksum")
    return ids
