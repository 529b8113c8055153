"""Adaptive range coder for token ids, many blocks side by side.

Three models predict the next id from what a block held so far:

* order 2: the id that last followed the same two ids,
* order 1: the id that last followed the same id,
* order 0: how often each band of the vocabulary was used.

How far each of the first two is trusted depends on how often both were right
lately: their joint record mixes the three into one distribution, and the range
coder codes the id with it. Encoder and decoder keep the same records, so no
table is stored.

Every block of ``BLOCK_IDS`` ids starts from nothing, has its own checksum and
can be read alone. All blocks of a batch advance together, one id at a time, as
numpy vectors.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
#: Remembered ids per order and block; a context's place is its hash.
SLOTS = 1024
#: First id of each vocabulary band. Public vocabularies number common tokens
#: first, so bands widen with the id; widths are powers of two.
BANDS = np.array([*range(0, 256, 32), *(2**k + q * 2**(k - 2) for k in range(8, 16) for q in range(4))], np.int32)
_N = len(BANDS)
#: Per band, and for "no band" behind them: the highest offset, and its bits.
_LAST = np.append(np.diff(BANDS, append=65536) - 1, 0).astype(np.int32)
_BITS = np.array([int(n).bit_length() for n in _LAST], np.uint64)
_BAND_OF = np.repeat(np.arange(_N), _LAST[:-1] + 1)
_STARTS = np.append(BANDS, 0).astype(np.int32)
#: Bands share 2**9 parts of the range, by their use up to the last renewal.
_SHARE_BITS, _SHARES, _RENEWAL = 9, 512, 64


class _Blocks:
    """What the blocks have seen, and the range coder's state."""

    def __init__(self, blocks: int):
        every = np.arange(blocks)
        self.first, self.record = every * SLOTS, every * 32
        self.seen = [np.zeros(blocks * SLOTS, np.int32) for _ in range(2)]  # id * 4 + trust, by order
        self.right = [np.full(blocks * 32, 2**14) for _ in range(2)]  # chance in 2**16, by order
        self.last, self.places = np.zeros(blocks, np.int32), [self.first, self.first]
        self.low, self.width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
        self.rows, self.parts = every * (_N + 1), every * _SHARES
        self.used, self.recent = np.ones((blocks, _N), np.int64), []
        self._share_out()

    def _share_out(self) -> None:
        """Divide the parts among the bands by use; each gets one at least."""
        share = 1 + self.used * (_SHARES - _N) // self.used.sum(axis=1, keepdims=True)
        share[np.arange(len(share)), self.used.argmax(axis=1)] += _SHARES - share.sum(axis=1)
        whole = np.full((len(share), 1), _SHARES)
        self.size = np.hstack([share, whole]).ravel().view(np.uint64)
        self.before = np.hstack([share.cumsum(axis=1) - share, 0 * whole]).ravel().view(np.uint64)
        self.band_at = np.repeat(np.tile(np.arange(_N, dtype=np.uint8), len(share)), share.ravel())

    def predict(self) -> None:
        """The two guesses, and where in 256 parts their shares end."""
        two, one = self.known = [s.take(p) for s, p in zip(self.seen, self.places, strict=True)]
        self.guess = two >> 2, one >> 2
        self.at = self.record + ((two & 3) << 3 | (one & 3) << 1 | (self.guess[0] == self.guess[1]))
        self.chance = [r.take(self.at) for r in self.right]
        self.end_two = 1 + (self.chance[0] * 240 >> 16)
        self.end_one = self.end_two + 1 + (self.chance[1] * (248 - self.end_two) >> 16)

    def narrow(self, before: np.ndarray, size: np.ndarray | int, bits: np.ndarray | int) -> None:
        """Shrink the ranges to [before, before + size) of 2**bits parts."""
        part = self.width >> bits
        self.low += part * before
        self.width = part * size

    def narrow_to_model(self, two: np.ndarray, one: np.ndarray) -> None:
        """Shrink to the share of order 2, order 1 or else order 0."""
        start = np.where(two, 0, np.where(one, self.end_two, self.end_one))
        end = np.where(two, self.end_two, np.where(one, self.end_one, 256))
        self.narrow(start.view(np.uint64), (end - start).view(np.uint64), 8)

    def narrow_to_band(self, band: np.ndarray) -> None:
        row = self.rows + band
        self.narrow(self.before.take(row), self.size.take(row), _SHARE_BITS)

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Blocks whose range got small, and their leading 32 bits, which are
        shifted out. A range across a boundary keeps its larger side."""
        ready = np.flatnonzero(self.width < 2**32)
        low, width = self.low.take(ready), self.width.take(ready)
        below = 2**32 - (low & 0xFFFFFFFF)
        above = np.where(width > below, width - below, 0)
        up = above > below
        low = np.where(up, low + below, low)
        self.low[ready] = low << 32
        self.width[ready] = np.where(up, above, np.minimum(width, below)) << 32
        return ready, low >> 32

    def learn(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        for right, chance, hit, asked in zip(self.right, self.chance, (two, one), (True, ~two), strict=True):
            right[self.at] = chance + ((hit * 65535 - chance) >> 4) * asked
        for seen, place, known, guess in zip(self.seen, self.places, self.known, self.guess, strict=True):
            trust = known & 3
            seen[place] = np.where(guess == ids, known + (trust < 3), np.where(trust > 0, known - 1, ids << 2))
        pair = self.last * 0x2C1B3C6D + ids * 0x297A2D39
        self.places = [self.first + ((pair >> 15) & (SLOTS - 1)), self.first + (ids & (SLOTS - 1))]
        self.last = ids
        self.recent.append(ids)
        if len(self.recent) == _RENEWAL:
            at = np.arange(len(ids)) * _N + _BAND_OF.take(np.stack(self.recent), mode="clip")
            self.used += np.bincount(at.ravel(), minlength=self.used.size).reshape(self.used.shape)
            self.recent = []
            self._share_out()


def encode(ids: np.ndarray) -> bytes:
    """Ids below 65,536 as coded blocks behind a table of their sizes."""
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, np.int32)
    padded[:len(ids)] = ids
    table = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS).T)
    state, every = _Blocks(blocks), np.arange(blocks)
    out, size = np.zeros((blocks, BLOCK_IDS + 2), np.uint32), np.zeros(blocks, np.int64)
    for now in table[:min(BLOCK_IDS, len(ids))]:
        state.predict()
        two, one = (guess == now for guess in state.guess)
        one &= ~two
        state.narrow_to_model(two, one)
        band = np.where(two | one, _N, _BAND_OF.take(now))
        state.narrow_to_band(band)
        state.narrow((now & _LAST.take(band)).astype(np.uint64), 1, _BITS.take(band))
        ready, words = state.settle()
        out[ready, size[ready]] = words
        size[ready] += 1
        state.learn(now, two, one)
    for shift in (32, 0):
        out[every, size] = (state.low >> shift) & 0xFFFFFFFF
        size += 1
    held = np.minimum(BLOCK_IDS, len(ids) - every * BLOCK_IDS)
    check = [zlib.crc32(padded[b * BLOCK_IDS:][:n].astype("<u2").tobytes()) for b, n in enumerate(held)]
    head = np.stack([held, size, np.array(check, np.int64)], axis=1) if blocks else np.zeros((0, 3))
    return np.array([blocks], "<u4").tobytes() + head.astype("<u4").tobytes() + b"".join(
        out[b, :n].astype("<u4").tobytes() for b, n in enumerate(size))


def decode(coded: bytes) -> np.ndarray:
    """The ids that ``encode`` was given. A damaged block raises ValueError."""
    blocks = int(np.frombuffer(coded, "<u4", 1)[0])
    held, size, check = np.frombuffer(coded, "<u4", 3 * blocks, 4).reshape(blocks, 3).astype(np.int64).T
    words = np.append(np.frombuffer(coded, "<u4", offset=4 + 12 * blocks), 0).astype(np.uint64)
    at, end = np.cumsum(size) - size, len(words) - 1
    state = _Blocks(blocks)
    code = words[at] << 32 | words[np.minimum(at + 1, end)]
    at += 2

    def part(bits: np.ndarray | int, last: np.ndarray | int) -> np.ndarray:
        """In which of 2**bits parts of its range each code lies."""
        return np.minimum((code - state.low) // np.maximum(state.width >> bits, 1), last).view(np.int64)

    table = np.zeros((BLOCK_IDS, blocks), np.int32)
    for i in range(int(held.max(initial=0))):
        state.predict()
        place = part(8, 255)
        two, other = place < state.end_two, place >= state.end_one
        one = ~(two | other)
        state.narrow_to_model(two, one)
        band = np.where(other, state.band_at.take(state.parts + part(_SHARE_BITS, _SHARES - 1)), _N)
        state.narrow_to_band(band)
        bits = _BITS.take(band)
        offset = part(bits, _LAST.take(band).astype(np.uint64))
        state.narrow(offset.view(np.uint64), 1, bits)
        now = np.where(two, state.guess[0], np.where(one, state.guess[1], _STARTS.take(band) + offset.astype(np.int32)))
        ready, _ = state.settle()
        code[ready] = code[ready] << 32 | words[np.minimum(at[ready], end)]
        at[ready] += 1
        state.learn(now, two, one)
        table[i] = now
    ids = np.ascontiguousarray(table.T)
    for b, n in enumerate(held):
        if zlib.crc32(ids[b, :n].astype("<u2").tobytes()) != check[b]:
            raise ValueError(f"block {b} is damaged")
    return ids[np.arange(BLOCK_IDS) < held[:, None]].astype(np.uint16)
