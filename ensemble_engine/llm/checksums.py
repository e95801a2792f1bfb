"""CRC-32C of many byte strings at once, as record files carry it."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bytes that one lane of the computation covers.
LANE = 256


def _after_zeros(state: np.ndarray, count: int) -> np.ndarray:
    table = _byte_table()
    for _ in range(count):
        state = table[state & 255] ^ (state >> 8)
    return state


@cache
def _byte_table() -> np.ndarray:
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ np.uint32(0x82F63B78), state >> 1)
    return state


@cache
def _pair_table() -> np.ndarray:
    """The state after two bytes, for each value of its lower half."""
    return _after_zeros(np.arange(1 << 16, dtype=np.uint32), 2)


@cache
def _lane_tables() -> np.ndarray:
    """What a lane of zero bytes makes of each value of each of the state's four bytes."""
    values = np.arange(256, dtype=np.uint32)
    return np.stack([_after_zeros(values << np.uint32(8 * i), LANE) for i in range(4)])


def crc32c(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32C of consecutive pieces of `data` (bytes), which end at `ends`. Each piece has
    four bytes or more."""
    sizes = np.diff(ends, prepend=0)
    lanes = -(-sizes // LANE)
    last = np.cumsum(lanes)
    padded = np.zeros(int(last[-1]) * LANE, np.uint8)  # zeros go before a piece's first byte
    first = last * LANE - sizes
    for to, start, end in zip(first.tolist(), (ends - sizes).tolist(), ends.tolist(), strict=True):
        padded[to:to + end - start] = data[start:end]
    padded[(first[:, None] + np.arange(4)).ravel()] ^= 255
    columns = np.ascontiguousarray(padded.view("<u2").reshape(-1, LANE // 2).T)
    table, state = _pair_table(), np.zeros(len(padded) // LANE, np.uint32)
    for column in columns:
        low = state.astype(np.uint16)
        low ^= column
        state >>= 16
        state ^= table.take(low)
    t, out = _lane_tables(), np.zeros(len(sizes), np.uint32)
    start = last - lanes
    order = np.argsort(-lanes, kind="stable")
    open_pieces = np.searchsorted(-lanes[order], -np.arange(int(lanes.max())), "left")
    for step, count in enumerate(open_pieces):
        at = order[:count]
        c = out[at]
        out[at] = (t[0][c & 255] ^ t[1][c >> 8 & 255] ^ t[2][c >> 16 & 255] ^ t[3][c >> 24]
                   ^ state[start[at] + step])
    return ~out


def masked(crc: np.ndarray) -> np.ndarray:
    """A checksum in the rotated form in which record files store it."""
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)
