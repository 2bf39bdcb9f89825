"""Vectorised sequence helpers: symbols of texts, window digests, word positions.

Texts are handled in chunks of bounded size: the texts of a chunk are laid end
to end, and NumPy works on the whole chunk at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U = np.uint64
CHUNK_BYTES = 1 << 20
_BASE = 0x5851F42D4C957F2D
_powers = {"up": np.ones(1, U), "down": np.ones(1, U)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that digests of structured text spread evenly."""
    x = x * U(0x9E3779B97F4A7C15)
    x ^= x >> U(32)
    x *= U(0xD6E8FEB86659FD93)
    x ^= x >> U(29)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, U)
            steps[0] = 1
            _powers[key] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


class Digests:
    """64-bit digests of any stretch of a symbol array in constant time each."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = powers(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, U)
        np.cumsum(symbols * up[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start]).view(np.int64)


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Slices of ``texts`` of about ``limit`` bytes; a longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def layout(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive stretches of the given lengths, with the total at the end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int64)


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One symbol per 8 consecutive bytes of a text, and the offset of each text's symbols.

    A text of n bytes has max(n - 7, 0) symbols, and two windows of m bytes are
    equal exactly if their m - 7 symbols are.
    """
    joined = b"".join(texts) + bytes(8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    grams = np.ndarray((len(joined) - 8,), "<u8", buffer=joined, strides=(1,)).astype(U)
    at = layout(sizes)
    counts = np.maximum(sizes - 7, 0)
    inside = np.ones(len(grams), bool)
    for k in range(1, 8):
        tail = at[1:] - k
        inside[tail[tail >= at[:-1]]] = False
    return mix(grams[inside]), layout(counts)


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_bounds(joined: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in texts laid end to end, and each text's first word.

    A word is a longest run of bytes other than space and the five ASCII
    line and tab controls; ``at`` holds the offsets of the texts.
    """
    solid = ~SPACE[joined]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(joined))]
    first[edge] = solid[edge]
    last[edge - 1] = solid[edge - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One symbol per word, and the offset of each text's words."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, at = word_bounds(joined, layout(np.fromiter(map(len, texts), np.int64, len(texts))))
    digests = Digests(mix(joined.astype(U) + U(1)))
    return mix(digests.of(starts, ends).view(U) + (ends - starts).astype(U)), at


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value among ``width`` values from each position on, leftmost first.

    Comparison uses the upper 32 bits of each value; stretches that run past
    the end see only what is there.
    """
    n = len(values)
    size = (-(-n // width) + 1) * width
    keyed = np.full(size, np.iinfo(U).max, U)
    keyed[:n] = (values & U(0xFFFFFFFF00000000)) | np.arange(n, dtype=U)
    rows = keyed.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & U(0xFFFFFFFF)).astype(np.int64)


def shingle_bounds(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word shingles of ``texts``, with the words of a text joined by single spaces.

    Returns the joined bytes, start and length of each shingle, and the offset
    of each text's shingles. A text of fewer words is one shingle of all of them.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, at = word_bounds(joined, layout(np.fromiter(map(len, texts), np.int64, len(texts))))
    keep = ~SPACE[joined]
    gap = ends[(ends < len(joined))]
    gap = gap[SPACE[joined[gap]]]
    keep[gap] = True
    place = layout(keep)
    plain = joined[keep]
    plain[place[gap]] = 0x20
    words = np.diff(at)
    counts = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    offsets = layout(counts)
    text = np.repeat(np.arange(len(texts)), counts)
    first = at[text] + np.arange(len(text)) - offsets[text]
    last = np.minimum(first + size, at[text + 1]) - 1
    begin = place[starts[first]]
    return plain, begin, place[ends[last] - 1] + 1 - begin, offsets


P1, P2, P3, P4, P5 = (U(x) for x in (11400714785074694791, 14029467366897019727, 1609587929392839161,
                                     9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << U(bits)) | (x >> U(64 - bits))


def xxh64(data: np.ndarray, start: np.ndarray, length: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many stretches of ``data`` at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    four = np.ndarray((len(data) + 1,), "<u4", buffer=padded, strides=(1,))
    seed = np.full(1, seed, U)
    at, left = start.copy(), length.copy()
    out = np.full(len(start), seed + P5, U)
    wide = np.flatnonzero(length >= 32)
    if len(wide):
        lanes = [np.repeat(seed + x, len(wide)) for x in (P1 + P2, P2, U(0), np.zeros(1, U) - P1)]
        live = np.arange(len(wide))
        while len(live):
            where = at[wide[live]]
            for k, lane in enumerate(lanes):
                lane[live] = _turn(lane[live] + eight[where + 8 * k] * P2, 31) * P1
            at[wide[live]] += 32
            left[wide[live]] -= 32
            live = live[left[wide[live]] >= 32]
        total = sum(_turn(lane, r) for lane, r in zip(lanes, (1, 7, 12, 18), strict=True))
        for lane in lanes:
            total = (total ^ (_turn(lane * P2, 31) * P1)) * P1 + P4
        out[wide] = total
    out += length.astype(U)
    for size in (8, 4, 1):
        live = np.flatnonzero(left >= size)
        while len(live):
            where = at[live]
            if size == 8:
                out[live] = _turn(out[live] ^ (_turn(eight[where] * P2, 31) * P1), 27) * P1 + P4
            elif size == 4:
                out[live] = _turn(out[live] ^ (four[where].astype(U) * P1), 23) * P2 + P3
            else:
                out[live] = _turn(out[live] ^ (padded[where].astype(U) * P5), 11) * P1
            at[live] += size
            left[live] -= size
            live = live[left[live] >= size]
    out = (out ^ (out >> U(33))) * P2
    out = (out ^ (out >> U(29))) * P3
    return out ^ (out >> U(32))
