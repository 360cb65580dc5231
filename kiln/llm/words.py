"""Words of a batch of texts as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing whole batches this way costs a few
nanoseconds a byte; no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(_BASE)
_TILE = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _TILE), _powers(pow(_BASE, -1, 1 << 64), _TILE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches the high bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(32))


class WordBatch:
    """Words of several texts, laid end to end.

    ``starts`` and ``ends`` are byte offsets into ``data``; text ``i`` owns
    words ``first[i]`` to ``first[i + 1]``. A null text has no words.
    """

    def __init__(self, texts: Iterable[str | None]):
        encoded = [(t or "").encode("utf-8") for t in texts]
        self.data = b"\n" + b"\n".join(encoded) + b"\n"
        raw = np.frombuffer(self.data, dtype=np.uint8)
        space = (raw == 32) | (raw - np.uint8(9) < 5)
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self._letters = raw[~space]
        text_starts = 1 + np.cumsum([0] + [len(e) + 1 for e in encoded], dtype=np.int64)
        self.first = np.searchsorted(self.starts, text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word: its bytes as digits of a number modulo 2**64, mixed.

        Running sums give every word's number at once; they are taken over
        tiles of whole words, so the tables of powers stay small.
        """
        ends = np.cumsum(self.ends - self.starts)
        begins = ends - (self.ends - self.starts)
        out, i = np.empty(len(ends), dtype=np.uint64), 0
        while i < len(ends):
            j = max(i + 1, int(np.searchsorted(ends, begins[i] + _TILE, side="right")))
            letters = self._letters[begins[i]:ends[j - 1]]
            up, down = (_UP, _DOWN) if len(letters) <= _TILE else (_powers(_BASE, len(letters)), _DOWN)
            sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((letters + np.uint64(1)) * up[:len(letters)])))
            at = begins[i:j] - begins[i]
            out[i:j] = (sums[ends[i:j] - begins[i]] - sums[at]) * down[at]
            i = j
        return mix(out)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries, by doubling."""
    if len(hashes) < length:
        return hashes[:0]
    power, width, result, done = hashes, 1, None, 0
    while True:
        if length & width:
            if result is None:
                result = power
            else:
                result = join(result, power, done)
            done += width
        if done == length:
            return result
        power, width = join(power, power, width), 2 * width


def join(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    """Hash of each left run followed by the right run that starts ``gap`` later."""
    n = max(0, min(len(left), len(right) - gap))
    return mix(left[:n] * _MULTIPLIER + right[gap:gap + n])


def pieces(rows: Iterator, size: int = 1 << 17) -> Iterator[tuple[list, list]]:
    """Group (key, text) pairs until their texts hold about ``size`` characters."""
    keys, texts, held = [], [], 0
    for key, text in rows:
        keys.append(key)
        texts.append(text)
        held += len(text or "") + 1
        if held >= size:
            yield keys, texts
            keys, texts, held = [], [], 0
    if keys:
        yield keys, texts
