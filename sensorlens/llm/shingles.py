"""Word shingles of texts as 64-bit hashes, computed for whole texts with array operations."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_229)
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

#: Upper case to lower case (A-Z only); the six white-space bytes to a space.
_FOLD = bytes(32 if b in b" \t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bytes hashed at a time; a longer word is still hashed whole.
_BLOCK = 1 << 19


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers that spreads every input bit over the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of texts; equal words get equal hashes wherever they stand.

    ``breaks`` are further bytes that end a word, as white space does.
    """

    def __init__(self, breaks: bytes = b""):
        self.fold = bytes(32 if b in breaks else _FOLD[b] for b in range(256))
        self.up, self.down = _powers(_BASE, _BLOCK), _powers(_BASE_INVERSE, _BLOCK)

    def _block(self, raw: bytes, letters: int | None) -> np.ndarray:
        data = np.frombuffer(raw, np.uint8)
        if len(data) + 1 > len(self.up):
            self.up, self.down = _powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1)
        inside = np.concatenate([[False], data != 32, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if letters:
            ends = np.minimum(ends, starts + letters)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * self.up[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def words(self, text: str | None, letters: int | None = None) -> np.ndarray:
        """One hash per word of the text, in order; A-Z count as lower case. With ``letters``,
        only so many bytes of each word count."""
        raw = (text or "").encode("utf-8", "surrogatepass").translate(self.fold)
        if len(raw) < _BLOCK:
            return self._block(raw, letters)
        parts, start = [], 0
        while start < len(raw):
            stop = raw.find(b" ", start + _BLOCK - 1)
            stop = len(raw) if stop < 0 else stop
            parts.append(self._block(raw[start:stop], letters))
            start = stop
        return np.concatenate(parts)

    def shingles(self, text: str | None, width: int) -> np.ndarray:
        """The distinct shingles of ``width`` words, sorted. A text with fewer words has its
        whole sequence as its only shingle; one without words has none."""
        words = self.words(text)
        if not len(words):
            return words
        width = min(width, len(words))
        out = np.full(len(words) - width + 1, width, dtype=np.uint64)
        for n in range(width):
            out = mixed(out * _BASE + words[n:len(words) - width + 1 + n])
        return np.unique(out)
