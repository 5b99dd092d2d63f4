"""Word n-gram (shingle) sets of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

WINDOW = 1 << 20
_U = np.uint64
_SPACES = [0x20, *range(0x09, 0x0E)]
_SPLIT = np.isin(np.arange(256), _SPACES)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def spread(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    return _mix(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(seed)) | _U(1)


def _byte_values() -> np.ndarray:
    values = spread(256, 11)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTES = _byte_values()


_TABLES: dict[int, np.ndarray] = {}


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64, and of its inverse."""
    if n not in _TABLES:
        base = 0x5851F42D4C957F2D
        steps = np.repeat(np.array([[base], [pow(base, -1, 1 << 64)]], dtype=_U), n, axis=1)
        steps[:, 0] = 1
        _TABLES[n] = np.multiply.accumulate(steps, axis=1)
    return _TABLES[n]


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of one stretch of UTF-8 bytes, A-Z lower-cased."""
    inside = np.concatenate([[False], ~_SPLIT[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    room = max(WINDOW * 2, 1 << int(len(data)).bit_length())
    power, inverse = _powers(room)
    total = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTES[data] * power[:len(data)], out=total[1:])
    return starts, _mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words end."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(r) + 1 for r in raw])
    starts, hashes, at = [], [], 0
    while at < len(data):
        stop = min(at + WINDOW, len(data))
        while not _SPLIT[data[stop - 1]]:  # go on to the end of the word
            ahead = np.flatnonzero(_SPLIT[data[stop:stop + WINDOW]])
            stop = stop + int(ahead[0]) + 1 if len(ahead) else min(stop + WINDOW, len(data))
        found, values = _words(data[at:stop])
        starts.append(found + at)
        hashes.append(values)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text its distinct ``words``-word shingles as ascending hashes.

    Words are runs without blank, tab or line-break characters; A-Z count as
    a-z. A text of fewer words is one shingle; without words the set is empty.
    """
    if not texts:
        return []
    hashes, ends = word_hashes(texts)
    factors = spread(words, 29)
    grams = np.zeros(max(0, len(hashes) - words + 1), dtype=_U)
    for i in range(words):
        grams += hashes[i:i + len(grams)] * factors[i]
    grams = _mix(grams)
    sets, start = [], 0
    for end in ends.tolist():
        count = end - start
        if count >= words:
            sets.append(np.unique(grams[start:end - words + 1]))
        elif count:
            own = hashes[start:end] * factors[:count]
            sets.append(_mix(own.sum(dtype=_U, keepdims=True) + _U(count)))
        else:
            sets.append(np.empty(0, dtype=_U))
        start = end
    return sets
