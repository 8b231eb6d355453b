"""Word shingles as sorted arrays of 64-bit hashes, computed with numpy over
whole Arrow string buffers.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; A-Z are lower-cased first. A document's set holds one hash
per distinct run of ``width`` words. A text with fewer words has one shingle,
the whole sequence; a null text or one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes (one longer text goes alone).
CHUNK_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking value per byte, equal for both cases of a letter."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_BYTE = _byte_values()
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[str, np.ndarray] = {}


def power(name: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base ("up") or of its inverse ("down")."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES), _BASE if name == "up" else _BASE_INVERSE, dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 8 * CHUNK_BYTES:
            _powers[name] = have
    return have[:n]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data`` and the number of words before each text;
    ``starts`` holds where each text begins."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    letter = ~_IS_SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    inner = starts[(starts > 0) & (starts < n)]
    first[inner] = letter[inner]
    begin = np.flatnonzero(first)
    if not len(begin):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    # Polynomial hash of a span from prefix sums, all modulo 2**64. Spaces add
    # nothing, so a word's span may run up to the next word's beginning.
    value = np.where(letter, _BYTE[data], np.uint64(0)) * power("up", n)
    sums = np.add.reduceat(value, begin)
    hashes = mix(sums * power("down", n)[begin])
    return hashes, np.searchsorted(begin, starts)


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    words, before = word_hashes(data, offsets[:-1])
    bounds = np.append(before, len(words))
    padded = np.append(words, np.zeros(width, np.uint64))
    runs = np.zeros(len(words), np.uint64)
    factor = np.uint64(1)
    for k in range(width):
        factor = factor * _BASE_INVERSE + np.uint64(2 * k)
        runs += padded[k : k + len(words)] * (factor | np.uint64(1))
    runs = mix(runs)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= width:
            yield np.unique(runs[lo : hi - width + 1])
        elif hi > lo:
            one = np.uint64(hi - lo)
            for w in words[lo:hi]:
                one = mix(np.array([one * _BASE + w], np.uint64))[0]
            yield np.array([one], np.uint64)
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    with np.errstate(over="ignore"):
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
            end = min(end, len(texts))
            yield from _sets(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], width)
            at = end
