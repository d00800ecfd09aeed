"""Word and shingle hashes of whole Arrow text columns.

Words are runs of bytes other than ASCII white space, with A-Z read as a-z.
Hashing works on all bytes of a slice of texts at once, so a text costs a few
passes over its bytes rather than Python work for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240107)
# A random odd number for each byte, the same for both cases of a letter.
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def text_slices(texts: pa.Array, slice_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``slice_bytes``: the
    first row, the bytes, and where each text starts and the last one ends.
    Nulls read as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    buffers = texts.buffers()
    ends = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + slice_bytes, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a slice, and where each text's words start
    (and the last one's end) among them."""
    solid = ~_IS_SPACE[data]
    before = np.empty(len(data), bool)
    before[1:] = solid[:-1]
    before[starts[:-1][starts[:-1] < len(data)]] = False
    firsts = np.flatnonzero(solid & ~before)
    if not len(firsts):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    place = np.flatnonzero(solid)
    heads = np.searchsorted(place, firsts)
    lengths = np.diff(np.append(heads, len(place)))
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    within = np.arange(len(place)) - np.repeat(heads, lengths)
    hashes = mix(np.add.reduceat(_BYTE[data[place]] * powers[within], heads))
    return hashes, np.searchsorted(firsts, starts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``size`` words of one text;
    a shorter text that has words is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _PLACE[k % len(_PLACE)] + np.uint64(k)
    return np.unique(mix(total))
