"""Words of whole text columns as 64-bit hashes, computed column at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  A column of texts becomes one array of word hashes plus the
place where each text starts in it; no Python object is made per word.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_RANDOM = np.random.default_rng(20240607)
BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
LOWERED_VALUE = BYTE_VALUE.copy()
LOWERED_VALUE[65:91] = BYTE_VALUE[97:123]
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
BASE = 0x9E3779B97F4A7C15
STEPS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to n."""
    up = np.full(n + 1, BASE, np.uint64)
    down = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and the n + 1 places where texts start; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Places that cut the bytes into chunks of about CHUNK_BYTES without cutting a word."""
    ends, at = [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data):
            ahead = np.flatnonzero(~IN_WORD[data[end:end + CHUNK_BYTES]])
            border = offsets[np.searchsorted(offsets, end)]
            end = min(int(border), end + int(ahead[0]) if len(ahead) else min(end + CHUNK_BYTES, len(data)))
            if len(ahead) or end == border:
                break
        ends.append(end)
        at = end
    return ends


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the n + 1 places where each text's words start.

    With `lower`, the letters A-Z count as a-z.
    """
    data, offsets = text_bytes(texts)
    value = LOWERED_VALUE if lower else BYTE_VALUE
    hashes, starts, at = [], [], 0
    borders = np.unique(offsets)
    for end in chunk_ends(data, offsets):
        part = data[at:end]
        inside = IN_WORD[part]
        cuts = borders[np.searchsorted(borders, at):np.searchsorted(borders, end)] - at
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        begins[cuts] = inside[cuts]
        stops[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = powers(max(CHUNK_BYTES, 1 << int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value[part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` consecutive words; run i starts at word i."""
    out, done, power, level = None, 0, words, 0
    while True:
        if width >> level & 1:
            if out is None:
                out = power
            else:
                n = max(len(words) - done - (1 << level) + 1, 0)
                out = mix(out[:n] * STEPS[level] + power[done:done + n])
            done += 1 << level
        if done == width:
            return out[:max(len(words) - width + 1, 0)]
        n = max(len(power) - (1 << level), 0)
        power = mix(power[:n] * STEPS[32 + level] + power[1 << level:(1 << level) + n])
        level += 1


def whole_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(starts) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(starts[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return first + np.arange(len(owner)), owner
