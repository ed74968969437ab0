"""Sets of hashed word shingles, made for whole Arrow batches of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, another one for each seed."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(256, dtype=np.uint64), 1)


def _places(words: int) -> np.ndarray:
    return mix(np.arange(words, dtype=np.uint64), 2) | np.uint64(1)


def _word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word; text i is ``data[edges[i]:edges[i + 1]]``."""
    visible = ~_SPACE[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    firsts = edges[:-1][edges[:-1] < len(data)]
    begins[firsts] = visible[firsts]
    at = np.flatnonzero(visible)
    starts = np.flatnonzero(begins[at])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(at)))
    place = np.arange(len(at)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    hashes = np.add.reduceat(_CODES[_LOWER[data[at]]] * powers[place], starts)
    return mix(hashes), np.searchsorted(edges, at[starts], side="right") - 1


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``length`` words.

    Words are runs of non-white-space, A-Z in lower case. A text of fewer words is one
    shingle; NULL and texts without words have none. Equal shingles have equal
    64-bit hashes; different ones share a hash with a chance of about 1 in 2**64.
    """
    places = _places(length)
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]) \
        if len(texts) else np.zeros(0, np.int64)
    first = 0
    while first < len(texts):
        n = max(1, int(np.searchsorted(np.cumsum(sizes[first:first + 4096]), CHUNK_BYTES)))
        part = texts.slice(first, n)
        edges = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
        words, owner = _word_hashes(data, edges - edges[0])
        limits = np.searchsorted(owner, np.arange(len(part) + 1))
        full = np.zeros(max(len(words) - length + 1, 0), np.uint64)
        for k, factor in enumerate(places):
            full += words[k:k + len(full)] * factor
        full = mix(full)
        for a, b in zip(limits[:-1], limits[1:]):
            if b - a >= length:
                found = np.sort(full[a:b - length + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                yield mix(np.array([(words[a:b] * places[:b - a]).sum()]), int(b - a))
            else:
                yield words[:0]
        first += len(part)
