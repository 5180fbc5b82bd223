"""Word and word-window hashes of Arrow text columns, computed on whole batches.

A word is a run of characters other than the space and the five ASCII control characters
from tab to carriage return.  In UTF-8 those six bytes never occur inside another
character, so words can be found in the bytes of a column without decoding it.

Words and windows are hashed with polynomials modulo 2**64, whose prefix sums give the
hash of any range; a final mix spreads the result over all bits.  Two different words or
windows get the same hash with a probability of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the working arrays, whatever the length of a text.
BLOCK_BYTES = 1 << 20

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every input bit affects every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            grow = lambda b: np.cumprod(
                np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)])
            )
            self.up, self.down = grow(self.base), grow(self.inverse)
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)

# A random value per byte, so that similar words differ in all bits; the second table
# gives capital letters the values of small ones.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[SEPARATORS] = 0
_VALUES_LOWER = _VALUES.copy()
_VALUES_LOWER[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(
    data: np.ndarray, offsets: np.ndarray, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of each text's first word.

    ``lower`` hashes A-Z as a-z.  The second array has one entry more than there are
    texts, so text ``i`` owns ``hashes[first[i]:first[i + 1]]``.
    """
    values = _VALUES_LOWER if lower else _VALUES
    hashes, counts = [], np.zeros(len(offsets) - 1, dtype=np.int64)
    start, end = 0, len(data)
    while start < end:
        stop = min(start + BLOCK_BYTES, end)
        while stop < end:  # never cut a word: go on to the next separator
            gap = np.flatnonzero(SEPARATORS[data[stop : stop + BLOCK_BYTES]])
            if len(gap):
                stop += int(gap[0])
                break
            stop = min(stop + BLOCK_BYTES, end)
        block = data[start:stop]
        inside = ~SEPARATORS[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        lo, hi = np.searchsorted(offsets, [start, stop])
        edges = offsets[lo:hi] - start  # a text that starts here starts a word
        first[edges[edges < len(block)]] |= inside[edges[edges < len(block)]]
        at = np.flatnonzero(first)
        if len(at):
            up, down = _BYTES.upto(len(block))
            hashes.append(mix(np.add.reduceat(values[block] * up, at) * down[at]))
            owner = np.searchsorted(offsets, at + start, side="right") - 1
            counts += np.bincount(owner, minlength=len(counts))[: len(counts)]
        start = stop
    all_hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return all_hashes, np.concatenate([[0], np.cumsum(counts)])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words, by its first word's index."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORDS.upto(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up)])
    return mix((sums[width:] - sums[:-width]) * down[:n])


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word begins and ends in ``data``, in the order of ``hash_words``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SEPARATORS[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    touching = offsets[1:-1]  # where one text's last word runs into the next one's first
    touching = touching[inside[touching] & inside[touching + 1]]
    begins[touching] = ends[touching] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)
