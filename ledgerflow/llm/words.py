"""Words of many texts at once, as numpy arrays over the texts' bytes.

A word is a run of bytes other than space and the control characters tab to carriage return. UTF-8
never uses those bytes inside a longer character, so no decoding is needed. Hashes are polynomial
(Rabin-Karp) sums modulo 2**64 and depend only on the bytes, so they agree between workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are tokenised in one go; a longer text is taken alone.
SLICE_BYTES = 2 << 20
#: Bytes for which prefix sums are held at a time while words are hashed.
HASH_BYTES = 1 << 18

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown when longer texts come."""

    base: int

    def __post_init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, factor in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


BYTE_POWERS = Powers(0x9E3779B97F4A7C15)
WORD_POWERS = Powers(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each of some consecutive byte ranges."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(out):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BYTES, "right")))
        part = data[base : ends[last - 1]]
        up, down = BYTE_POWERS.get(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[:-1], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(out)


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data`` and the index of each word's text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return range_hashes(self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Rabin-Karp hash of the ``size`` words from each word on, and whether one text holds them."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        up, down = WORD_POWERS.get(len(hashes) + 1)
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[:-1], out=sums[1:])
        return mix((sums[size:] - sums[:-size]) * down[:n]), self.text[:n] == self.text[size - 1 :]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and their offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)), offsets


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts between the given offsets; positions count from the first offset."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def word_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Words]]:
    """Words of the texts in slices of bounded size, each with the index of its first text."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, split_words(data, offsets[first : last + 1])
        first = last
