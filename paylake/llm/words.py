"""Words of whole Arrow text columns, split and hashed with numpy instead of a Python loop per word.

A word is a run of UTF-8 bytes without ASCII white space (blank, tab, line feed, vertical tab,
form feed, carriage return). Those bytes never occur inside a multi-byte character, so splitting
the bytes splits the characters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words as a regular expression, for expressions that run in the JVM.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text hashed at a time, unless one document is longer.
CHUNK = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, kept as far as they were needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_IN_WORD = Powers(0x9E3779B97F4A7C15)
_IN_WINDOW = Powers(0xC2B2AE3D27D4EB4F)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of each ``values[start:end]``, from one prefix sum."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * down[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * up[starts])


def chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[pa.Array]:
    """Consecutive slices of a text column of about ``size`` bytes, at least one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(at, stop - at)
        at = stop


def split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a text column, first and end byte of each word, and each row's first word.

    The last array has one entry more than the column has rows. A null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    offsets, first = offsets - offsets[0], int(offsets[0])
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[first : first + offsets[-1]] if data else np.zeros(0, np.uint8)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    letter = np.zeros(len(data) + 2, dtype=bool)
    letter[1:-1] = ~_SPACE[data]
    starts = np.flatnonzero(letter[1:-1] & (edge[:-1] | ~letter[:-2]))
    ends = np.flatnonzero(letter[1:-1] & (edge[1:] | ~letter[2:])) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of a text column, and each row's first word (one entry more than rows)."""
    data, starts, ends, rows = split(texts)
    return range_hashes(_BYTE[data], starts, ends, _IN_WORD), rows


def windows(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``width`` consecutive words of one row."""
    at = np.arange(len(words))
    starts = at[at + width <= np.repeat(rows[1:], np.diff(rows))]
    return starts, range_hashes(words, starts, starts + width, _IN_WINDOW)
