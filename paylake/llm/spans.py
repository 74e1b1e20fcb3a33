"""Words of whole Arrow text columns: one table-driven pass over the bytes, and a hash table of word spans.

The pass is a finite-state transducer over UTF-8 bytes with two states, inside and outside a word. Its
table gives, for each state and byte, what is counted there and whether a word begins or ends. The
state depends on the last byte alone, so numpy finds all states of a column at once.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paylake.llm.words import mix

#: Output bits of the transducer. MARKS are the bits left for counting given characters.
BEGIN, END, POINT, *MARKS = (1 << i for i in range(8))
BLANKS = b" \t\n\v\f\r"
#: Longer words are compared as Python strings, shorter ones in blocks of eight bytes.
BLOCKS = 8


def transducer(blanks: bytes = BLANKS, marks: tuple[bytes, ...] = ()) -> np.ndarray:
    """Output of each state (0 outside, 1 inside a word) and byte; ``MARKS[i]`` is set on the ASCII characters of ``marks[i]``.

    ``blanks`` are ASCII and include the line feed, which closes every text.
    """
    table = np.zeros((2, 256), np.uint8)
    inside = ~np.isin(np.arange(256), list(blanks))
    table[0, inside], table[1, ~inside] = BEGIN, END
    table[:, [b for b in range(256) if not 0x80 <= b < 0xC0]] |= POINT
    for bit, characters in zip(MARKS, marks):
        table[:, list(characters)] |= bit
    return table


class Scan(NamedTuple):
    """Bytes of a column and what the transducer put out for them; each text has a line feed after it."""

    data: np.ndarray
    out: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def count(self, bit: int) -> np.ndarray:
        """How often an output bit is set in each text, its closing line feed included."""
        return np.add.reduceat((self.out & bit) != 0, self.texts[:-1], dtype=np.int64) if len(self.texts) > 1 else np.zeros(0, np.int64)


def scan(texts: pa.Array, table: np.ndarray, fold: np.ndarray | None = None) -> Scan:
    """Runs the transducer over a column; a null text counts as empty.

    ``texts`` and ``words`` of the result hold the first byte and the first word of each text, and the
    end. ``fold`` maps bytes, for words that should be equal after it.
    """
    large = [pa.scalar(x, pa.large_string()) for x in ("", "\n")]
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), *large)
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if len(closed) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    at = data.astype(np.uint16)
    at[1:] += (table[0] & BEGIN)[data[:-1]] * np.uint16(256)
    out = table.ravel()[at]
    starts, ends = np.flatnonzero(out & BEGIN), np.flatnonzero(out & END)
    return Scan(data if fold is None else fold[data], out, offsets, starts, ends, np.searchsorted(starts, offsets))


def first_equal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each span of bytes the first span of its group with the same bytes, itself included.

    Spans go into an open hash table in which every hit is verified by comparing the bytes.
    """
    size = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    blocks, hashes = [], mix(groups.astype(np.uint64) + (size.astype(np.uint64) << np.uint64(40)))
    longer = np.arange(len(starts))
    for i in range(BLOCKS):
        left = size[longer] - 8 * i
        longer, left = (longer, left) if i == 0 else (longer[left > 0], left[left > 0])
        block = eight[starts[longer] + 8 * i] & masks[np.minimum(left, 8)]
        if not len(longer):
            break
        hashes[longer] = mix(hashes[longer] * np.uint64(0x9E3779B97F4A7C15) + block)
        blocks.append((longer, block))

    long = np.flatnonzero(size > 8 * BLOCKS)
    first = np.arange(len(starts))
    known: dict[tuple[int, bytes], int] = {}
    for i in long.tolist():
        first[i] = known.setdefault((int(groups[i]), data[starts[i] : ends[i]].tobytes()), i)

    mask = (1 << max(1, 2 * len(starts)).bit_length()) - 1
    table = np.full(mask + 1, -1, np.int64)
    head = blocks[0][1] if blocks else np.zeros(0, np.uint64)
    rest = np.zeros((len(starts), max(1, len(blocks) - 1)), np.uint64)
    for i, (at, block) in enumerate(blocks[1:]):
        rest[at, i] = block
    open_, slots = np.flatnonzero(size <= 8 * BLOCKS), (hashes & np.uint64(mask)).astype(np.int64)
    while len(open_):
        slot = slots[open_]
        free = np.flatnonzero(table[slot] < 0)[::-1]
        table[slot[free]] = open_[free]
        held = table[slot]
        same = (head[held] == head[open_]) & (size[held] == size[open_]) & (groups[held] == groups[open_])
        longer = np.flatnonzero(same & (size[open_] > 8))
        same[longer] = (rest[held[longer]] == rest[open_[longer]]).all(1)
        first[open_[same]] = held[same]
        open_ = open_[~same]
        slots[open_] = (slots[open_] + 1) & mask
    return first
