"""Hashes of all words of many texts at once, without a Python object for any word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from karatflow.llm.shingles import FACTOR, mixed

BASE = np.uint64(0xD1342543DE82EF95)
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR)
# Words end at white space only, and A-Z count as lower case.
SPACED = bytes(32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
LOW = 1 << 12


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The powers 0 to ``count`` of ``base``, modulo 2^64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


POWERS = powers(BASE, LOW)  # the last one starts the next stretch


def text_portions(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``size`` bytes (a longer text stands alone), each with its first position."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield start, column.slice(start, end - start)
        start = end


class Words:
    """The words of some texts: ``hashes``, the ``text`` each belongs to, and each text's ``first`` word.

    ``starts`` and ``ends`` of words and the ``offsets`` of texts count bytes.

    ``table`` maps every byte to the one that counts, and those between words to a space.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.bytes = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]).translate(table)
        data, offsets = np.frombuffer(self.bytes, np.uint8), offsets - offsets[0]
        self.offsets = offsets
        inside = data != 32
        # A word starts after a space or where a text does, and ends likewise.
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
        self.starts = np.flatnonzero(after & (~before | edge))
        self.ends = np.flatnonzero(before & (~after | edge))
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        self.first = np.searchsorted(self.starts, offsets[:-1])
        lengths = self.ends - self.starts
        places = np.cumsum(lengths) - lengths
        at = np.arange(int(lengths.sum())) - np.repeat(places, lengths)
        weight = POWERS[at & (LOW - 1)]
        if len(lengths) and lengths.max() > LOW:
            weight = weight * powers(POWERS[LOW], int(lengths.max()) // LOW)[at // LOW]
        values = BYTE_VALUES[data[inside]] * weight
        self.hashes = mixed(np.add.reduceat(values, places) + lengths.astype(np.uint64) * FACTOR) if len(places) else np.zeros(0, np.uint64)

    def join(self, start: int, count: int) -> str:
        """``count`` words from word ``start`` on, as they count, with single spaces."""
        return b" ".join(self.bytes[self.starts[start] : self.ends[start + count - 1]].split()).decode("utf-8")

    def places(self) -> np.ndarray:
        """Code points before each byte of all texts, the end included."""
        data = np.frombuffer(self.bytes, np.uint8)
        return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def listed(values: np.ndarray, texts: np.ndarray, count: int) -> pa.Array:
    """``values`` as one list for each of ``count`` texts; ``texts`` names the text of each value, in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(texts, np.arange(count + 1)), pa.int32()), pa.array(values))
