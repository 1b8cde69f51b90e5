"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts arrive in Arrow batches; their bytes are worked on as they lie in memory,
in chunks of a megabyte, without a Python object per text or word. A word
is a run of bytes other than ASCII white space; ASCII letters count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # work on a chunk takes about 80 times its size


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(column: pa.Array, step: int = 1, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``size`` bytes.

    Yields (first row, end row, bytes, bounds); row i of a run spans
    bytes[bounds[i]:bounds[i + 1]]. NULL is an empty text. A text longer than
    ``size`` is a run of its own. ``step`` neighbouring rows always stay together.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], "int64")[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", "uint8")
    first = 0
    while first < len(column):
        end = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        end = max(first + step, end // step * step)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


class Hasher:
    """Hashes of any substring in constant time, from running sums over the bytes.

    Powers of the base are kept between chunks, so make one hasher per task.
    """

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, "uint64")

    def _grown(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._powers) < n:
            n = max(n, CHUNK_BYTES + 1)
            base = np.full(n, self.BASE, "uint64")
            inverse = np.full(n, pow(self.BASE, -1, 1 << 64), "uint64")
            base[0] = inverse[0] = 1
            self._powers, self._inverses = np.cumprod(base), np.cumprod(inverse)
        return self._powers, self._inverses

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums over ``data``, the input of :meth:`span`."""
        powers, _ = self._grown(len(data) + 1)
        sums = np.zeros(len(data) + 1, "uint64")
        np.cumsum((data.astype("uint64") + np.uint64(1)) * powers[:len(data)], out=sums[1:])
        return sums

    def span(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of every data[start:end]."""
        return mix((sums[end] - sums[start]) * self._inverses[start])


_BYTES = np.arange(256, dtype="uint8")
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype("uint8")
IN_WORD = ~np.isin(_BYTES, np.frombuffer(b" \t\n\r\v\f", "uint8"))


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = IN_WORD
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the row it stands in; ``in_word`` tells the bytes of words."""
    inside = in_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # texts touch without white space
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(bounds, first, "right") - 1


def shingles(hasher: Hasher, data: np.ndarray, bounds: np.ndarray, width: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of word shingles of every row: (row, shingle hash, count).

    A text with fewer words than ``width`` has one shingle of all of them, and a text
    without words none.
    """
    start, end, row = word_spans(data, bounds)
    if not len(start):
        return np.zeros(0, "int64"), np.zeros(0, "uint64"), np.zeros(0, "int64")
    hashes = hasher.span(hasher.sums(LOWER[data]), start, end)
    padded = np.concatenate([hashes, np.zeros(width, "uint64")])
    rows = np.concatenate([row, np.full(width, -1)])
    total = np.zeros(len(hashes), "uint64")
    for i in range(width):  # words past the end of the text add nothing
        same = rows[i:i + len(row)] == row
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(same, padded[i:i + len(row)], np.uint64(0))
    whole = rows[width - 1:width - 1 + len(row)] == row
    whole[np.flatnonzero(np.diff(row, prepend=-1))] = True
    row, key = row[whole], mix(total[whole])
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    at = np.flatnonzero(new)
    return row[at], key[at], np.diff(at, append=len(row))


def element_sets(row: np.ndarray, key: np.ndarray, count: np.ndarray, rows: int) -> pa.ListArray:
    """Multisets, sorted by row, as one set of longs per row: every further occurrence of a key is an element of its own."""
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    elements = mix(np.repeat(key, count) + nth.astype("uint64") * np.uint64(0x9E3779B97F4A7C15))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, count, minlength=rows))]).astype("int32")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(elements.view("int64")))
