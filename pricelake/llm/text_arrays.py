"""Words of whole Arrow text batches as numpy arrays, without a Python loop over words.

Operators that run in ``mapInArrow`` tasks share these helpers.  A text is read
as UTF-8 bytes; every separator is an ASCII byte, so a word never ends inside a
character.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step of a task works on at once (one document at least).
STEP_BYTES = 4 << 20

_BYTE = np.arange(256, dtype=np.uint8)
WHITE_SPACE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(_BYTE.astype(np.uint64) + np.uint64(1))
_LOWER_CODES = _CODES[np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE)]
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(known)
    return known[:n]


@dataclass
class Words:
    """Words of several documents, in order.

    ``doc`` is each word's row in the batch, ``start`` and ``end`` its byte
    range in ``data``, ``first`` the index of each row's first word (one entry
    more than rows), ``data_start`` the rows' byte offsets in ``data``.
    """

    data: np.ndarray
    data_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @property
    def position(self) -> np.ndarray:
        """Each word's place in its document, from 0."""
        return np.arange(len(self.start)) - np.repeat(self.first[:-1], self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hash of each word; ``lower`` reads A-Z as a-z."""
        codes = _LOWER_CODES if lower else _CODES
        out = np.empty(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            low = self.start[at]
            upto = max(at + 1, int(np.searchsorted(self.end, low + STEP_BYTES, "right")))
            part = codes[self.data[low:self.end[upto - 1]]]
            part *= _powers_of(_BASE, len(part))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)])
            s, e = self.start[at:upto] - low, self.end[at:upto] - low
            out[at:upto] = (sums[e] - sums[s]) * _powers_of(_BASE_INVERSE, len(sums))[s]
            out[at:upto] += (e - s).astype(np.uint64)
            at = upto
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and each row's offset in them (one more than rows)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators, never across two rows."""
    data, rows = text_bytes(texts)
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = rows[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, rows, start, end, np.searchsorted(start, rows))


def steps(batches: Iterator[pa.RecordBatch], column: str = "text",
          size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, so memory stays bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def windows(hashes: np.ndarray, first: np.ndarray, width: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words of one document.

    Returns the index of each window's first word and the window's hash.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    factor = np.uint64(int(mix(np.array([seed], np.uint64))[0]) | 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= factor
        total += hashes[k:k + n]
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return at, mix(total[at])
