"""Split and hash the words of whole Arrow text columns with NumPy.

A batch of texts is one byte buffer. Word borders come from a table of word bytes, and the
64-bit word hashes from one running sum over the buffer, so no Python object is made per
word. The hash of a word depends on its bytes alone and is the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at a time. Only a single longer text makes a larger slice.
#: A task holds some twenty times as much in arrays, beside its batch of texts.
SLICE_BYTES = 1 << 20
_PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


#: Words are what stands between blanks: space, tab, line feed, VT, FF and carriage return.
BLANK_SEPARATED = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = _table(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)

_KEEP = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_KEEP >= 0x41) & (_KEEP <= 0x5A), _KEEP + 0x20, _KEEP).astype(np.uint8)


@dataclass
class Words:
    """The words of consecutive texts: word ``k`` of text ``d`` is row ``first[d] + k``."""

    buffer: np.ndarray  # bytes of all the texts
    start: np.ndarray  # first byte of each word in the buffer
    end: np.ndarray  # one past its last byte
    hash: np.ndarray  # uint64 for each word
    first: np.ndarray  # for each text, its first word; one more entry closes the last text

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about :data:`SLICE_BYTES` of text; texts stay whole."""
    if not batch.num_rows:
        return
    texts = batch.column(column)
    sizes = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(float))
    part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(int(a), int(b - a))


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Words of an Arrow string column; a null text has none. ``lower`` folds A-Z."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    base = int(bounds[0])
    bounds = bounds - base
    buffer = np.frombuffer(data, np.uint8)[base : base + int(bounds[-1])] if bounds[-1] else np.zeros(0, np.uint8)
    inside = word_bytes[buffer]
    fresh = np.zeros(len(buffer) + 1, bool)  # a text ends before these bytes
    fresh[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~fresh[:-1] if len(buffer) else inside
    after = np.concatenate((inside[1:], [False])) & ~fresh[1:] if len(buffer) else inside
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, bounds)
    return Words(buffer, start, end, _hashes(buffer, start, end, _LOWER if lower else _KEEP), first)


def _hashes(buffer, start, end, fold) -> np.ndarray:
    """Polynomial hash of each word, from differences of one running sum per piece of text."""
    out = np.empty(len(start), np.uint64)
    k = 0
    powers = inverses = np.ones(1, np.uint64)
    while k < len(start):
        stop = max(k + 1, int(np.searchsorted(end, start[k] + _PIECE_BYTES, "right")))
        low, high = int(start[k]), int(end[stop - 1])
        if len(powers) < high - low:
            n = max(high - low, min(_PIECE_BYTES, len(buffer)))
            powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, _BASE))))
            inverses = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, _INVERSE))))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((fold[buffer[low:high]].astype(np.uint64) + np.uint64(1)) * powers[: high - low], out=sums[1:])
        a, b = start[k:stop] - low, end[k:stop] - low
        out[k:stop] = mix((sums[b] - sums[a]) * inverses[a])
        k = stop
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes; ``size - 1`` fewer entries than words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + words[k : k + n]
    return mix(out)
