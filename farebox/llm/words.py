"""Words of whole text columns as numpy arrays.

Tasks that look at every word of every text would spend most of their time
creating Python strings. These helpers read the UTF-8 bytes of an Arrow column
directly and describe each word by its place and a 64-bit hash.

Nulls count as empty texts. A batch is cut into slices of bounded size between
rows, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
WHITESPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes of words that end only at white space.
NOT_SPACE = ~WHITESPACE
#: Bytes of words made of digits, letters and every character beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, 0, (1,))
    hashes = mix(lengths.astype(np.uint64) * _ODD + np.uint64(1))
    todo, at, left = slice(None), starts, lengths
    while len(at):
        hashes[todo] = mix((hashes[todo] ^ (eights[at] & _KEEP[np.minimum(left, 8)])) * _ODD)
        more = np.flatnonzero(left > 8)
        todo = more if isinstance(todo, slice) else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


@dataclass
class Texts:
    """The bytes of a run of texts; text i lies at offsets[i]:offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, the bytes for which the 256-entry table ``wanted`` is true."""
        return self.total(wanted[self.data])

    def total(self, per_byte: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value per byte."""
        sums = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    def lower(self) -> Texts:
        """The same texts with A-Z as a-z and no other letter changed."""
        return Texts(LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Words of a run of texts in order; those of text i are bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def find_words(texts: Texts, letters: np.ndarray) -> Words:
    """Maximal runs of bytes in ``letters`` (a 256-entry table), never across two texts."""
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    last = inside[:-1] & (~inside[1:] | begins[1:])
    ends = np.flatnonzero(last) + 1
    return Words(starts, ends - starts, np.searchsorted(starts, offsets))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    return hash_spans(texts.data, words.starts, words.lengths)


def windows(words: Words, size: int) -> np.ndarray:
    """Positions of the first words of all windows of ``size`` words within one text."""
    if len(words) < size:
        return np.zeros(0, np.int64)
    row_end = np.repeat(words.bounds[1:], words.counts)
    at = np.arange(len(words))
    return at[at + size <= row_end]


def hash_windows(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words that begins at ``at``; order counts."""
    joined = hashes[at].copy()
    for k in range(1, size):
        joined = (joined * _ODD) ^ (joined >> np.uint64(29))
        joined += hashes[at + k]
    return mix(joined)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that a slice holds about ``size`` bytes of text or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
