"""Words of whole text columns as 64-bit hashes, worked out on the UTF-8 bytes.

Splitting and hashing run over an Arrow text column at once, so no Python
object is made per word. A word is a maximal run of bytes of one kind; bytes
above 0x7F belong to characters outside ASCII, so byte rules give the same words
as character rules as long as the separators are ASCII. Words are equal when
their 64-bit hashes are (for 10^13 different words, two would be taken for one
with a chance of about 10^-6 per word looked up).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 18  # bytes hashed at once; bounds the tables of powers
SMALL_BLOCK = 1 << 18  # bytes of text, for work that makes many numbers of each byte
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2^64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(_PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _tables() -> dict[str, np.ndarray]:
    if not _POWERS:
        _POWERS.update(up=_powers(_STEP), down=_powers(pow(_STEP, -1, 1 << 64)))
    return _POWERS


def byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte; with ``lower``, A-Z share those of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _ODD)


LOWERED = byte_values(True)
AS_WRITTEN = byte_values(False)

#: Everything but space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[32, *range(9, 14)]] = 0

#: ASCII letters and digits, and every byte of a character outside ASCII.
ALPHANUMERIC = np.zeros(256, np.uint8)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

#: The same as kind 1, runs of ASCII punctuation as kind 2.
WORDS_AND_MARKS = np.where(ALPHANUMERIC == 1, 1, np.where(NOT_SPACE == 1, 2, 0)).astype(np.uint8)


class Words(NamedTuple):
    """The words of a text column, in order."""

    row: np.ndarray  # row of the column
    start: np.ndarray  # first byte in ``data``
    end: np.ndarray  # byte after the last
    hash: np.ndarray  # uint64
    data: np.ndarray  # bytes of the whole column
    bounds: np.ndarray  # words of row i are bounds[i]:bounds[i + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset where each row begins (null rows are empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word: differences of a running sum, scaled back by position."""
    powers, out, i = _tables(), np.empty(len(start), np.uint64), 0
    while i < len(start):
        first = start[i]
        j = int(np.searchsorted(end, first + _PIECE, side="right"))
        if j <= i:  # one word longer than a piece: fold its pieces, always in the same way
            h = np.uint64(0)
            for at in range(int(first), int(end[i]), _PIECE):
                part = values[data[at : min(at + _PIECE, int(end[i]))]]
                with np.errstate(over="ignore"):
                    h = mix(np.array([h * _ODD + np.sum(part * powers["up"][: len(part)], dtype=np.uint64)]))[0]
            out[i] = h
            i += 1
            continue
        part = values[data[first : end[j - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers["up"][: len(part)], out=sums[1:])
        out[i:j] = (sums[end[i:j] - first] - sums[start[i:j] - first]) * powers["down"][start[i:j] - first]
        i = j
    return mix(out)


def split_words(column: pa.Array, kinds: np.ndarray, values: np.ndarray = LOWERED) -> Words:
    """Words of every row: maximal runs of bytes of the same kind other than 0."""
    data, offsets = text_bytes(column)
    kind = kinds[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[offsets] = True
    at = np.flatnonzero(cut)
    word = kind[at[:-1]] != 0
    start, end = at[:-1][word], at[1:][word]
    bounds = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    return Words(row, start, end, _hash_words(data, start, end, values), data, bounds)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive words (of those given, in order)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + n]) * _ODD
        out ^= out >> np.uint64(29)
    return mix(out)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer row.

    Arrays with several numbers per byte are made of a block, so its size decides how much memory a task takes.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(lengths, dtype=np.int64), 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(first, last - first)
            first = last
