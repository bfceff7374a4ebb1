"""Numpy helpers for positions and windows inside batches of documents.

All functions work on the Arrow buffers of a batch, so that a text is neither decoded
nor copied per row.  They hold no state and know nothing of Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(29)
#: True for space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


def slices(column: pa.Array, max_bytes: int = 1 << 18):
    """Yield ``(first_row, data, offsets)`` for runs of rows with about ``max_bytes`` of text.

    ``data`` are the UTF-8 bytes of the rows, ``offsets`` their ``rows + 1`` borders.  A
    null counts as an empty text.  One text is never divided, whatever its length.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return
    _, borders, values = column.buffers()
    offsets = np.frombuffer(borders, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit identifier for each ordered pair of 64-bit identifiers."""
    x = a * _ODD
    x ^= x >> _SHIFT
    x += b
    x *= _ODD2
    x ^= x >> _SHIFT
    return x


def gram_ids(codes: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of all strings of ``length`` codes, by doubling.

    The identifier at depth 2h is that of the pair (identifier at depth h, identifier at
    depth h of the position h later); the last step overlaps if ``length`` is no power of 2.
    """
    ids, depth = codes, 1
    while depth < length:
        step = min(depth, length - depth)
        if len(ids) <= step:
            return ids[:0]
        ids = pair(ids[:-step], ids[step:])
        depth += step
    return ids


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODE[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of the first word of each row.

    Words are runs of bytes other than the six ASCII white-space bytes; a row's border ends
    a word.  The third array has ``rows + 1`` entries.
    """
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] |= inside[borders]
    ends[borders - 1] |= inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x5851F42D4C957F2D
    inverse = pow(base, -1, 2**64)
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, r, np.uint64)]), dtype=np.uint64) for r in (base, inverse))


_POWERS = _powers(1 << 12)


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit identifier of each word's bytes."""
    global _POWERS
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    if len(_POWERS[0]) <= len(data):
        _POWERS = _powers(len(data) + (len(data) >> 2))
    up, down = _POWERS
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * down[starts]
    return pair(value, (ends - starts).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        if len(out) <= step:
            return out[:0]
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def anchored_runs(grams: np.ndarray, gram: int, window: int, offsets: np.ndarray):
    """Split the windows of each row into runs that share one anchor.

    The anchor of a window of ``window`` items is the leftmost of its ``gram``-item strings
    with the least identifier, so equal windows have equal anchors wherever they stand.
    ``grams`` are the identifiers by position, ``offsets`` the rows' borders in items.
    Returns ``(first, last, anchor)``: the first and last window start, and the anchor's position.
    """
    n_windows = int(offsets[-1]) - window + 1
    if n_windows <= 0:
        return (np.zeros(0, np.int64),) * 3
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    order = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_min(order, window - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[:n_windows]
    whole = np.zeros(n_windows + 1, np.int32)  # +1 where a row's windows begin, -1 after its last
    long_enough = np.diff(offsets) >= window
    np.add.at(whole, offsets[:-1][long_enough], 1)
    np.add.at(whole, offsets[1:][long_enough] - window + 1, -1)
    whole = np.cumsum(whole[:-1]) > 0
    new = np.ones(n_windows, bool)
    new[1:] = anchor[1:] != anchor[:-1]
    begins = offsets[:-1][long_enough]
    new[begins] = True
    stop = np.zeros(n_windows, bool)  # the next window belongs to another run or to none
    stop[:-1] = new[1:] | ~whole[1:]
    stop[-1] = True
    first, last = np.flatnonzero(new & whole), np.flatnonzero(stop & whole)
    return first, last, anchor[first]
