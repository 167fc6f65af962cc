"""Word shingles of whole texts, computed with array arithmetic for Arrow batches.

Words are separated by ASCII white space; A-Z count as a-z. A word's 64-bit
hash is a polynomial of its bytes, read off running sums over the whole
batch; a shingle's hash is a polynomial of its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000  # texts are worked off in slices of about this size, to bound memory
FACTOR = 0x9E3779B97F4A7C15

BYTES = np.arange(256)
IS_SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


FOLDED = mixed(LOWER.astype(np.uint64) + np.uint64(1))
EXACT = mixed(BYTES.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (null: no bytes)."""
    whole = pc.fill_null(texts, "").take(pa.array(np.arange(len(texts))))  # a copy that starts at its buffer's start
    _, offsets, data = whole.buffers()
    wide = np.int64 if pa.types.is_large_string(whole.type) else np.int32
    edges = np.frombuffer(offsets, wide)[: len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[: edges[-1]], edges


def word_hashes(texts: pa.Array, byte_hash: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words of each text. ``EXACT`` tells A-Z from a-z."""
    data, edges = text_bytes(texts)
    real = np.append(~IS_SPACE[data], False)
    before, after = np.append(False, real[:-1]), np.append(real[1:], False)
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(real & ~before), np.flatnonzero(real & ~after) + 1
    room = 1 << max(21, len(data).bit_length())  # few distinct lengths, so the powers are reused
    sums = np.append(np.uint64(0), np.cumsum(byte_hash[data] * powers(FACTOR, room)[: len(data)], dtype=np.uint64))
    hashes = (sums[ends] - sums[starts]) * powers(pow(FACTOR, -1, 1 << 64), room)[starts]
    return mixed(hashes), np.diff(np.searchsorted(starts, edges))


def distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])]


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, also across texts."""
    grams = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        grams = grams * np.uint64(FACTOR) + hashes[k : k + len(grams)]
    return mixed(grams)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; under ``width`` words, the whole text is one shingle."""
    hashes, counts = word_hashes(texts)
    grams, out, at = windows(hashes, width), [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(distinct(grams[at : at + n - width + 1]))
        elif n:
            whole = np.full(1, n, np.uint64)
            for k in range(at, at + n):
                whole = whole * np.uint64(FACTOR) + hashes[k : k + 1]
            out.append(mixed(whole))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``SLICE_BYTES`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
