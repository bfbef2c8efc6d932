"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts are read as UTF-8 bytes. A-Z are lower-cased; a table of 256 flags says
which bytes belong to words. A word's hash is a polynomial over random byte
values modulo 2**64, taken as a difference of prefix sums, so no Python loop
runs over words. Two different words share a hash with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled together; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Words are runs of anything but space, tab, newline, vertical tab, form feed and carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

#: Words are runs of digits, letters a-z (after lower-casing) and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Words of consecutive texts: text ``first + i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    ``beginnings``: hashes of the words' first bytes, one array for each length asked for.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    beginnings: list[np.ndarray]


_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if n <= CHUNK_BYTES + 1:
            _powers[name] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hashed_words(texts: pa.Array, word_bytes: np.ndarray, beginnings: tuple[int, ...] = ()) -> Iterator[Words]:
    """Hash the words of every text, a chunk of texts at a time; null texts have no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    binary = texts.fill_null("").cast(pa.large_binary())
    if len(binary) == 0:
        return
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(binary):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        cuts = offsets[first : last + 1] - offsets[first]
        yield Words(first, *_hash_chunk(_LOWER[data[offsets[first] : offsets[last]]], cuts, word_bytes, beginnings))
        first = last


def _hash_chunk(
    data: np.ndarray, cuts: np.ndarray, word_bytes: np.ndarray, beginnings: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    n = len(data)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = cuts[(cuts > 0) & (cuts < n)]  # words end where texts end
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power("up", _BASE, n), out=sums[1:])
    scale, before = _power("down", pow(_BASE, -1, 2**64), n + 1)[begin], sums[begin]
    parts = [mix((sums[np.minimum(begin + k, end)] - before) * scale) for k in beginnings]
    return np.searchsorted(begin, cuts), mix((sums[end] - before) * scale), parts
