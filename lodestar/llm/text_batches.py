"""Vectorised word access for texts that arrive in Arrow batches.

A chunk of about a megabyte of text is split into words and hashed with a few numpy passes over
its UTF-8 bytes, so the cost does not depend on the number of Python objects. A word is a run of
characters other than ASCII white space. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: Hashing holds about 100 bytes for each byte of text at once, so it takes smaller chunks.
HASHED_BYTES = 1 << 18
_MASK = (1 << 64) - 1
_BASES = {"byte": 0x9E3779B97F4A7C15, "word": 0xD1342543DE82EF95}
_PRIME = np.uint64((1 << 31) - 1)
_PRIME_BASE = 1_103_515_245
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _power_tables(kind: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    have = _powers.get(kind)
    if have is None or len(have[0]) < size:
        base = _BASES[kind]
        length = 1 << size.bit_length()
        tables = []
        for factor in (base, pow(base, -1, _MASK + 1)):
            steps = np.full(length, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        have = _powers[kind] = (tables[0], tables[1])
    return have


def _below_prime(values: np.ndarray) -> np.ndarray:
    """Values below 2^62 modulo the prime 2^31 - 1."""
    folded = (values & _PRIME) + (values >> np.uint64(31))
    folded = (folded & _PRIME) + (folded >> np.uint64(31))
    return np.where(folded >= _PRIME, folded - _PRIME, folded)


def _prime_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse modulo the prime, for texts of ``size`` bytes."""
    have = _powers.get("prime")
    if have is None or len(have[0]) <= size:
        prime, tables = int(_PRIME), []
        for factor in (_PRIME_BASE, pow(_PRIME_BASE, -1, prime)):
            table = np.ones(1, dtype=np.uint64)
            while len(table) <= size:
                step = np.uint64(pow(factor, len(table), prime))
                table = np.append(table, _below_prime(table * step))
            tables.append(table)
        have = _powers["prime"] = (tables[0], tables[1])
    return have


class RangeHasher:
    """Polynomial (Rabin-Karp) hashes of any ranges of one sequence, from its prefix sums."""

    def __init__(self, values: np.ndarray, kind: str):
        powers, self._inverse = _power_tables(kind, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:len(values)], dtype=np.uint64, out=self._sums[1:])

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the ranges [first, last); equal ranges have equal hashes."""
        raw = (self._sums[last] - self._sums[first]) * self._inverse[first]
        return mix(raw + (last - first).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def _hash_bytes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges from two polynomials.

    Modulo 2^64 alone, some long texts that alternate in a certain way agree under any base; the
    second polynomial, modulo a prime, tells them apart.
    """
    powers, inverse = _prime_powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_below_prime((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)]), out=sums[1:])
    second = _below_prime(_below_prime(sums[last] - sums[first]) * inverse[first])
    return mix(RangeHasher(_BYTE_VALUES[data], "byte")(first, last) + second * np.uint64(0x9FB21C651E98DF25))


@dataclass
class Words:
    """The words of some consecutive texts; those of text i are ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    hashes: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every window of ``length`` words inside one text, and each text's bounds."""
        counts = np.maximum(np.diff(self.bounds) - (length - 1), 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        first = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], counts)
        return RangeHasher(self.hashes, "word")(first, first + length), bounds


def run_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of flagged bytes; a run ends where its text does."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][filled]
    first[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = inside[edge]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts, given as joined UTF-8 bytes and offsets, into hashed words."""
    if not len(data):
        return Words(np.zeros(len(offsets), dtype=np.int64), np.zeros(0, dtype=np.uint64))
    starts, ends = run_bounds(~_IS_SPACE[data], offsets)
    return Words(np.searchsorted(starts, offsets), _hash_bytes(data, starts, ends))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string array and the offset of each text; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A hash of each whole string."""
    if not len(strings):
        return np.zeros(0, dtype=np.uint64)
    data, offsets = text_bytes(strings)
    return _hash_bytes(data, offsets[:-1], offsets[1:])


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1][1:]
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def ngram_sets(batch: pa.RecordBatch, words: int, lower: bool) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    data, offsets = text_bytes(batch.column("text"))
    found = hash_words(LOWER_ASCII[data] if lower else data, offsets)
    hasher = RangeHasher(found.hashes, "word")
    for first, last in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        starts = np.arange(first, max(last - words, first) + 1) if last > first else np.zeros(0, np.int64)
        yield np.unique(hasher(starts, np.minimum(starts + words, last)))


def long_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list<int64> array from flat 64-bit values and the bounds of each list."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                    pa.array(values.view(np.int64)))
