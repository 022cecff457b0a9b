"""Words of whole texts as arrays of 64-bit hashes, for use inside Spark tasks.

Texts arrive as Arrow arrays and are hashed in slices of about a megabyte, so memory does not grow
with the batch. Equal words have equal hashes in every task; word sequences are hashed from these.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_PLACE = np.uint64((1 << 28) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close or related values end up unrelated."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes of UTF-8 text belong to words, and the value each adds to a word's hash."""

    inside: np.ndarray
    value: np.ndarray


def _alphabet(separators: list[int], fold_case: bool) -> Alphabet:
    inside = np.ones(256, bool)
    inside[separators] = False
    order = np.arange(256, dtype=np.uint64)
    if fold_case:
        order[65:91] += np.uint64(32)
    return Alphabet(inside, mix(order + np.uint64(1)))


_SPACES = [9, 10, 11, 12, 13, 32]
#: Words are what stands between ASCII white space, unchanged.
SPACED = _alphabet(_SPACES, fold_case=False)
#: The same with A-Z read as a-z.
SPACED_FOLDED = _alphabet(_SPACES, fold_case=True)
#: Words are runs of digits, letters and non-ASCII characters, with A-Z read as a-z.
PLAIN = _alphabet([b for b in range(128) if not chr(b).isalnum()], fold_case=True)


def _powers(n: int, base: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer piece of text comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64))
        return cls.up, cls.down


def _hash_piece(data: np.ndarray, first: np.ndarray, a: Alphabet, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start bytes and hashed beginnings of the words in `data`; `first` holds the offsets at which texts begin."""
    inside = a.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    first = first[first < len(data)]
    begins[first] = inside[first]
    last = first[first > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _Powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(a.value[data] * up[:len(data)], out=sums[1:])
    short = np.zeros((len(stems), len(start)), np.uint64)
    for row, size in zip(short, stems):
        longer = np.flatnonzero(end + 1 - start > size)
        row[longer] = mix((sums[start[longer] + size] - sums[start[longer]]) * down[start[longer]] + np.uint64(size))
    return mix((sums[end + 1] - sums[start]) * down[start]), start, short


@dataclass(frozen=True)
class Slice:
    """Hashed words of the texts `lo` to `hi` of a batch; text i has words `bounds[i-lo]` to `bounds[i-lo+1]`."""

    lo: int
    hi: int
    words: np.ndarray
    bounds: np.ndarray
    #: For each size asked for, the hashes of the words' first bytes; 0 for words that aren't longer.
    stems: np.ndarray

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.words))

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """The index in the batch of the text that holds each word place."""
        return np.searchsorted(self.bounds, places, side="right") - 1 + self.lo


def release_memory() -> None:
    """Return memory that Arrow and the C library hold for later use; worker processes outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError):  # other C libraries than glibc lack it
        ctypes.CDLL(None).malloc_trim(0)


def hashed_words(texts: pa.Array, alphabet: Alphabet, stems: tuple[int, ...] = ()) -> Iterator[Slice]:
    """Hash the words of every text; a null text has none. One text is never split between slices."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    release_memory()
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1)
        part, first = data[offsets[lo]:offsets[hi]], offsets[lo:hi] - offsets[lo]
        hashes, starts, short, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros((len(stems), 0), np.uint64)], 0
        while at < len(part):
            end = min(len(part), at + SLICE_BYTES)
            if end < len(part):  # one long text: cut it where a word ends
                gap = np.flatnonzero(~alphabet.inside[part[at:end]])
                while not len(gap) and end < len(part):
                    at_end, end = end, min(len(part), end + SLICE_BYTES)
                    gap = np.flatnonzero(~alphabet.inside[part[at_end:end]]) + (at_end - at)
                end = at + int(gap[-1]) + 1 if len(gap) else len(part)
            h, s, begun = _hash_piece(part[at:end], first[first >= at] - at, alphabet, stems)
            hashes.append(h)
            starts.append(s + at)
            short.append(begun)
            at = end
        bounds = np.searchsorted(np.concatenate(starts), np.append(first, len(part)))
        yield Slice(lo, hi, np.concatenate(hashes), bounds, np.concatenate(short, axis=1))
        lo = hi
    release_memory()


def sequences(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of `k` consecutive words; runs may cross texts, so callers check `left`."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, span, run = None, 0, 1, words
    while True:
        if k & span:
            tail = run[done:done + n]
            out = tail.copy() if out is None else out * np.uint64(pow(_STEP, span, 1 << 64)) + tail
            done += span
        if done == k:
            return mix(out + np.uint64(k))
        run = run[:-span] * np.uint64(pow(_STEP, span, 1 << 64)) + run[span:]
        span *= 2


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each `width` consecutive values, the leftmost where they tie.

    Values are compared by their upper 36 bits, so equal runs of values always pick the same one.
    """
    low = (values & ~_PLACE) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    return (low & _PLACE).astype(np.int64)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as the signed integers that Spark's LONG holds."""
    return values.view(np.int64)
