"""Vectorised 64-bit hashes of the words and word shingles in Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_SLICE = 1 << 18
_BASE = U64(0x9E3779B97F4A7C15)
_UNBASE = U64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=U64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_STOP = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: U64, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int, *columns: str) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts with about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        size = sum(pc.binary_length(batch[c]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        ends, at = np.cumsum(size), 0
        while at < len(batch):
            used = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, used + most_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def _hash_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray, powers: list[np.ndarray]
) -> np.ndarray:
    """Polynomial hashes of byte ranges, from one running sum over ``data``."""
    if len(data) >= len(powers[0]):  # a single huge word
        powers = [_powers(_BASE, len(data) + 1), _powers(_UNBASE, len(data) + 1)]
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(codes[data] * powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers[1][starts])


class Words:
    """The words of a batch of texts, text after text.

    A-Z count as a-z where ``fold_case``. With ``cut_stops``, a stop mark after
    an ASCII letter begins a new word.

    ``data`` holds the UTF-8 bytes of all texts. Word ``i`` is
    ``data[starts[i]:ends[i]]`` and has ``hashes[i]``; the words of text ``t``
    are those from ``bounds[t]`` to ``bounds[t + 1]``.

    Works through the bytes in slices cut between words, so that the working
    memory beside these arrays doesn't grow with the length of a text.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = True, cut_stops: bool = False) -> None:
        self.data, offsets = utf8(texts)
        self.starts, self.ends = _word_ranges(self.data, offsets, cut_stops)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = _hash_ranges(self.data, self.starts, self.ends, _FOLDED if fold_case else _BYTES)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin and end."""
    words = Words(texts)
    return words.hashes, words.bounds


def _word_ranges(data: np.ndarray, offsets: np.ndarray, cut_stops: bool) -> tuple[np.ndarray, np.ndarray]:
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = offsets[offsets < len(data)]
    begins[inner] = ~space[inner]
    ends = ~space
    ends[:-1] &= space[1:]
    last = offsets[offsets > 0] - 1
    ends[last] = ~space[last]
    if cut_stops:
        cut = _LETTER[data[:-1]] & _STOP[data[1:]]
        begins[1:] |= cut
        ends[:-1] |= cut
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    powers = [_powers(base, 2 * min(_SLICE, len(data)) + 1) for base in (_BASE, _UNBASE)]
    hashes, i = np.empty(len(starts), U64), 0
    while i < len(starts):
        j = max(i + 1, np.searchsorted(ends, starts[i] + _SLICE, "right"))
        low = starts[i]
        hashes[i:j] = _hash_words(data[low : ends[j - 1]], starts[i:j] - low, ends[i:j] - low, codes, powers)
        i = j
    return hashes


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words within a text, and each text's bounds.

    A text with fewer words is one run; a text without words has none.
    """
    counts = np.diff(bounds)
    at = np.arange(len(hashes))
    end = np.repeat(bounds[1:], counts)
    total = np.zeros(len(hashes), U64)
    weights = mix(np.arange(1, width + 1, dtype=U64))
    for k in range(width):
        n = len(hashes) - k
        if n > 0:
            total[:n] += np.where(at[k:] < end[:n], hashes[k:] * weights[k], U64(0))
    whole = (at + width <= end) | (at == np.repeat(bounds[:-1], counts))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))])


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted, every value once."""
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        own = np.sort(hashes[low:high])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
    return np.concatenate([*sets, np.empty(0, U64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
