"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts are handled in spans of about a megabyte, so that memory stays bounded however long
the batch is; a longer text makes a span of its own. White space is the six ASCII
characters, and A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPAN_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
CODES = np.random.default_rng(1).integers(1, 2 ** 63, 256, dtype=np.uint64)
CODES[ord("A"):ord("Z") + 1] = CODES[ord("a"):ord("z") + 1]


class Words(NamedTuple):
    """Word hashes of consecutive texts; words of text i are offsets[i] up to offsets[i + 1]."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def spans(offsets: np.ndarray, most: int = SPAN_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most`` bytes in all."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over the others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def words(texts: pa.Array | pa.ChunkedArray) -> Iterator[Words]:
    """Hashes of the words of all texts, span by span."""
    data, offsets = text_bytes(texts)
    powers = inverses = np.ones(1, np.uint64)
    for first, last in spans(offsets):
        part = data[offsets[first]:offsets[last]]
        starts = offsets[first:last] - offsets[first]
        if len(part) >= len(powers):
            powers = np.cumprod(np.full(len(part) + 1, BASE))
            inverses = np.cumprod(np.full(len(part) + 1, INVERSE))
        letter = ~WHITE[part]
        border = np.zeros(len(part) + 1, bool)
        border[starts] = border[-1] = True
        begins = letter & border[:-1]
        begins[1:] |= letter[1:] & ~letter[:-1]
        ends = letter & border[1:]
        ends[:-1] |= letter[:-1] & ~letter[1:]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.cumsum(CODES[part] * powers[:len(part)])
        hashes = sums[ends] - np.where(begins > 0, sums[begins - 1], np.uint64(0)) if len(begins) else np.zeros(0, np.uint64)
        counts = np.searchsorted(begins, np.append(starts, len(part)))
        yield Words(first, mixed(hashes * inverses[begins]), counts)


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and the offsets of each text's runs.

    A text with fewer words has one run, the whole of it; one without words has none.
    """
    counts = np.diff(found.offsets)
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(offsets[-1]) + np.repeat(found.offsets[:-1] - offsets[:-1], runs)
    end = np.repeat(found.offsets[1:], runs)
    padded = np.append(found.hashes, np.zeros(length, np.uint64))
    hashes = np.zeros(len(at), np.uint64)
    for k in range(length):
        factor = np.uint64(pow(int(BASE), k + 1, 2 ** 64))
        hashes += np.where(at + k < end, padded[at + k], np.uint64(0)) * factor
    return mixed(hashes), offsets


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values in order."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes
