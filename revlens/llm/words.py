"""Words of whole texts as numpy arrays, for steps that run Python on executors.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Texts arrive
as UTF-8 bytes; each word gets a 64-bit hash, computed for a whole block of texts
at once. Hash equality stands for word equality (a false match has a chance of
about 2**-64 per pair of words).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Texts are handled in blocks of about this many bytes, which bounds the arrays' memory.
BLOCK_BYTES = 2 << 20
_LONG_WORD = 64
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xD6E8FEB86659FD93)
_S = np.uint64(32)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


class Words(NamedTuple):
    """Words of a block of texts; words ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    data: np.ndarray  # the texts' bytes, separated and padded with spaces
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> _S)) * _M2
    h = (h ^ (h >> _S)) * _M2
    return h ^ (h >> _S)


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_WHITE = _byte_set(WHITE_SPACE)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one little-endian number (no copy)."""
    return np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))


def split_words(texts: list[bytes], separators: np.ndarray = _WHITE) -> Words:
    """Find and hash the words of ``texts``; ``separators`` flags the bytes between words."""
    raw = b" ".join(texts) + b" " * 9
    data = np.frombuffer(raw, np.uint8)
    inside = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    size = ends - starts
    load = eight_bytes(data)
    h = (load[starts] & _LOW_BYTES[np.minimum(size, 8)]) ^ (size.astype(np.uint64) * _M1)
    h = mix(h)
    more = np.flatnonzero((size > 8) & (size <= _LONG_WORD))
    done = 8
    while len(more):
        part = load[starts[more] + done] & _LOW_BYTES[np.minimum(size[more] - done, 8)]
        h[more] = mix(h[more] * _M1 + part)
        done += 8
        more = more[size[more] > done]
    for i in np.flatnonzero(size > _LONG_WORD):
        h[i] = int.from_bytes(hashlib.blake2b(raw[starts[i]:ends[i]], digest_size=8).digest(), "little")
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Words(data, starts, ends, h, np.searchsorted(starts, bounds))


def prefix_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of each word's first ``size`` bytes (at most 8); the whole word where it is shorter."""
    take = np.minimum(words.ends - words.starts, size)
    return mix((eight_bytes(words.data)[words.starts] & _LOW_BYTES[take]) ^ np.uint64(size << 59))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, across text borders too (see ``inside_text``)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    h = hashes[:last].copy()
    for k in range(1, n):
        h *= _M1
        h += hashes[k:last + k]
    return mix(h)


def inside_text(offsets: np.ndarray, n: int) -> np.ndarray:
    """For every run of ``gram_hashes``: whether its ``n`` words belong to one text."""
    total = int(offsets[-1])
    if total < n:
        return np.zeros(0, bool)
    good = np.ones(total - n + 1, bool)
    for border in offsets[1:-1]:
        good[max(0, border - n + 1):border] = False
    return good


def blocks(batches: Iterable[pd.DataFrame], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pd.DataFrame]:
    """Cut batches into frames whose texts add up to about ``limit`` bytes (one text at least).

    Texts are bytes; missing ones become empty.
    """
    for batch in batches:
        batch = batch.reset_index(drop=True)
        texts = [b"" if t is None or t is pd.NA else bytes(t) for t in batch[text]]
        batch[text] = pd.Series(texts, dtype=object)
        begin, size = 0, 0
        for i, t in enumerate(texts):
            if size and size + len(t) > limit:
                yield batch.iloc[begin:i].reset_index(drop=True)
                begin, size = i, 0
            size += len(t) + 1
        if begin < len(texts):
            yield batch.iloc[begin:].reset_index(drop=True)
