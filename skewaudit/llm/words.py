"""Hashes of words and word shingles, for many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_RANDOM = np.random.default_rng(20_240_517)
#: Space and the control characters from tab to carriage return.
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly, one to one (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Iterable[str | None], size: int = _BLOCK) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` characters; null becomes the empty text."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text or "")
        held += len(chunk[-1])
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of the texts, with A-Z in lower case, and the bounds of each text's words.

    Words are separated by ASCII white space. Text ``k`` has the words from bound ``k`` to ``k + 1``.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join(encoded).lower() + b" ", dtype=np.uint8)
    hashes, begins, at = [], [], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        while end < len(data) and not _SPACE[data[end - 1]]:
            end += 1
        block = data[at:end]
        edges = np.flatnonzero(np.diff(~_SPACE[block], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            inside = np.flatnonzero(~_SPACE[block])
            lengths = ends - starts
            firsts = np.cumsum(lengths) - lengths
            place = np.arange(len(inside)) - np.repeat(firsts, lengths)
            powers = np.full(int(lengths.max()), _PRIME).cumprod(dtype=np.uint64)
            sums = np.add.reduceat(_BYTE[block[inside]] * powers[place], firsts)
            hashes.append(mix(sums))
            begins.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), text_starts)


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text's shingles of ``width`` words, ascending, and the bounds of each text's.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.cumsum(sizes)
    first = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes) + np.repeat(bounds[:-1], sizes)
    last = np.repeat(bounds[1:], sizes)
    padded = np.append(words, np.zeros(width, np.uint64))
    hashes = np.zeros(len(first), np.uint64)
    for k in range(width):
        hashes = mix(hashes * _PRIME + np.where(first + k < last, padded[first + k], np.uint64(0)) + np.uint64(1))
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        hashes[start:end].sort()
    owner = np.repeat(np.arange(len(texts)), sizes)
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
