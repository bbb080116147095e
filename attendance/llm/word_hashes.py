"""Words of a text as 64-bit hashes, found and hashed in numpy without a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 18        # characters handled at a time, cut at a blank, which bounds memory for long texts
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_TOP = 0x2FFFF         # letters above this code point are not told from signs
_IN_WORD = np.array([chr(c).isalnum() or c == 95 for c in range(_TOP)] + [False])
_U = np.uint64


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(steps)


_tables = [_powers(_BASE, 1 << 12), _powers(_INVERSE, 1 << 12)]


def word_hashes(text: str) -> np.ndarray:
    """One hash for each lower-cased run of letters, digits and underscores, in text order."""
    return hashed_texts([text])[0]


def hashed_texts(texts: list[str]) -> list[np.ndarray]:
    """``word_hashes`` of each text; short texts are joined, so that numpy works on long arrays."""
    out, group, size = [], [], 0
    for text in texts:
        if len(text) > PIECE:
            out += _hash_group(group)
            out.append(np.concatenate([_hash_group([p])[0] for p in _pieces(text)]))
            group, size = [], 0
            continue
        if size + len(text) > PIECE:
            out += _hash_group(group)
            group, size = [], 0
        group.append(text)
        size += len(text)
    return out + _hash_group(group)


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        stop = text.find(" ", start + PIECE)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


def _hash_group(texts: list[str]) -> list[np.ndarray]:
    texts = [t.lower() for t in texts]
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _IN_WORD[np.minimum(codes, _TOP)]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside[0]:
        starts = np.r_[0, starts]
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    if len(codes) > len(_tables[0]):
        _tables[:] = [_powers(_BASE, 2 * len(codes)), _powers(_INVERSE, 2 * len(codes))]
    with np.errstate(over="ignore"):
        terms = (codes + np.uint32(1)) * inside * _tables[0][:len(codes)]
        hashes = mix(np.add.reduceat(terms, starts) * _tables[1][starts])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
        return h ^ (h >> _U(33))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words; a shorter text is one run."""
    size = max(1, min(size, len(hashes)))
    count = len(hashes) - size + 1
    with np.errstate(over="ignore"):
        total = np.zeros(max(count, 0), np.uint64)
        for n in range(size):
            total = total * _U(_BASE) + hashes[n:n + count]
        return mix(total)
