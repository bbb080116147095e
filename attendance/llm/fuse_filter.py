"""Static binary-fuse filters in numpy: about nine bits a key, no false negatives.

Built once from a fixed key set by peeling (Graf and Lemire, "Binary Fuse
Filters", 2022): every key owns three slots in neighbouring segments, and the
xor of the three fingerprints in them equals the key's own fingerprint.
"""

from __future__ import annotations

import math

import numpy as np

_U = np.uint64


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    with np.errstate(over="ignore"):
        h = keys + _U((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
        return h ^ (h >> _U(33))


def _slots(h: np.ndarray, segment: int, count: int) -> np.ndarray:
    """The three slots of each hash, one in each of three neighbouring segments."""
    start = ((h >> _U(32)) * _U(count)) >> _U(32)
    first = start * _U(segment) + (h & _U(segment - 1))
    second = (start + _U(1)) * _U(segment) + ((h >> _U(18)) & _U(segment - 1))
    third = (start + _U(2)) * _U(segment) + ((_mix(h, 7) >> _U(5)) & _U(segment - 1))
    return np.stack([first, second, third]).astype(np.int64)


def _print(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> _U(32))) & _U(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """(seed, segment length, segment count, fingerprints) for distinct 64-bit keys."""
    keys = np.unique(np.asarray(keys).astype(np.int64, copy=False)).view(np.uint64)
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, math.floor(math.log(n) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    count = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(1000):
        if seed % 10 == 9:
            count += 1 + count // 10  # a rare stubborn key set gets more room
        h = _mix(keys, seed)
        slots = _slots(h, segment, count)
        order = _peel(slots, (count + 2) * segment)
        if order is None:
            continue
        prints = np.zeros((count + 2) * segment, np.uint8)
        own = _print(h)
        for who, where in reversed(order):
            others = prints[slots[0, who]] ^ prints[slots[1, who]] ^ prints[slots[2, who]] ^ prints[where]
            prints[where] = own[who] ^ others
        return seed, segment, count, prints.tobytes()
    raise RuntimeError("no seed gave a peelable filter")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Waves of (keys, the slot only that key used), or None when some keys cannot be freed."""
    n = slots.shape[1]
    used = np.zeros(size, np.int64)
    owner = np.zeros(size, np.int64)  # xor of the keys using a slot: the key itself once it is alone
    index = np.arange(n)
    for s in slots:
        np.add.at(used, s, 1)
        np.bitwise_xor.at(owner, s, index)
    waves, left = [], n
    single = np.flatnonzero(used == 1)
    while len(single):
        who, at = np.unique(owner[single], return_index=True)
        waves.append((who, single[at]))
        left -= len(who)
        for s in slots[:, who]:
            np.subtract.at(used, s, 1)
            np.bitwise_xor.at(owner, s, who)
        touched = np.unique(slots[:, who])
        single = touched[used[touched] == 1]
    return waves if left == 0 else None


def contains(keys: np.ndarray, seed: int, segment: int, count: int, prints: bytes) -> np.ndarray:
    """True for every key of the set, and for about one other key in 256."""
    h = _mix(np.asarray(keys).astype(np.int64, copy=False).view(np.uint64), seed)
    table = np.frombuffer(prints, np.uint8)
    a, b, c = _slots(h, segment, count)
    return (table[a] ^ table[b] ^ table[c]) == _print(h)
