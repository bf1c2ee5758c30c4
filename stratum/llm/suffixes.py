"""Suffix arrays of byte strings by two-stage sorting, in numpy.

A suffix is *rising* if it is smaller than its successor. Only rising suffixes
are sorted directly. The others are induced: a scan over the buckets of first
bytes, in order, puts each suffix behind the ones already in its bucket.
Strings are compared to a given depth, enough to tell which share a prefix of
that length.
"""

from __future__ import annotations

import numpy as np


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one is not."""
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # last place of each run of equal bytes
    up = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    return np.repeat(up, np.diff(change, prepend=-1))


def _refined(ranks: np.ndarray, rows: np.ndarray, keys: np.ndarray) -> None:
    """Order ``rows`` within their groups of equal rank by ``keys`` (0 and above), in place.

    A rank is the place of the group's first row, so other groups stay as they are.
    """
    if (int(ranks[rows].max()) + 1) * (int(keys.max()) + 1) >= 1 << 63:
        _, keys = np.unique(keys, return_inverse=True)
    mixed = ranks[rows] * (int(keys.max()) + 1) + keys
    order = np.argsort(mixed)
    rows, mixed = rows[order], mixed[order]
    old, places = ranks[rows], np.arange(len(rows))
    group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), places, 0))
    part = np.maximum.accumulate(np.where(np.append(True, mixed[1:] != mixed[:-1]), places, 0))
    ranks[rows] = old + part - group


def _tied(ranks: np.ndarray) -> np.ndarray:
    """The rows that share their rank with others."""
    return np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)


def _sorted_rising(text: np.ndarray, rising: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the rising suffixes in order.

    A suffix is read as the blocks between rising positions. Blocks are ranked,
    then pairs of blocks, pairs of pairs and so on up to the depth. A rising
    suffix is larger than another one with the same first byte, so the symbols
    hold the kind beside the byte.
    """
    at = np.flatnonzero(rising)
    if not len(at):
        return at
    symbols = np.append(text.astype(np.int64) * 2 + rising + 1, np.zeros(6, np.int64))
    lengths = np.diff(at, append=len(text)) + 1
    ranks, tied, part = np.zeros(len(at), np.int64), np.arange(len(at)), 0
    while len(tied) and part < lengths[tied].max():
        key = np.zeros(len(tied), np.int64)
        for k in range(part, part + 6):
            key = (key << 10) | np.where(k < lengths[tied], symbols[np.minimum(at[tied] + k, len(symbols) - 1)], 0)
        _refined(ranks, tied, key)
        tied, part = _tied(ranks), part + 6
    blocks = 1
    while blocks < depth and len(tied):
        following = tied + blocks
        _refined(ranks, tied, np.where(following < len(at), ranks[np.minimum(following, len(at) - 1)] + 1, 0))
        tied, blocks = _tied(ranks), blocks * 2
    return at[np.argsort(ranks)]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes of ``text`` (unsigned, up to 256), in order to ``depth``."""
    n = len(text)
    rising = _rising(text)
    direct = _sorted_rising(text, rising, depth)
    sizes = np.bincount(text)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    heads, found = begins[:-1].copy(), np.empty(n, np.int64)
    direct_ends = np.cumsum(np.bincount(text[direct], minlength=len(sizes)))

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[~rising[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else []
        for a, b in zip(starts, [*starts[1:], len(first)]):
            bucket = first[a]
            found[heads[bucket]:heads[bucket] + b - a] = before[a:b]
            heads[bucket] += b - a

    induce(np.array([n]))  # the empty suffix is the smallest of all
    for bucket in np.flatnonzero(sizes):
        scanned = begins[bucket]
        while scanned < heads[bucket]:  # runs of one byte grow their own bucket
            upto = heads[bucket]
            induce(found[scanned:upto])
            scanned = upto
        own = direct[direct_ends[bucket] - (begins[bucket + 1] - heads[bucket]):direct_ends[bucket]]
        found[heads[bucket]:begins[bucket + 1]] = own
        induce(own)
    return found


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length, to ``depth``, of the prefix that each suffix in ``order`` shares with the one before it.

    Where a suffix and its predecessor continue those one byte earlier, their
    common prefix is one shorter; only the others are compared.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (previous[:-1] >= 0) & (previous[1:] == previous[:-1] + 1) & (text[np.maximum(previous[:-1], 0)] == text[:-1])
    lengths = np.zeros(n, np.int64)
    open_ = np.flatnonzero(~follows & (previous >= 0))
    packed = np.zeros(n, np.int64)  # seven symbols in one number, zeros behind the end
    for k in range(min(7, n)):
        packed[:n - k] |= (text[k:].astype(np.int64) + 1) << 9 * k
    for symbols, width in ((packed, 7), (text, 1)):  # whole steps first, then the rest
        going = open_
        while len(going):  # without a bound, as later positions derive from these
            a, b = going + lengths[going], previous[going] + lengths[going]
            inside = np.maximum(a, b) <= n - width
            going, a, b = going[inside], a[inside], b[inside]
            going = going[symbols[a] == symbols[b]]
            lengths[going] += width
    anchors = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    lengths = np.maximum(lengths[anchors] - (np.arange(n) - anchors), 0)
    return np.minimum(lengths, depth)[order]
