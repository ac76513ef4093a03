"""Best products of a batch of users, without looking at every score.

Products lie in leaves of ``LEAF`` similar ones.  A user looks into a leaf only
while its bound, a score that none of its products can exceed, reaches the
user's ``k``-th best so far, so the result is that of scoring everything.

A score and its product are held as one number that orders candidates by score
descending, then product id ascending: the rounded score in the upper 32 bits,
the id, counted backwards, in the lower ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Products with a common bound.
LEAF = 512
# Bounds, or candidates, held at once.
_CELLS = 4_000_000
# Users searched together, and rows returned at once.
_USERS = 2_048
_ROWS = 1_000_000

_LOW = np.uint64(0xFFFFFFFF)
# Bounds of the given users (rows) for each leaf, as (leaves, users).
Bounds = Callable[[np.ndarray], np.ndarray]


def near_order(points: np.ndarray, size: int) -> np.ndarray:
    """An order in which every ``size`` consecutive points lie near each other."""
    todo, done = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        values = points[rows]
        values = values[:, np.argmax(values.var(axis=0))]
        half = size * -(-len(rows) // (2 * size))
        split = np.argpartition(values, half)
        todo += [rows[split[half:]], rows[split[:half]]]
    return np.concatenate(done)


def shell_order(features: np.ndarray) -> np.ndarray:
    """Longest products first, in shells that double in size, with near products together in each.

    Long products lead most lists, and few products are long: without shells
    every leaf would hold some of them, and no user could skip it.
    """
    longest = np.argsort(-np.linalg.norm(features.astype(np.float64), axis=1), kind="stable")
    ends = LEAF * (2 ** np.arange(1, max(2, (len(longest) // LEAF + 2).bit_length())) - 1)
    return np.concatenate([rows[near_order(features[rows], LEAF)] for rows in np.split(longest, ends) if len(rows)])


def by_box(features: np.ndarray) -> tuple[np.ndarray, Bounds]:
    """Leaves of near products; their bound comes from each feature's smallest and largest value."""
    order = shell_order(features)
    starts = np.arange(0, len(order), LEAF)
    low, high = (f.reduceat(features[order], starts, axis=0).astype(np.float64) for f in (np.minimum, np.maximum))
    return order, lambda users: high @ np.maximum(users, 0).T + low @ np.minimum(users, 0).T


def by_length(features: np.ndarray) -> tuple[np.ndarray, Bounds]:
    """Leaves of near products, bounded by the longest product in them as well."""
    order, boxes = by_box(features)
    lengths = np.linalg.norm(features[order].astype(np.float64), axis=1)
    longest = np.maximum.reduceat(lengths, np.arange(0, len(order), LEAF))
    return order, lambda users: np.minimum(boxes(users), np.outer(longest, np.linalg.norm(users, axis=1)))


def _keys(scores: np.ndarray, low: np.ndarray) -> np.ndarray:
    bits = (scores + np.float32(0)).view(np.uint32)
    ordered = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))
    return ordered.astype(np.uint64) << np.uint64(32) | low


def _decode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Product ids and scores."""
    ordered = (keys >> np.uint64(32)).astype(np.uint32)
    bits = np.where(ordered >> 31, ordered & np.uint32(0x7FFFFFFF), ~ordered)
    return ((_LOW - (keys & _LOW)).astype(np.int64) - 2**31).astype(np.int32), bits.view(np.float32)


class Catalog:
    """Products to search, in the leaves that ``arrange`` makes of their features."""

    def __init__(self, ids: np.ndarray, features: np.ndarray, arrange: Callable[[np.ndarray], tuple[np.ndarray, Bounds]] = by_length):
        order, self.bounds = arrange(features)
        self.features = features[order]
        self.low = _LOW - (ids[order].astype(np.int64) + 2**31).astype(np.uint64)

    def best(self, users: np.ndarray, seen: tuple[np.ndarray, np.ndarray], k: int):
        """Yield ``(user rows, ranks, product ids, scores)`` of each user's ``k`` best products.

        ``seen`` holds user rows and product ids that are never returned.
        """
        k = min(k, len(self.low))
        step = max(1, min(_USERS, _CELLS // (-(-len(self.low) // LEAF)), _CELLS // (2 * k + LEAF), _ROWS // k))
        order = near_order(users, step)
        place = np.empty(len(users), np.int64)
        place[order] = np.arange(len(users))
        # Pairs as one number: the user's place in the upper half, the product in the lower one.
        pairs = place[seen[0]].astype(np.uint64) << np.uint64(32) | (_LOW - (seen[1].astype(np.int64) + 2**31).astype(np.uint64))
        pairs.sort()
        for at in range(0, len(users), step):
            rows = order[at : at + step]
            begin, end = np.searchsorted(pairs, np.array([at, at + len(rows)], np.uint64) << np.uint64(32))
            keys = self._search(users[rows].astype(np.float64), pairs[begin:end] - (np.uint64(at) << np.uint64(32)), k)
            row, rank = np.nonzero(keys)
            yield rows[row], (rank + 1).astype(np.int32), *_decode(keys[row, rank])

    def _search(self, users: np.ndarray, seen: np.ndarray, k: int) -> np.ndarray:
        bounds = np.nextafter(self.bounds(users).astype(np.float32), np.float32(np.inf))
        held = np.zeros((len(users), 2 * k + LEAF), np.uint64)
        used = np.zeros(len(users), np.int64)
        # Each user's k-th best candidate so far, and its score.
        floor, floor_score = np.zeros(len(users), np.uint64), np.full(len(users), -np.inf, np.float32)
        for leaf in np.argsort(-bounds.mean(axis=1), kind="stable"):
            looking = np.flatnonzero(bounds[leaf] >= floor_score)
            if not len(looking):
                continue
            part = slice(leaf * LEAF, (leaf + 1) * LEAF)
            scores = (users[looking] @ self.features[part].T.astype(np.float64)).astype(np.float32)
            row, column = np.divmod(np.flatnonzero(scores >= floor_score[looking, None]), scores.shape[1])
            low = self.low[part][column]
            keys, row = _keys(scores[row, column], low), looking[row]
            new = keys > floor[row]
            if len(seen):
                pair = row.astype(np.uint64) << np.uint64(32) | low
                new &= seen[np.minimum(np.searchsorted(seen, pair), len(seen) - 1)] != pair
            keys, row = keys[new], row[new]
            count = np.bincount(row, minlength=len(users))
            held[row, used[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]] = keys
            used += count
            full = np.flatnonzero((used >= k) & ((floor == 0) | (used > k + k // 2)))
            if len(full):
                width = used[full].max()
                kept = np.partition(held[full, :width], width - k, axis=1)[:, width - k :]
                held[full, :k], held[full, k:width], used[full] = kept, 0, k
                floor[full] = kept[:, 0]
                floor_score[full] = _decode(kept[:, 0])[1]
        width = used.max(initial=k)
        return np.sort(held[:, :width], axis=1)[:, ::-1][:, :k]
