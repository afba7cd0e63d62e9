"""Exact similarity join of shingle sets in memory, with a signature tree.

A signature is a bitmap of the set's shared shingles.  Sets of like size and
content lie side by side; every node above them holds the OR of its
signatures and the range of their sizes.  A pair of nodes is left out as soon
as the largest overlap that any two of its sets can have is too small.
"""

from __future__ import annotations

import numpy as np

from fareway.llm.shipping import ship_by_value

FAN_OUT = 16
SIGNATURE_BITS = 1 << 30  # for all sets together
PAIR_WORDS = 1 << 21  # 64-bit words compared at once


def groups_of_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set; linked sets (100 * intersection >= percent * union) share it.

    ``sets`` are sorted distinct non-empty hashes.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.lexsort(([s[0] for s in sets], np.floor(np.log(sizes) / np.log(100 / percent))))
    owner = np.repeat(np.arange(n), sizes[order])
    names, token, seen = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    # A shingle of a single set is in no intersection.
    shared = seen > 1
    number = np.cumsum(shared) - 1
    owner, bit = owner[shared[token]], number[token[shared[token]]]
    width = int(min(max(1, shared.sum()), max(64, SIGNATURE_BITS // n)))
    exact = width >= shared.sum()
    bits = np.zeros((n, (width + 63) // 64), np.uint64)
    np.bitwise_or.at(bits, (owner, bit % width // 64), np.uint64(1) << (bit % width % 64).astype(np.uint64))
    # Shingles of a set that share a bit add to the overlap that bits show.
    hidden = np.bincount(owner, minlength=n) - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)

    low = sizes[order]
    levels = [(bits, low, low, hidden)]
    while len(levels[-1][0]) > 1:
        bits, low, high, hidden = levels[-1]
        starts = np.arange(0, len(bits), FAN_OUT)
        levels.append((
            np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(low, starts),
            np.maximum.reduceat(high, starts), np.maximum.reduceat(hidden, starts),
        ))

    label = np.arange(n)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        bits, low, high, hidden = levels[level]
        at_once = max(1, PAIR_WORDS // bits.shape[1])
        if len(left) > at_once:
            stack.append((level, left[at_once:], right[at_once:]))
            left, right = left[:at_once], right[:at_once]
        if not level:
            apart = (left < right) & (label[left] != label[right])
            left, right = left[apart], right[apart]
        elif level == 1:  # nothing is left to find among sets that are linked already
            starts = np.arange(0, n, FAN_OUT)
            least, most = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
            apart = np.minimum(least[left], least[right]) < np.maximum(most[left], most[right])
            left, right = left[apart], right[apart]
        near = (100 * high[left] >= percent * low[right]) & (100 * high[right] >= percent * low[left])
        left, right = left[near], right[near]
        overlap = np.bitwise_count(bits[left] & bits[right]).sum(axis=1, dtype=np.int64)
        overlap += np.minimum(hidden[left], hidden[right])
        # overlap / (sum of sizes - overlap) >= percent / 100
        near = (100 + percent) * overlap >= percent * (low[left] + low[right])
        left, right = left[near], right[near]
        if level:
            size = len(levels[level - 1][0])
            step = np.arange(FAN_OUT)
            a = (left[:, None, None] * FAN_OUT + step[None, :, None] + 0 * step).ravel()
            b = (right[:, None, None] * FAN_OUT + step[None, None, :] + 0 * step[:, None]).ravel()
            inside = (a < size) & (b < size) & (a <= b)
            if inside.any():
                stack.append((level - 1, a[inside], b[inside]))
            continue
        for a, b in zip(left.tolist(), right.tolist()):
            if label[a] == label[b]:
                continue
            if not exact:
                x, y = sets[order[a]], sets[order[b]]
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both < percent * (len(x) + len(y) - both):
                    continue
            label[label == label[b]] = label[a]
    result = np.empty(n, np.int64)
    result[order] = label
    return result


ship_by_value(__name__)
