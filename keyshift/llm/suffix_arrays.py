"""Suffix arrays and common prefixes of short texts, in numpy."""

from __future__ import annotations

import numpy as np

# Bytes that are compared at once when suffixes are sorted.
STEP = 100


def windows(text: np.ndarray, kind: str) -> np.ndarray:
    """What lies at each place of a text and at its end, read as this type; zeros follow the text."""
    size = np.dtype(kind).itemsize
    return np.ndarray((len(text) + 1,), kind, np.append(text, np.zeros(size, "u1")).tobytes(), strides=(1,))


def suffix_array(text: np.ndarray, starts: np.ndarray | None = None, depth: int | None = None) -> np.ndarray:
    """The order of a byte array's suffixes.

    Of all suffixes, or sparsely of those at ``starts``, whose indices are then
    returned.  Suffixes with the same first bytes are sorted by those that
    follow, until each stands alone or ``depth`` bytes were compared.
    """
    n = len(text)
    starts, depth = np.arange(n) if starts is None else starts, n if depth is None else depth
    ahead, order, group = windows(text, f"S{STEP}"), np.arange(len(starts)), np.zeros(len(starts), "i8")
    places = order.copy()
    for done in range(0, depth, STEP):
        at = np.minimum(starts[order[places]] + done, n)
        # A text that ends comes before one that goes on with zeros.
        string, left = ahead[at], np.minimum(n - at, STEP)
        by = np.lexsort((left, string, group[places]))
        order[places], string, left, old = order[places][by], string[by], left[by], group[places][by]
        new = np.append(True, (old[1:] != old[:-1]) | (string[1:] != string[:-1]) | (left[1:] != left[:-1]))[: len(by)]
        group[places] = np.maximum.accumulate(np.where(new, places, 0))
        places = places[~(new & np.append(new[1:], True)[: len(by)])]
        if not len(places):
            break
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it, ``depth`` at most.

    ``order`` has the suffixes' starts in their order.  Eight bytes are compared at a time.
    """
    n, eight = len(text), windows(text, "<u8")
    shared, left = np.zeros(len(order), "i8"), np.arange(1, len(order))
    for _ in range(0, n if depth is None else depth, 8):
        a, b = order[left] + shared[left], order[left - 1] + shared[left]
        differ = eight[np.minimum(a, n)] ^ eight[np.minimum(b, n)]
        more = sum((differ & np.uint64((1 << 8 * i) - 1) == 0).astype("i8") for i in range(1, 8)) + (differ == 0)
        more = np.minimum(more, n - np.maximum(a, b))
        shared[left] += more
        left = left[more == 8]
    return shared if depth is None else np.minimum(shared, depth)
