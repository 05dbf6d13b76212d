"""Content-chosen anchors that tie equal byte windows of different texts together.

Every window of ``window`` bytes names one of its ``ANCHOR``-byte substrings, the
one with the smallest hash.  Equal windows name equal anchors at equal places, so
windows need comparing only where they share an anchor.
"""

from __future__ import annotations

import numpy as np

from leadflow.llm import text as tx

ANCHOR = 24
PLACE_BITS = np.uint64(28)


def window_runs(text: tx.Bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor start, first and last window start of each run with one anchor.

    Starts count from the beginning of the flat array; windows do not cross documents.
    """
    data, offsets = text
    count = len(data) - window + 1
    if count <= 0:
        return (np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64))
    hashes = tx.SpanHasher(data).rolling(ANCHOR)
    best = hashes & ~((np.uint64(1) << PLACE_BITS) - np.uint64(1)) | np.arange(len(hashes), dtype=np.uint64)
    reach, width = 1, window - ANCHOR + 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    place = (best & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = tx.full_windows(offsets, window)
    edge = np.ones(count, bool)
    edge[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
    at = offsets[1:-1]
    edge[at[at < count]] = True
    first = np.flatnonzero(edge)
    last = np.append(first[1:], count) - 1
    first, last = first[inside[first]], last[inside[first]]
    return hashes[place[first]], place[first], first, last
