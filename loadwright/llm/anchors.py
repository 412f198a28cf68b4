"""Anchors: positions that any two copies of a passage have in common.

Every window of ``LENGTH`` bytes is represented by the byte string of ``GRAM``
bytes inside it with the smallest hash, the leftmost if several are equal. Equal
windows have equal anchors at equal places, wherever they lie, and neighbouring
windows mostly share one. So a text's windows fall into runs, about one for each
85 bytes, and only runs with equal anchors can hold equal windows.
"""

from __future__ import annotations

import numpy as np
import xxhash

LENGTH, GRAM = 200, 32
PLACES = LENGTH - GRAM + 1
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
#: Windows handled at once, so that a very long text needs no more memory than this.
CHUNK = 1 << 20


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring hashes, uneven in its arguments."""
    out = a * MIX[0]
    out ^= out >> np.uint64(32)
    out += b
    out *= MIX[1]
    out ^= out >> np.uint64(29)
    out *= MIX[2]
    return out


def window_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, anchor, hash)`` of the runs of windows: first window, number of windows, and anchor place after it."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    parts = []
    for first in range(0, n, CHUNK):
        count = min(CHUNK, n - first)
        lead = int(first > 0)  # one window more, to see whether a run goes on from the chunk before
        words = np.ndarray((count + lead + LENGTH - 8,), "<u8", buffer=data, offset=first - lead, strides=(1,))
        pairs = _mix(words[:-8], words[8:])
        grams = _mix(pairs[:-16], pairs[16:])
        least, width = grams, 1
        while 2 * width <= PLACES:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:count + lead], least[PLACES - width:PLACES - width + count + lead])
        fresh = np.ones(count + lead, bool)
        fresh[1:] = (least[1:] != least[:-1]) | (grams[:count + lead - 1] == least[:-1])
        starts = np.flatnonzero(fresh[lead:]) + lead
        places = np.empty(len(starts), np.int64)
        for at in range(0, len(starts), 8192):
            block = starts[at:at + 8192]
            around = np.lib.stride_tricks.sliding_window_view(grams, PLACES)[block]
            places[at:at + 8192] = np.argmax(around == least[block][:, None], axis=1)
        parts.append((starts + first - lead, places, least[starts].view(np.int64)))
    starts, places, hashes = (np.concatenate(x) for x in zip(*parts))
    return starts, np.diff(np.append(starts, n)), places, hashes


def context_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of all bytes that a run's windows cover."""
    found = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), (starts + lengths + LENGTH - 1).tolist())]
    return np.array(found, np.uint64).view(np.int64)
