"""An in-memory inverted index with block maxima, for exact search above a threshold or for the best matches.

Entries are numbered and cut into blocks of neighbours. For every term the
index keeps its weights and their maximum in each block. A query first adds up
the maxima: a block whose sum stays below the bar can't hold a match and is
skipped whole. In the blocks left, terms are added from the heaviest down, and
an entry is dropped once the terms to come can't lift it over the bar.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

BLOCK = 8


class BlockMaxIndex:
    """``postings[term]`` maps entry numbers below ``size`` to positive weights."""

    def __init__(self, size: int, postings: dict[str, dict[int, float]], block: int = BLOCK):
        self.size, self.block = size, block
        self.blocks = -(-size // block)
        self.terms = {t: i for i, t in enumerate(postings)}
        self.most = np.zeros((len(postings) + 1, self.blocks), np.float32)  # the last row is for unknown terms
        self.inside: list[dict[int, list[tuple[int, float]]]] = []
        for i, entries in enumerate(postings.values()):
            inside = defaultdict(list)
            for entry, weight in sorted(entries.items()):
                inside[entry // block].append((entry, weight))
            for b, found in inside.items():
                self.most[i, b] = np.nextafter(np.float32(max(w for _, w in found)), np.float32(np.inf))
            self.inside.append(dict(inside))

    def score_block(self, query: list[tuple[int, float]], block: int, bar: float) -> dict[int, float]:
        """Entries of one block that reach ``bar``, with their scores."""
        bounds = sorted(((w * float(self.most[t, block]), t, w) for t, w in query if self.most[t, block]), reverse=True)
        left, scores = sum(b for b, _, _ in bounds), {}
        for bound, term, weight in bounds:
            opens = left >= bar
            left -= bound
            for entry, inner in self.inside[term][block]:
                if opens or entry in scores:
                    scores[entry] = scores.get(entry, 0.0) + weight * inner
            if not opens:
                scores = {e: s for e, s in scores.items() if s + left >= bar - 1e-9}
        return {e: s for e, s in scores.items() if s >= bar}

    def best(self, query: dict[str, float], count: int) -> list[tuple[float, int]]:
        """The ``count`` entries with the highest scores above 0, best first, ties by entry number."""
        known = [(self.terms[t], w) for t, w in query.items() if t in self.terms]
        if not known:
            return []
        bounds = np.array([w for _, w in known]) @ self.most[[t for t, _ in known]]
        found: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            bar = found[count - 1][0] if len(found) >= count else 0.0
            if bounds[block] <= 0 or bounds[block] * (1 + 1e-6) < bar:
                break
            scores = self.score_block(known, block, bar * (1 - 1e-9))
            found = sorted([*found, *((s, e) for e, s in scores.items() if s > 0)], key=lambda x: (-x[0], x[1]))[:count]
        return found
