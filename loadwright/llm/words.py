"""Words of a text: split at white space, lower-cased, without punctuation at either end."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Punctuation taken off the ends of words.
EDGES = punctuation + "¡¿«»‹›“”„‘’‚…–—·•。，、；：！？「」（）"


def word(token: str) -> str:
    """The word in a token without white space; empty if it is punctuation only."""
    return token.lower().strip(EDGES)


def words(text: str | None) -> list[str]:
    return [w for token in (text or "").split() if (w := word(token))]


class TokenTable(dict):
    """What ``make`` gives for each token, computed once; emptied when it has grown to ``most`` tokens."""

    def __init__(self, make: Callable[[str], object], most: int = 300_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, token: str):
        if len(self) >= self.most:
            self.clear()
        value = self[token] = self.make(token)
        return value


def runs_of_texts(texts: pa.StringArray, size: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of texts that hold about ``size`` bytes each, or one longer text."""
    reached = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // size
    bounds = [0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), len(texts)] if len(texts) else [0]
    return zip(bounds, bounds[1:])


def ids_of_lists(words: pa.ListArray, ids: Callable[[str], bytes]) -> pa.ListArray:
    """For each list of words, the ids of all its words in a row; ``ids`` gives 32-bit numbers and is asked once for each different word."""
    coded = words.flatten().dictionary_encode()
    found = [*map(ids, coded.dictionary.to_numpy(zero_copy_only=False))]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    word = coded.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes[word])])
    shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
    joined = np.frombuffer(b"".join(found), np.int32)[np.repeat(shift, sizes[word]) + np.arange(ends[-1])]
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    return pa.ListArray.from_arrays(ends[bounds].astype(np.int32), joined)
