"""Work done once for each different word of many texts, with numpy arrays instead of dictionaries."""

from __future__ import annotations

import numpy as np


def ragged(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of the stretches ``begin[i]`` to ``begin[i] + size[i]``, one after another."""
    upto = np.cumsum(size)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(begin - upto + size, size)


class Places:
    """Gives every new hash the next place, many at a time."""

    def __init__(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash, and where in ``hashes`` the new ones stand first, by place."""
        found, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, found)
        new = np.ones(len(found), bool)
        inner = at < len(self)
        new[inner] = self.hashes[at[inner]] != found[inner]
        place = np.empty(len(found), np.int64)
        place[~new] = self.places[at[~new]]
        place[new] = len(self) + np.arange(new.sum())
        self.hashes, self.places = np.insert(self.hashes, at[new], found[new]), np.insert(self.places, at[new], place[new])
        return place[inverse], first[new]


class Lists:
    """Lists of numbers by place, kept in one array."""

    def __init__(self, kind: type) -> None:
        self.values, self.begin, self.size = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, size: np.ndarray) -> None:
        self.begin = np.concatenate([self.begin, len(self.values) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])

    def of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists at some places, one after another, and their sizes."""
        size = self.size[places]
        return self.values[ragged(self.begin[places], size)], size
