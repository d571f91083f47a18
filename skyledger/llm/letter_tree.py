"""K-d tree over the letter counts of words of one length.

Every node splits its words by how often they hold one letter.  A search may differ
from its word by one letter more (``gained``) and one less (``lost``): it enters the far
side of a split only where that single letter carries it over, so whole boxes are left
out.  All queries descend together, level by level, as numpy arrays.
"""

from __future__ import annotations

import numpy as np

LETTERS = 90
#: A search's letter gained or lost: still open, or not allowed.
OPEN, CLOSED = -1, -2


def letter_numbers(codes: np.ndarray) -> np.ndarray:
    """The dimension of each code point: a-z and the Latin-1 letters have their own,
    others share 64.  Shared dimensions make boxes wider, never wrong."""
    return np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % 64).astype(np.int64)


def code_points(words: list[str], length: int) -> np.ndarray:
    """Words of ``length`` code points as a matrix with one word per row."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each row has each letter."""
    kind = np.min_scalar_type(codes.shape[1])
    cells = letter_numbers(codes) + np.arange(len(codes))[:, None] * LETTERS
    return np.bincount(cells.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(kind)


class LetterTree:
    """``child[0]`` is the root and ``child[1 + 2k]``, ``child[2 + 2k]`` are the low and
    high sides of node k; a leaf is stored as the complement of its number.  ``members``
    lists the rows of leaf after leaf, ``starts`` where each leaf begins."""

    def __init__(self, counts: np.ndarray, leaf_size: float):
        child, letters, limits = [np.zeros(1, np.int64)], [], []
        members, sizes_of_leaves = [], []
        order, sizes, links = np.arange(len(counts)), np.array([len(counts)]), np.zeros(1, np.int64)
        nodes = leaves = 0
        while len(sizes):
            letter, limit, parts = self._best_splits(counts, order, sizes)
            split = (parts > 0) & (sizes > leaf_size)
            flat, inside = np.concatenate(child), np.repeat(split, sizes)
            flat[links[~split]] = ~(leaves + np.arange((~split).sum()))
            flat[links[split]] = nodes + np.arange(split.sum())
            members.append(order[~inside])
            sizes_of_leaves.append(sizes[~split])
            letter, limit, order, sizes = letter[split], limit[split], order[inside], sizes[split]
            segment = np.repeat(np.arange(len(sizes)), sizes)
            side = 2 * segment + (counts[order, letter[segment]] > limit[segment])
            order = order[np.argsort(side, kind="stable")]
            links = 1 + 2 * nodes + np.arange(2 * len(sizes))
            child = [flat, np.zeros(2 * len(sizes), np.int64)]
            leaves += (~split).sum()
            nodes += len(sizes)
            letters.append(letter)
            limits.append(limit)
            sizes = np.bincount(side, minlength=2 * len(sizes))
        self.child, self.letter, self.limit = np.concatenate(child), np.concatenate(letters), np.concatenate(limits)
        self.members, self.sizes = np.concatenate(members), np.concatenate(sizes_of_leaves)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def _best_splits(counts: np.ndarray, order: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each run of ``sizes`` rows the letter whose mean count halves it best, that
        count, and the smaller half's size (0 if all rows are alike)."""
        if not len(order):
            return np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        own, starts = counts[order], np.cumsum(sizes) - sizes
        mean = np.add.reduceat(own, starts, axis=0, dtype=np.int64) // sizes[:, None]
        above = np.add.reduceat(own > np.repeat(mean, sizes, axis=0).astype(counts.dtype), starts, axis=0, dtype=np.int64)
        smaller = np.minimum(above, sizes[:, None] - above)
        letter, row = smaller.argmax(axis=1), np.arange(len(sizes))
        return letter, mean[row, letter], smaller[row, letter]

    def reach(self, counts: np.ndarray, gained: np.ndarray, lost: np.ndarray) -> tuple[np.ndarray, ...]:
        """(query, leaf, gained, lost) for each leaf that may hold a word within the
        allowed letters of a query.  Where both are open, the gained letter's number is
        the higher one, so that of two words only one finds the other."""
        query, at, out = np.arange(len(counts)), np.full(len(counts), self.child[0]), []
        while len(query):
            done = at < 0
            out.append((query[done], ~at[done], gained[done], lost[done]))
            query, at, gained, lost = query[~done], at[~done], gained[~done], lost[~done]
            letter, limit = self.letter[at], self.limit[at]
            has = counts[query, letter].astype(np.int64) + (gained == letter) - (lost == letter)
            high = has > limit
            by_loss = high & (has == limit + 1) & (lost == OPEN) & (gained != letter) & ((gained < 0) | (letter < gained))
            by_gain = ~high & (has == limit) & (gained == OPEN) & (lost != letter) & ((lost < 0) | (letter > lost))
            far = by_loss | by_gain
            query = np.concatenate((query, query[far]))
            at = np.concatenate((self.child[1 + 2 * at + high], self.child[1 + 2 * at + ~high][far]))
            gained, lost = (
                np.concatenate((gained, np.where(by_gain, letter, gained)[far])), np.concatenate((lost, np.where(by_loss, letter, lost)[far]))
            )
        return tuple(map(np.concatenate, zip(*out))) if out else (query, at, gained, lost)

    def candidates(self, query: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query paired with every row of its leaf."""
        sizes = self.sizes[leaf]
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first - self.starts[leaf], sizes)
        return np.repeat(query, sizes), self.members[place]
