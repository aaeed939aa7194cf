"""Sets of word shingles, and groups of such sets, inside a task. A shingle is a 64-bit hash, called a token."""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallymill.llm.texts import split_words, word_alphabet

# Words are parted by ASCII white space alone.
_ALPHABET = word_alphabet(rb"[\x20\x09-\x0D]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Two texts link if the Jaccard similarity of their sets of shingles of ``words`` is at least ``percent``.

    All tests are in whole numbers, and take arrays as well as columns.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def links(self, overlap, size, other_size):
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent

    def may_link(self, overlap, size):
        """Whether so much overlap suffices for a set with a partner of the most favourable size."""
        return overlap * 100 >= size * self.percent

    def probes(self, size):
        """Any so many tokens of a set include one of each partner that is no smaller."""
        return size * (100 - self.percent) // (100 + self.percent) + 1

    def largest_partner(self, overlap, size):
        return overlap * (100 + self.percent) // self.percent - size


def compute_shingle_sets(texts: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct tokens, ascending. A text of fewer ``words`` is one shingle, and one of none has none."""
    spelled, bounds = split_words(texts, _ALPHABET)
    encoded = spelled.dictionary_encode()
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    hashes = vocabulary[encoded.indices.to_numpy()]
    tokens = _hash_ngrams(hashes, words)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start < words:
            yield _hash_ngrams(hashes[start:stop], max(stop - start, 1))
        else:
            ordered = np.sort(tokens[start : stop - words + 1])
            yield ordered[np.append(True, ordered[1:] != ordered[:-1])]


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    state = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for place in range(length):
        state += hashes[place : place + len(state)]
        state *= _MULTIPLIER
        state ^= state >> np.uint64(32)
    return state.view(np.int64)


@dataclass(frozen=True)
class Group:
    """A few sets with their ``ids`` and ``sizes``, stored as the ascending union of their ``tokens``.

    ``holders`` has a row for each token, whose bits say which members hold it. Similar members so cost little more
    than one.
    """

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sets: Sequence[np.ndarray]) -> "Group":
        sizes = np.array(list(map(len, sets)))
        tokens, rows = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.zeros((len(tokens), len(sets)), bool)
        held[rows, np.repeat(np.arange(len(sets)), sizes)] = True
        return cls(ids, sizes, tokens, np.packbits(held, axis=1))

    def held(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.unpackbits(self.holders[rows], axis=1, count=len(self.ids))

    def links_to(
        self, other: "Group", rule: Similarity
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The members of this group and of the other that link, and their overlaps.

        A member's overlap with the other's union bounds its overlap with each of the other's members. The other group
        is opened only for the members whose bound is high enough.
        """
        places = np.searchsorted(other.tokens, self.tokens).clip(
            max=len(other.tokens) - 1
        )
        common = other.tokens[places] == self.tokens
        held = self.held(common)
        bounds = held.sum(axis=0, dtype=np.int64)
        asking = np.flatnonzero(
            rule.may_link(bounds, self.sizes)
            & rule.links(bounds, self.sizes, other.sizes.min())
        )
        if not len(asking):
            return asking, asking, asking
        overlaps = _common_rows(held[:, asking], other.held(places[common]))
        mine, theirs = np.nonzero(
            rule.links(overlaps, self.sizes[asking, None], other.sizes)
        )
        return asking[mine], theirs, overlaps[mine, theirs]

    def roots(self, rule: Similarity) -> np.ndarray:
        """For each member, the smallest id that it reaches by links within the group."""
        if len(self.ids) == 1:
            return self.ids
        mine, theirs, _ = self.links_to(self, rule)
        roots = self.ids.copy()
        while (roots[mine] != roots[theirs]).any():
            np.minimum.at(roots, mine, roots[theirs])
        return roots


def _common_rows(
    left: np.ndarray, right: np.ndarray, block: int = 1 << 14
) -> np.ndarray:
    """For each two columns of bits, the number of rows set in both. Within a block, single precision counts exactly."""
    blocks = (slice(start, start + block) for start in range(0, len(left), block))
    counts = (
        left[rows].T.astype(np.float32) @ right[rows].astype(np.float32)
        for rows in blocks
    )
    return functools.reduce(np.add, (count.astype(np.int64) for count in counts))
