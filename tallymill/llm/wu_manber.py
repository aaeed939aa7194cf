"""Wu-Manber multi-pattern search over words (Wu and Manber, "A fast algorithm for multi-pattern searching").

Words are encoded as zero-based indices into the benchmark vocabulary, with -1 for out-of-vocabulary words.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm import ragged
from tallymill.llm.texts import split_words, word_alphabet

# A word is a run of ASCII letters, digits and non-ASCII characters.
ALPHABET = word_alphabet(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The text is scanned in lanes of this many words, one cursor per lane, so all cursors advance in one vectorised step.
_LANE_WORDS = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(words: np.ndarray, ends: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Hash the ``n`` words ending at each index in ``ends`` (inclusive)."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(n):
        hashes = (hashes + words[ends - offset].astype(np.uint64)) * _MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


class _PatternTable:
    """Shift and hash tables for distinct patterns of one length, each given by its last word's index in ``words``."""

    def __init__(
        self, words: np.ndarray, ends: np.ndarray, length: int, id_offset: int
    ):
        self.length, self._words = length, words
        self._block = min(3, (length + 3) // 4)
        self._bits = max(16, (4 * len(ends)).bit_length())
        # A block's shift is the distance to the nearest position where a pattern containing it could end.
        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(words, ends - shift)] = shift
        keys = self._key(words, ends)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._lasts = ends[order]
        self._numbers = (id_offset + order).astype(np.int32)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end index and pattern id of every match in ``text``."""
        ends = self._stops(text)
        keys = self._key(text, ends)
        key_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - key_starts
        ends = np.repeat(ends, counts)
        pattern_indices = ragged.ranges(key_starts, counts)
        for offset in range(self.length):
            is_match = (
                text[ends - offset]
                == self._words[self._lasts[pattern_indices] - offset]
            )
            ends = ends[is_match]
            pattern_indices = pattern_indices[is_match]
        return ends, self._numbers[pattern_indices]

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end indices that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(text), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(text))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hash(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    def _block_hash(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_ngrams(words, ends, self._block, self._bits)

    def _key(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket and prefix hash into one sort key, allowing binary search within large buckets."""
        return self._block_hash(words, ends) << 32 | _hash_ngrams(
            words, ends - self._block, self.length - self._block, 32
        )


class WindowSearch:
    """Search texts for every ``window``-word n-gram of the benchmark items. Shorter items must match in full.

    Each pattern length has its own tables, so short items do not reduce the shifts for longer patterns.
    """

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[str], window: int
    ):
        words, offsets = split_words(pa.array(texts, pa.string()), ALPHABET)
        encoded = words.dictionary_encode()
        self._item_ids = list(item_ids)
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        word_counts = np.diff(offsets)
        lengths = np.minimum(word_counts, window)

        self._tables = []
        postings = [np.empty((0, 2), np.int64)]
        next_id = 0
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = word_counts[item_indices] - length + 1
            starts = ragged.ranges(offsets[item_indices], ngram_counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            ngram_bytes = ngrams.view(f"V{length * word_ids.itemsize}").ravel()
            _, indices, inverse = np.unique(
                ngram_bytes, return_index=True, return_inverse=True
            )
            self._tables.append(
                _PatternTable(
                    word_ids,
                    (starts[indices] + length - 1).astype(np.int32),
                    length,
                    next_id,
                )
            )
            postings.append(
                np.column_stack(
                    [next_id + inverse, np.repeat(item_indices, ngram_counts)]
                )
            )
            next_id += len(indices)
        pattern_ids, item_indices = np.concatenate(postings).T
        self._users = item_indices[np.argsort(pattern_ids)].astype(np.int32)
        self._user_offsets = ragged.offsets_of(np.bincount(pattern_ids)).astype(
            np.int32
        )

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, list, list]:
        """Return each text's word count, merged spans of matching words, and matched item ids."""
        words, offsets = split_words(texts, ALPHABET)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        matches = [np.empty((0, 4), np.int64)]
        for table in self._tables:
            ends, pattern_ids = table.find(word_ids)
            starts = ends + 1 - table.length
            rows = np.searchsorted(offsets, ends, side="right") - 1
            matches.append(
                np.column_stack([rows, starts, ends + 1, pattern_ids])[
                    starts >= offsets[rows]
                ]
            )
        matches = np.concatenate(matches)
        matches = matches[np.argsort(matches[:, 1])]

        spans = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        rows, row_starts = np.unique(matches[:, 0], return_index=True)
        for row, row_matches in zip(rows, np.split(matches, row_starts[1:])):
            spans[row] = _merged(
                row_matches[:, 1] - offsets[row], row_matches[:, 2] - offsets[row]
            )
            item_ids[row] = self._items_with(np.unique(row_matches[:, 3]))
        return np.diff(offsets), spans, item_ids

    def _items_with(self, pattern_ids: np.ndarray) -> list[str]:
        starts = self._user_offsets[pattern_ids]
        item_indices = np.unique(
            self._users[
                ragged.ranges(starts, self._user_offsets[pattern_ids + 1] - starts)
            ]
        )
        return sorted({self._item_ids[index] for index in item_indices} - {None})


def _merged(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals. ``starts`` must be sorted in ascending order."""
    max_stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > max_stops[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_stops[np.append(has_gap, True)].tolist(),
        )
    )
