"""Splitting and caching of pre-tokens, the spans of text that a tokenizer encodes independently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm import ragged

CACHE_BYTES = 48 << 20


def split_pretokens(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each byte flagged in ``is_start``. Return the pre-tokens and each text's offset into them."""
    is_start = np.append(is_start, True)
    is_start[offsets] = True
    split_offsets = np.flatnonzero(is_start)
    return ragged.byte_strings(data, split_offsets), np.searchsorted(
        split_offsets, offsets
    )


class PretokenCache:
    """Memoizes a computed value per pre-token, since most pre-tokens in a corpus repeat.

    When the cache exceeds ``capacity`` bytes, it evicts everything except the pre-tokens from the latest call.
    """

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.Array],
        kind: pa.DataType,
        capacity: int = CACHE_BYTES,
    ):
        self._compute, self._capacity = compute, capacity
        self._known = pa.array([], pa.binary())
        self._values = pa.array([], kind)

    def __call__(self, pretokens: pa.BinaryArray) -> pa.Array:
        encoded = pretokens.dictionary_encode()
        distinct = encoded.dictionary
        # Look up the cached keys in the batch so that the hash table is built from the smaller side.
        batch_idx = pc.index_in(self._known, distinct).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)

        misses = distinct.filter(cache_idx < 0)
        if len(misses):
            cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
            self._values = pa.concat_arrays(
                [self._values, self._compute(misses.cast(pa.string()))]
            )
            self._known = pa.concat_arrays([self._known, misses])
        values = self._values.take(cache_idx)
        if self._known.nbytes + self._values.nbytes > self._capacity:
            self._known, self._values = distinct, values
        return values.take(encoded.indices)
