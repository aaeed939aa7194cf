"""Count SentencePiece BPE tokens using merges vectorised across all pre-tokens in a batch."""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallymill.llm import ragged
from tallymill.llm.pretokens import PretokenCache, split_pretokens
from tallymill.llm.texts import SPACE, TextBatchFn, map_texts

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"
# The vectorised path needs one iteration per merge, so longer sequences use an equivalent O(n log n) heap algorithm.
_MAX_VECTORIZED_LENGTH = 256
_NO_RANK = 1 << 30
# Detects unsupported models: the token count differs if a model is not plain BPE or normalises characters or whitespace.
_PROBE_TEXT = " Unbelievably  tokenised:\t\ufb01ne \uff21\u0301 1234567\r\n\U0001f9ff\u0e5b <s> internationalization  "


class MergeTable:
    """BPE merge rules mapping adjacent symbol pairs to pieces. The highest score has the lowest rank and merges first."""

    def __init__(self, scores: dict[str, float]):
        vocab = [*scores, *sorted(set("".join(scores)) - set(scores))]
        ids = {text: symbol_id for symbol_id, text in enumerate(vocab)}
        # Characters that are not pieces use byte fallback. The last four symbols represent characters that occur in
        # no piece, one for each UTF-8 length.
        self._tokens = np.array(
            [1 if text in scores else len(text.encode()) for text in vocab]
            + [1, 2, 3, 4]
        )
        self._width = len(self._tokens)
        chars = [text for text in vocab if len(text) == 1]
        self._letters = pd.Index([ord(char) for char in chars])
        self._letter_symbols = np.array([ids[char] for char in chars])

        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._merges = {
            self._pair(ids[piece[:split]], ids[piece[split:]]): (
                rank_by_score[score],
                ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._ranks, self._merged = np.array(
            [*self._merges.values(), (_NO_RANK, 0)]
        ).T.copy()
        bigrams = {
            self._pair(ids[left], ids[right])
            for piece in scores
            for left, right in zip(piece, piece[1:])
        }
        self._joinable = pd.Index(sorted(bigrams), dtype=np.int64)

    @classmethod
    def from_model(cls, model_file: str) -> "MergeTable":
        """Load a BPE model. It must use byte fallback, apply no normalisation and have no pieces that span words."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        scores = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in piece_ids
        }
        table = cls(scores)
        spans_words = any(" " in piece.lstrip(" ") for piece in scores)
        if spans_words or make_token_counter(table)(pa.array([_PROBE_TEXT]))[1][
            0
        ] != len(model.encode(_PROBE_TEXT)):
            raise ValueError(
                f"{model_file} is not a word-wise BPE model with byte fallback and without normalisation"
            )
        return table

    def count(self, pretokens: pa.StringArray) -> pa.Array:
        """Return the token count of each pre-token. Pre-tokens must be non-empty."""
        code_points = np.frombuffer(
            ragged.text_bytes(pretokens)[0].tobytes().decode().encode("utf-32-le"),
            "<i4",
        )
        char_indices = self._letters.get_indexer(code_points.astype(np.int64))
        fallback_symbols = (
            self._width
            - 4
            + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        )
        symbols = np.where(
            char_indices >= 0, self._letter_symbols[char_indices], fallback_symbols
        )

        # Split between characters that are never adjacent in a piece, since they cannot merge. This also segments
        # scripts written without spaces.
        pretoken_offsets = ragged.offsets_of(pc.utf8_length(pretokens).to_numpy())
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._joinable.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[pretoken_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        lengths = np.diff(segment_offsets)

        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        counts = np.empty(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            counts[i] = self._merge_by_heap(
                symbols[segment_offsets[i] : segment_offsets[i + 1]].tolist()
            )
        return pa.array(
            ragged.sums(counts, np.searchsorted(segment_offsets, pretoken_offsets))
        )

    def _pair(self, left, right):
        return left * self._width + right

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each sequence using vectorised BPE merges.

        Each iteration merges the leftmost lowest-ranked pair in every active sequence. Sequences with no remaining
        merges are counted and removed.
        """
        counts = np.empty(len(lengths), np.int64)
        active_indices = np.arange(len(lengths))
        while len(active_indices):
            offsets = ragged.offsets_of(lengths)
            merge_indices = self._pairs.get_indexer(
                self._pair(symbols, np.roll(symbols, -1))
            )
            merge_indices[offsets[1:] - 1] = -1
            best_merges = np.minimum.reduceat(
                self._ranks[merge_indices] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            can_merge = best_merges >> 32 != _NO_RANK
            keep_mask = np.repeat(can_merge, lengths)
            finished_counts = self._tokens[symbols[~keep_mask]]
            counts[active_indices[~can_merge]] = ragged.sums(
                finished_counts, ragged.offsets_of(lengths[~can_merge])
            )

            left = best_merges[can_merge] & 0xFFFFFFFF
            symbols[left] = self._merged[merge_indices[left]]
            keep_mask[left + 1] = False
            symbols = symbols[keep_mask]
            lengths = lengths[can_merge] - 1
            active_indices = active_indices[can_merge]
        return counts

    def _merge_by_heap(self, symbols: list[int]) -> int:
        n_symbols = len(symbols)
        prev_index = list(range(-1, n_symbols))
        next_index = list(range(1, n_symbols + 1))
        heap = []

        def get_merge(left: int) -> tuple[int, int] | None:
            if left >= 0 and symbols[left] >= 0 and next_index[left] < n_symbols:
                return self._merges.get(
                    self._pair(symbols[left], symbols[next_index[left]])
                )
            return None

        def push_candidate(left: int) -> None:
            if merge := get_merge(left):
                heapq.heappush(heap, merge[0] * n_symbols + left)

        for index in range(n_symbols):
            push_candidate(index)
        while heap:
            rank, left = divmod(heapq.heappop(heap), n_symbols)
            if (merge := get_merge(left)) and merge[0] == rank:
                right = next_index[left]
                symbols[left], symbols[right] = merge[1], -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return self._tokens[[symbol for symbol in symbols if symbol >= 0]].sum()


def make_token_counter(table: MergeTable) -> TextBatchFn:
    """Build a batch function that returns the byte count and token count of each text."""
    count_cache = PretokenCache(table.count, pa.int64())

    def count_batch(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        byte_counts = pc.binary_length(texts).to_numpy()
        # SentencePiece prepends a space to every non-empty text.
        prefixed_texts = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data, text_offsets = ragged.text_bytes(prefixed_texts)
        is_space = data == SPACE
        pretokens, offsets = split_pretokens(
            data, text_offsets, is_space & ~np.roll(is_space, 1)
        )
        return byte_counts, ragged.sums(count_cache(pretokens).to_numpy(), offsets) * (
            byte_counts > 0
        )

    return count_batch


def count_tokens(
    docs: DataFrame, model_file: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``. Token counts match SentencePiece without BOS/EOS.

    Null and empty texts count as 0, and special token strings are treated as ordinary text. Duplicate rows are
    preserved. ``keep`` lists the columns to pass through, by default all except those the new columns replace.
    """
    table = MergeTable.from_model(model_file)
    return map_texts(
        docs, lambda: make_token_counter(table), "n_bytes bigint, n_tokens bigint", keep
    )
