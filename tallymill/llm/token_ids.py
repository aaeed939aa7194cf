"""Token ids from the ``tokenizers`` library, inside a task."""

import itertools
import json
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallymill.functions.arrays import list_offsets
from tallymill.llm import ragged
from tallymill.llm.pretokens import PretokenCache, split_pretokens

# The library keeps several hundred bytes for each token of a call, so it is given this much text at a time.
_CALL_BYTES = 1 << 17
# Each text has a fixed cost in the library that outweighs a word's own, so new words are joined to texts of this size.
_JOINED_BYTES = 512

_LETTER, _MARK, _SPACE, _LINE_BREAK, _WIDE, _DOUBTFUL = range(6)
_BYTE_CLASSES = np.full(256, _WIDE, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list((string.digits + string.punctuation).encode())] = _MARK
# Control characters, and the first bytes of all white space beyond ASCII.
_BYTE_CLASSES[[*range(0x20), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = _DOUBTFUL
_BYTE_CLASSES[list(b" \n")] = _SPACE, _LINE_BREAK


def make_text_encoder(
    definition: str, end_id: int
) -> Callable[[pa.StringArray], pa.ListArray]:
    """A function from texts to the ids that the library gives them without special tokens, followed by ``end_id``.

    Nothing is truncated or padded. A plain byte-level tokenizer is asked only once for a word that recurs.
    """
    cuttable = _is_plain_byte_level(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = "|".join(
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )

    def by_library(texts: pa.StringArray) -> pa.ListArray:
        _, starts, counts = np.unique(
            ragged.text_bytes(texts)[1][:-1] // _CALL_BYTES,
            return_index=True,
            return_counts=True,
        )
        return pa.concat_arrays(
            [
                _encoded(tokenizer, part.to_pylist())
                for part in map(texts.slice, starts, counts)
            ]
        )

    token_bytes = _token_byte_lengths(tokenizer) if cuttable else None

    def in_joined_texts(pretokens: pa.StringArray) -> pa.ListArray:
        """Join pre-tokens where the library is certain to part them again, and share out the ids by their bytes."""
        data, bounds = ragged.text_bytes(pretokens)
        starts = bounds[:-1]
        # No added token holds a space, so none can come about by joining before one.
        joinable = _find_safe_split_points(data, bounds)[starts] & (
            data[starts] == ord(" ")
        )
        apart = ~joinable | (np.diff(starts // _JOINED_BYTES, prepend=-1) > 0)
        ids = by_library(
            ragged.byte_strings(data, np.append(starts[apart], len(data))).cast(
                pa.string()
            )
        ).values
        offsets = np.searchsorted(
            ragged.offsets_of(token_bytes[ids.to_numpy()]), bounds
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    remembered = PretokenCache(
        by_library if token_bytes is None else in_joined_texts, pa.list_(pa.int32())
    )

    def by_pretoken(texts: pa.StringArray) -> pa.ListArray:
        data, bounds = ragged.text_bytes(texts)
        begins = _find_safe_split_points(data, bounds)
        if added_tokens:
            # The library takes added tokens out first, so a text that spells one stays in one piece.
            whole = pc.match_substring_regex(texts, added_tokens).to_numpy(
                zero_copy_only=False
            )
            begins &= ~np.repeat(whole, np.diff(bounds))
        pretokens, offsets = split_pretokens(data, bounds, begins)
        ids = remembered(pretokens)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def encode(texts: pa.StringArray) -> pa.ListArray:
        ids = by_pretoken(texts) if cuttable else by_library(texts)
        offsets = ids.offsets.to_numpy()
        ended = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(list_offsets(np.diff(offsets) + 1), ended)

    return encode


def _encoded(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = np.fromiter(
        itertools.chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    return pa.ListArray.from_arrays(list_offsets(list(map(len, encodings))), ids)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """The bytes of text that each id of a byte-level tokenizer stands for; None if that depends on the text."""
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    is_plain = (
        isinstance(model, BPE)
        and not model.continuing_subword_prefix
        and not model.end_of_word_suffix
    )
    takes_spaces = any(
        token.lstrip or token.rstrip or " " in token.content for token in added.values()
    )
    if (
        not is_plain
        or takes_spaces
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
    ):
        return None
    if not all(token.content.isascii() for token in added.values()):
        return None
    tokens = vocabulary | {token.content: number for number, token in added.items()}
    lengths = np.zeros(max(tokens.values()) + 1, np.int32)
    lengths[list(tokens.values())] = list(map(len, tokens))
    return lengths


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    by_pattern = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    return (
        by_pattern
        and not splitter["add_prefix_space"]
        and not definition.get("normalizer")
    )


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bytes before which the byte-level split pattern starts afresh, whatever stands further away.

    That is so after a letter before any other ASCII character. It is also so before the last space or line break of
    a run of white space, and after that line break, which unlike a space does not join the next word.
    """
    kinds = _BYTE_CLASSES[data]
    before = np.roll(kinds, 1)
    after = np.roll(kinds, -1)
    after[bounds[bounds > 0] - 1] = _DOUBTFUL
    blank = (kinds == _SPACE) | (kinds == _LINE_BREAK)
    last_blank = blank & ((after <= _MARK) | (after == _WIDE))
    word_end = (before == _LETTER) & (blank | (kinds == _MARK))
    return word_end | last_blank | (np.roll(last_blank, 1) & (before == _LINE_BREAK))
