"""Column expressions for cleaning and tokenizing text. Null text yields no tokens."""

import html
import re
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.arrays import list_offsets

# Matches a scheme, a host with two or more labels, and an optional path. The path class also covers extra host labels.
URL_PATTERN = (
    r"(?:http|https|ftp|ssh)://[\w-]+\.[\w-]+(?:[\w.,@?^=%&:/~+#-]*[\w@?^=%&/~+#-])?"
)
# Matches an inline tag; any other '<' is literal text. An unclosed tag is captured to the end of the text so it can
# be preserved; if it failed to match, every subsequent '<' would rescan the rest of the text.
INLINE_TAG_PATTERN = r"<[A-Za-z/!][^>]*+>|(<[A-Za-z/!][^>]*+)"
# Matches non-rendered markup: comments, script and style elements, and tags. Unclosed markup matches to end of input.
HTML_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style)(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*>?|\z)"
    r"|[a-z/!?][^>]*>?)"
)
SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])[ \t\r\n]"

LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = string.ascii_letters + string.digits

# Matches what ``html.unescape`` treats as a character reference.
_CHAR_REF_PATTERN = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
# Matches an overlong decimal character reference. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so array lambdas do not recompute it for every element."""
    return F.transform(F.array(value), func)[0]


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _tokenize(text: Column, alphabet: str, replacement: str) -> Column:
    """Replace non-space characters outside ``alphabet`` with ``replacement``, lowercase, and split on spaces.

    The characters are listed explicitly so Java matches them with a bit set, several times faster than ranges.
    """
    cleaned = F.regexp_replace(text, f"[^{re.escape(alphabet)} ]", replacement)
    return split_on_spaces(F.lower(cleaned))


def split_on_spaces(text: Column) -> Column:
    """Split already cleaned text on ASCII spaces, dropping empty tokens."""
    return F.array_remove(F.split(_null_to_empty(text), " "), "")


def tokenize_ascii(text: Column, alphabet: str = LETTERS) -> Column:
    """Split into lowercase tokens, treating any character outside the ASCII ``alphabet`` as a delimiter."""
    return _tokenize(text, alphabet, " ")


def tokenize_stripped(text: Column, alphabet: str = LETTERS_AND_DIGITS) -> Column:
    """Split on ASCII spaces into lowercase tokens, removing characters outside ``alphabet``: "don't" becomes "dont"."""
    return _tokenize(text, alphabet, "")


def tokenize_unicode(text: Column) -> Column:
    """Lowercase the text and extract tokens of two or more Unicode letters, digits or underscores."""
    return F.regexp_extract_all(
        F.lower(_null_to_empty(text)), F.lit(r"[\p{L}\p{N}_]{2,}"), 0
    )


def tokenize_whitespace(text: Column) -> Column:
    """Split on Unicode whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(_null_to_empty(text), F.lit(r"\P{IsWhite_Space}+"), 0)


def tokenize_sentences(text: Column) -> Column:
    """Return the alphabetic tokens of each sentence, dropping sentences with no tokens."""
    sentences = F.transform(
        F.split(_null_to_empty(text), SENTENCE_BOUNDARY_PATTERN),
        lambda sentence: tokenize_ascii(sentence),
    )
    return F.filter(sentences, lambda words: F.size(words) > 0)


def strip_urls(text: Column) -> Column:
    return F.regexp_replace(text, URL_PATTERN, "")


def strip_inline_tags(text: Column) -> Column:
    return F.regexp_replace(text, INLINE_TAG_PATTERN, "$1")


def strip_html_markup(page: Column) -> Column:
    return F.regexp_replace(page, HTML_MARKUP_PATTERN, "")


def unescape_html(text: Column) -> Column:
    """Decode one level of HTML character references. Only the references are sent to Python, not the full text."""

    @F.arrow_udf("array<string>")
    def decode_characters(list_array: pa.Array) -> pa.Array:
        references = list_array.flatten().dictionary_encode()
        # Python rejects integer strings with thousands of digits, so one overlong reference would fail the whole job.
        decoded = [
            html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", ref))
            for ref in references.dictionary.to_pylist()
        ]
        offsets = list_offsets(list_array.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(
            offsets, pa.array(decoded, pa.string()).take(references.indices)
        )

    characters = decode_characters(
        F.regexp_extract_all(_null_to_empty(text), F.lit(_CHAR_REF_PATTERN), 0)
    )
    segments = F.split(_null_to_empty(text), _CHAR_REF_PATTERN)
    return F.array_join(
        F.zip_with(
            segments, characters, lambda segment, char: F.concat_ws("", segment, char)
        ),
        "",
    )


def token_set(tokens: Column) -> Column:
    """Return the distinct tokens, sorted by code point."""
    return F.sort_array(F.array_distinct(tokens))


def presence_vectors(left: Column, right: Column) -> Column:
    """Encode two token lists as binary vectors over their sorted union, as a ``(words, left, right)`` struct."""

    def add_flags(words: Column, in_left: int, in_right: int) -> Column:
        flags = F.lit(in_left).alias("left"), F.lit(in_right).alias("right")
        return F.transform(words, lambda word: F.struct(word.alias("words"), *flags))

    union = F.concat(
        add_flags(F.array_intersect(left, right), 1, 1),
        add_flags(F.array_except(left, right), 1, 0),
        add_flags(F.array_except(right, left), 0, 1),
    )
    fields = ("words", "left", "right")
    return _evaluate_once(
        F.sort_array(union),
        lambda entries: F.struct(*[entries[name].alias(name) for name in fields]),
    )


def count_terms(words: Column) -> Column:
    """Return an array of ``(term, frequency)`` structs, counted within the row to avoid a shuffle."""

    def run_length_encode(sorted_words: Column) -> Column:
        boundaries = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i + 1),
        )

        def encode_run(ends: Column, end: Column, i: Column) -> Column:
            run_length = end - F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.struct(
                sorted_words[end - 1].alias("term"), run_length.alias("frequency")
            )

        return _evaluate_once(
            F.array_compact(boundaries),
            lambda ends: F.transform(ends, lambda end, i: encode_run(ends, end, i)),
        )

    return _evaluate_once(F.sort_array(words), run_length_encode)


def pad_or_truncate(indexes: Column, length: int, truncate: str = "start") -> Column:
    """Resize an integer array to ``length`` by truncating its ``"start"`` or ``"end"``, or right-padding with 0."""
    if truncate not in ("start", "end"):
        raise ValueError("truncate must be 'start' or 'end'")

    def resize(values: Column) -> Column:
        excess = F.size(values) - length
        start = F.greatest(excess, F.lit(0)) + 1 if truncate == "start" else 1
        return F.concat(
            F.slice(values, start, length), F.array_repeat(F.lit(0), -excess)
        )

    return _evaluate_once(indexes, resize)
