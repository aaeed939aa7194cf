"""Compression-based language identification: a text compresses best with a dictionary sampled from its own language."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.compression import make_dictionary_compressor
from tallymill.llm.texts import TextBatchFn, map_texts, pack_columns, unpack_columns
from tallymill.operators.ordering import top_per_group
from tallymill.operators.sampling import uniform_hash
from tallymill.sources.inline import create_inline_dataframe

UNDETERMINED = "und"
SAMPLE_DOCS = 1000
EXCERPT_CHARS = 256
MAX_LANGUAGES = 256
MIN_MARGIN = 0.01

_PROBABILITIES_SCHEMA = "lang string, chance double"
_LETTER_PATTERN = r"\p{L}"
# Texts are compressed in blocks, since a long text would act as its own dictionary and reduce the margin.
_BLOCK_BYTES = 4096
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 21,
    "hash_log": 18,
    "search_log": 3,
    "min_match": 4,
}


def fit_dictionaries(
    docs: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from excerpts of up to ``sample_docs`` documents.

    Excerpts are at most ``excerpt_chars`` long. Sampling is hash-based, so it is deterministic. Rows with a null
    language or no letters are ignored, and excerpts are deduplicated. To bound the model size, more than
    ``max_languages`` labels raise ``ValueError``.
    """
    text = F.col("text").cast("string")
    lang = F.col("lang").cast("string")
    counts = docs.filter(lang.isNotNull()).groupBy(lang).count().take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    # Prefilter to about twice the sample size per language, regardless of its document count.
    fractions = create_inline_dataframe(
        docs.sparkSession,
        [(name, 2 * sample_docs / count) for name, count in counts],
        _PROBABILITIES_SCHEMA,
    )
    candidates = docs.select(
        lang, text, uniform_hash(F.struct("doc_id", text), seed=0).alias("draw")
    )
    candidates = candidates.join(F.broadcast(fractions), "lang").filter(
        (F.col("draw") < F.col("chance")) & text.rlike(_LETTER_PATTERN)
    )
    # The middle of a document is least likely to be boilerplate.
    start = F.greatest(((F.length(text) - excerpt_chars) / 2).cast("int"), F.lit(0)) + 1
    excerpt = F.make_valid_utf8(text.substr(start, F.lit(excerpt_chars))).alias(
        "excerpt"
    )
    sampled = top_per_group(
        candidates.select("lang", "draw", excerpt),
        ["lang"],
        ["draw", "excerpt"],
        sample_docs,
    )
    contents = (
        sampled.groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_set("excerpt")), " "))
        .collect()
    )
    return {
        name: _to_lowercase_bytes(pa.array([content]))[0] for name, content in contents
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred``, the language whose dictionary best compresses the full lowercased ``text``.

    ``score`` is the margin: the relative reduction in compressed size over the second-best language. With only one
    language, the baseline is compression without a dictionary. ``rejected`` flags a margin below ``min_margin``; ties
    have margin 0 and resolve to the first language by code point. A text that is null or has no letters is labelled
    ``und`` with score 0 and rejected, as is every text if there are no dictionaries. Returns one row per input row.
    ``keep`` lists the passthrough columns, by default all except those replaced by the new ones.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return map_texts(
        docs, lambda: _make_classifier(dictionaries, min_margin), schema, keep
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the columns unchanged."""
    return unpack_columns(
        identify_languages(pack_columns(docs), dictionaries, min_margin).filter(
            ~F.col("rejected")
        ),
        docs,
    )


def _make_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> TextBatchFn:
    languages = sorted(dictionaries)
    contents = [dictionaries[lang] for lang in languages] + [b""] * (2 - len(languages))
    compressors = [
        make_dictionary_compressor(content, _ZSTD_PARAMS) for content in contents
    ]

    def classify(texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
        valid_mask = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(languages)
        lowered = _to_lowercase_bytes(texts)
        starts = [
            (row, pos)
            for row in np.flatnonzero(valid_mask)
            for pos in range(0, len(lowered[row]), _BLOCK_BYTES)
        ]
        blocks = [lowered[row][pos : pos + _BLOCK_BYTES] for row, pos in starts]
        rows = np.array([row for row, _ in starts], np.int64)
        sizes = np.array(
            [
                np.bincount(rows, list(map(size_fn, blocks)), len(texts))
                for size_fn in compressors
            ],
            float,
        )

        best_indices = sizes[: max(len(languages), 1)].argmin(axis=0)
        text_indices = np.arange(len(texts))
        best_sizes = sizes[best_indices, text_indices]
        sizes[best_indices, text_indices] = np.inf
        margins = np.where(
            valid_mask, 1 - best_sizes / np.maximum(sizes.min(axis=0), 1), 0
        ).clip(0, 1)
        labels = [
            languages[index] if is_valid else UNDETERMINED
            for index, is_valid in zip(best_indices, valid_mask)
        ]
        return labels, margins, ~valid_mask | (margins < min_margin)

    return classify


def _to_lowercase_bytes(texts: pa.StringArray) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
