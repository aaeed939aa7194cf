"""Spelling correction based on corpus word frequencies.

Only distinct words are compared, using the symmetric delete algorithm to avoid a cross join. Words within two edits
of each other become equal after deleting up to two letters from each, so these deletion variants are the join keys.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators import words
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import top_per_group
from tallymill.operators.parallel import shuffle_partition_count
from tallymill.sources.scratch import durable

# Minimum count and minimum relative frequency (1 in N) for a word outside the dictionary to be treated as known.
KNOWN_FROM_COUNT, KNOWN_FROM_ONE_IN = 3, 10_000

# Similar words have similar prefixes, so using only the prefix bounds the number of join keys for any word length.
_MAX_PREFIX_LENGTH = 12


def correct_texts(
    documents_df: DataFrame, key: str, text_col: str, dictionary_df: DataFrame
) -> DataFrame:
    """Return the ``corrected_text`` and number of replaced words (``corrected_count``) for each unique ``key``.

    Words are sequences of ASCII letters and are lowercased; other characters and null texts are preserved. A word is
    known if it appears in the single-column ``dictionary_df`` or is frequent in the corpus.
    """
    tokens_df = words.each_word(
        documents_df.select(text.tokenize_ascii(F.col(text_col)).alias("words"))
    )
    counts_df = tokens_df.withColumn("frequency", F.lit(1)).union(
        dictionary_df.select("*", F.lit(0))
    )
    in_dictionary = (F.min("frequency") == 0).alias("listed")
    vocabulary_df = durable(
        counts_df.groupBy("word").agg(
            F.sum("frequency").alias("frequency"), in_dictionary
        )
    )
    total = vocabulary_df.agg(F.sum("frequency")).first()[0]
    frequency = F.col("frequency")
    is_known = F.col("listed") | (
        (frequency >= KNOWN_FROM_COUNT) & (frequency * KNOWN_FROM_ONE_IN >= total)
    )
    unknown_df = vocabulary_df.filter(~is_known & (F.length("word") > 1)).select("word")

    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    segments = F.regexp_extract_all(lowercased, F.lit("[a-z]+|[^a-z]+"), 0)
    segmented_df = documents_df.select(
        key, F.col(text_col).isNotNull().alias("has_text"), segments.alias("written")
    )
    corrections_df = find_corrections(unknown_df, vocabulary_df.filter(is_known))
    corrected_df = words.replace_words(
        segmented_df.withColumn("words", F.col("written")), key, corrections_df
    )
    changed_flags = F.zip_with(
        "written", "words", lambda original, corrected: original != corrected
    )
    return corrected_df.select(
        key,
        F.when(F.col("has_text"), F.array_join("words", "")).alias("corrected_text"),
        F.size(F.array_remove(changed_flags, False)).alias("corrected_count"),
    )


def find_corrections(unknown_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the best ``correction`` for each unknown ``word`` within two edits of a known word.

    An edit is an insertion, deletion, substitution or adjacent transposition. Candidates are ranked by fewest edits,
    then highest ``frequency``, then code point order.
    """
    known_variants_df = _with_deletion_variants(
        known_df.filter(F.col("word").rlike(r"\A[a-z]+\z")).select("word", "frequency")
    )
    joined_df = lookup_join(
        _with_deletion_variants(unknown_df),
        known_variants_df.withColumnRenamed("word", "correction"),
        "remainder",
    )
    word = F.col("word")
    correction = F.col("correction")
    candidates_df = (
        joined_df.filter(F.abs(F.length(word) - F.length(correction)) <= 2)
        .drop("remainder")
        .distinct()
    )
    matches_df = candidates_df.withColumn(
        "edits", F.explode(F.array(_edit_distance(word, correction)))
    ).dropna(subset=["edits"])
    return top_per_group(
        matches_df, ["word"], ["edits", F.desc("frequency"), "correction"], 1
    ).select("word", "correction")


def _with_deletion_variants(vocabulary_df: DataFrame) -> DataFrame:
    """Explode each word's prefix into its variants with up to two letters deleted, hashed as ``remainder``."""

    def generate_deletions(word: Column) -> Column:
        def delete_at(position: Column) -> Column:
            return F.concat(F.left(word, position - 1), F.substr(word, position + 1))

        return F.transform(F.sequence(F.lit(1), F.length(word) + 1), delete_at)

    variants = F.array_distinct(
        F.flatten(
            F.transform(
                generate_deletions(F.left("word", F.lit(_MAX_PREFIX_LENGTH))),
                generate_deletions,
            )
        )
    )
    repartitioned_df = vocabulary_df.repartition(
        shuffle_partition_count(vocabulary_df), "word"
    )
    return repartitioned_df.withColumn("remainder", F.explode(variants)).withColumn(
        "remainder", F.xxhash64("remainder")
    )


def _edit_distance(word: Column, other: Column) -> Column:
    """Return the edit distance between two different words if it is 1 or 2, else null.

    Transpositions are handled separately because Spark's ``levenshtein`` does not support them.
    """

    def generate_transpositions(source: Column) -> Column:
        def transpose_at(position: Column) -> Column:
            return F.overlay(
                source, F.reverse(F.substr(source, position, F.lit(2))), position
            )

        return F.transform(F.sequence(F.lit(1), F.length(source)), transpose_at)

    def is_within_distance(max_edits: int, left: Column, right: Column) -> Column:
        return F.levenshtein(left, right, max_edits) >= 0

    within_one_edit = is_within_distance(1, word, other) | F.array_contains(
        generate_transpositions(word), other
    )
    within_two_edits = (
        is_within_distance(2, word, other)
        | F.exists(
            generate_transpositions(word),
            lambda variant: is_within_distance(1, variant, other),
        )
        | F.exists(
            generate_transpositions(other),
            lambda variant: is_within_distance(1, word, variant),
        )
        | F.arrays_overlap(
            generate_transpositions(word), generate_transpositions(other)
        )
    )
    return (
        F.when(~is_within_distance(4, word, other), None)
        .when(within_one_edit, 1)
        .when(within_two_edits, 2)
    )
