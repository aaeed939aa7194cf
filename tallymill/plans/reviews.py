"""Ingestion, exploration, cleaning and feature extraction for product reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import text
from tallymill.operators import spelling, terms, words
from tallymill.operators.columns import union_by_name
from tallymill.operators.ordering import top_per_group, with_rank
from tallymill.operators.parallel import ensure_parallelism
from tallymill.operators.sampling import holdout_split, mark_balanced_sample
from tallymill.sources.files import read_json_lines, write_csv, write_table
from tallymill.sources.scratch import durable, resolve_output_folder
from tallymill.sources.tables import REVIEWS_SCHEMA, read_table

KEY = "review_id"
MIN_POSITIVE_RATING = 4
SAMPLE_PER_RATING = 1000
MIN_WORD_COUNT = 3
VOCABULARY_SIZE = 5000
SEQUENCE_LENGTH = 200


def read_reviews(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables, "product_reviews"), KEY)


def sentiment_label() -> Column:
    """Return the sentiment label: 1 for a positive rating, 0 for any other, null if the rating is missing."""
    return (F.col("overall") >= MIN_POSITIVE_RATING).cast("int").alias("sentiment")


def train_test_split() -> Column:
    return holdout_split(KEY, 5).alias("split")


def label_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Add integer ``stars`` and ``sentiment`` columns, dropping reviews without a rating."""
    stars = F.col("overall").try_cast("int").alias("stars")
    return reviews.select("*", stars, sentiment_label()).dropna(subset=["stars"])


def prepare_reviews(
    reviews: DataFrame, stop_words: DataFrame, lemmas: DataFrame
) -> DataFrame:
    """Return the rated reviews with their ``cleaned_text``, ``stars`` and ``sentiment``."""
    return clean_reviews(
        label_rated_reviews(reviews), stop_words, lemmas, "stars", "sentiment"
    )


def clean_reviews(
    reviews: DataFrame,
    stop_words: DataFrame,
    lemmas: DataFrame,
    *passthrough_columns: str,
) -> DataFrame:
    """Build ``cleaned_text`` by removing punctuation and stop words and mapping each word to its default lemma."""
    documents = reviews.select(
        KEY, *passthrough_columns, text.tokenize_stripped(_review_text()).alias("words")
    )
    default_lemmas = lemmas.filter("usual").groupBy("token").agg(F.min("lemma"))
    cleaned_df = words.replace_words(
        words.drop_words(documents, KEY, stop_words), KEY, default_lemmas
    )
    return cleaned_df.select(
        KEY, F.array_join("words", " ").alias("cleaned_text"), *passthrough_columns
    )


def write_balanced_sample(
    prepared_df: DataFrame, path: str, seed: int = 42
) -> DataFrame:
    """Write a sample balanced by rating as CSV and return all prepared reviews with an ``in_sample`` flag."""
    flagged_df = mark_balanced_sample(
        durable(prepared_df), "stars", KEY, SAMPLE_PER_RATING, seed
    )
    write_csv(flagged_df.filter("in_sample").drop("in_sample").hint("rebalance"), path)
    return flagged_df


def read_dictionaries(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "stop_words"), read_table(
        spark, tables, "word_lemmas"
    )


def encode_padded_sequences(
    documents: DataFrame, word_index: DataFrame, truncate: str = "start"
) -> DataFrame:
    """Replace ``words`` with a ``sequence`` of word indexes, padded or truncated to a fixed length."""
    indexed_df = words.replace_words(documents, KEY, word_index, words.UNKNOWN_INDEX)
    return indexed_df.withColumn(
        "sequence", text.pad_or_truncate(F.col("words"), SEQUENCE_LENGTH, truncate)
    ).drop("words")


def run_review_ingest(
    spark: SparkSession, export_path: str, table_path: str
) -> DataFrame:
    """Ingest a JSON Lines export, optionally compressed, into a typed table with a sentiment label."""
    return write_table(
        read_json_lines(spark, export_path, REVIEWS_SCHEMA).select(
            "*", sentiment_label()
        ),
        table_path,
    )


def run_review_exploration(
    spark: SparkSession,
    export_path: str,
    stop_words: DataFrame,
    output: str,
    top_words: int = 100,
) -> DataFrame:
    """Return 'sentiment', 'rating' and 'word' counts for a JSON Lines export, ranked within each kind and sentiment.

    Writes null counts for the text and rating to ``<output>/null_counts``. All counts are computed in a single scan.
    """
    reviews = ensure_parallelism(
        read_json_lines(spark, export_path, REVIEWS_SCHEMA).select(
            KEY, "review_text", "overall"
        ),
        KEY,
    )
    documents = reviews.select(
        "*",
        sentiment_label(),
        text.tokenize_ascii(_review_text(), text.LETTERS_AND_DIGITS).alias("words"),
    )

    def build_entry(kind: str, item: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), item.alias("item"))

    stars = F.col("overall").try_cast("int").cast("string")
    audit_conditions = {
        "review_count": F.lit(True),
        "null_review_text": _review_text().isNull(),
        "null_overall": F.isnull("overall"),
    }
    audit_entries = F.array(
        *[
            build_entry("fact", F.when(condition, name))
            for name, condition in audit_conditions.items()
        ]
    )
    label_entries = F.array(
        build_entry("sentiment", F.lit("all")), build_entry("rating", stars)
    )
    rated_entries = F.concat(
        audit_entries,
        label_entries,
        F.transform("words", lambda word: build_entry("word", word)),
    )
    entries = F.inline_outer(
        F.when(stars.isNull(), audit_entries).otherwise(rated_entries)
    )
    exploded_df = words.drop_words(documents, KEY, stop_words).select(
        "sentiment", entries
    )
    counts = durable(
        exploded_df.groupBy("kind", "sentiment", "item").agg(
            F.count("*").alias("frequency")
        )
    )

    audit_totals = [
        F.zeroifnull(F.sum(F.when(F.col("item") == name, F.col("frequency")))).alias(
            name
        )
        for name in audit_conditions
    ]
    write_table(
        counts.filter("kind = 'fact'").agg(*audit_totals), f"{output}/null_counts"
    )
    group_keys = ["kind", "sentiment"]
    order_by = [F.desc("frequency"), "item"]
    label_counts = with_rank(
        counts.filter("kind IN ('sentiment', 'rating')"), order_by, group_keys
    )
    top_word_counts = top_per_group(
        counts.filter("kind = 'word'"), group_keys, order_by, top_words
    )
    return union_by_name(
        [label_counts.withColumn("rank", F.col("rank").cast("int")), top_word_counts]
    )


def run_review_preparation(
    spark: SparkSession,
    export_path: str,
    stop_words: DataFrame,
    lemmas: DataFrame,
    output: str,
    seed: int = 42,
) -> DataFrame:
    """Clean and label a JSON Lines export, and write a sample balanced by rating to ``<output>/sample`` as CSV."""
    prepared_df = prepare_reviews(
        ensure_parallelism(read_json_lines(spark, export_path, REVIEWS_SCHEMA), KEY),
        stop_words,
        lemmas,
    )
    return write_balanced_sample(prepared_df, f"{output}/sample", seed)


def review_spelling_job(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each review and replace unknown words with the most likely known word within edit distance 2."""
    stop_words, lemmas = read_dictionaries(spark, tables)
    dictionary_words = stop_words.union(
        lemmas.select(F.explode(F.array("token", "lemma")))
    )
    return spelling.correct_texts(
        read_reviews(spark, tables).select(KEY, "review_text"),
        KEY,
        "review_text",
        dictionary_words,
    )


def review_balanced_sample(
    spark: SparkSession, tables: str, size: int = SAMPLE_PER_RATING, seed: int = 42
) -> DataFrame:
    """Return a stratified random sample with the same number of reviews for each star rating."""
    reviews = label_rated_reviews(read_table(spark, tables, "product_reviews")).select(
        KEY, "stars", "review_text"
    )
    return (
        mark_balanced_sample(reviews, "stars", KEY, size, seed)
        .filter("in_sample")
        .drop("in_sample")
    )


def review_text_normalisation(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each review, remove URLs, punctuation and stop words, and lemmatise nouns."""
    tokens = text.tokenize_stripped(
        text.strip_urls(F.lower(_review_text())), text.LETTERS_AND_DIGITS + "-"
    )
    documents = read_reviews(spark, tables).select(
        KEY, _review_text().isNotNull().alias("has_text"), tokens.alias("words")
    )
    noun_lemmas = (
        read_table(spark, tables, "word_lemmas")
        .filter("pos = 'n'")
        .select("token", "lemma")
    )
    cleaned_df = words.replace_words(
        _remove_stop_words(documents, tables), KEY, noun_lemmas
    )
    return cleaned_df.select(
        KEY,
        F.when(F.col("has_text"), F.array_join("words", " ")).alias("normalised_text"),
    )


def review_stemmed_words(spark: SparkSession, tables: str) -> DataFrame:
    """Stem each review's words after removing markup and stop words."""
    tokens = text.tokenize_ascii(
        text.unescape_html(text.strip_inline_tags(_review_text())),
        text.LETTERS_AND_DIGITS,
    )
    documents = _remove_stop_words(
        read_reviews(spark, tables).select(KEY, tokens.alias("words")), tables
    )
    return documents.select(KEY, words.stemmed(F.col("words")).alias("stems"))


def review_sentence_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per review sentence, with an array of its alphabetic tokens."""
    exploded_sentences = F.posexplode(text.tokenize_sentences(_review_text())).alias(
        "place", "words"
    )
    sentences = read_reviews(spark, tables).select(KEY, exploded_sentences)
    return sentences.select(KEY, (F.col("place") + 1).alias("sentence_no"), "words")


def review_corpus_size(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the character count, word count and vocabulary size of the review corpus in a single scan.

    A null sentinel token is appended to each review to preserve review-level metrics when grouping by word.
    """
    derived_columns = {
        "length": F.length(_review_text()),
        "words": text.tokenize_ascii(_review_text()),
    }
    documents = read_reviews(spark, tables).withColumns(derived_columns)
    exploded_df = documents.select(
        "length",
        F.size("words").alias("size"),
        F.explode(F.array_append("words", None)).alias("word"),
    )
    counts = exploded_df.groupBy("word").agg(
        F.count("*").alias("count"),
        F.sum("length").alias("length"),
        F.count_if(F.col("size") == 0).alias("wordless"),
    )
    is_word = F.col("word").isNotNull()
    metrics = {
        "review_count": F.sum(F.when(~is_word, F.col("count"))),
        "character_count": F.sum(F.when(~is_word, F.col("length"))),
        "word_count": F.sum(F.when(is_word, F.col("count"))),
        "distinct_words": F.count("word"),
        "frequent_words": F.count_if(is_word & (F.col("count") >= MIN_WORD_COUNT)),
        "wordless_reviews": F.sum("wordless"),
    }
    return counts.agg(
        *[F.zeroifnull(metric).alias(name) for name, metric in metrics.items()]
    )


def review_top_trigrams(spark: SparkSession, tables: str, limit: int = 30) -> DataFrame:
    """Return the most frequent trigrams for each sentiment, after removing stop words."""
    documents = label_rated_reviews(read_reviews(spark, tables)).select(
        KEY, "sentiment", text.tokenize_unicode(_review_text()).alias("words")
    )
    trigrams = words.each_trigram(_remove_stop_words(documents, tables), "sentiment")
    ranked_df = words.most_frequent(trigrams, "trigram", ["sentiment"], limit)
    return ranked_df.select("sentiment", "rank", "trigram", "frequency")


def review_frequent_trigrams_approximate(
    spark: SparkSession,
    tables: str,
    min_share: float = 0.0005,
    error_share: float = 0.0001,
) -> DataFrame:
    """Approximate the frequent trigrams of a corpus that is too large to count every trigram exactly."""
    documents = read_reviews(spark, tables).select(
        KEY, text.tokenize_unicode(_review_text()).alias("words")
    )
    trigrams = words.each_trigram(_remove_stop_words(documents, tables))
    return words.frequent_items(trigrams, "trigram", min_share, error_share)


def review_bag_of_words(spark: SparkSession, tables: str) -> DataFrame:
    """Build the sparse document-term count matrix for all reviews, using the training vocabulary."""
    documents = _count_review_terms(spark, tables)
    term_matrix = terms.bag_of_words(documents, documents.filter("split = 'train'"))
    return term_matrix.select(
        KEY, "split", "term", F.col("term_index").cast("int"), "frequency"
    )


def review_tfidf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute TF-IDF weights for all reviews, using document frequencies from the training split."""
    documents = _count_review_terms(spark, tables)
    tfidf = terms.TfIdf.fit(documents.filter("split = 'train'"))
    return tfidf.apply(documents, KEY).select(KEY, "split", "term", "idf", "weight")


def review_padded_sequences(
    spark: SparkSession, tables: str, truncate: str = "start", output: str | None = None
) -> DataFrame:
    """Encode each review as 200 word indexes, truncating longer reviews at the ``"start"`` or ``"end"``.

    Writes the word index to ``<output>/word_index``.
    """
    output = resolve_output_folder(spark, output, "sequences")
    tokens = text.tokenize_ascii(_review_text(), text.LETTERS_AND_DIGITS + "'")
    documents = read_reviews(spark, tables).select(
        KEY, train_test_split(), tokens.alias("words")
    )
    word_index = write_table(
        words.word_index(documents.filter("split = 'train'"), VOCABULARY_SIZE),
        f"{output}/word_index",
    )
    return encode_padded_sequences(
        documents.withColumn("word_count", F.size("words")), word_index, truncate
    )


def _review_text() -> Column:
    return F.col("review_text")


def _remove_stop_words(documents: DataFrame, tables: str) -> DataFrame:
    return words.drop_words(
        documents, KEY, read_table(documents.sparkSession, tables, "stop_words")
    )


def _count_review_terms(spark: SparkSession, tables: str) -> DataFrame:
    term_counts = text.count_terms(text.tokenize_unicode(_review_text())).alias("terms")
    return durable(
        read_reviews(spark, tables).select(KEY, train_test_split(), term_counts)
    )
