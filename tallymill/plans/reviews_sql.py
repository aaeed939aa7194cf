"""The review reports that can be expressed in DuckDB SQL."""

SPLIT = "if(review_id % 5 = 0, 'test', 'train')"
SENTIMENT = "(overall >= 4)::INT"


def build_ascii_tokens_sql(alphabet: str, text_expr: str = "review_text") -> str:
    return f"list_transform(regexp_extract_all(coalesce({text_expr}, ''), '[{alphabet}]+'), lambda run: lower(run))"


def build_unicode_tokens_sql(text_expr: str = "review_text") -> str:
    return rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '[\pL\pN_]{{2,}}')"


def build_content_words_sql(tokens_expr: str) -> str:
    """Build a query unnesting ``tokens_expr`` to ``(review_id, place, word)``, dropping empty tokens and stop words."""
    return f"""
    SELECT * FROM (
        SELECT review_id, unnest(range(len(words))) AS place, unnest(words) AS word
        FROM (SELECT review_id, {tokens_expr} AS words FROM product_reviews))
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
    """


def _build_lemmatisation_sql(text_expr: str, lemma_filter: str) -> str:
    return f"""
    SELECT review_id, string_agg(coalesce(lemma, word), ' ' ORDER BY place) AS joined
    FROM ({build_content_words_sql(f"string_split({text_expr}, ' ')")})
    LEFT JOIN (SELECT token, min(lemma) AS lemma FROM word_lemmas WHERE {lemma_filter} GROUP BY token) ON token = word
    GROUP BY review_id
    """


def build_term_weights_cte(documents_sql: str, text_expr: str = "review_text") -> str:
    """Build a ``WITH`` clause defining ``documents`` and ``cells``.

    ``cells`` holds each document's term counts and TF-IDF weights over the training vocabulary.
    """
    return f"""
    WITH documents AS (SELECT *, {SPLIT} AS split FROM ({documents_sql})),
    counted AS (
        SELECT review_id, split, term, count(*)::INT AS frequency
        FROM (SELECT review_id, split, unnest({build_unicode_tokens_sql(text_expr)}) AS term FROM documents) GROUP BY ALL),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index,
               ln((1 + (SELECT count(*) FROM documents WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
        FROM counted WHERE split = 'train' GROUP BY term),
    cells AS (
        SELECT *, frequency * idf / sqrt(sum((frequency * idf) ** 2) OVER (PARTITION BY review_id)) AS weight
        FROM counted JOIN vocabulary USING (term))
    """


PREPARED_REVIEWS = f"""
SELECT review_id, coalesce(joined, '') AS cleaned_text, trunc(overall)::INT AS stars, {SENTIMENT} AS sentiment
FROM product_reviews
LEFT JOIN ({_build_lemmatisation_sql("lower(regexp_replace(review_text, '[^A-Za-z0-9 ]', '', 'g'))", "usual")}) USING (review_id)
WHERE overall IS NOT NULL
"""

_URL_PATTERN = (
    r"(http|https|ftp|ssh)://[\w-]+(\.[\w-]+)+([\w.,@?^=%&:/~+#-]*[\w@?^=%&/~+#-])?"
)
_PLAIN_TEXT = f"regexp_replace(regexp_replace(lower(review_text), '{_URL_PATTERN}', '', 'g'), '[^a-z0-9 -]', '', 'g')"

NORMALISED_TEXTS = f"""
SELECT review_id, CASE WHEN review_text IS NOT NULL THEN coalesce(joined, '') END AS normalised_text
FROM product_reviews LEFT JOIN ({_build_lemmatisation_sql(_PLAIN_TEXT, "pos = 'n'")}) USING (review_id)
"""

SENTENCE_WORDS = rf"""
SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY place)::INT AS sentence_no,
       {build_ascii_tokens_sql("A-Za-z", "sentence")} AS words
FROM (SELECT review_id, unnest(range(len(pieces))) AS place, unnest(pieces) AS sentence
      FROM (SELECT review_id, regexp_split_to_array(review_text, '[.!?][ \t\r\n]') AS pieces FROM product_reviews))
WHERE regexp_matches(sentence, '[A-Za-z]')
"""

CORPUS_SIZE = f"""
WITH documents AS (SELECT length(review_text) AS characters, {build_ascii_tokens_sql("A-Za-z")} AS words FROM product_reviews),
counts AS (SELECT count(*) AS n FROM (SELECT unnest(words) AS word FROM documents) GROUP BY word)
SELECT count(*) AS review_count, coalesce(sum(characters), 0)::BIGINT AS character_count,
       coalesce(sum(len(words)), 0)::BIGINT AS word_count, (SELECT count(*) FROM counts) AS distinct_words,
       (SELECT count(*) FROM counts WHERE n >= 3) AS frequent_words,
       count(*) FILTER (len(words) = 0) AS wordless_reviews
FROM documents
"""

TRIGRAMS = f"""
SELECT review_id, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS trigram
FROM ({build_content_words_sql(build_unicode_tokens_sql())}) WINDOW text AS (PARTITION BY review_id ORDER BY place)
QUALIFY trigram IS NOT NULL
"""

TOP_TRIGRAMS = f"""
SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY frequency DESC, trigram)::INT AS rank
FROM (SELECT {SENTIMENT} AS sentiment, trigram, count(*) AS frequency
      FROM ({TRIGRAMS}) JOIN product_reviews USING (review_id) WHERE overall IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 30
"""

_TERM_WEIGHTS_CTE = build_term_weights_cte("SELECT * FROM product_reviews")

WORD_COUNTS = f"{_TERM_WEIGHTS_CTE} SELECT review_id, split, term, term_index, frequency FROM cells"
TFIDF_WEIGHTS = (
    f"{_TERM_WEIGHTS_CTE} SELECT review_id, split, term, idf, weight FROM cells"
)

PADDED_SEQUENCES = f"""
WITH documents AS (SELECT review_id, {SPLIT} AS split, {build_ascii_tokens_sql("A-Za-z0-9''")} AS words FROM product_reviews),
placed AS (
    SELECT review_id, split, unnest(range(len(words))) - len(words) AS place, unnest(words) AS word FROM documents),
known AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) + 1 AS number
    FROM placed WHERE split = 'train' GROUP BY word QUALIFY number < 5000),
tails AS (
    SELECT review_id, list(coalesce(number, 1)::INT ORDER BY place) AS numbers
    FROM placed LEFT JOIN known USING (word) WHERE place >= -200 GROUP BY review_id)
SELECT review_id, split, len(words)::INT AS word_count, list_resize(coalesce(numbers, []), 200, 0) AS sequence
FROM documents LEFT JOIN tails USING (review_id)
"""
