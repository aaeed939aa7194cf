"""The naive Bayes reports in DuckDB SQL."""

from tallymill.plans.reviews_sql import (
    PREPARED_REVIEWS,
    SENTIMENT,
    build_term_weights_cte,
)


def _build_log_odds_sql(documents_sql: str, text_expr: str, feature_column: str) -> str:
    """Build a Gaussian naive Bayes query returning ``(review_id, sentiment, log_odds)`` for each test review."""
    return f"""
    {build_term_weights_cte(documents_sql, text_expr)},
    labelled AS (
        SELECT review_id, split, sentiment, term, {feature_column} AS x FROM cells JOIN documents USING (review_id, split)),
    classes AS (SELECT sentiment AS class, count(*) AS n FROM documents WHERE split = 'train' GROUP BY 1),
    smoothing AS (
        SELECT 1e-9 * max(squares / n - (total / n) ** 2) AS growth
        FROM (SELECT sum(x) AS total, sum(x * x) AS squares, (SELECT sum(n) FROM classes) AS n
              FROM labelled WHERE split = 'train' GROUP BY term)),
    normals AS (
        SELECT class, n, term, sum(if(sentiment = class, x, 0)) / n AS mean,
               sum(if(sentiment = class, x * x, 0)) / n - mean ** 2 + (SELECT growth FROM smoothing) AS variance
        FROM labelled JOIN classes ON split = 'train' GROUP BY class, n, term),
    blank AS (
        SELECT (2 * class - 1) * (ln(n) - sum(ln(variance) + mean ** 2 / variance) / 2) AS score
        FROM normals GROUP BY class, n),
    evidence AS (
        SELECT review_id, sum((2 * class - 1) * (mean ** 2 - (x - mean) ** 2) / variance / 2) AS score
        FROM labelled JOIN normals USING (term) WHERE split = 'test' GROUP BY review_id)
    SELECT review_id, sentiment, coalesce(score, 0) + (SELECT sum(score) FROM blank) AS log_odds
    FROM documents LEFT JOIN evidence USING (review_id) WHERE split = 'test'
    """


_RATED_REVIEWS = (
    f"SELECT *, {SENTIMENT} AS sentiment FROM product_reviews WHERE overall IS NOT NULL"
)

SENTIMENT_SCORES = f"""
SELECT review_id, sentiment, (1 + tanh(log_odds / 2)) / 2 AS probability, (log_odds >= 0)::INT AS predicted
FROM ({_build_log_odds_sql(_RATED_REVIEWS, "review_text", "weight")})
"""

SENTIMENT_REPORT = f"""
WITH guesses AS (
    SELECT 'counts' AS weighting, * FROM ({_build_log_odds_sql(PREPARED_REVIEWS, "cleaned_text", "frequency")})
    UNION ALL SELECT 'tfidf', * FROM ({_build_log_odds_sql(PREPARED_REVIEWS, "cleaned_text", "weight")}))
SELECT weighting, class AS sentiment, count(*) FILTER (truth = class) AS support,
       count(*) FILTER (guess = class) AS predicted, count(*) FILTER (truth = class AND guess = class) AS correct,
       correct / greatest(predicted, 1) AS "precision", correct / greatest(support, 1) AS recall,
       2 * correct / greatest(support + predicted, 1) AS f1, avg((truth = guess)::INT) AS accuracy
FROM (SELECT weighting, sentiment AS truth, (log_odds > 0)::INT AS guess, unnest([0, 1]) AS class FROM guesses)
GROUP BY weighting, class
"""
