"""The price feature tables in DuckDB SQL."""

from tallymill.plans.listing_views import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def build_encoded_features_sql(source_sql: str, fitted_on: str, carried: str) -> str:
    """Build a query that imputes and encodes the features of ``source_sql`` and drops price outliers.

    Statistics come from the rows matching the ``fitted_on`` predicate. ``carried`` lists extra expressions to select.
    """

    def build_imputation_sql(column: str) -> str:
        mode_sql = f"SELECT {column} FROM fitted WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
        return f"coalesce({column}, ({mode_sql}))"

    def build_label_encoding_sql(column: str) -> str:
        categories_sql = f"(SELECT list(DISTINCT {column} ORDER BY {column}) FROM fitted WHERE {column} IS NOT NULL)"
        return f"coalesce(list_position({categories_sql}, {build_imputation_sql(column)}) - 1, len({categories_sql}))::INT AS {column}"

    numeric_exprs = [
        f"{build_imputation_sql(column)}::DOUBLE AS {column}"
        for column in ("price", *NUMERIC_FEATURES)
    ]
    return f"""
    WITH raw AS (
        SELECT *, CASE WHEN regexp_full_match(host_since, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN abs(TRY_CAST(host_since AS DATE) - DATE '2017-12-31') END AS host_days
        FROM ({source_sql})),
    fitted AS (SELECT * FROM raw WHERE {fitted_on})
    SELECT * FROM (
        SELECT id, {carried}, {", ".join([*numeric_exprs, *map(build_label_encoding_sql, CATEGORICAL_FEATURES)])},
               {build_imputation_sql("host_days")}::INT AS host_days
        FROM raw)
    WHERE price > 30 AND price < 140
    """


LISTINGS_WITH_PHOTOS = build_encoded_features_sql(
    "SELECT * FROM listings JOIN listing_images ON id = listing_id AND was_loaded = 1",
    fitted_on="true",
    carried="md5(pixels) AS pixels_md5",
)

SCALED_PHOTOS = """
SELECT listing_id, height, width,
       list_transform(regexp_extract_all(hex(pixels), '..'), lambda byte: (('0x' || byte)::INT / 255)::FLOAT) AS scaled
FROM listing_images WHERE was_loaded = 1 AND octet_length(pixels) = height * width * 3
"""
