"""The listing reports in DuckDB SQL."""

import itertools
from collections.abc import Iterable, Sequence

from tallymill.plans.listing_views import (
    FREE_TEXT_COLUMNS,
    IDENTIFIERS,
    NUMERIC_FEATURES,
    AUXILIARY_NUMERIC_COLUMNS,
    SPARSE_COLUMNS,
)
from tallymill.sources.tables import LISTINGS_SCHEMA

_COLUMN_TYPES = dict(field.split() for field in LISTINGS_SCHEMA.split(","))
_ANALYSED_COLUMNS = [
    name for name in _COLUMN_TYPES if name not in IDENTIFIERS + FREE_TEXT_COLUMNS
]
_NUMERIC_COLUMNS = [
    name for name in _ANALYSED_COLUMNS if _COLUMN_TYPES[name] != "string"
]
_STRING_COLUMNS = [
    name for name in _ANALYSED_COLUMNS if _COLUMN_TYPES[name] == "string"
]

TWO_WAY_SPLIT = "CASE WHEN id % 5 = 0 THEN 'test' ELSE 'train' END"
THREE_WAY_SPLIT = "CASE WHEN id % 5 = 0 THEN 'test' WHEN id % 25 IN (1, 2, 3) THEN 'validation' ELSE 'train' END"


def _union_per_column(template: str, columns: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({template.format(c=name)})" for name in columns)


COLUMN_AUDIT = f"""
SELECT *, (null_count / nullif(row_count, 0)) AS null_ratio,
       row_number() OVER (ORDER BY null_count DESC, position)::INT AS null_rank
FROM (
    SELECT *, list_position({list(_COLUMN_TYPES)}, column_name)::INT AS position FROM ({_union_per_column('''
        SELECT '{c}' AS column_name, if(typeof(min({c})) = 'VARCHAR', 'categorical', 'numeric') AS kind,
               count(*) AS row_count, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count
        FROM listings''', _COLUMN_TYPES)}))
"""

NUMERIC_PROFILE = _union_per_column(
    """SELECT '{c}' AS column_name, count(v) AS value_count, count(*) - count(v) AS null_count, avg(v) AS mean,
              stddev_samp(v) AS stddev, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
              quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
       FROM (SELECT {c}::DOUBLE AS v FROM listings)""",
    _NUMERIC_COLUMNS,
)

_MODE = """count(*) AS frequency, count(*) OVER (PARTITION BY count(*)) AS tied_values
           FROM listings WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY frequency DESC, {c} LIMIT 1"""

COLUMN_MODES = f"""
SELECT column_name, mode_number, mode_text, coalesce(frequency, 0) AS frequency, coalesce(tied_values, 0) AS tied_values
FROM (SELECT unnest({_ANALYSED_COLUMNS}) AS column_name) LEFT JOIN (
    {_union_per_column("SELECT '{c}' AS column_name, NULL::DOUBLE AS mode_number, {c} AS mode_text, " + _MODE, _STRING_COLUMNS)}
    UNION ALL {_union_per_column("SELECT '{c}', {c}::DOUBLE, NULL, " + _MODE, _NUMERIC_COLUMNS)}) USING (column_name)
"""

OUTLIER_FENCES = _union_per_column(
    """SELECT '{c}' AS column_name, n AS value_count, q1, q3,
              q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
              coalesce(len(list_filter(v, lambda x: x < q1 - 1.5 * (q3 - q1))), 0) AS below_count,
              coalesce(len(list_filter(v, lambda x: x > q3 + 1.5 * (q3 - q1))), 0) AS above_count
       FROM (SELECT *, (v[1 + floor(0.25 * (n - 1))::INT] + v[1 + ceil(0.25 * (n - 1))::INT]) / 2 AS q1,
                       (v[1 + floor(0.75 * (n - 1))::INT] + v[1 + ceil(0.75 * (n - 1))::INT]) / 2 AS q3
             FROM (SELECT list({c}::DOUBLE ORDER BY {c}) AS v, count(*) AS n FROM listings WHERE {c} IS NOT NULL))""",
    ["price", *NUMERIC_FEATURES],
)

_WITH_POSTCODE = """
SELECT *, CASE WHEN mended LIKE '28_%' THEN mended END AS postcode FROM (
    SELECT *, CASE WHEN zipcode IN ('28002' || chr(10) || '20882', '28002' || chr(10) || '28002') THEN '28002'
                   WHEN zipcode = '28051' || chr(10) || '28051' THEN '28051'
                   WHEN zipcode = '2804' THEN '28004' WHEN zipcode = '2805' THEN '28005'
                   WHEN zipcode = '2815' THEN '28015' WHEN zipcode = '280013' THEN '28013'
                   ELSE zipcode END AS mended
    FROM listings)
"""

REPAIRED_POSTCODES = f"""
SELECT id, zipcode, postcode,
       CASE WHEN postcode IS NULL THEN 'missing' WHEN postcode = zipcode THEN 'kept' ELSE 'repaired' END AS outcome
FROM ({_WITH_POSTCODE})
"""

_LEVELS = """
SELECT '{c}' AS column_name, {c} AS level, count(*) AS frequency FROM located WHERE {c} IS NOT NULL GROUP BY {c}
"""

FREQUENCY_EXTREMES = f"""
WITH located AS (SELECT * FROM ({_WITH_POSTCODE}) WHERE postcode IS NOT NULL)
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, level)::INT AS rank,
       count(*) OVER (PARTITION BY column_name)::INT AS level_count
FROM ({_union_per_column(_LEVELS, ["postcode", "neighbourhood_cleansed", "room_type"])})
QUALIFY rank <= 5 OR rank > level_count - 5
"""

AREAS_PER_POSTCODE = f"""
SELECT postcode, neighbourhood_cleansed AS area, count(*) AS listing_count,
       sum(count(*)) OVER (PARTITION BY postcode)::BIGINT AS postcode_listings,
       count(*) OVER (PARTITION BY postcode)::INT AS postcode_areas
FROM ({_WITH_POSTCODE}) WHERE postcode IS NOT NULL AND neighbourhood_cleansed IS NOT NULL GROUP BY 1, 2
"""

FAILED_RANGE_RULES = """
SELECT *, len(failed_rules) = 0 AS passes_all FROM (
    SELECT id, price, square_feet * 0.092903 AS square_meters, bedrooms,
           list_filter([if(price <= 100, NULL, 'price_max'), if(square_meters > 0, NULL, 'size_min'),
                        if(square_meters <= 100, NULL, 'size_max'), if(bedrooms > 0, NULL, 'bedrooms_min'),
                        if(bedrooms <= 3, NULL, 'bedrooms_max')], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM listings)
WHERE len(failed_rules) < 5
"""

HISTOGRAMS = """
WITH points AS (
    SELECT 'price' AS series, 30 AS bins, price AS x FROM listings WHERE price > 30 AND price < 140
    UNION ALL SELECT 'log_price', 30, log10(price) FROM listings WHERE price > 30 AND price < 140
    UNION ALL SELECT 'square_meters', 40, square_feet * 0.092903 FROM listings WHERE square_feet > 0),
spans AS (
    SELECT series, bins, min(x) AS low, max(x) - min(x) AS span, count(*) AS n
    FROM points GROUP BY ALL HAVING span > 0),
counts AS (
    SELECT series, least(floor(bins * (x - low) / span), bins - 1) AS bin, count(*) AS found
    FROM points JOIN spans USING (series, bins) GROUP BY ALL)
SELECT series, bin::INT AS bin, low + bin * span / bins AS lower_edge, low + (bin + 1) * span / bins AS upper_edge,
       coalesce(found, 0) AS frequency, frequency / n / (span / bins) AS density
FROM (SELECT *, unnest(range(bins)) AS bin FROM spans) LEFT JOIN counts USING (series, bin)
"""


def build_price_boxplot_sql(source_sql: str, group_keys: str) -> str:
    """Build a query for price box-plot statistics over ``source_sql``, by the comma-separated ``group_keys``."""
    return f"""
    SELECT {group_keys}, count(*) AS price_count, min(price) FILTER (inside) AS lower_whisker, q1, median, q3,
           max(price) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count,
           coalesce(list(DISTINCT price ORDER BY price) FILTER (NOT inside), []) AS outliers
    FROM (
        SELECT *, price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({source_sql}) JOIN (
            SELECT {group_keys}, quantile_cont(price, 0.25) AS q1, median(price) AS median, quantile_cont(price, 0.75) AS q3
            FROM ({source_sql}) GROUP BY {group_keys}) USING ({group_keys})
        WHERE price IS NOT NULL)
    GROUP BY {group_keys}, q1, median, q3
    """


PRICE_BOXPLOTS = build_price_boxplot_sql("SELECT * FROM listings", "room_type")

ABSOLUTE_CORRELATIONS = f"""
WITH cells AS ({_union_per_column("SELECT id, '{c}' AS c, {c}::DOUBLE AS x FROM listings", NUMERIC_FEATURES + AUXILIARY_NUMERIC_COLUMNS)})
SELECT a.c AS column_a, b.c AS column_b, count(a.x + b.x) AS pair_count,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN abs(corr(a.x, b.x)) END AS abs_correlation
FROM cells a JOIN cells b ON a.id = b.id AND a.c < b.c GROUP BY 1, 2
"""

_DENSE_NUMBERS, _DENSE_TEXTS = (
    list(itertools.filterfalse(SPARSE_COLUMNS.__contains__, columns))
    for columns in (_NUMERIC_COLUMNS, _STRING_COLUMNS)
)

ASSOCIATIONS = f"""
WITH numbers AS (
    SELECT id, c, x - avg(x) OVER (PARTITION BY c) AS x
    FROM ({_union_per_column("SELECT id, '{c}' AS c, coalesce({c}::DOUBLE, 0) AS x FROM listings", _DENSE_NUMBERS)})),
texts AS (
    SELECT id, c, dense_rank() OVER (PARTITION BY c ORDER BY t) AS level, count(*) OVER (PARTITION BY c, t) AS margin
    FROM ({_union_per_column("SELECT id, '{c}' AS c, {c} AS t FROM listings", _DENSE_TEXTS)})),
spreads AS (SELECT c, if(max(x) > min(x), sum(x * x), NULL) AS squares FROM numbers GROUP BY c),
measured AS (
    SELECT a.c AS column_a, b.c AS column_b, 'pearson' AS measure, corr(a.x, b.x) AS found
    FROM numbers a JOIN numbers b ON a.id = b.id AND a.c < b.c GROUP BY 1, 2
    UNION ALL
    SELECT ac, bc, 'cramers_v', sqrt(greatest(sum(share) - 1, 0) / nullif(least(max(al), max(bl)) - 1, 0))
    FROM (SELECT a.c AS ac, b.c AS bc, a.level AS al, b.level AS bl, count(*) ** 2 / max(a.margin * b.margin) AS share
          FROM texts a JOIN texts b ON a.id = b.id AND a.c < b.c GROUP BY 1, 2, 3, 4)
    GROUP BY ac, bc
    UNION ALL
    SELECT least(tc, c), greatest(tc, c), 'correlation_ratio', if(count(*) > 1, sqrt(sum(part) / max(squares)), 0)
    FROM (SELECT t.c AS tc, n.c, sum(x) ** 2 / count(*) AS part
          FROM texts t JOIN numbers n USING (id) GROUP BY t.c, n.c, level) JOIN spreads USING (c)
    GROUP BY tc, c)
SELECT column_a, column_b, measure, if(isfinite(found), found, 0) AS association,
       abs(association) > 0.85 AND abs(association) < 1 - 1e-9 AS strong
FROM measured
"""


def _build_scaling_sql(
    split_expr: str, columns: Sequence[str], offset: str, divisor: str
) -> str:
    template = (
        f"({{c}} - (SELECT {offset} FROM train))::DOUBLE"
        f" / (SELECT if(max({{c}}) > min({{c}}), {divisor}, 1) FROM train) AS {{c}}"
    )
    return f"""
    WITH train AS (SELECT * FROM listings WHERE {split_expr} = 'train')
    SELECT id, {split_expr} AS split, {", ".join(template.format(c=name) for name in columns)} FROM listings
    """


STANDARDISED_FEATURES = _build_scaling_sql(
    TWO_WAY_SPLIT, NUMERIC_FEATURES, "avg({c})", "stddev_pop({c})"
)
MIN_MAX_SCALED_FEATURES = _build_scaling_sql(
    THREE_WAY_SPLIT, ["price", *NUMERIC_FEATURES], "min({c})", "max({c}) - min({c})"
)
