"""DuckDB reference queries for the area reports that can be expressed in SQL."""

import itertools

from tallymill.plans.listings_sql import build_price_boxplot_sql

HOMES = """
SELECT *, neighbourhood_cleansed AS area, square_feet * 0.092903 AS square_meters FROM listings
WHERE room_type = 'Entire home/apt' AND zipcode LIKE '28_%' AND neighbourhood_cleansed IS NOT NULL
"""

_VARIABLES = ("accommodates", "bathrooms", "bedrooms", "price", "square_meters")

AREA_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT area, '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS home_count,
               CASE WHEN max({a}) > min({a}) AND max({b}) > min({b}) THEN corr({a}, {b}) END AS correlation
        FROM ({HOMES}) WHERE {" + ".join(_VARIABLES)} IS NOT NULL GROUP BY area"""
    for a, b in itertools.combinations(_VARIABLES, 2)
)

BEDROOM_PRICE_BOXPLOTS = f"""
SELECT b.* EXCLUDE (outliers), price AS outlier, outlier_frequency
FROM ({build_price_boxplot_sql(HOMES, "area, bedrooms")}) b
LEFT JOIN (SELECT area, bedrooms, price, count(*) AS outlier_frequency FROM ({HOMES}) GROUP BY ALL) p
    ON p.area = b.area AND p.bedrooms = b.bedrooms AND list_contains(outliers, price)
"""

SIZE_BEDROOM_HISTOGRAMS = f"""
WITH kept AS (SELECT * FROM ({HOMES}) WHERE accommodates + bathrooms + bedrooms + square_feet IS NOT NULL),
cells AS (
    SELECT area, 'square_meters' AS series, square_feet AS x, 0.092903::DOUBLE AS unit FROM kept
    UNION ALL SELECT area, 'bedrooms', bedrooms, 1 FROM kept),
bins AS (
    SELECT area, series, unit, min(x) AS low, max(x) AS high, count(*) AS homes, unnest(range(30))::INT AS bin
    FROM cells GROUP BY area, series, unit HAVING max(x) > min(x))
SELECT area, series, bin, (low + bin * (high - low) / 30) * bins.unit AS lower_edge,
       (low + (bin + 1) * (high - low) / 30) * bins.unit AS upper_edge,
       count(*) FILTER (least(floor(30 * (x - low) / (high - low)), 29) = bin) AS frequency,
       frequency / homes / (upper_edge - lower_edge) AS density
FROM bins JOIN cells USING (area, series) GROUP BY area, series, bin, low, high, homes, bins.unit
"""
