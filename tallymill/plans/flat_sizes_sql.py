"""DuckDB queries for the flat size reports that can be expressed in SQL."""

FLATS = """
SELECT *, square_feet * 0.092903 AS stated_size, if(stated_size BETWEEN 20 AND 199, stated_size, NULL) AS square_meters
FROM listings WHERE city = 'Madrid' AND room_type = 'Entire home/apt' AND neighbourhood <> ''
"""

SIZE_COMPLETENESS = f"""
SELECT neighbourhood, count(*) AS flat_count, count(*) FILTER (stated_size IS NULL) AS missing_count,
       count(*) FILTER (stated_size = 0) AS zero_count, count(square_meters) AS usable_count,
       count(*) FILTER (stated_size <> 0 AND square_meters IS NULL) AS implausible_count,
       100 * missing_count / flat_count AS missing_percent,
       100 * zero_count / nullif(count(stated_size), 0) AS zero_percent, usable_count = 0 AS dropped
FROM ({FLATS}) GROUP BY neighbourhood
"""
