"""DuckDB queries for the house reports."""

# With one standardised feature, each weight's distance from the least-squares solution shrinks by a constant
# factor per step.
DESCENT_HISTORY = """
WITH fit AS (
    SELECT (count(*) - 1) / count(*) AS spread, avg(sale_price) AS best_intercept,
           regr_slope(sale_price, gr_liv_area) * stddev_samp(gr_liv_area) AS best_slope,
           var_pop(sale_price) * (1 - regr_r2(sale_price, gr_liv_area)) AS best_loss
    FROM house_prices WHERE sale_price + gr_liv_area IS NOT NULL HAVING max(gr_liv_area) > min(gr_liv_area)),
gaps AS (
    SELECT *, (0.69646919 - best_intercept) * pow(0.99, step - 1) AS intercept_gap,
           (0.28613933 - best_slope) * pow(1 - 0.01 * spread, step - 1) AS slope_gap
    FROM (SELECT *, unnest(range(1, 2001)) AS step FROM fit))
SELECT step::INT AS step, best_loss + intercept_gap ** 2 + spread * slope_gap ** 2 AS loss,
       best_intercept + 0.99 * intercept_gap AS intercept, best_slope + (1 - 0.01 * spread) * slope_gap AS slope
FROM gaps
"""

REGRESSION_ERRORS = """
WITH houses AS (
    SELECT if(house_id % 5 = 0, 'test', 'train') AS split, gr_liv_area AS a, year_built AS b, sale_price::DOUBLE AS y
    FROM house_prices WHERE a + b + y IS NOT NULL),
fit AS (
    SELECT avg(a) AS ma, avg(b) AS mb, avg(y) AS my, var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2 AS determinant,
           (var_pop(b) * covar_pop(a, y) - covar_pop(a, b) * covar_pop(b, y)) / determinant AS wa,
           (var_pop(a) * covar_pop(b, y) - covar_pop(a, b) * covar_pop(a, y)) / determinant AS wb
    FROM houses WHERE split = 'train')
SELECT split, count(*) AS house_count, sum(e * e) AS sse, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
       median(abs(e)) AS median_abs_error, 1 - mse / nullif(var_pop(y), 0) AS r2, avg(y + e) AS mean_predicted,
       avg(y) AS mean_actual
FROM (SELECT *, my + wa * (a - ma) + wb * (b - mb) - y AS e FROM houses JOIN fit ON determinant > 0) GROUP BY split
"""

YEAR_CHART = """
SELECT year_built, count(*) AS house_count,
       CASE WHEN year_built BETWEEN 1998 AND 2019 THEN year_built - 1974 END AS series_age,
       year_built BETWEEN 1998 AND 2019 AS on_line,
       min(count(*)) OVER () - 18 AS axis_low, max(count(*)) OVER () + 20 AS axis_high
FROM house_prices WHERE year_built IS NOT NULL GROUP BY year_built
"""
