"""Model fitting and scoring. Rows are aggregated in Spark; local solvers use only bounded-size summary statistics."""
