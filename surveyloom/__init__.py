"""surveyloom: household-survey preparation on Spark.

Chooses the latest version of each survey, conforms person and area modules
to one variable dictionary, converts welfare and income to comparable prices,
derives poverty, education and employment indicators, rolls persons up into
households, sets aside surveys that fail quality checks, dissolves hexagonal
grid cells into location polygons and stages monthly weather for surveyed
countries.  Every step is a DataFrame transformation, so the same code runs
on a laptop and on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
