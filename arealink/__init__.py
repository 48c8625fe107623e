"""Geodemographic analytics on Spark.

Harmonises census tables into small-area counts, prepares boundary layers,
builds Voronoi catchments, moves counts between geographies and segments areas,
and benchmarks web traffic by place and demographic group.  Every job is a
function from DataFrames to a DataFrame; see ``arealink.plans``.
"""

__version__ = "0.1.0"
