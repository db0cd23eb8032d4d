"""ordermart: a Spark-native order warehouse.

Turns raw order feeds (a bulk export or pages landed from a paged JSON API)
into a typed bronze table, cleaned silver entities and a gold star schema with
reproducible surrogate keys and key checks, plus the analytic, approximate,
graph, learning and streaming jobs that run on top of it.

Every job is a function from DataFrames to DataFrames; the caller owns the
SparkSession and the package never changes its configuration.
"""

__version__ = "0.1.0"
