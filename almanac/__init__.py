"""almanac: Spark jobs for published statistical time series.

The package mirrors directory listings and JSON APIs into a landing area,
loads padded delimited files and JSON envelopes into typed DataFrames,
computes the series reports (range statistics, best year per series,
period-aligned joins), runs data-quality checks, and scores free text with a
sentiment classifier.  Every job is a plain DataFrame function; planning and
execution are left to Spark.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
