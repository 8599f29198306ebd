"""tripyard: trip-record analytics on Spark DataFrames, Spark SQL and Structured Streaming.

The package loads monthly trip files, stages and deduplicates them, enriches them with
zones, checks their quality and computes revenue, growth, percentile and ranking reports,
in batch and over message streams.  Every function takes and returns DataFrames, or
takes paths as arguments; nothing collects trip rows to the driver.
"""

__version__ = "0.1.0"
