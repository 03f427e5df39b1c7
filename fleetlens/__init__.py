"""fleetlens: Spark jobs for public-transit vehicle position feeds.

The package reads a position archive (one row per downloaded report) and the
raw feed downloads, and answers fleet questions with DataFrame plans:
where vehicles head, where they stopped, how late they run, how the feed
itself behaves.  Every job is a function from DataFrames to a DataFrame, so
Catalyst plans the whole query; nothing is collected to the driver.

Subpackages:
    sources    readers for the archive, the stop registry and feed downloads
    functions  column expressions (filters, bearing sectors, time, distance)
    operators  reusable plan fragments (newest row per key, skew-safe
               sequence windows, iterative graph algorithms)
    plans      the queries, each a DataFrame function plus a runner
    streaming  Structured Streaming versions of the continuous jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
