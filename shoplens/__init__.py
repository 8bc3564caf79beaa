"""shoplens: clickstream and ad-click analytics on Spark DataFrames.

Batch reports summarise shop sessions (duration and depth shares, a stratified
sample, top categories and their top sessions), page-to-page conversion along
a target flow and the most-clicked products of each area.  The ad-click log is
processed as a stream in 5-second micro-batches: a live blacklist of users who
click one ad too often, running daily totals by province and city, the top ads
of each province and day, and complete per-minute counts.

Every operator is a function from DataFrames to a DataFrame that does no I/O;
sources read tables with declared schemas and sinks write them back.
"""

__all__ = ["config", "params", "schemas"]
