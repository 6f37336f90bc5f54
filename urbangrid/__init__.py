"""urbangrid: geospatial event analytics on PySpark.

Functions that take and return Spark DataFrames (or Columns) for preparing and
analysing large tables of located, timestamped events such as municipal
service requests: cell assignment by point-in-polygon join and H3 indexing,
road-network catchments, hourly wind enrichment, anonymisation and per-area
summaries.
"""

__version__ = "0.1.0"
