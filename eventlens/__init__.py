"""eventlens: clickstream, sensor and text analytics on Spark.

The library turns raw click logs, sensor readings and prose files into
windowed traffic metrics, rankings, rolling aggregates, alerts, late-data
reports, stream joins and changelogs.  Every operator takes and returns a
Spark DataFrame, so the same code serves batch tables and, where noted,
Structured Streaming.
"""

__version__ = "0.1.0"
