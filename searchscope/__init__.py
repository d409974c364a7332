"""searchscope: search-log analytics on PySpark.

The library turns a movie website's search activity into analytics with
Spark DataFrames: monthly user profiles, incremental exports with a batch
cursor, streaming ingest from a change feed and a message topic, and
table-wide operators for validation, history maintenance and catalog
shaping.  Every job is a lazy DataFrame plan; paths, clocks and connection
options are always arguments.
"""

__version__ = "0.1.0"
