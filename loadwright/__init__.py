"""loadwright: load and prepare tabular data on Spark.

Composable DataFrame functions for the jobs a data team runs to keep a
warehouse current from a relational source and from partner CSV exports:
scans and sinks (CSV text, JDBC, catalog tables), profiling, duplicate
handling, full and incremental loads (by key, by high-water mark, by merge),
keyed train/test splits, a logistic-regression claim model, and streaming
appenders.  Every function takes and returns DataFrames (or a scalar such as a
high-water mark) so Catalyst plans the work end to end.
"""

__version__ = "0.1.0"
