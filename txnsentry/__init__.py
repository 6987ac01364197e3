"""txnsentry: transaction anomaly detection on Spark.

Parses JSON transaction messages, encodes features, trains and applies an
isolation forest, checks rows against the stored tables' constraints, writes
all transactions and the flagged ones, and computes the numbers a monitoring
dashboard shows. The same DataFrame functions serve batch jobs and Structured
Streaming.
"""

__version__ = "0.1.0"
