"""tickbars: market trade analytics on Spark.

Decodes JSON trade envelopes from a topic, tags trades with company names,
aggregates them into event-time price bars (open, high, low, close, mean,
volume, VWAP), keeps the bars in a table keyed by symbol and time, and answers
latest-bar and date-range lookups. The same DataFrame operators serve stored
tables and Structured Streaming sources.

Importing the package starts nothing; every operator takes and returns
DataFrames and every job takes its paths as arguments.
"""

__version__ = "0.1.0"
