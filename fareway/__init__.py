"""fareway: a Spark-native ride-booking lakehouse.

Lands JSON ride messages from a broker topic, merges them with a historical
change feed into one typed staging table, enriches rides through a
specification of lookup joins, and maintains a fact table plus type 1 and
type 2 dimensions, in batch and as incremental Structured Streaming jobs.
"""

__version__ = "0.1.0"
