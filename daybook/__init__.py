"""daybook: a Spark-native daily order-events pipeline.

Order events arrive late, twice, or out of order. daybook types the raw
feed, selects what a daily run must read, reduces events to the latest
state of each order per business day, aggregates a daily mart per status,
publishes both outputs to date-partitioned tables so reruns and backfills
are safe, and profiles what was published. Every step is a DataFrame
transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
