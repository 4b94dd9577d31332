"""skyledger: aviation feed analytics on Apache Spark.

Loads nested schedule/status envelopes and flat aircraft position reports,
validates them, derives departure and arrival delays, maintains the
airline, airport, flight, status and position tables, and answers delay
totals, listings, searches and filters -- all as DataFrame plans that run
on the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
