"""Network telemetry analytics on Spark.

Readings of latency, throughput and availability arrive on a topic as JSON.
The package decodes them, lands them in a bronze table and one-minute Silver
windows with Structured Streaming, summarises Silver per client (gold), scores
windows with a distributed isolation forest, forecasts each device's metrics
with a trend-and-seasonality model, raises threshold alerts, checks that lake
layers are fresh and publishes serving tables.

Subpackages:

- ``functions``: column expressions (decoding, rounding, time arithmetic).
- ``sources``: tables, topic streams, file listings, snapshots, serving tables.
- ``operators``: DataFrame-to-DataFrame operators (rollups, reports, models).
- ``streaming``: the bronze and Silver streaming queries.
- ``plans``: whole jobs wired from the operators, one function per job.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
