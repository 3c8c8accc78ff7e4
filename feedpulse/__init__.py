"""Product analytics for social-network event logs, built on Spark DataFrames.

The package turns raw feed and messenger logs into daily and 15-minute metrics,
dimensional reports, anomaly alerts, experiment analyses and campaign impact
estimates. Every operator takes and returns Spark DataFrames, so the work stays
distributed from the raw events to the final result rows.

Layout:

* ``feedpulse.sources``   declared schemas, table loaders and validated ingest
* ``feedpulse.sinks``     partitioned table writes and the idempotent outbox
* ``feedpulse.functions`` column expressions (actions, time buckets, statistics)
* ``feedpulse.operators`` DataFrame -> DataFrame building blocks
* ``feedpulse.plans``     end-to-end jobs over a folder of tables
* ``feedpulse.streaming`` Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
