"""skyroute: flight-schedule route analytics on Apache Spark.

The package turns landed schedule-search responses and staged flight
segments into enriched itineraries, publishes them, and answers route,
airline and data-quality questions over the published table.  Every
operator is a function from DataFrames to a DataFrame; the jobs in
``skyroute.plans`` wire them to tables on disk.
"""

__version__ = "0.1.0"
