"""tapeline: Spark-native processing of exchange trade and quote feeds.

The package turns raw NYSE (CSV) and NASDAQ (JSON) feed lines into one typed
event table, reconciles resent and corrected events at end of day, and enriches
every quote with the latest trade price, a 30-minute moving average and the
movement from the prior session's close.

Layout:

* ``functions``  column expressions (field splitting, time and number parsing)
* ``sources``    reading feed files and tables, writing the partitioned stores
* ``operators``  DataFrame -> DataFrame building blocks (ingest, corrections,
                 series scans, closes, analytics, run history)
* ``plans``      whole jobs over a data folder, as a data team runs them
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["schema"]
