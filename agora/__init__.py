"""agora: forum activity analytics on Spark.

Daily and weekly activity reports, integrity checks and deletes, log audits
against the forum's login and ownership rules, rebuilds of current state from the
log, loads of the raw feed (batch and streaming), and activity analytics, all as
DataFrame jobs over Parquet tables.
"""

__version__ = "0.1.0"
