"""cohortstar: Spark-native star-schema ETL, subscription metrics and attendance graph analytics.

The package turns a flat export of course subscriptions into a cleaned star schema
(four dimensions and a fact) with gap-free surrogate keys, flattens it back for
reporting, computes the dashboard metrics, and builds an attendance graph of
students, sessions, instructors and modules as vertex and edge tables.

Every operator is a ``DataFrame -> DataFrame`` function on built-in Spark
expressions, so Catalyst plans the whole job and nothing is collected to the
driver except bounded summaries (fill values, partition offsets).
"""

__version__ = "0.1.0"
