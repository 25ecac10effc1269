"""Named queries and end-to-end jobs over the feed tables.

Every query is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` and returns its result lazily. Jobs
(``run_*``) build the same result and write it with the sinks.
"""
