"""Daily support-chat analytics on Spark.

The library turns four raw tables exported by a chat platform -- chats, the
messages ("parts") inside them, client accounts and a calendar -- into daily
service KPIs and the reports around them.  Everything is expressed with the
DataFrame API so that Catalyst prunes columns, pushes filters into the
Parquet scan and plans joins and aggregations for the cluster it runs on.

Layout:

* ``sources``   -- reading, validating, snapshotting and publishing tables
* ``functions`` -- column expressions (durations, flags, calendar keys)
* ``operators`` -- reusable DataFrame -> DataFrame building blocks
* ``plans``     -- the jobs: marts, reports, data-quality checks
* ``streaming`` -- incremental and streaming maintenance of the marts
"""

__version__ = "0.1.0"
