"""clickflow: clickstream and log analytics on Spark.

Raw access lines from a message bus become typed click events, which feed
replay-safe daily counters per course and per referring site and the reports
built on them. Word, record and blacklist jobs over text, message and agent
event streams share the same DataFrame transforms in batch and streaming form.

Layout:

* ``functions``  column expressions (splitting, parsing, decoding, keys)
* ``sources``    table, file, message-bus, socket and JDBC readers
* ``operators``  DataFrame-to-DataFrame transforms (parse, aggregate, join)
* ``plans``      whole jobs over a folder of tables, returning a DataFrame
* ``streaming``  Structured Streaming runners and idempotent sinks
"""

__version__ = "0.1.0"
