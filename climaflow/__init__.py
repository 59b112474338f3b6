"""climaflow: Spark jobs for weather and air-quality feeds.

The package turns landed provider responses and message-log records into
validated, deduplicated reading stores, daily and running averages, and the
lookups a dashboard needs.  Every job is a DataFrame plan, so it runs the same
on a laptop (``local[*]``) and on a large cluster.

Layout:

* ``functions``  column expressions (JSON field access, dates, labels, export)
* ``operators``  DataFrame -> DataFrame transformations
* ``sources``    message log, reading stores and daily tables
* ``streaming``  Structured Streaming jobs over the message log
* ``plans``      runnable jobs that read a folder of tables
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
